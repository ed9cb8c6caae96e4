"""Experiments that train variants of the hashed model and compare them on the validation set."""

from pyspark.sql import DataFrame, SparkSession

from convlab.operators.sampling import filter_labelled
from convlab.queries import sql_parts as sql
from convlab.queries.hashing import COMPARED_WIDTHS
from convlab.queries.inputs import read_repartitioned_clicks
from convlab.schema import CLICK_FIELDS, LEAK_FREE_FIELDS, NON_TIME_FIELDS
from convlab.training import experiments

FEATURE_SETS = {
    "all": CLICK_FIELDS,
    "no_install_time": LEAK_FREE_FIELDS,
    "no_times": NON_TIME_FIELDS,
}
TRAINING_SIZES_PER_MILLE = [25, 50, 100, 250, 500]


def _validation_metrics_sql(
    columns: str, runs: str, split: str = "split", features: str = sql.hash_buckets()
) -> str:
    """Build SQL that trains one model per element of the list `runs` and selects its validation metrics."""
    examples = f"""(
        SELECT run, {split} AS split, label, {features} AS features
        FROM (SELECT *, unnest({runs}) AS run FROM {sql.SPLIT_CLICKS}))"""
    return f"""{sql.gradient_descent(examples)}
    SELECT {columns}, log_loss, auc
    FROM {sql.metrics("scores WHERE split = 'validation'", "run", "round(p, 12)")}
    JOIN (SELECT DISTINCT run, n AS train_rows FROM train) USING (run)"""


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of label leakage by training with and without the time fields."""
    results = experiments.compare_feature_sets(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)),
        "click_id",
        FEATURE_SETS,
    )
    return results.select("feature_set", "log_loss", "auc")


COMPARE_FEATURE_SETS_SQL = _validation_metrics_sql(
    "run AS feature_set",
    str(list(FEATURE_SETS)),
    features=sql.hash_buckets(
        "CASE run {} END".format(
            " ".join(
                f"WHEN '{k}' THEN {sql.tokens(v)}" for k, v in FEATURE_SETS.items()
            )
        )
    ),
)


def field_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by retraining the model with one field dropped at a time."""
    results = experiments.field_ablation(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)), "click_id"
    )
    return results.select("dropped", "log_loss", "auc")


FIELD_ABLATION_SQL = _validation_metrics_sql(
    "run AS dropped",
    str(["none", *LEAK_FREE_FIELDS]),
    features=sql.hash_buckets(
        f"list_where({sql.tokens()}, [name <> run FOR name IN {list(LEAK_FREE_FIELDS)}])"
    ),
)


def bucket_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of hash collisions by training at several vector widths."""
    results = experiments.sweep_hash_widths(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)),
        "click_id",
        COMPARED_WIDTHS,
    )
    return results.select("width", "log_loss", "auc")


BUCKET_COUNT_SWEEP_SQL = _validation_metrics_sql(
    "run AS width", str(list(COMPARED_WIDTHS)), features=sql.hash_buckets(width="run")
)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on increasing fractions of the log and evaluate each model on the same held-out half."""
    results = experiments.learning_curve(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)),
        "click_id",
        TRAINING_SIZES_PER_MILLE,
    )
    return results.select("per_mille", "train_rows", "log_loss", "auc")


LEARNING_CURVE_SQL = _validation_metrics_sql(
    "run AS per_mille, train_rows",
    str(TRAINING_SIZES_PER_MILLE),
    split=f"if({sql.draw('click_id')} < run * 4294967296 // 1000, 'train', nullif(split, 'train'))",
)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to measure how much the metrics vary."""
    return experiments.cross_validate(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)), "click_id"
    ).drop("train_rows")


CROSS_VALIDATION_SQL = _validation_metrics_sql(
    "run::INT AS fold, n, installs",
    "range(5)",
    split=f"if({sql.draw('click_id')} % 5 = run, 'validation', 'train')",
)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate production by evaluating each week with a model trained on all previously received clicks."""
    return experiments.weekly_backtest(
        filter_labelled(read_repartitioned_clicks(spark, data_dir)), "received_at"
    ).drop("train_rows")


_WEEK = "date_trunc('week', received_at)::DATE"
WEEKLY_BACKTEST_SQL = _validation_metrics_sql(
    "run AS week_start, n, installs",
    f"(SELECT list(DISTINCT {_WEEK}) FROM ad_clicks)",
    split=f"CASE WHEN {_WEEK} < run THEN 'train' WHEN {_WEEK} = run THEN 'validation' END",
)
