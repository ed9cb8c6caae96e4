"""Exact evaluation metrics for the predicted probabilities in `score_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.operators import metrics, roc
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_clicks, read_valid_scores
from convlab.sources.tables import read_table

_GROUP_COLUMNS = ["model", "split"]

_RANKED_SCORES = f"""(
    SELECT *, count(*) OVER so_far AS place, (sum(label) OVER so_far)::BIGINT AS tp,
        sum(label) OVER whole AS installs, count(*) OVER whole AS n
    FROM {sql.VALID_SCORES}
    WINDOW whole AS (PARTITION BY model, split), so_far AS (PARTITION BY model, split ORDER BY p DESC, score_id))"""


def row_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a numerically safe log loss for each logged score, or null if the label or probability is invalid."""
    loss = F.when(metrics.is_valid_score(), metrics.row_loss())
    return read_table(spark, data_dir, "score_log").select(
        "score_id", loss.alias("loss")
    )


ROW_LOG_LOSS_SQL = f"""
SELECT score_id, loss
FROM score_log LEFT JOIN (SELECT score_id, {sql.loss()} AS loss FROM {sql.VALID_SCORES}) USING (score_id)
"""


def model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean log loss per split with a baseline that predicts its training install rate."""
    losses = metrics.with_baseline(
        metrics.loss_summary(read_valid_scores(spark, data_dir), _GROUP_COLUMNS),
        ["model"],
    )
    return losses.select(
        *_GROUP_COLUMNS,
        "n",
        "installs",
        F.col("log_loss").alias("model_log_loss"),
        "baseline_log_loss",
    )


MODEL_LOG_LOSS_SQL = f"""
SELECT model, split, count(*) AS n, sum(label)::BIGINT AS installs,
    avg({sql.loss()}) AS model_log_loss, avg({sql.loss("rate")}) AS baseline_log_loss
FROM (SELECT *, avg(label) FILTER (split = 'train') OVER (PARTITION BY model) AS rate FROM {sql.VALID_SCORES})
GROUP BY model, split
"""


def top_scored_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring actual installs per model and split."""
    top_positives = metrics.top_installs(
        read_valid_scores(spark, data_dir), _GROUP_COLUMNS, "score_id"
    )
    return top_positives.select(*_GROUP_COLUMNS, "place", "score_id", "click_id", "p")


TOP_SCORED_POSITIVES_SQL = f"""
SELECT model, split, tp::INT AS place, score_id, click_id, p FROM {_RANKED_SCORES} WHERE label = 1 AND tp <= 5
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ROC point per score, with its rank and cumulative true and false positive counts."""
    return roc.curve_by_row(
        read_valid_scores(spark, data_dir), _GROUP_COLUMNS, "score_id"
    )


ROC_CURVE_SQL = f"""
SELECT score_id, model, split, place, tp, place - tp AS fp,
    tp / nullif(installs, 0) AS tpr, fp / nullif(n - installs, 0) AS fpr
FROM {_RANKED_SCORES}
"""


def roc_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ROC point per distinct score, for choosing a decision threshold."""
    return roc.curve_by_threshold(read_valid_scores(spark, data_dir), _GROUP_COLUMNS)


ROC_THRESHOLDS_SQL = f"""
SELECT model, split, p AS threshold, max(tp) AS tp, max(fp) AS fp, max(tpr) AS tpr, max(fpr) AS fpr,
    max(tp) / max(place) AS install_rate
FROM ({ROC_CURVE_SQL}) JOIN (SELECT score_id, p FROM score_log) USING (score_id) GROUP BY model, split, p
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each ROC curve in two ways: giving ties half credit, and breaking ties by log order."""
    return roc.areas(read_valid_scores(spark, data_dir), _GROUP_COLUMNS, "score_id")


ROC_AUC_SQL = f"""
SELECT model, split, n, installs, grouped.auc, by_row.auc AS auc_by_row
FROM {sql.metrics(sql.VALID_SCORES, "model, split")} AS grouped
JOIN {sql.metrics(sql.VALID_SCORES, "model, split", "p, -score_id")} AS by_row USING (model, split, n, installs)
"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of installs captured and the predicted vs. observed install rate per score decile."""
    return roc.deciles(read_valid_scores(spark, data_dir), _GROUP_COLUMNS, "score_id")


SCORE_DECILES_SQL = f"""
SELECT model, split, (10 * (place - 1) // ranked.n + 1)::INT AS decile, count(*) AS n,
    sum(label)::BIGINT AS installs, avg(p) AS mean_p, avg(label) AS install_rate,
    max(tp / nullif(ranked.installs, 0)) AS captured
FROM {_RANKED_SCORES} AS ranked GROUP BY 1, 2, 3
"""


def per_app_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation loss and AUC per advertised app, to find where it underperforms."""
    validation_scores = read_valid_scores(spark, data_dir).filter(
        "split = 'validation'"
    )
    return metrics.evaluate_by_field(
        validation_scores, read_clicks(spark, data_dir), "app_id"
    ).drop("mean_p")


PER_APP_METRICS_SQL = f"""
WITH scores AS (
    SELECT model, coalesce(app_id, '') AS app_id, label, p
    FROM {sql.VALID_SCORES} LEFT JOIN (SELECT DISTINCT click_id, app_id FROM ad_clicks) USING (click_id)
    WHERE split = 'validation')
SELECT * EXCLUDE (mean_p) FROM {sql.metrics("scores", "model, app_id")}
"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log loss of each pair of models on the validation clicks scored by both."""
    return metrics.paired_losses(
        read_valid_scores(spark, data_dir).filter("split = 'validation'")
    )


PAIRED_MODEL_COMPARISON_SQL = f"""
WITH newest AS (
    SELECT model, click_id, {sql.loss()} AS loss FROM {sql.VALID_SCORES} WHERE split = 'validation'
    QUALIFY row_number() OVER (PARTITION BY model, click_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b
FROM newest AS a JOIN newest AS b USING (click_id) WHERE a.model < b.model GROUP BY ALL
"""
