"""Maintenance jobs for deployed models: retraining, promotion and calibration."""

from pyspark.sql import DataFrame, SparkSession

from convlab.plans.upkeep import calibrate_scores, promote_best_model
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_repartitioned_clicks
from convlab.sources.outputs import fresh_output
from convlab.sources.tables import read_table


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain saved models on corrected labels, compare both versions on the validation set and promote the best."""
    late_installs = read_table(spark, data_dir, "late_installs")
    saved_weights = read_table(spark, data_dir, "model_weights")
    return promote_best_model(
        read_repartitioned_clicks(spark, data_dir),
        late_installs,
        saved_weights,
        fresh_output(spark, "promotion"),
    )


_CORRECTED_CLICKS = """(
    SELECT * REPLACE (if(click_id IN (SELECT click_id FROM late_installs WHERE installed_at IS NOT NULL), 1, label)
        AS label)
    FROM ad_clicks)"""
_EXAMPLES_PER_MODEL = f"""(
    SELECT unnest((SELECT list(DISTINCT model) FROM model_weights)) AS run, {sql.train_validation_split("click_id")} AS split, label,
        {sql.hash_buckets()} AS features
    FROM {_CORRECTED_CLICKS} WHERE label IN (0, 1))"""
_SAVED_WEIGHTS = "(SELECT model AS run, idx::TEXT AS idx, weight FROM model_weights)"

MODEL_PROMOTION_JOB_SQL = f"""{sql.gradient_descent(_EXAMPLES_PER_MODEL, start=_SAVED_WEIGHTS)},
candidates AS (SELECT *, 'saved' AS origin FROM {_SAVED_WEIGHTS} UNION ALL SELECT *, 'retrained' FROM weights),
held_out AS (
    SELECT run AS model, origin, label, {sql.sigmoid("coalesce(sum(weight), 0)")} AS p
    FROM (SELECT *, unnest(['saved', 'retrained']) AS origin FROM cells WHERE split = 'validation')
    LEFT JOIN candidates USING (run, origin, idx)
    WHERE EXISTS (FROM train) GROUP BY run, origin, id, label)
SELECT model, origin, n, installs, log_loss, auc,
    row_number() OVER (ORDER BY round(log_loss, 9), origin DESC, model) = 1 AS promoted
FROM {sql.metrics("held_out", "model, origin", "round(p, 12)")}
"""


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each model's monotonic mapping from scores to install rates, then calibrate all its scores."""
    scores = read_table(spark, data_dir, "score_log").select(
        "score_id", "model", "split", "p", "label"
    )
    return calibrate_scores(scores, fresh_output(spark, "calibration")).drop("label")
