"""Scoring, evaluation and weight inspection for the models in `model_weights` and `onehot_weights`."""

from pyspark.sql import DataFrame, SparkSession

from convlab.functions.hashing import positional_tokens
from convlab.operators import hashed, scoring
from convlab.operators.metrics import evaluate
from convlab.plans.exports import score_lines, score_lines_onehot
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import read_hashed_examples, read_repartitioned_clicks
from convlab.schema import LEAK_FREE_FIELDS
from convlab.sources.outputs import fresh_output
from convlab.sources.tables import read_table


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and install probability of each distinct click for every saved model."""
    examples = hashed.encode(
        read_repartitioned_clicks(spark, data_dir), ["click_id"]
    ).distinct()
    return scoring.score_hashed(examples, read_table(spark, data_dir, "model_weights"))


PREDICT_PROBABILITY_SQL = (
    f"SELECT * FROM {sql.model_scores(sql.DISTINCT_CLICKS, 'click_id')}"
)


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw lines, labelled or not, with every saved model and write the install probabilities."""
    lines = read_table(spark, data_dir, "click_lines")
    weights = read_table(spark, data_dir, "model_weights")
    return score_lines(lines, weights, fresh_output(spark, "scores"))


BATCH_SCORING_JOB_SQL = f"""
SELECT line_id, model, p FROM {sql.model_scores(f"{sql.LINES} WHERE field_count >= 24", "line_id")}
"""


def onehot_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw lines, labelled or not, with every saved one-hot model and write the install probabilities."""
    lines = read_table(spark, data_dir, "click_lines")
    weights = read_table(spark, data_dir, "onehot_weights")
    return score_lines_onehot(lines, weights, fresh_output(spark, "onehot-scores"))


ONEHOT_BATCH_SCORING_SQL = f"""
SELECT line_id, model, count(weight)::INT AS active, intercept + coalesce(sum(weight), 0) AS margin,
    {sql.sigmoid("margin")} AS p
FROM {sql.feature_pairs(f"{sql.LINES} WHERE field_count >= 24")}
JOIN (SELECT model, coalesce(max(weight) FILTER (field_no = -1 AND field_value = ''), 0) AS intercept
      FROM onehot_weights GROUP BY model) ON true
LEFT JOIN onehot_weights USING (model, field_no, field_value)
GROUP BY line_id, model, intercept
"""


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log loss and AUC on all labelled clicks to check for degradation."""
    scores = scoring.score_hashed(
        read_hashed_examples(spark, data_dir),
        read_table(spark, data_dir, "model_weights"),
    )
    return evaluate(scores, ["model"], rounded=True)


STORED_MODEL_EVALUATION_SQL = f"""
WITH scores AS (
    SELECT model, label, p FROM ({PREDICT_PROBABILITY_SQL}) JOIN ad_clicks USING (click_id) WHERE label IN (0, 1))
SELECT * FROM {sql.metrics("scores", "model", "round(p, 12)")}
"""


def smallest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and five smallest weights of each saved model."""
    return scoring.get_smallest_weights(read_table(spark, data_dir, "model_weights"))


SMALLEST_WEIGHTS_SQL = """
SELECT model, row_number() OVER (PARTITION BY model ORDER BY weight, idx)::INT AS place, idx, weight
FROM model_weights WHERE idx >= 0 QUALIFY place <= 5
UNION ALL
SELECT model, 0, -1, coalesce(max(weight) FILTER (idx = -1), 0) FROM model_weights GROUP BY model
"""


def extreme_weight_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that map to the five lowest and five highest weights of each saved model."""
    weights = read_table(spark, data_dir, "model_weights")
    return scoring.get_extreme_weight_tokens(
        weights,
        read_repartitioned_clicks(spark, data_dir),
        positional_tokens(LEAK_FREE_FIELDS),
    )


EXTREME_WEIGHT_TOKENS_SQL = f"""
WITH chosen AS (
    SELECT * FROM (SELECT *, unnest(['low', 'high']) AS side FROM model_weights WHERE idx >= 0)
    QUALIFY row_number() OVER (PARTITION BY model, side ORDER BY if(side = 'low', weight, -weight), idx) <= 5),
tokens AS (
    SELECT token, {sql.md5_low_bits("token")} % 32768 AS idx, count(*) AS n
    FROM (SELECT unnest(list_distinct({sql.tokens()})) AS token FROM ad_clicks) GROUP BY token)
SELECT model, side, chosen.idx, weight, coalesce(token, '') AS token, coalesce(n, 0) AS n
FROM chosen LEFT JOIN tokens USING (idx)
"""
