"""Categorical feature queries: field profiling, vocabulary building and one-hot encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlab.operators import fields, onehot
from convlab.operators.sampling import TRAIN, in_split, filter_labelled
from convlab.plans.vocabulary import append_to_vocabulary, write_vocabulary
from convlab.queries import sql_parts as sql
from convlab.queries.inputs import (
    read_clicks,
    with_train_validation_split,
    read_repartitioned_clicks,
)
from convlab.schema import CLICK_FIELDS
from convlab.sources.outputs import fresh_output

_PAIRS = sql.feature_pairs("ad_clicks")
_SPLIT_PAIRS = sql.feature_pairs(sql.SPLIT_CLICKS)


def feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each click into one row per field."""
    return onehot.explode_features(
        read_clicks(spark, data_dir), CLICK_FIELDS, ["click_id"]
    )


FEATURE_PAIRS_SQL = f"SELECT click_id, field_no, field_value FROM {_PAIRS}"


def distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and installs for each distinct feature in the training set."""
    return onehot.feature_counts(
        with_train_validation_split(read_clicks(spark, data_dir)).filter(
            in_split(TRAIN)
        ),
        CLICK_FIELDS,
    )


DISTINCT_FEATURES_SQL = f"""
SELECT field_no, field_value, count(*) AS n, sum(label)::BIGINT AS installs
FROM {_SPLIT_PAIRS} WHERE split = 'train' GROUP BY ALL
"""


def vocab_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's exact cardinality and the total one-hot vector width over the whole log."""
    return fields.compute_field_cardinality(
        read_clicks(spark, data_dir), CLICK_FIELDS, "click_id"
    )


VOCAB_SIZE_SQL = f"""
SELECT coalesce(field_no, -1) AS field_no, count(*) AS levels, count(*) FILTER (clicks = 1) AS singletons
FROM (SELECT field_no, field_value, count(DISTINCT click_id) AS clicks FROM {_PAIRS} GROUP BY ALL) AS features
GROUP BY ROLLUP (features.field_no)
"""


def unseen_feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's out-of-vocabulary rate on the validation set, given the training vocabulary."""
    return fields.compute_unseen_rates(
        with_train_validation_split(read_clicks(spark, data_dir)), CLICK_FIELDS
    )


UNSEEN_FEATURE_RATES_SQL = f"""
SELECT field_no, count(*) AS n, count(*) FILTER (NOT seen) AS unseen_rows,
    count(DISTINCT field_value) FILTER (NOT seen) AS unseen_values, unseen_rows / n AS unseen_share
FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY field_no, field_value) AS seen FROM {_SPLIT_PAIRS})
WHERE split = 'validation' GROUP BY field_no
"""


def label_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fields that leak the label because they are populated only after an install."""
    return fields.detect_label_leakage(
        filter_labelled(read_clicks(spark, data_dir)), CLICK_FIELDS
    )


LABEL_LEAK_SCAN_SQL = f"""
SELECT field_no,
    count(*) FILTER (label = 1 AND field_value <> '') AS installs_filled,
    count(*) FILTER (label = 1 AND field_value = '') AS installs_empty,
    count(*) FILTER (label = 0 AND field_value <> '') AS others_filled,
    count(*) FILTER (label = 0 AND field_value = '') AS others_empty,
    installs_filled > 0 AND others_empty > 0 AND others_filled = 0 AS leaks
FROM {_SPLIT_PAIRS} GROUP BY field_no
"""


def single_field_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's univariate validation AUC to identify uninformative fields and possible leakage."""
    return fields.single_field_auc(
        with_train_validation_split(read_clicks(spark, data_dir)), CLICK_FIELDS
    )


SINGLE_FIELD_AUC_SQL = f"""
WITH rates AS (
    SELECT field_no, label, coalesce(
        avg(label) FILTER (split = 'train') OVER (PARTITION BY field_no, field_value),
        avg(label) FILTER (split = 'train') OVER (PARTITION BY field_no)) AS p
    FROM {_SPLIT_PAIRS} QUALIFY split = 'validation')
SELECT field_no, if(mean_p IS NULL, NULL, auc) AS auc FROM {sql.metrics("rates", "field_no")}
"""


def onehot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training vocabulary, with a single contiguous index over the values of all fields."""
    train = with_train_validation_split(read_clicks(spark, data_dir)).filter(
        in_split(TRAIN)
    )
    return write_vocabulary(train, fresh_output(spark, "vocabulary"))


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct labelled click as feature indices into the stored training vocabulary."""
    vocabulary = onehot_vocabulary(spark, data_dir)
    passthrough_columns = ["click_id", "split", "label"]
    return onehot.encode(
        with_train_validation_split(read_repartitioned_clicks(spark, data_dir)),
        CLICK_FIELDS,
        vocabulary,
        passthrough_columns,
    ).select(
        *passthrough_columns,
        F.lit(vocabulary.count()).cast("bigint").alias("width"),
        F.size("features").alias("active"),
        F.col("features").alias("indices"),
    )


def vocabulary_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored vocabulary from all but the latest day, then append that day as an incremental load."""
    clicks = read_clicks(spark, data_dir)
    output = fresh_output(spark, "daily-vocabulary")
    received_date = F.col("received_at").cast("date")
    latest_date = clicks.agg(F.max(received_date)).first()[0]
    append_to_vocabulary(clicks.filter(received_date < latest_date), output)
    return append_to_vocabulary(clicks.filter(received_date == latest_date), output)
