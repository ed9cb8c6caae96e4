"""Categorical field profiling: cardinality, unseen values, single-field AUC, label leakage and ASCII collisions.

Every profile pre-aggregates by feature before the shuffle, so a heavily skewed value costs one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.functions.text import ascii_only
from convlab.operators.joins import lookup_join
from convlab.operators.metrics import auc_from_score_counts
from convlab.operators.onehot import FEATURE, explode_features
from convlab.operators.sampling import TRAIN, VALIDATION, in_split, is_install
from convlab.workspace import materialize

ALL_FIELDS = -1


def compute_field_cardinality(
    clicks: DataFrame, fields: Sequence[str], key_col: str
) -> DataFrame:
    """Count distinct values and singletons (values seen with only one `key_col` value) per field.

    The row with `field_no` -1 holds the totals across all fields.
    """
    features = (
        explode_features(clicks, fields, [key_col])
        .groupBy(*FEATURE)
        .agg((F.min(key_col) == F.max(key_col)).alias("single"))
    )
    totals = features.rollup("field_no").agg(
        F.count("*").alias("levels"), F.count_if("single").alias("singletons")
    )
    return totals.fillna({"field_no": ALL_FIELDS})


def detect_label_leakage(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cross each field's being filled with the label; a field `leaks` if only installs ever fill it."""
    is_populated = F.col("field_value") != ""
    counts = (
        explode_features(clicks, fields, ["label"])
        .groupBy("field_no")
        .agg(
            F.count_if(is_install() & is_populated).alias("installs_filled"),
            F.count_if(is_install() & ~is_populated).alias("installs_empty"),
            F.count_if(~is_install() & is_populated).alias("others_filled"),
            F.count_if(~is_install() & ~is_populated).alias("others_empty"),
        )
    )
    return counts.withColumn(
        "leaks",
        F.expr("installs_filled > 0 AND others_empty > 0 AND others_filled = 0"),
    )


def _counts_by_split(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    return (
        explode_features(clicks, fields, ["split", "label"])
        .groupBy(*FEATURE)
        .agg(
            F.count_if(in_split(TRAIN)).alias("train_n"),
            F.count_if(in_split(TRAIN) & is_install()).alias("train_installs"),
            F.count_if(in_split(VALIDATION)).alias("n"),
            F.count_if(in_split(VALIDATION) & is_install()).alias("installs"),
        )
    )


def compute_unseen_rates(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count, per field, the validation values missing from the train split and the rows that contain them."""
    is_unseen = F.col("train_n") == 0
    return (
        _counts_by_split(clicks, fields)
        .filter(F.col("n") > 0)
        .groupBy("field_no")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(is_unseen, F.col("n")).otherwise(0)).alias("unseen_rows"),
            F.count_if(is_unseen).alias("unseen_values"),
        )
        .withColumn("unseen_share", F.col("unseen_rows") / F.col("n"))
    )


def single_field_auc(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the validation AUC per field, scoring each value by its install rate in the train split.

    Unseen values fall back to the overall train install rate.
    """
    overall_rate = clicks.filter(in_split(TRAIN)).agg(F.avg("label")).first()[0]
    score = F.coalesce(F.try_divide("train_installs", "train_n"), F.lit(overall_rate))
    score_counts = (
        _counts_by_split(clicks, fields)
        .groupBy("field_no", score.alias("score"))
        .agg(F.sum("n").alias("n"), F.sum("installs").alias("installs"))
    )
    auc = F.when(F.lit(overall_rate is not None), F.col("auc"))
    return auc_from_score_counts(score_counts, ["field_no"]).select(
        "field_no", auc.alias("auc")
    )


def find_ascii_collisions(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the values changed by stripping non-ASCII characters, with how many values map to each result."""
    features = materialize(
        explode_features(clicks, fields)
        .groupBy(*FEATURE)
        .agg(
            ascii_only(F.col("field_value")).alias("stripped"), F.count("*").alias("n")
        )
    )
    is_changed = F.col("stripped") != F.col("field_value")
    collision_counts = (
        features.groupBy("field_no", "stripped")
        .agg(
            F.count("*").alias("merged_values"),
            F.bool_or(is_changed).alias("any_changed"),
        )
        .filter("any_changed")
    )
    joined = lookup_join(
        features.filter(is_changed),
        materialize(collision_counts),
        ["field_no", "stripped"],
        "inner",
    )
    return joined.select(*FEATURE, "stripped", "n", "merged_values")
