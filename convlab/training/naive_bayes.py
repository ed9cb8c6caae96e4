"""Naive Bayes over categorical fields, fitted in one counting pass instead of fifty gradient steps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal
from convlab.operators.onehot import FEATURE, feature_counts
from convlab.schema import INTERCEPT_INDEX
from convlab.workspace import materialize


def fit_naive_bayes(clicks: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fit with add-one smoothing and return the model as one-hot weights, since its log odds are linear in the features."""
    counts = materialize(feature_counts(clicks, fields))
    totals = counts.groupBy("field_no").agg(
        F.count("*").alias("levels"),
        F.sum("n").alias("n"),
        F.sum("installs").alias("installs"),
    )
    field_totals = sorted(totals.collect())
    installs, non_installs = (
        (field_totals[0].installs, field_totals[0].n - field_totals[0].installs)
        if field_totals
        else (0, 0)
    )

    cardinality = array_literal([field.levels for field in field_totals], "bigint")[
        F.col("field_no")
    ]
    install_likelihood = (F.col("installs") + 1) / (installs + cardinality)
    non_install_likelihood = (F.col("n") - F.col("installs") + 1) / (
        non_installs + cardinality
    )
    weights = counts.select(
        *FEATURE, F.log(install_likelihood / non_install_likelihood).alias("weight")
    )
    prior = [
        F.lit(INTERCEPT_INDEX),
        F.lit(""),
        F.lit(math.log((installs + 1) / (non_installs + 1))),
    ]
    return weights.union(
        clicks.sparkSession.range(0, 1, numPartitions=1).select(*prior)
    )
