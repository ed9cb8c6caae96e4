"""Test network transfer and per-task data volume during training. Neither affects the results."""

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from convlab.operators.onehot import build_vocabulary
from convlab.training import converged, descent, forest
from convlab.training.blocks import presence, residual
from convlab.training.passes import TrainingView, training_set
from convlab.training.rule import GradientDescent
from tests.builders import collect_sorted_tuples


def spy_on(monkeypatch, target, name):
    """Patch a function with a spy and return the list that records its return values."""
    results, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


def test_model_near_broadcast_limit_is_not_collected_to_driver(spark, monkeypatch):
    examples_df = spark.range(500).selectExpr(
        "int(id % 2) AS label", "sequence(id * 1000, id * 1000 + 999) AS features"
    )
    collected = spy_on(monkeypatch, RDD, "collect")
    assert (
        descent.fit(
            examples_df, TrainingView(width=500_000), GradientDescent(1)
        ).count()
        == 500_001
    )
    assert len(pickle.dumps(collected)) < 10_000


def test_sums_for_wide_model_are_collected_once(spark, monkeypatch):
    width = 600_000
    examples_df = spark.range(600).selectExpr(
        "1 AS label", "sequence(id * 1000, id * 1000 + 999) AS wide", "array(0) AS one"
    )
    with training_set(
        examples_df, [TrainingView("wide", width), TrainingView("one", 1)]
    ) as dataset:
        collected = spy_on(monkeypatch, RDD, "collect")
        wide_sums, narrow_sums = dataset.sums(
            [np.zeros(width + 1), np.zeros(2)], presence, residual
        )
    np.testing.assert_array_equal(wide_sums, np.outer([1, -0.5], [600, *[1] * width]))
    assert narrow_sums.tolist() == [[600, 600], [-300, -300]]
    assert len(pickle.dumps(collected)) < 1.1 * wide_sums.nbytes


def test_sums_for_many_narrow_models_are_collected_once(spark, monkeypatch):
    examples_df = spark.range(64).selectExpr(
        "1 AS label", "sequence(id * 512, id * 512 + 511) AS features"
    )
    with training_set(
        examples_df, [TrainingView(omit=F.col("features")[i]) for i in range(24)]
    ) as dataset:
        collected = spy_on(monkeypatch, RDD, "collect")
        sums = dataset.sums([np.zeros(width + 1) for width in dataset.widths], presence)
    for i, (counts,) in enumerate(sums):
        np.testing.assert_array_equal(counts[1:], np.arange(2**15) % 512 != i)
    assert len(pickle.dumps(collected)) < 1.1 * sum(counts.nbytes for counts in sums)


def test_fit_converged_limits_vectors_per_task(spark, monkeypatch):
    monkeypatch.setattr(converged, "_MAX_VECTORS_PER_TASK", 100)
    materialized_dfs = spy_on(monkeypatch, converged, "materialize")
    examples_df = spark.range(0, 600, numPartitions=1).selectExpr(
        "int(id % 3 = 0) AS label", "array(int(id % 2)) AS features"
    )
    converged.fit_converged(examples_df, width=2)
    (vectors_df,) = materialized_dfs
    assert [
        row_count
        for _, row_count in vectors_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [100] * 6


def test_forest_materializes_encoded_clicks_once(spark, monkeypatch):
    clicks_df = spark.range(200).selectExpr(
        "id", "int(id % 2) AS label", "string(id % 4) AS device"
    )
    materialized_dfs = spy_on(monkeypatch, forest, "materialize")
    forest.InstallForest.fit(clicks_df, ["device"], "id", trees=2, depth=1)
    assert [df.count() for df in materialized_dfs if "features" in df.columns] == [201]
