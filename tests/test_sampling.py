import math

import pytest

from convlab.operators.sampling import (
    TRAIN_VALIDATION_SPLIT,
    HASHED_SPLIT,
    Split,
    downsample,
)
from tests import brute_force
from tests.builders import collect_sorted_tuples


def test_split_is_assigned_by_key_hash(spark):
    assert collect_sorted_tuples(
        TRAIN_VALIDATION_SPLIT.assign(spark.range(-5, 200), "id")
    ) == [(i, brute_force.half(i)) for i in range(-5, 200)]


def test_split_is_stable_after_repartitioning_and_adding_rows(spark):
    before = collect_sorted_tuples(
        HASHED_SPLIT.assign(spark.range(0, 500, numPartitions=1), "id")
    )
    after = collect_sorted_tuples(
        HASHED_SPLIT.assign(spark.range(900).repartition(7), "id")
    )
    assert after[:500] == before


def test_split_sizes_are_proportional_to_unnormalized_weights(spark):
    split = Split(1, {"a": 6, "b": 3, "c": 0.5, "d": 0.5})
    sizes = dict(
        split.assign(spark.range(40_000), "id").groupBy("split").count().collect()
    )
    assert sizes == pytest.approx(
        {"a": 24_000, "b": 12_000, "c": 2_000, "d": 2_000}, abs=300
    )


@pytest.mark.parametrize("weights", [{"all": 1}, {"a": 1, "b": 0}, {"a": 2, "b": -1}])
def test_split_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="positive weights"):
        Split(1, weights)


def test_downsample_returns_nested_samples_of_expected_size(spark):
    df = spark.range(10_000)
    empty_sample, tenth_sample, half_sample, full_sample = (
        set(collect_sorted_tuples(downsample(df, "id", fraction, 32)))
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert empty_sample < tenth_sample < half_sample < full_sample
    assert (len(empty_sample), len(full_sample)) == (0, 10_000)
    assert abs(len(tenth_sample) - 1_000) < 2 * math.sqrt(10_000)
    assert set(collect_sorted_tuples(downsample(df, "id", 0.1, 33))) != tenth_sample
