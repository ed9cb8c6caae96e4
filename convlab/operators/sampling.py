"""Label filtering, dataset splitting and sampling.

Splits and samples hash each row's key instead of using random numbers. Duplicate rows land in the same split,
and assignments are stable across file layouts, task retries and newly added rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.hashing import SEEDED_HASH_RANGE, seeded_hash

REST = "rest"
TRAIN = "train"
VALIDATION = "validation"


@dataclass(frozen=True)
class Split:
    """A deterministic split into disjoint subsets with expected sizes proportional to `weights`."""

    seed: int
    weights: Mapping[str, float]

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or min(self.weights.values()) <= 0:
            raise ValueError(
                f"a split needs two or more positive weights, not {dict(self.weights)}"
            )

    def part(self, key: Column | str) -> Column:
        """Return the name of the split that `key` is assigned to."""
        # Use exact fractions because 0.9 + 0.05 != 0.95 in floating point.
        cumulative_weights = list(
            accumulate(Fraction(str(weight)) for weight in self.weights.values())
        )
        thresholds = [
            math.floor(weight / cumulative_weights[-1] * SEEDED_HASH_RANGE)
            for weight in cumulative_weights
        ]
        first, *middle, last = self.weights
        key_hash = seeded_hash(key, self.seed)
        split_name = F.when(key_hash < thresholds[0], first)
        for name, threshold in zip(middle, thresholds[1:]):
            split_name = split_name.when(key_hash < threshold, name)
        return split_name.otherwise(last)

    def assign(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Add a `split` column with each row's split name."""
        return df.withColumn("split", self.part(key))


# Seeds and split ratios for the three standard experiments, which train on a small subset of the log.
ONEHOT_SPLIT = Split(68, {REST: 0.95, TRAIN: 0.025, VALIDATION: 0.025})
HASHED_SPLIT = Split(32, {REST: 0.9, TRAIN: 0.05, VALIDATION: 0.05})
ENRICHED_SPLIT = Split(25, {REST: 0.95, TRAIN: 0.025, VALIDATION: 0.025})
EXPERIMENT_SPLITS = (ONEHOT_SPLIT, HASHED_SPLIT, ENRICHED_SPLIT)

# The split for comparisons that use the full log.
TRAIN_VALIDATION_SPLIT = Split(32, {TRAIN: 0.5, VALIDATION: 0.5})


def in_split(name: str) -> Column:
    return F.col("split") == name


def is_install() -> Column:
    return F.col("label") == 1


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a known outcome (label 0 or 1)."""
    return df.filter(F.col("label").isin(0, 1))


def downsample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each key with probability `fraction`. For a given seed, smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    return df.filter(
        seeded_hash(key, seed) < math.floor(Fraction(str(fraction)) * SEEDED_HASH_RANGE)
    )


def compute_install_rates(
    df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Compute the row count, install count and install rate for each group of labelled rows."""
    counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(is_install()).alias("installs")
    )
    return counts.withColumn("install_rate", F.col("installs") / F.col("n"))


def compute_class_balance(
    df: DataFrame, key: str, splits: Sequence[Split]
) -> DataFrame:
    """Compute the install rate for each subset of each split in a single pass over the labelled rows."""
    assignments = [
        F.struct(F.lit(split.seed).alias("seed"), split.part(key).alias("split"))
        for split in splits
    ]
    return compute_install_rates(
        df.select("label", F.inline(F.array(*assignments))), ["seed", "split"]
    )
