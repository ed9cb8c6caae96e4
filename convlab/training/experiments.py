"""Controlled experiments on the hashed model: each varies one factor and holds everything else fixed.

They take labelled clicks and return the columns of `run_trials`. The clicks are hashed once, and all
models in an experiment share the same training passes.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.functions.hashing import (
    SEEDED_HASH_RANGE,
    bucket,
    hashed_features,
    positional_tokens,
    seeded_hash,
)
from convlab.operators import hashed
from convlab.operators.sampling import (
    TRAIN_VALIDATION_SPLIT,
    TRAIN,
    VALIDATION,
    Split,
    in_split,
)
from convlab.schema import LEAK_FREE_FIELDS
from convlab.training.passes import TrainingView
from convlab.training.rule import GradientDescent
from convlab.training.trials import Trial, run_trials
from convlab.workspace import materialize


def compare_feature_sets(
    clicks: DataFrame,
    key: str,
    feature_sets: Mapping[str, Sequence[str]],
    split: Split = TRAIN_VALIDATION_SPLIT,
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Train and evaluate one model per named feature set."""
    encodings = {
        f"features_{index}": hashed_features(positional_tokens(fields))
        for index, fields in enumerate(feature_sets.values())
    }
    examples = materialize(
        split.assign(clicks, key)
        .withColumns(encodings)
        .select("label", "split", *encodings)
    )
    is_train = in_split(TRAIN)
    is_held_out = in_split(VALIDATION)
    trials = [
        Trial(name, TrainingView(column, copies=is_train), is_held_out)
        for name, column in zip(feature_sets, encodings)
    ]
    return run_trials(examples, trials, pa.field("feature_set", pa.string()), rule)


def field_ablation(
    clicks: DataFrame,
    key: str,
    fields: Sequence[str] = LEAK_FREE_FIELDS,
    split: Split = TRAIN_VALIDATION_SPLIT,
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Train and evaluate one model per dropped field, plus a baseline with all fields (`dropped` = 'none').

    The models share one copy of the features, and each subtracts the bucket of its dropped field.
    """

    def bucket_if_unique(token: Column) -> Column:
        """Return the token's bucket, or null if another field produces the same token and it must be retained."""
        return F.when(
            F.size(F.array_remove("tokens", token)) == len(fields) - 1, bucket(token)
        )

    field_buckets = F.when(
        F.size("features") == len(fields), F.col("features")
    ).otherwise(F.transform("tokens", bucket_if_unique))
    examples = materialize(
        split.assign(clicks, key)
        .withColumn("tokens", positional_tokens(fields))
        .withColumn("features", hashed_features(F.col("tokens")))
        .select("label", "split", "features", field_buckets.alias("own"))
    )
    is_train = in_split(TRAIN)
    is_held_out = in_split(VALIDATION)
    trials = [Trial("none", TrainingView(copies=is_train), is_held_out)]
    trials += [
        Trial(name, TrainingView(copies=is_train, omit=F.col("own")[i]), is_held_out)
        for i, name in enumerate(fields)
    ]
    return run_trials(examples, trials, pa.field("dropped", pa.string()), rule)


def sweep_hash_widths(
    clicks: DataFrame,
    key: str,
    widths: Sequence[int],
    split: Split = TRAIN_VALIDATION_SPLIT,
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Train and evaluate one model per hash width (bucket count). Divisors of the largest width reuse its hashes."""
    max_width = max(widths)
    tokens = positional_tokens(LEAK_FREE_FIELDS)

    def encode_features(width: int) -> Column:
        return (
            hashed_features(tokens, width)
            if max_width % width
            else F.transform("widest", lambda i: i % width)
        )

    examples = materialize(
        split.assign(clicks, key)
        .withColumn("widest", hashed_features(tokens, max_width))
        .select(
            "label",
            "split",
            *(encode_features(width).alias(f"features_{width}") for width in widths),
        )
    )
    is_train = in_split(TRAIN)
    is_held_out = in_split(VALIDATION)
    trials = [
        Trial(width, TrainingView(f"features_{width}", width, is_train), is_held_out)
        for width in widths
    ]
    return run_trials(examples, trials, pa.field("width", pa.int32()), rule)


def learning_curve(
    clicks: DataFrame,
    key: str,
    per_milles: Sequence[int],
    seed: int = TRAIN_VALIDATION_SPLIT.seed,
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Train one model per sampling rate. The samples are nested, and all models are evaluated on the same held-out half."""
    if not all(0 < per_mille <= 500 for per_mille in per_milles):
        raise ValueError(
            "training shares must lie from 1 to 500 per mille; the rest is held out"
        )
    examples = materialize(
        hashed.encode(clicks, ["label", seeded_hash(key, seed).alias("draw")])
    )
    key_hash = F.col("draw")
    is_held_out = key_hash >= SEEDED_HASH_RANGE // 2
    trials = [
        Trial(
            per_mille,
            TrainingView(copies=key_hash < per_mille * SEEDED_HASH_RANGE // 1000),
            is_held_out,
        )
        for per_mille in per_milles
    ]
    return run_trials(examples, trials, pa.field("per_mille", pa.int32()), rule).filter(
        "train_rows > 0"
    )


def cross_validate(
    clicks: DataFrame,
    key: str,
    folds: int = 5,
    seed: int = TRAIN_VALIDATION_SPLIT.seed,
    rule: GradientDescent = GradientDescent(),
) -> DataFrame:
    """Run k-fold cross-validation, scoring each fold with a model trained on all the other folds."""
    examples = materialize(
        hashed.encode(clicks, ["label", (seeded_hash(key, seed) % folds).alias("fold")])
    )
    trials = [
        Trial(fold, TrainingView(copies=F.col("fold") != fold), F.col("fold") == fold)
        for fold in range(folds)
    ]
    return run_trials(examples, trials, pa.field("fold", pa.int32()), rule).filter(
        "train_rows > 0 AND n > 0"
    )


def weekly_backtest(
    clicks: DataFrame, delivered_at: str, rule: GradientDescent = GradientDescent()
) -> DataFrame:
    """Score each week after the first with a model trained on all clicks delivered before it. Weeks start on Monday."""
    examples = materialize(
        hashed.encode(clicks, ["label", F.trunc(delivered_at, "week").alias("week")])
    )
    weeks = sorted(row.week for row in examples.select("week").distinct().collect())
    trials = [
        Trial(week, TrainingView(copies=F.col("week") < week), F.col("week") == week)
        for week in weeks[1:]
    ]
    return run_trials(examples, trials, pa.field("week_start", pa.date32()), rule)
