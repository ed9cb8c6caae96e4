"""Logistic regression trained to convergence with `pyspark.ml`'s L-BFGS, and L2 penalty tuning.

The weights table has the same format as the one from gradient descent, so scoring works with either.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.concurrency import side_by_side
from convlab.operators.hashed import with_vectors
from convlab.operators.metrics import loss_summary
from convlab.operators.sampling import TRAIN, VALIDATION, Split, in_split
from convlab.operators.scoring import score_hashed
from convlab.schema import HASH_WIDTH
from convlab.training.passes import repartition_evenly, vectors_to_table
from convlab.workspace import materialize

L2_CANDIDATES = (1e-6, 1e-4, 1e-3, 1e-2)
TUNING_SPLIT = Split(7, {TRAIN: 0.8, VALIDATION: 0.2})

# An example uses about six times as much memory as a vector as it does in a packed block.
_MAX_VECTORS_PER_TASK = 500_000
_MAX_ITERATIONS = 500
# L-BFGS stops when the improvement over 20 iterations is below this fraction of the initial loss.
_TOLERANCE = 1e-3
# With a single class the optimal intercept is infinite; clipping to this bound is accurate to within 1e-11.
_LARGEST_INTERCEPT = math.log(1e11)


class ConvergenceError(RuntimeError):
    """Training reached the iteration limit before converging."""


class TuningResult(NamedTuple):
    l2: float
    weights: DataFrame
    candidates: DataFrame


def fit_converged(
    examples: DataFrame, l2: float = 1e-6, width: int = HASH_WIDTH
) -> DataFrame:
    """Minimise the mean log loss plus `l2` / 2 times the sum of squared weights, excluding the intercept.

    Returns (`idx`, `weight`) for the intercept and every observed feature. `examples` is scanned twice.
    """
    observed_features = examples.select(F.explode("features").alias("idx")).distinct()
    return observed_features.join(
        _fit_logistic_regression(_materialize_vectors(examples, width), l2),
        "idx",
        "full",
    ).fillna({"weight": 0.0})


def tune_l2(
    examples: DataFrame,
    key: str,
    candidates: Sequence[float] = L2_CANDIDATES,
    width: int = HASH_WIDTH,
) -> TuningResult:
    """Select the L2 penalty with the lowest loss on a 20% validation split, then refit on all `examples`.

    Falls back to the strongest penalty if there are too few examples to distinguish the candidates.
    """
    split_examples = TUNING_SPLIT.assign(examples, key)
    vectors = _materialize_vectors(split_examples, width, "split")
    weight_tables = side_by_side(
        examples.sparkSession,
        [
            partial(_fit_logistic_regression, vectors.filter(in_split(TRAIN)), l2)
            for l2 in candidates
        ],
    )
    models = (
        weights.withColumn("model", F.lit(repr(l2)))
        for l2, weights in zip(candidates, weight_tables)
    )
    scores = score_hashed(
        split_examples.filter(in_split(VALIDATION)),
        reduce(DataFrame.union, models),
        width,
    )
    validation_losses = materialize(
        loss_summary(scores, [F.col("model").cast("double").alias("l2")])
    )
    best = validation_losses.orderBy(F.round("log_loss", 9), F.desc("l2")).first()
    l2 = best.l2 if best else max(candidates)
    return TuningResult(l2, _fit_logistic_regression(vectors, l2), validation_losses)


def _materialize_vectors(
    examples: DataFrame, width: int, *extra_columns: str
) -> DataFrame:
    repartitioned_df = repartition_evenly(
        examples.select("label", "features", *extra_columns),
        max_rows=_MAX_VECTORS_PER_TASK,
    )
    return materialize(with_vectors(repartitioned_df, width))


def _fit_logistic_regression(vectors: DataFrame, l2: float) -> DataFrame:
    """Fit a model and return its intercept and nonzero weights."""
    weights = np.zeros(1)
    if not vectors.isEmpty():
        model = LogisticRegression(
            family="binomial",
            regParam=l2,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(vectors)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ConvergenceError(
                f"L-BFGS was still improving after {_MAX_ITERATIONS} iterations; try a larger l2"
            )
        intercept = np.clip(model.intercept, -_LARGEST_INTERCEPT, _LARGEST_INTERCEPT)
        weights = np.concatenate([[intercept], model.coefficients.toArray()])
    return vectors_to_table(vectors.sparkSession, weights != 0, weight=weights)
