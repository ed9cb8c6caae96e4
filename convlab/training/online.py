"""Incremental training of a logistic model, one batch at a time, without rereading earlier batches.

This is online Bayesian logistic regression with a diagonal Laplace approximation (Chapelle, Manavoglu and
Rosales, "Simple and scalable response prediction for display advertising", 2014). The model stores a
`precision` (inverse posterior variance) for each weight. High-precision weights get small updates and
new weights get large ones, so there is no learning rate to tune for the batch size.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from convlab.training.blocks import residual, variance
from convlab.training.passes import (
    TrainingSet,
    TrainingView,
    table_to_vectors,
    training_set,
    vectors_to_table,
)


def partial_fit(
    examples: DataFrame,
    model: DataFrame | None,
    view: TrainingView = TrainingView(),
    prior_precision: float = 20.0,
    passes: int = 15,
) -> DataFrame:
    """Return updated (`idx`, `weight`, `precision`) rows for every feature seen so far. Start from scratch if `model` is None."""
    previous_weights, previous_precision = np.zeros((2, view.width + 1))
    if model is not None:
        previous_weights, previous_precision = table_to_vectors(
            model, view.width, "weight", "precision"
        )

    with training_set(examples, [view]) as dataset:
        (n,), (occurrences,) = dataset.sizes, dataset.occurrences
        seen_mask = (previous_precision > 0) | (occurrences > 0)
        if n == 0:
            return vectors_to_table(
                dataset.spark,
                seen_mask,
                weight=previous_weights,
                precision=previous_precision,
            )
        if previous_precision[0] == 0:
            previous_weights[0] = _prior_log_odds(dataset)

        # Diagonal Newton steps with Nesterov momentum. All of an example's weights are updated at once, so each
        # step is damped by the mean number of active features per example.
        precision = np.maximum(previous_precision, prior_precision)
        mean_active_features = occurrences.sum() / n
        weights = lookahead = previous_weights
        for t in range(passes):
            ((gradient, curvature),) = dataset.sums([lookahead], residual, variance)
            new_weights = lookahead - (
                gradient + precision * (lookahead - previous_weights)
            ) / (mean_active_features * curvature + precision)
            weights, lookahead = new_weights, new_weights + t / (t + 3) * (
                new_weights - weights
            )
        return vectors_to_table(
            dataset.spark, seen_mask, weight=weights, precision=precision + curvature
        )


def _prior_log_odds(dataset: TrainingSet) -> float:
    """Return the smoothed log odds of an install, using the fact that each residual is 0.5 - label at zero weights."""
    ((gradient,),) = dataset.sums([np.zeros(dataset.widths[0] + 1)], residual)
    installs = dataset.sizes[0] / 2 - gradient[0]
    return math.log((installs + 1) / (dataset.sizes[0] - installs + 1))
