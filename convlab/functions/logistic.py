"""Column expressions for logistic regression scoring and log loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset applied to a probability of exactly 0 or 1 to avoid log(0).
LOG_LOSS_EPSILON = 1e-11
# Below this margin exp(-margin) can overflow, so the probability is set to 0.
MIN_MARGIN = -709.0


def linear_margin(features: Column, weights: Column) -> Column:
    """Sum the intercept and a row's feature weights; `weights` is [intercept, weight 0, weight 1, ...]."""
    return F.aggregate(
        features, weights[0], lambda margin, idx: margin + F.get(weights, idx + 1)
    )


def probability(margin: Column) -> Column:
    """Convert a linear margin to an install probability with the sigmoid function."""
    return F.when(margin < MIN_MARGIN, 0.0).otherwise(1.0 / (1.0 + F.exp(-margin)))


def log_loss(p: Column, label: Column) -> Column:
    """Compute the log loss: -ln(p) for an install and -ln(1 - p) for a non-install.

    Epsilon applies only when `p` is exactly 0 or 1. Other values are not clipped, so an install has a higher
    loss at p = 1e-15 than at p = 0.
    """
    adjusted_p = (
        F.when(p == 0, LOG_LOSS_EPSILON).when(p == 1, 1 - LOG_LOSS_EPSILON).otherwise(p)
    )
    return 0.0 - F.log(F.when(label == 1, adjusted_p).when(label == 0, 1 - adjusted_p))
