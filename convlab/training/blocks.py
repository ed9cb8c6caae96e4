"""Vectorized operations that tasks run on blocks of training examples.

Weight vectors store the intercept in slot 0 and feature `idx` in slot `idx + 1`. In an example's features,
slot 0 is padding.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from convlab.functions.logistic import LOG_LOSS_EPSILON, MIN_MARGIN

PackedBatch = dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]


class ColumnLayout(NamedTuple):
    """Names of the packed columns used by one model."""

    features: str
    copies: str
    omitted: str | None


class ExampleBlock(NamedTuple):
    """A block of training examples for one model.

    `slots[k]` holds the k-th feature of every example. Processing one row of `slots` at a time keeps all
    temporary arrays small enough to fit in the CPU cache.
    """

    slots: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    omitted: (
        np.ndarray | None
    )  # per example, a slot from which one occurrence is excluded

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        # Each padding entry adds the intercept in the loop below, so subtract those contributions up front.
        margins = weights[0] * (1.0 + self.lengths - len(self.slots))
        for slot_indices in self.slots:
            margins += weights.take(slot_indices)
        if self.omitted is not None:
            margins -= weights.take(self.omitted) * (self.omitted > 0)
        return sigmoid(margins)

    def add_to(self, totals: np.ndarray, example_values: np.ndarray) -> None:
        """Add each example's value, weighted by `copies`, to its intercept and feature slots in `totals`."""
        weighted_values = example_values * self.copies
        intercept_total = totals[0] + weighted_values.sum()
        for slot_indices in self.slots:
            np.add.at(totals, slot_indices, weighted_values)
        if self.omitted is not None:
            np.subtract.at(totals, self.omitted, weighted_values)
        totals[0] = intercept_total


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.where(
        margins < MIN_MARGIN, 0.0, 1 / (1 + np.exp(-np.maximum(margins, MIN_MARGIN)))
    )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits (two bytes per slot for a hashed model)."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack_batch(batch: pa.RecordBatch) -> PackedBatch:
    """Convert an Arrow batch of integer columns and feature lists to compact NumPy arrays."""
    packed = {}
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().to_numpy()
            feature_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
            slots = np.zeros(feature_mask.shape, np.int64)
            slots[feature_mask] = column.flatten().to_numpy() + np.int64(1)
            packed[name] = np.ascontiguousarray(
                downcast_integers(slots).T
            ), downcast_integers(lengths)
        else:
            packed[name] = downcast_integers(column.to_numpy())
    return packed


def unpack_batch(
    packed: PackedBatch, layouts: Sequence[ColumnLayout]
) -> list[ExampleBlock]:
    """Return one block per layout. Models that use the same features share the underlying arrays."""
    return [
        ExampleBlock(
            *packed[layout.features],
            packed["label"],
            packed[layout.copies],
            packed.get(layout.omitted)
        )
        for layout in layouts
    ]


def residual(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the residuals, whose per-slot sums give the gradient of the log loss."""
    return p - labels


def variance(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the Bernoulli variances, whose per-slot sums give the curvature of the log loss."""
    return p * (1 - p)


def presence(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return ones, whose per-slot sums give the feature counts, with the example count in slot 0."""
    return np.ones_like(p)


def loss(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the per-example log loss, guarding against log(0). The sum in slot 0 is the total loss."""
    safe_p = np.select([p == 0, p == 1], [LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON], p)
    return -np.log(np.where(labels == 1, safe_p, 1 - safe_p))
