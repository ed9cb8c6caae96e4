"""Fit a label model and a span classifier from labeler votes, without ground-truth labels.

Both models are trained on corpus-wide counts of each (entity type, votes, shape, preceding word) combination. The
counts cover every candidate, and their size is bounded by the feature space regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from convlab.functions.arrays import array_literal
from convlab.llm.pii.labelers import ENTITY_TYPES, LABELERS

SHAPES = 8
WORD_BUCKETS = 32

# Priors and their strength, expressed as a pseudocount of spans.
_PRIOR_ACCURACY = 0.85
_PRIOR_POSITIVE_RATE = 0.3
_PRIOR_PSEUDOCOUNT = 20
# Labelers are assumed to be better than chance but imperfect. A span with no positive votes is never accepted
# on its entity type alone, and no type is ruled out because most of its candidates are false positives.
_ACCURACY_RANGE = (0.6, 0.99)
_POSITIVE_RATE_RANGE = (0.2, 0.4)
_EM_STEPS = 100
_CLASSIFIER_STEPS = 100
_L2 = 4.0


@dataclass(frozen=True)
class VoteCounts:
    """Candidate counts for each combination of features and votes. `votes` has one column per labeler."""

    kind: np.ndarray
    shape: np.ndarray
    word: np.ndarray
    votes: np.ndarray
    count: np.ndarray


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when not abstaining (`reliability`) and each entity type's positive rate (`share`)."""

    reliability: np.ndarray
    share: np.ndarray

    def posterior(self, counts: VoteCounts) -> np.ndarray:
        return _sigmoid(
            _logit(self.share)[counts.kind] + counts.votes @ _logit(self.reliability)
        )


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's votes, entity type, shape and preceding word."""

    by_vote: np.ndarray
    by_shape: np.ndarray
    by_word: np.ndarray

    def probability(self, candidate: Column) -> Column:
        margin = (
            array_literal(self.by_shape.tolist(), "double")[
                candidate["kind"] * SHAPES + candidate["shape"]
            ]
            + array_literal(self.by_word.tolist(), "double")[candidate["word"]]
            + sum(
                candidate[name] * weight
                for name, weight in zip(LABELERS, self.by_vote.tolist())
            )
        )
        return 1 / (1 + F.exp(-margin))


def fit_label_model(counts: VoteCounts) -> LabelModel:
    """Fit the label model by expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979)."""
    model = LabelModel(
        np.full(len(LABELERS), _PRIOR_ACCURACY),
        np.full(len(ENTITY_TYPES), _PRIOR_POSITIVE_RATE),
    )
    # Estimate accuracy only from spans with multiple votes, since a single vote cannot be cross-checked.
    overlap_counts = counts.count * (np.count_nonzero(counts.votes, axis=1) > 1)
    for _ in range(_EM_STEPS):
        posterior = model.posterior(counts)
        correct_votes = (overlap_counts * posterior) @ (counts.votes > 0) + (
            overlap_counts * (1 - posterior)
        ) @ (counts.votes < 0)
        accuracy = _smoothed_rate(
            correct_votes, overlap_counts @ (counts.votes != 0), _PRIOR_ACCURACY
        )
        positives, totals = (
            np.bincount(counts.kind, n, len(ENTITY_TYPES))
            for n in (counts.count * posterior, counts.count)
        )
        positive_rate = _smoothed_rate(positives, totals, _PRIOR_POSITIVE_RATE)
        model = LabelModel(
            accuracy.clip(*_ACCURACY_RANGE), positive_rate.clip(*_POSITIVE_RATE_RANGE)
        )
    return model


def fit_classifier(counts: VoteCounts, label_model: LabelModel) -> SpanClassifier:
    """Fit the classifier to the label model's soft labels, using only spans with at least one vote.

    Weights are L2-regularised towards the label model's, so votes and entity types absent from this corpus keep
    their label model weights.
    """
    soft_labels = label_model.posterior(counts)
    sample_weight = counts.count * counts.votes.any(axis=1)
    prior_weights = np.concatenate(
        [
            _logit(label_model.reliability),
            np.repeat(_logit(label_model.share), SHAPES),
            np.zeros(WORD_BUCKETS),
        ]
    )
    shape_offset = len(LABELERS)
    word_offset = len(prior_weights) - WORD_BUCKETS
    ones = np.ones_like(counts.kind)
    feature_groups = [(ones * i, votes) for i, votes in enumerate(counts.votes.T)]
    feature_groups += [
        (shape_offset + counts.kind * SHAPES + counts.shape, ones),
        (word_offset + counts.word, ones),
    ]

    # Coordinate descent. Each span has one feature per group, and the logistic loss has curvature at most 1/4.
    weights = prior_weights.copy()
    margin = sum(weights[feature] * value for feature, value in feature_groups)
    for _ in range(_CLASSIFIER_STEPS):
        for feature, value in feature_groups:
            support = np.bincount(feature, sample_weight * value**2, len(prior_weights))
            gradient = np.bincount(
                feature,
                sample_weight * (_sigmoid(margin) - soft_labels) * value,
                len(prior_weights),
            )
            step = np.where(
                support > 0,
                (gradient + _L2 * (weights - prior_weights)) / (support / 4 + _L2),
                0,
            )
            weights -= step
            margin -= step[feature] * value
    return SpanClassifier(*np.split(weights, [shape_offset, word_offset]))


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))
