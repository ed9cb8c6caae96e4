"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
# The L2 penalty applies to the summed loss, so smaller training sets are regularised more strongly.
_L2 = 4.0
# Adam decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.25, 8, 101)
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a sigmoid output. Each layer's last row is its bias."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _apply_linear_layer(
            np.maximum(_apply_linear_layer(self.inputs(features), self.hidden), 0),
            self.output,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on all examples, then select the temperature that minimises log loss on out-of-fold logits."""
    network = _train(features, labels, seed)
    if min(labels.sum(), len(labels) - labels.sum()) < _CALIBRATION_FOLDS:
        return network
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    logits = np.empty(len(labels))
    for i in range(_CALIBRATION_FOLDS):
        logits[fold_ids == i] = _train(
            features[fold_ids != i], labels[fold_ids != i], seed
        ).logits(features[fold_ids == i])
    losses = [
        np.logaddexp(0, (1 - 2 * labels) * logits / temperature).sum()
        for temperature in _TEMPERATURES
    ]
    return replace(network, temperature=float(_TEMPERATURES[np.argmin(losses)]))


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train with mini-batch Adam. If either class is missing, the network always predicts the smoothed positive rate."""
    n_samples, n_features = features.shape
    hidden = np.zeros((n_features + 1, _HIDDEN_UNITS))
    output = np.zeros(_HIDDEN_UNITS + 1)
    output[-1] = np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))
    if labels.sum() in (0, n_samples):
        return Network(np.zeros(n_features), np.ones(n_features), hidden, output)

    rng = np.random.default_rng(seed)
    hidden[:-1] = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    output[:-1] = rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS)
    network = Network(
        features.mean(axis=0, dtype=float),
        features.std(axis=0, dtype=float) + 1e-6,
        hidden,
        output,
    )
    moments = [np.zeros((2, *layer.shape)) for layer in (hidden, output)]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(n_samples, size=_BATCH_SIZE)
        inputs = network.inputs(features[batch])
        activations = np.maximum(_apply_linear_layer(inputs, hidden), 0)
        output_delta = (
            _sigmoid(_apply_linear_layer(activations, output)) - labels[batch]
        ) / _BATCH_SIZE
        hidden_delta = np.outer(output_delta, output[:-1]) * (activations > 0)
        for layer, layer_input, delta, (m, v) in zip(
            (hidden, output),
            (inputs, activations),
            (hidden_delta, output_delta),
            moments,
        ):
            gradient = np.concatenate(
                [
                    layer_input.T @ delta + _L2 / n_samples * layer[:-1],
                    delta.sum(axis=0, keepdims=True),
                ]
            )
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - _MEAN_DECAY**step)
            layer -= step_size * m / (np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8)
    return network


def _apply_linear_layer(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
