"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_SIZE = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_L2_PENALTY = 0.01
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logits before temperature scaling."""
        hidden = np.maximum(
            (features - self.centre) / self.spread @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train on 80% of the rows and calibrate the temperature on the rest. Rows must already be shuffled.

    Each feature is rescaled to the standard deviation in ``scales``, so a larger scale has more influence on small
    datasets. Unless the training split has both classes, the network always predicts the smoothed positive rate.
    """
    split = int(len(labels) * _CALIBRATION_FRACTION)
    if len(set(labels[split:].tolist())) < 2:
        dim = features.shape[1]
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return Network(
            np.zeros(dim),
            np.ones(dim),
            np.zeros((dim, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        )
    network = _train_with_adam(
        features[split:].astype(np.float64),
        labels[split:],
        scales,
        np.random.default_rng(seed),
    )
    return replace(
        network,
        temperature=fit_temperature(network.logits(features[:split]), labels[:split]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Weak regularisation towards 1 stabilises it on small samples."""
    margins = np.where(labels == 1, logits, -logits)
    losses = (
        np.logaddexp(0, -margins / _TEMPERATURES[:, None]).sum(axis=1)
        + np.log(_TEMPERATURES) ** 2
    )
    return float(_TEMPERATURES[losses.argmin()])


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray | float,
    rng: np.random.Generator,
) -> Network:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate to zero."""
    mean = features.mean(axis=0)
    scaled_std = (features.std(axis=0) + 1e-3) / scales
    inputs = (features - mean) / scaled_std
    dim = features.shape[1]
    hidden_weights = rng.normal(0, dim**-0.5, (dim, _HIDDEN_SIZE))
    hidden_bias = np.zeros(_HIDDEN_SIZE)
    output_weights = rng.normal(0, _HIDDEN_SIZE**-0.5, _HIDDEN_SIZE)
    output_bias = np.zeros(1)
    parameters = [hidden_weights, hidden_bias, output_weights, output_bias]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    penalty = _L2_PENALTY * (1000 / max(len(labels), 100)) ** 0.5

    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = inputs[batch_indices]
        hidden = np.maximum(batch @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_error + penalty * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + penalty * output_weights,
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, scaled_std, *parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
