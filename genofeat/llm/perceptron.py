"""A two-layer perceptron classifier in NumPy, for training sets of bounded size."""

from typing import NamedTuple

import numpy as np

BATCH_SIZE = 128
TEMPERATURES = np.geomspace(0.1, 20, 200)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(
        self,
        values: np.ndarray,
        betas: tuple[float, float] = (0.9, 0.99),
        epsilon: float = 1e-8,
    ):
        self._values = values
        self._decays = betas
        self._epsilon = epsilon
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Take one descent step, changing each parameter by roughly ``learning_rate``."""
        beta1, beta2 = self._decays
        self._steps += 1
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        delta = gradient - self._mean
        self._mean += np.multiply(delta, 1 - beta1, out=delta)
        np.subtract(np.square(gradient, out=delta), self._square, out=delta)
        self._square += np.multiply(delta, 1 - beta2, out=delta)
        np.add(np.sqrt(self._square, out=delta), self._epsilon, out=delta)
        self._values -= np.multiply(
            np.divide(self._mean, delta, out=delta), learning_rate, out=delta
        )


class Perceptron(NamedTuple):
    """A network with one ReLU hidden layer and a softmax output. The last row of each weight matrix is its bias."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class logits for each row, before temperature scaling."""
        return _affine(np.maximum(_affine(inputs, self.hidden), 0), self.output)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row."""
        return np.exp(_log_softmax(self.logits(inputs) / self.temperature))

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> "Perceptron":
        """Return the network with the temperature that maximises the likelihood of held-out data.

        Targets are Laplace-smoothed, so that a perfectly classified calibration set does not
        produce more confidence than its size supports.
        """
        n_rows, n_classes = targets.shape
        if not n_rows:
            return self
        logits = self.logits(inputs)
        smoothed_targets = (n_rows * targets + 1) / (n_rows + n_classes)
        log_likelihoods = [
            (smoothed_targets * _log_softmax(logits / temperature)).sum()
            for temperature in TEMPERATURES
        ]
        return self._replace(
            temperature=float(TEMPERATURES[np.argmax(log_likelihoods)])
        )


def fit_perceptron(
    inputs: np.ndarray,
    targets: np.ndarray,
    n_hidden: int,
    steps: int,
    noise_std: float = 0.0,
    seed: int = 0,
) -> Perceptron:
    """Train by minimising cross-entropy against soft labels. With no training rows, predictions are uniform.

    Gaussian input noise with standard deviation ``noise_std`` widens the margins, which helps on small training sets.
    """
    rng = np.random.default_rng(seed)
    n_rows, n_inputs = inputs.shape
    network = Perceptron(
        rng.normal(0, n_inputs**-0.5, (n_inputs + 1, n_hidden)),
        np.zeros((n_hidden + 1, targets.shape[1])),
    )
    hidden_optimizer = Adam(network.hidden)
    output_optimizer = Adam(network.output)
    for step in range(steps if n_rows else 0):
        batch_idx = rng.integers(n_rows, size=BATCH_SIZE)
        batch = inputs[batch_idx] + rng.normal(0, noise_std, (BATCH_SIZE, n_inputs))
        activations = np.maximum(_affine(batch, network.hidden), 0)
        output_grad = (
            np.exp(_log_softmax(_affine(activations, network.output)))
            - targets[batch_idx]
        ) / BATCH_SIZE
        hidden_grad = output_grad @ network.output[:-1].T * (activations > 0)
        learning_rate = 0.01 * (1 - step / steps)
        output_optimizer.step(
            np.vstack([activations.T @ output_grad, output_grad.sum(0)]), learning_rate
        )
        hidden_optimizer.step(
            np.vstack([batch.T @ hidden_grad, hidden_grad.sum(0)]), learning_rate
        )
    return network


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
