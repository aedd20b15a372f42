"""A gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

P(symbol) = P(class) * P(symbol | class), so each token costs two softmaxes of about sqrt(n_symbols)
outputs. Sequences are processed in parallel, one per *lane* of the batch dimension.
The :data:`END` symbol terminates a document and resets the hidden state to zero.
"""

import math
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from genofeat.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_row_blocks,
    run_offsets,
)
from genofeat.llm.perceptron import Adam

END = 0
MAX_LANES, MIN_STEPS = 256, 96
TOKENS_PER_SCORED_WINDOW = 2**13
# Softmax block size, chosen so that the working arrays fit in the CPU cache.
TOKENS_PER_SOFTMAX = 464
MAX_GRADIENT_NORM = 1.0
# Base-2 logits up to this magnitude can be exponentiated without overflow or underflow.
SAFE_BITS = 100


class NetworkShape(NamedTuple):
    """Network dimensions: number of classes, symbols per class and hidden size."""

    n_classes: int = 64
    class_size: int = 64
    width: int = 32

    @property
    def n_symbols(self) -> int:
        """Number of symbols. Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``."""
        return self.n_classes * self.class_size


class _StepCache(NamedTuple):
    """Activations of one time step across all lanes, cached for the backward pass."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    restarted: np.ndarray


class Network:
    """A GRU whose weights are views into the flat array ``values``. Gate order is update, reset, candidate."""

    def __init__(self, shape: NetworkShape, values: np.ndarray | None = None):
        n_classes, class_size, width = self.shape = shape
        shapes = [
            (shape.n_symbols, width),
            (3, width, width),
            (3, width, width),
            (3, 1, width),
            (n_classes, width + 1),
            (n_classes, class_size, width + 1),
        ]
        offsets = lengths_to_offsets([math.prod(dims) for dims in shapes])
        # An unpickled array has its own copy of the dtype, which makes np.add.at take a much slower path.
        self.values = (
            np.zeros(offsets[-1], np.float32)
            if values is None
            else values.view(values.dtype.type)
        )
        views = [
            part.reshape(dims)
            for part, dims in zip(
                np.split(self.values, offsets[1:-1]), shapes, strict=True
            )
        ]
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.bias,
            self.class_output,
            self.member_output,
        ) = views

    @classmethod
    def from_frequencies(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network that predicts each symbol in proportion to its frequency."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        network.input[:] = rng.normal(0, shape.width**-0.5, network.input.shape)
        network.recurrent[:] = rng.normal(
            0, 0.5 * shape.width**-0.5, network.recurrent.shape
        )
        # Spread the update gate biases so that initial memory timescales range from one token to a few dozen.
        network.bias[0] = np.linspace(-1.5, 3.5, shape.width)
        frequencies = np.maximum(frequencies, 1e-9).reshape(
            shape.n_classes, shape.class_size
        )
        network.class_output[:, -1] = np.log(
            frequencies.sum(axis=1) / frequencies.sum()
        )
        network.member_output[:, :, -1] = np.log(
            frequencies / frequencies.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability given its document prefix. Expects complete documents."""
        target_length = max(int(np.diff(offsets).max()), 2 * len(symbols) // MAX_LANES)
        lengths = np.array(
            [
                offsets[end] - offsets[start]
                for start, end in iter_row_blocks(offsets, target_length)
            ]
        )
        indices = concat_ranges(1, lengths), np.arange(len(lengths)).repeat(lengths)
        padded = np.full((lengths.max() + 1, len(lengths)), END, symbols.dtype)
        padded[indices] = symbols

        result = np.zeros(padded.shape, np.float32)
        state = self.zero_state(len(lengths))
        window = max(TOKENS_PER_SCORED_WINDOW // len(lengths), 1)
        input_projections = self._drives()
        for start in range(1, len(padded), window):
            steps = np.arange(start, min(start + window, len(padded)))
            states = self._forward(input_projections, padded[steps - 1], state)
            is_token = steps[:, None] <= lengths
            log_probs, _ = self._predict(
                states, padded[steps], np.flatnonzero(is_token)
            )
            result[steps], state = log_probs, states[-1]
        return result[indices]

    def zero_state(self, n_lanes: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((n_lanes, self.shape.width), self.values.dtype)

    def backpropagate(
        self, steps: np.ndarray, state: np.ndarray, gradient: "Network"
    ) -> tuple[float, np.ndarray]:
        """Compute the summed next-symbol loss over a window and write its gradient to ``gradient``.

        Returns the loss and the final hidden state. Backpropagation is truncated at the initial ``state``.
        """
        inputs, cache = steps[:-1], []
        states = self._forward(self._drives(), inputs, state, cache)
        gradient.values[:] = 0
        log_probs, grad_states = self._predict(
            states, steps[1:], np.arange(inputs.size), gradient
        )
        self._backward(inputs, cache, states, grad_states, gradient)
        return -float(log_probs.sum()), states[-1]

    def _drives(self) -> np.ndarray:
        """Precompute each symbol's input projection for each gate, so that a time step only needs a lookup."""
        input_projections = np.matmul(self.embedding, self.input * self._gate_scales)
        input_projections += self.bias * self._gate_scales
        return input_projections

    @cached_property
    def _gate_scales(self) -> np.ndarray:
        """Factors that halve the update and reset gate inputs, because sigmoid(x) = (tanh(x / 2) + 1) / 2."""
        return np.array([0.5, 0.5, 1], self.values.dtype)[:, None, None]

    def _forward(
        self,
        input_projections: np.ndarray,
        inputs: np.ndarray,
        state: np.ndarray,
        cache: list[_StepCache] | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return the hidden state of every lane after each time step."""
        recurrent = self.recurrent * self._gate_scales
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for symbols, is_end, new_state in zip(
            inputs.astype(np.intp), inputs == END, states, strict=True
        ):
            (restarted,) = is_end.nonzero()
            if len(restarted):
                state = state.copy()
                state[restarted] = 0
            gates = input_projections.take(symbols, axis=1)
            hidden_projections = np.matmul(state, recurrent)
            sigmoid_gates = gates[:2]
            candidate = gates[2]
            recurrent_term = hidden_projections[2]
            sigmoid_gates += hidden_projections[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += np.multiply(gates[1], recurrent_term, out=recurrent_term)
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append(_StepCache(state, gates, recurrent_term.copy(), restarted))
            state = np.subtract(state, candidate, out=new_state)
            state *= gates[0]
            state += candidate
        return states

    def _backward(
        self,
        inputs: np.ndarray,
        cache: list[_StepCache],
        states: np.ndarray,
        grad_states: np.ndarray,
        gradient: "Network",
    ) -> None:
        """Accumulate gradients for all but the output layers. Overwrites ``grad_states`` with embedding gradients."""
        # Ordered so that the recurrent and input projections each use a contiguous slice of three gradients.
        grad_recurrent_term, grad_update, grad_reset, grad_candidate = grads = np.empty(
            (4, *states.shape[1:]), states.dtype
        )
        grad_hidden_proj = grads[:3]
        grad_input_proj = grads[1:]
        gate_order = [2, 0, 1]
        recurrent_t, input_t = (
            np.ascontiguousarray(w.mT) for w in (self.recurrent[gate_order], self.input)
        )
        grad_hidden = np.zeros_like(grad_reset)
        grad_recurrent_weights = np.zeros_like(self.recurrent)
        ones = np.ones((1, len(grad_hidden)), states.dtype)
        for step, (
            prev_state,
            (update, reset, candidate),
            recurrent_term,
            restarted,
        ) in reversed(list(enumerate(cache))):
            grad_hidden += grad_states[step]
            grad_carry = grad_hidden * update
            grad_hidden -= grad_carry
            np.multiply(grad_hidden, states[step] - candidate, out=grad_update)
            np.multiply(grad_hidden, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(grad_candidate, reset, out=grad_recurrent_term)
            np.multiply(
                grad_candidate - grad_recurrent_term, recurrent_term, out=grad_reset
            )
            grad_hidden = _sum_into(
                grad_carry, grad_carry, *np.matmul(grad_hidden_proj, recurrent_t)
            )
            grad_hidden[restarted] = 0

            grad_recurrent_weights += np.matmul(prev_state.T, grad_hidden_proj)
            gradient.input += np.matmul(
                self.embedding.take(inputs[step], axis=0).T, grad_input_proj
            )
            gradient.bias += np.matmul(ones, grad_input_proj)
            _sum_into(grad_states[step], *np.matmul(grad_input_proj, input_t))

        gradient.recurrent[gate_order] = grad_recurrent_weights
        indices = (
            np.arange(self.embedding.size)
            .reshape(self.embedding.shape)
            .take(inputs, axis=0)
        )
        np.add.at(gradient.embedding.ravel(), indices.ravel(), grad_states.ravel())

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        indices: np.ndarray,
        gradient: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target log-probabilities and hidden state gradients, computed at the flat ``indices``.

        Output layer gradients are added to ``gradient``. Without it, the state gradients are uninitialized.
        """
        indices = indices[np.argsort(targets.ravel()[indices], kind="stable")]
        all_classes, all_members = np.divmod(
            targets.ravel()[indices], self.shape.class_size
        )
        states = states.reshape(targets.size, -1)
        n_classes = self.shape.n_classes
        log_probs = np.zeros(targets.size, states.dtype)
        grad_states = np.empty_like(states)
        with_bias = np.ones((TOKENS_PER_SOFTMAX, self.shape.width + 1), states.dtype)
        for block in (
            slice(start, start + TOKENS_PER_SOFTMAX)
            for start in range(0, len(indices), TOKENS_PER_SOFTMAX)
        ):
            block_indices, classes = indices[block], all_classes[block]
            spans = [
                (int(classes[start]), slice(start, end))
                for start, end in pairwise(run_offsets(classes).tolist())
            ]
            inputs = with_bias[: len(block_indices)]
            inputs[:, :-1] = states.take(block_indices, axis=0)
            columns = np.array(inputs.T, order="C")
            columns *= 1 / math.log(2)
            logits = np.empty(
                (n_classes + self.shape.class_size, len(block_indices)), states.dtype
            )
            np.matmul(self.class_output, columns, out=logits[:n_classes])
            for class_id, span in spans:
                np.matmul(
                    self.member_output[class_id],
                    columns[:, span],
                    out=logits[n_classes:, span],
                )
            class_log_probs, grad_class = _log_probs_and_gradients(
                logits[:n_classes], classes, gradient is not None
            )
            member_log_probs, grad_member = _log_probs_and_gradients(
                logits[n_classes:], all_members[block], gradient is not None
            )
            log_probs[block_indices] = class_log_probs + member_log_probs
            if gradient is not None:
                gradient.class_output += grad_class @ inputs
                grad_inputs = grad_class.T @ self.class_output[:, :-1]
                for class_id, span in spans:
                    gradient.member_output[class_id] += (
                        grad_member[:, span] @ inputs[span]
                    )
                    grad_inputs[span] += (
                        grad_member[:, span].T @ self.member_output[class_id, :, :-1]
                    )
                grad_states[block_indices] = grad_inputs
        return log_probs.reshape(targets.shape), grad_states.reshape(*targets.shape, -1)


class Trainer:
    """Trains one replica of a network with truncated backpropagation through time."""

    def __init__(self, network: Network, window: int):
        self.network, self._window = network, window
        self._gradient = Network(network.shape)
        self._adam = Adam(network.values, epsilon=1e-4)

    def read(self, symbols: np.ndarray, learning_rate: float) -> None:
        """Train on concatenated documents with one optimizer step per window, carrying the hidden state over."""
        n_lanes = min(max(len(symbols) // (self._window * MIN_STEPS), 1), MAX_LANES)
        length = math.ceil(len(symbols) / n_lanes)
        # Wrap around so that the trailing END is the input that precedes the first symbol.
        sequences = symbols.take(
            np.arange(-1, length)[:, None] + length * np.arange(n_lanes), mode="wrap"
        )
        state = self.network.zero_state(n_lanes)
        for start in range(0, length, self._window):
            steps = sequences[start : start + self._window + 1]
            _, state = self.network.backpropagate(steps, state, self._gradient)
            gradient = self._gradient.values
            gradient /= max(
                self._window * n_lanes,
                float(np.linalg.norm(gradient)) / MAX_GRADIENT_NORM,
            )
            self._adam.step(gradient, learning_rate)


def _sum_into(out: np.ndarray, first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    for other in others:
        first = np.add(first, other, out=out)
    return out


def _log_probs_and_gradients(
    logits: np.ndarray, targets: np.ndarray, with_gradients: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the targets' natural log-probabilities and, optionally, the softmax cross-entropy gradients.

    ``logits`` holds one column of base-2 logits per target and may be overwritten.
    """
    indices = targets * np.intp(len(targets)) + np.arange(len(targets))
    ones = np.ones(len(logits), logits.dtype)
    target_logits = logits.ravel()[indices]
    if logits.max() > SAFE_BITS or target_logits.min() < -SAFE_BITS:
        logits = logits - logits.max(axis=0)
        target_logits = logits.ravel()[indices]
    exp_logits = np.exp2(logits, out=logits)
    normalizers = ones @ exp_logits
    if with_gradients:
        exp_logits *= 1 / normalizers
        exp_logits.ravel()[indices] -= 1
    return target_logits * math.log(2) - np.log(normalizers), (
        exp_logits if with_gradients else None
    )
