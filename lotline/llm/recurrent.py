"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Padding symbol after the end of a text. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256
_GATE_SATURATION = 40.0


class Network(NamedTuple):
    """GRU weights. Gates are ordered reset, update, candidate, and both directions are computed in one array.

    Shapes are ``inputs`` (gate, direction, symbol, unit), ``recurrent`` (gate, direction, unit, unit), ``outputs``
    (direction, label, unit) and ``bias`` (label, 1). Windows are symbol arrays of shape (position, window).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        shapes = [
            (3, 2, PAD + 1, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_labels, hidden_size),
            (num_labels, 1),
        ]
        network = cls(
            *(
                rng.standard_normal(shape, np.float32) * 0.5 / hidden_size**0.5
                for shape in shapes
            )
        )
        # Vary the update gate bias so that units start with different memory timescales.
        network.inputs[1] += np.linspace(-1, 3, hidden_size, dtype=np.float32)
        network.inputs[1, :, PAD] = _GATE_SATURATION
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (position, label, window). Padded positions are all 0."""
        state = self._empty_state(windows)
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for position, symbols in enumerate(_bidirectional_indices(windows)):
            state = self._step(symbols, state)[0]
            np.matmul(self.outputs, state.swapaxes(1, 2), out=logits[position])
        return self._softmax(logits, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Backpropagate the mean cross-entropy loss through time. Each position's target is its window's label."""
        symbols = _bidirectional_indices(windows)
        states = [self._empty_state(windows)]
        cache = []
        for step_symbols in symbols:
            state, *activations = self._step(step_symbols, states[-1])
            states.append(state)
            cache.append(activations)
        states = np.stack(states)
        valid_mask = windows != PAD
        d_logits = self._softmax(self.outputs @ states[1:].swapaxes(2, 3), windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= int(valid_mask.sum())
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_step_inputs = np.empty((3, *d_output_states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for position in reversed(range(len(windows))):
            (reset, update), candidate, recurrent_term = cache[position]
            prev_state = states[position]
            d_state = d_state + d_output_states[position]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_step_inputs[:, position] = d_gates = np.stack(
                [d_reset, d_update, d_candidate]
            )
            d_gates[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_gates
            d_state = d_state * update + (d_gates @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )

        flat_indices = (
            symbols[..., None].astype(np.int64) * states.shape[-1]
            + np.arange(states.shape[-1])
        ).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_step_inputs
            ]
        )
        d_outputs = (d_direction_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return Network(
            d_inputs.reshape(self.inputs.shape).astype(states.dtype),
            d_recurrent,
            d_outputs,
            d_bias,
        )

    def _empty_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def _step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next state, the reset and update gates, the candidate, and the candidate's recurrent term.

        This runs for every byte of the corpus, so it uses in-place operations and computes the sigmoid via tanh.
        """
        input_terms = self.inputs.reshape(3, -1, state.shape[-1]).take(
            symbols, axis=1, mode="clip"
        )
        recurrent_terms = state @ self.recurrent
        gates = input_terms[:2]
        candidate = input_terms[2]
        gates += recurrent_terms[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[0] * recurrent_terms[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[1]
        state += candidate
        return state, gates, candidate, recurrent_terms[2]

    def _softmax(self, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        probs = logits[:, 0] + logits[::-1, 1] + self.bias
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs *= (windows != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Train the network in place using Adam, with gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        gradients = network.gradients(*next_batch())
        clip_scale = 1 / max(
            1, sum(np.vdot(gradient, gradient) for gradient in gradients) ** 0.5
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * gradient - m)
            v += 0.01 * ((clip_scale * gradient) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weight table for each time step and direction."""
    return np.stack([windows, windows[::-1] + (PAD + 1)], axis=1)
