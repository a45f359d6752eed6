"""A bidirectional GRU for byte-level sequence labelling, trained by backpropagation through time.

Each time step is vectorised over both directions and all windows in a batch. Arrays are laid out as
(gate, direction, window, unit), with the gates in the order update, reset, candidate.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from storelens.llm.batches import run_bounds

PADDING = 256

_N_SYMBOLS = PADDING + 1
# Saturates the update gate at zero, so padding neither changes the hidden state nor receives a gradient.
_CLOSED_GATE_LOGIT = -1e3


@dataclass
class BiGru:
    """Model weights: per-symbol gate embeddings, recurrent matrices, and the output layer for both directions."""

    inputs: np.ndarray
    recurrent: np.ndarray
    read_out: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_labels: int, rng: np.random.Generator, dtype=np.float32
    ) -> "BiGru":
        inputs = rng.normal(0, 0.3, (3, 2 * _N_SYMBOLS, n_units))
        # Initialise update gates between 0.5 and nearly 0, so that units cover a range of time scales.
        inputs[0] -= np.linspace(0, 3, n_units)
        inputs[0, PADDING::_N_SYMBOLS] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
        read_out = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, read_out, np.zeros((n_labels, 1)))
            )
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.read_out, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (position, label, window) for symbols of shape (position, window)."""
        state = self._blank_state(windows)
        direction_logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for step, symbols in enumerate(_bidirectional_indices(windows)):
            state = self._advance(state, symbols)[0]
            np.matmul(self.read_out, state.mT, out=direction_logits[step])
        return self._softmax(direction_logits)

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy over non-padding positions and its gradients with respect to `weights`."""
        symbols = _bidirectional_indices(windows)
        states, caches = [self._blank_state(windows)], []
        for step_symbols in symbols:
            state, *cache = self._advance(states[-1], step_symbols)
            states.append(state)
            caches.append(cache)
        states = np.stack(states)

        loss_weights = ((windows != PADDING) / np.sum(windows != PADDING))[
            :, None
        ].astype(states.dtype)
        one_hot_labels = labels[:, None] == np.arange(len(self.bias))[:, None]
        probabilities = self._softmax(self.read_out @ states[1:].mT)
        loss = -np.sum(loss_weights * one_hot_labels * np.log(probabilities + 1e-30))
        d_logits = loss_weights * (probabilities - one_hot_labels)
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_inputs, d_hidden_proj = self._back_through_time(
            d_direction_logits.mT @ self.read_out, states, caches
        )
        return float(loss), [
            _sum_by_symbol(d_inputs, symbols),
            (states[:-1, None].mT @ d_hidden_proj).sum(axis=0),
            (d_direction_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train in place using Adam, gradient norm clipping and a learning rate that decays to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
            gradients = self.loss_and_gradients(windows, labels)[1]
            clip_divisor = max(
                1.0, sum(float(np.sum(gradient**2)) for gradient in gradients) ** 0.5
            )
            step_size = (
                learning_rate
                * min(1, 2 - 2 * step / (n_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / clip_divisor - first_moment)
                second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)

    def _blank_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def _advance(
        self, state: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run one GRU step. Return the next state, the three gates and the candidate's pre-reset hidden projection."""
        gates = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        update, reset, candidate = gates
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        return state + update * (candidate - state), gates, hidden_proj[2]

    def _back_through_time(
        self, d_states: np.ndarray, states: np.ndarray, caches: list
    ) -> np.ndarray:
        """Return the per-step gradients with respect to the gates' input embeddings and hidden projections."""
        d_inputs, d_hidden_proj = gradients = np.empty(
            (2, len(caches), 3, *states.shape[1:]), states.dtype
        )
        d_state = 0
        for step in reversed(range(len(caches))):
            (update, reset, candidate), hidden_proj = caches[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_inputs[step, 0] = (
                d_state * (candidate - states[step]) * update * (1 - update)
            )
            d_inputs[step, 1] = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[step, 2] = d_candidate
            d_hidden_proj[step, :2] = d_inputs[step, :2]
            d_hidden_proj[step, 2] = d_candidate * reset
            d_state = d_state * (1 - update) + (
                d_hidden_proj[step] @ self.recurrent.mT
            ).sum(axis=0)
        return gradients

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        return logits / logits.sum(axis=1, keepdims=True)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding table indices for the forward and backward directions at each step."""
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _sum_by_symbol(d_inputs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    order = np.argsort(symbols.ravel(), kind="stable")
    run_starts = run_bounds(symbols.ravel()[order])[:-1]
    position_gradients = np.moveaxis(d_inputs, 1, -2).reshape(symbols.size, 3, -1)
    sums = np.zeros((2 * _N_SYMBOLS, *position_gradients.shape[1:]), d_inputs.dtype)
    sums[symbols.ravel()[order[run_starts]]] = np.add.reduceat(
        position_gradients[order], run_starts
    )
    return sums.swapaxes(0, 1)
