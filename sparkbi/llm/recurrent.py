"""A bidirectional network of gated recurrent units (GRU; Cho et al., 2014) that classifies every byte of a window.

Both directions are computed in the same array operations. Axis 0 of every weight is the direction, and axis 1 of the
GRU weights indexes the reset gate, the update gate and the candidate state.
"""

from dataclasses import dataclass

import numpy as np

from sparkbi.llm.training import softmax

# The symbol used to pad a window past the end of its text.
PADDING = 256

_RESET, _UPDATE, _CANDIDATE = range(3)
_ROW_OFFSETS = np.arange(6).reshape(2, 3, 1) * (PADDING + 1)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level bidirectional GRU. Inputs are symbol arrays of shape (positions, windows)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
        # Vary the update gate bias so that the units start with different memory timescales.
        inputs[:, _UPDATE] += np.linspace(1, -3, hidden_size)
        # Saturate the update gate at zero so that padding changes neither the state nor the gradient.
        inputs[:, _UPDATE, PADDING] = -1e4
        recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        )
        output = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                array.astype(np.float32)
                for array in (inputs, recurrent, output, np.zeros((num_classes, 1)))
            )
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (positions, classes, windows)."""
        state, logits = self._first_state(symbols), []
        for symbol_pair in _stack_bidirectional(symbols):
            state = self._step(symbol_pair, state)[0]
            logits.append(self.output @ state.mT)
        return self._probabilities(np.stack(logits))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean per-byte cross-entropy through time, using each window's label for all its bytes."""
        symbol_pairs = _stack_bidirectional(symbols)
        states = [self._first_state(symbols)]
        caches = []
        for symbol_pair in symbol_pairs:
            state, *cache = self._step(symbol_pair, states[-1])
            states.append(state)
            caches.append(cache)
        states = np.stack(states)
        d_logits = self._probabilities(self.output @ states[1:].mT)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (symbols != PADDING)[:, None] / np.count_nonzero(symbols != PADDING)
        d_state_from_output = _stack_bidirectional(d_logits).mT @ self.output

        d_embeddings = np.empty((len(symbols), 2, 3, *states.shape[2:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(symbols))):
            (gates, hidden_proj), prev_state, d_gates = (
                caches[t],
                states[t],
                d_embeddings[t],
            )
            reset, update, candidate = gates.swapaxes(0, 1)
            d_state = d_state + d_state_from_output[t]
            d_gates[:, _CANDIDATE] = d_state * update * (1 - candidate**2)
            d_gates[:, _UPDATE] = (
                d_state * (candidate - prev_state) * update * (1 - update)
            )
            d_gates[:, _RESET] = (
                d_gates[:, _CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[:, _CANDIDATE] *= reset
            d_recurrent += prev_state[:, None].mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=1
            )

        hidden_size = states.shape[-1]
        flat_idx = (symbol_pairs[:, :, None] + _ROW_OFFSETS)[
            ..., None
        ] * hidden_size + np.arange(hidden_size)
        d_inputs = np.bincount(
            flat_idx.ravel(), d_embeddings.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        return [
            d_inputs,
            d_recurrent,
            (_stack_bidirectional(d_logits) @ states[1:]).sum(axis=0),
            d_logits.sum((0, 2))[:, None],
        ]

    def _first_state(self, symbols: np.ndarray) -> np.ndarray:
        return np.zeros((2, symbols.shape[1], self.inputs.shape[-1]), self.inputs.dtype)

    def _step(
        self, symbol_pair: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next state, the gate activations and the candidate's recurrent projection for both directions."""
        gates = self.inputs.reshape(-1, state.shape[-1]).take(
            symbol_pair[:, None] + _ROW_OFFSETS, axis=0
        )
        hidden_proj = state[:, None] @ self.recurrent
        sigmoid_gates = gates[:, :_CANDIDATE]
        candidate = gates[:, _CANDIDATE]
        sigmoid_gates += hidden_proj[:, :_CANDIDATE]
        # Compute the sigmoid in place, using tanh to avoid overflow.
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += gates[:, _RESET] * hidden_proj[:, _CANDIDATE]
        np.tanh(candidate, out=candidate)
        return (
            state + gates[:, _UPDATE] * (candidate - state),
            gates,
            hidden_proj[:, _CANDIDATE],
        )

    def _probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, giving the forward and backward values at each time step."""
    return np.stack([sequence, sequence[::-1]], axis=1)
