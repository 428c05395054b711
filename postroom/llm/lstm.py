"""A NumPy bidirectional LSTM for binary sequence labelling."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from postroom.llm.arrays import counts_to_offsets, counts_to_group_ids, concat_ranges


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix), matrix.dtype)])


def _time_steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return each time step's forward and backward indices into concatenated sequences, longest sequence first."""
    sequence_ids = counts_to_group_ids(lengths)
    steps = concat_ranges(0, lengths)
    order = np.lexsort((-lengths[sequence_ids], steps))
    reverse_indices = counts_to_offsets(lengths)[sequence_ids + 1] - 1 - steps
    return np.split(
        np.stack([order, reverse_indices[order]]),
        np.cumsum(np.bincount(steps))[:-1],
        axis=1,
    )


@dataclass(frozen=True)
class BiLstm:
    """An embedding layer, one LSTM per direction and a sigmoid output layer. The last row of each holds its biases."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        return cls(
            init_weights(hidden_size // 4, n_features + 1, hidden_size),
            init_weights(2 * hidden_size, 2, 2 * hidden_size + 1, 4 * hidden_size),
            init_weights(2 * hidden_size, 2 * hidden_size + 1),
        )

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of concatenated sequences with the given lengths."""
        return _sigmoid(self._read(self._embed(features), lengths) @ self.output)

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        embedded = self._embed(features)
        tape = []
        hidden_size = self.embedding.shape[1]
        hidden_states = self._read(embedded, lengths, tape)
        grad_logits = (_sigmoid(hidden_states @ self.output) - labels) / len(labels)
        grad_states = np.outer(grad_logits, self.output[:-1]).reshape(
            len(features), 2, hidden_size
        )
        grad_gates = np.zeros_like(self.gates)
        grad_embedded = np.zeros_like(grad_states)
        grad_hidden_next, grad_cell_next = np.zeros(
            (2, 2, len(lengths), hidden_size), features.dtype
        )
        for (
            indices,
            inputs,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            prev_cell,
            cell_tanh,
        ) in reversed(tape):
            n_active = indices.shape[1]
            grad_hidden = (
                grad_hidden_next[:, :n_active] + grad_states[indices, [[0], [1]]]
            )
            grad_cell = grad_cell_next[:, :n_active] + grad_hidden * output_gate * (
                1 - cell_tanh**2
            )
            grad_preactivations = [
                grad_cell * candidate * input_gate * (1 - input_gate),
                grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                grad_hidden * cell_tanh * output_gate * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate**2),
            ]
            grad_preactivations = np.concatenate(grad_preactivations, axis=2)
            grad_gates += inputs.swapaxes(1, 2) @ grad_preactivations
            grad_inputs = grad_preactivations @ self.gates.swapaxes(1, 2)
            grad_hidden_next[:, :n_active], grad_embedded[indices, [[0], [1]]] = (
                grad_inputs[..., :hidden_size],
                grad_inputs[..., hidden_size:-1],
            )
            grad_cell_next[:, :n_active] = grad_cell * forget_gate
        grad_embedding = _add_bias_column(features).T @ (
            grad_embedded.sum(axis=1) * (embedded[:, :-1] > 0)
        )
        return BiLstm(grad_embedding, grad_gates, grad_logits @ hidden_states)

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step per learning rate, each on a batch of ``(features, lengths, labels)``."""
        moments = {
            name: np.zeros((2, *weights.shape), weights.dtype)
            for name, weights in vars(self).items()
        }
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in vars(self.gradients(*batch)).items():
                (first_moment, second_moment), weights = moments[name], getattr(
                    self, name
                )
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights -= (
                    learning_rate
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )

    def _embed(self, features: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            np.maximum(_add_bias_column(features) @ self.embedding, 0)
        )

    def _read(
        self, embedded: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return both directions' hidden states per row, recording activations on ``tape`` for backpropagation."""
        hidden_size = self.embedding.shape[1]
        hidden_states = np.empty((len(embedded), 2, hidden_size), embedded.dtype)
        hidden, cell = np.zeros((2, 2, len(lengths), hidden_size), embedded.dtype)
        for indices in _time_steps(lengths):
            n_active = indices.shape[1]
            inputs = np.concatenate([hidden[:, :n_active], embedded[indices]], axis=2)
            prev_cell = cell[:, :n_active]
            preactivations = inputs @ self.gates
            input_gate, forget_gate, output_gate = np.split(
                _sigmoid(preactivations[..., :-hidden_size]), 3, axis=2
            )
            candidate = np.tanh(preactivations[..., -hidden_size:])
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden_states[indices, [[0], [1]]] = hidden = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (
                        indices,
                        inputs,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        return _add_bias_column(hidden_states.reshape(len(embedded), 2 * hidden_size))
