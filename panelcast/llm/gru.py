"""A small bidirectional GRU that predicts class probabilities for every byte.

Arrays are laid out as (time, direction, unit, window), so that each step is a few matrix products and
element-wise operations over contiguous memory, vectorized across both directions and all windows.
"""

from typing import NamedTuple

import numpy as np


class ByteGRU(NamedTuple):
    """GRU weights. The gate and candidate layers take the hidden state, the byte embedding and a bias input of 1."""

    embedding: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, n_classes: int, units: int, embedding_dim: int, rng: np.random.Generator
    ) -> "ByteGRU":
        input_dim = units + embedding_dim + 1

        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)

        return cls(
            embedding=init_weights(1, embedding_dim, 256),
            gates=init_weights(input_dim, 2, 2 * units, input_dim),
            candidate=init_weights(input_dim, 2, units, input_dim),
            output=init_weights(2 * units, 2, n_classes, units),
            bias=np.zeros((n_classes, 1), np.float32),
        )

    def probabilities(
        self, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the forward pass on byte windows and return probabilities with shape (time, class, window).

        If ``tape`` is given, the activations needed for backpropagation are appended to it.
        """
        units = self.candidate.shape[1]
        seq_len = windows.shape[1]
        embedded = self.embedding.take(windows.T, axis=1)
        logits = (
            np.zeros((seq_len, len(self.bias), len(windows)), self.bias.dtype)
            + self.bias
        )
        state = np.zeros((2, units, len(windows)), self.bias.dtype)
        inputs = np.ones((2, self.gates.shape[2], len(windows)), self.bias.dtype)
        for t in range(seq_len):
            inputs[0, units:-1], inputs[1, units:-1] = embedded[:, t], embedded[:, ~t]
            inputs[:, :units] = state
            gates = _scaled_sigmoid(self.gates @ inputs)
            np.multiply(state, gates[:, units:], out=inputs[:, :units])
            candidate_state = np.tanh(self.candidate @ inputs)
            prev_state, state = state, candidate_state - state
            state *= gates[:, :units]
            state += prev_state
            forward_logits, backward_logits = self.output @ state
            logits[t] += forward_logits
            logits[~t] += backward_logits
            if tape is not None:
                tape.append((prev_state, inputs.copy(), gates, candidate_state, state))
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> "ByteGRU":
        """Compute gradients of the mean cross-entropy over bytes selected by ``mask``, by backpropagation through time."""
        units, tape = self.candidate.shape[1], []
        d_logits = self.probabilities(windows, tape)
        d_logits[:, labels, np.arange(len(windows))] -= 1
        d_logits *= mask.T[:, None] / np.float32(mask.sum())
        d_embedding, d_gates, d_candidate, d_output, _ = map(np.zeros_like, self)
        d_embedded = np.zeros(
            (len(tape), len(self.embedding), len(windows)), self.bias.dtype
        )
        d_state = np.zeros_like(tape[0][0])
        for t, (prev_state, inputs, gates, candidate_state, state) in reversed(
            list(enumerate(tape))
        ):
            update_gate = gates[:, :units]
            reset_gate = gates[:, units:]
            d_step_logits = d_logits[[t, ~t]]
            d_output += d_step_logits @ state.mT
            d_state += self.output.mT @ d_step_logits
            d_candidate_preact = d_state * update_gate * (1 - candidate_state**2)
            d_candidate += d_candidate_preact @ inputs.mT
            d_inputs = self.candidate.mT @ d_candidate_preact
            d_gates_preact = np.concatenate(
                [
                    d_state * (candidate_state - prev_state),
                    d_inputs[:, :units] * prev_state,
                ],
                axis=1,
            )
            d_gates_preact *= 2 * gates * (1 - gates)
            d_inputs[:, :units] *= reset_gate
            inputs[:, :units] = prev_state
            d_gates += d_gates_preact @ inputs.mT
            d_inputs += self.gates.mT @ d_gates_preact
            d_embedded[t] += d_inputs[0, units:-1]
            d_embedded[~t] += d_inputs[1, units:-1]
            d_state = d_state * (1 - update_gate) + d_inputs[:, :units]
        for dim, row in enumerate(d_embedding):
            row += np.bincount(windows.T.ravel(), d_embedded[:, dim].ravel(), 256)
        return ByteGRU(
            d_embedding,
            d_gates,
            d_candidate,
            d_output,
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        mask: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        batch_size: int = 96,
        learning_rate: float = 0.02,
    ) -> None:
        """Update the weights in place with Adam, using class-balanced mini-batch sampling."""
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(windows), (steps, batch_size), p=sample_weights / sample_weights.sum()
        )
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, batch_indices in enumerate(batches, 1):
            grads = self.gradients(
                windows[batch_indices], labels[batch_indices], mask[batch_indices]
            )
            clip_divisor = max(
                1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads))
            )
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / (steps + 1)))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                self, grads, first_moments, second_moments, strict=True
            ):
                first_moment += 0.1 * (grad / clip_divisor - first_moment)
                second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _scaled_sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(2 * values)`` in place, using tanh to avoid overflow."""
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
