"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation and Adam."""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class _StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class AttentiveGru:
    """Bidirectional GRU that computes one logit per sequence from the attention-weighted mean of its hidden states.

    Inputs have shape (step, batch, feature), and ``mask`` (step, batch) is false for padding. The first axis of each
    weight matrix is the direction, so a single matrix product computes both directions.
    """

    def __init__(self, input_size: int, hidden_size: int, rng: np.random.Generator):
        def init_weights(rows: int, columns: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(columns), (2, rows, columns)).astype(
                np.float32
            )

        self.hidden = hidden_size
        self.weights: Weights = {
            # Rows for the reset gate, the update gate and the candidate state. The last column is the bias.
            "input": init_weights(3 * hidden_size, input_size + 1),
            "recurrent": init_weights(3 * hidden_size, hidden_size),
            # One row for the attention score and one for the per-step logit.
            "readout": init_weights(2, hidden_size),
            "offset": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        attention, step_logits = self._attend(self._both_ways(inputs), mask)
        return (attention * step_logits).sum(0) + self.weights["offset"]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
        weights = self.weights
        bi_inputs = self._both_ways(inputs)
        cache = []
        attention, step_logits = self._attend(bi_inputs, mask, cache)
        pooled = (attention * step_logits).sum(0)
        d_logit = (sigmoid(pooled + weights["offset"]) - labels) / len(labels)
        d_readouts = (
            np.stack([attention * (step_logits - pooled), attention], axis=1) * d_logit
        )
        d_readouts = np.stack([d_readouts, d_readouts[::-1]], axis=1)

        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["offset"] += d_logit.sum()
        d_input_proj, d_state = [], 0
        for step, d_readout in zip(cache[::-1], d_readouts[::-1]):
            d_state = d_state + weights["readout"].mT @ d_readout
            d_candidate = d_state * step.update * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.proposal - step.before)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset], axis=1
            )
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            grads["readout"] += d_readout @ step.after.mT
            grads["recurrent"] += d_hidden_proj @ step.before.mT
            d_state = (
                d_state * (1 - step.update) + weights["recurrent"].mT @ d_hidden_proj
            )
        d_input_proj = np.stack(d_input_proj[::-1])
        grads["input"] += (d_input_proj @ bi_inputs.mT).sum(0)
        d_bi_inputs = d_input_proj.mT @ weights["input"]
        return grads, (d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1])[..., :-1]

    @staticmethod
    def _both_ways(inputs: np.ndarray) -> np.ndarray:
        """Stack forward and reversed inputs as (step, direction, feature, batch), appending a bias feature of 1."""
        seq_len, batch_size, input_size = inputs.shape
        bi_inputs = np.ones((seq_len, 2, batch_size, input_size + 1), inputs.dtype)
        bi_inputs[:, 0, :, :-1], bi_inputs[:, 1, :, :-1] = inputs, inputs[::-1]
        return bi_inputs.mT

    def _attend(
        self,
        bi_inputs: np.ndarray,
        mask: np.ndarray,
        cache: list[_StepCache] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the attention weight and logit of each step.

        The readout is linear, so pooling the logits is equivalent to pooling the hidden states.
        """
        weights, size = self.weights, self.hidden
        state = np.zeros((2, size, bi_inputs.shape[-1]), bi_inputs.dtype)
        readouts = []
        for features in bi_inputs:
            input_proj = weights["input"] @ features
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * size] + hidden_proj[:, : 2 * size])
            reset = gates[:, :size]
            update = gates[:, size:]
            hidden_proj = hidden_proj[:, 2 * size :]
            candidate = np.tanh(input_proj[:, 2 * size :] + reset * hidden_proj)
            prev_state = state
            state = state + update * (candidate - state)
            readouts.append(weights["readout"] @ state)
            if cache is not None:
                cache.append(
                    _StepCache(prev_state, reset, update, hidden_proj, candidate, state)
                )
        readouts = np.stack(readouts)
        attention_scores, step_logits = (readouts[:, 0] + readouts[::-1, 1]).swapaxes(
            0, 1
        )
        attention_scores = np.where(mask, attention_scores, -np.inf)
        attention = np.exp(attention_scores - attention_scores.max(0))
        return attention / attention.sum(0), step_logits


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-6)
