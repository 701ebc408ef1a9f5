"""NumPy forward and backward passes for a bidirectional GRU with attention pooling and one logit.

Arrays have shape (step, direction, feature, window), so one matrix multiplication advances both
directions of every window in a batch. See Cho et al., "Learning Phrase Representations using RNN
Encoder-Decoder", 2014, and Yang et al., "Hierarchical Attention Networks", 2016.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(inputs: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights for `inputs` features per step and `hidden_size` units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, inputs),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": sample_normal(hidden_size, 2 * hidden_size),
        "query": sample_normal(hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Computes `logits` for `inputs` of shape (step, window, feature).

    `mask` is true for words and false for padding. If `learning` is set, the gate activations are
    cached so that `gradients` can be called.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        n_steps, n_windows, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._history = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
        for step, state in enumerate(self._history[:-1]):
            input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            hidden_proj = hidden_proj[:, :hidden_size]
            candidate = np.tanh(input_proj[:, :hidden_size] + reset * hidden_proj)
            self._history[step + 1] = candidate + update * (state - candidate)
            if learning:
                self._gates.append((update, reset, hidden_proj, candidate))

        self._states = np.concatenate(
            [self._history[1:, 0], self._history[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["key"] @ self._states)
        attention_scores = np.where(mask, weights["query"] @ self._keys, -1e9)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        hidden_size = self._history.shape[2]
        grad_step_logits = grad_logits * self._attention
        grad_scores = grad_step_logits * (self._votes - self._pooled)
        grad_keys = (
            weights["query"][:, None] * grad_scores[:, None] * (1 - self._keys**2)
        )
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["key"].T @ grad_keys
        )
        grad_states = np.stack(
            [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
        )

        shape = (len(grad_states), 2, 3 * hidden_size, len(grad_logits))
        grad_input_proj = np.empty(shape, grad_states.dtype)
        grad_hidden_proj = np.empty(shape, grad_states.dtype)
        grad_hidden = np.zeros_like(grad_states[0])
        for step, (update, reset, hidden_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            grad_hidden = grad_hidden + grad_states[step]
            grad_candidate = grad_hidden * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_hidden * (self._history[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            np.concatenate(
                [grad_candidate, grad_update, grad_reset], 1, out=grad_input_proj[step]
            )
            np.concatenate(
                [grad_candidate * reset, grad_update, grad_reset],
                1,
                out=grad_hidden_proj[step],
            )
            grad_hidden = (
                grad_hidden * update + weights["recurrent"].mT @ grad_hidden_proj[step]
            )

        grad_inputs = grad_input_proj.mT @ weights["input"]
        return {
            "input": (grad_input_proj @ self._inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self._history[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "key": (grad_keys @ self._states.mT).sum(axis=0),
            "query": np.einsum("skw,sw->k", self._keys, grad_scores),
            "output": np.einsum("shw,sw->h", self._states, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer that updates `weights` in place (Kingma and Ba, "Adam", 2015)."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update, moving each weight by about `learning_rate`."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
