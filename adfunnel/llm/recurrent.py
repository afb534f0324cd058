"""NumPy implementation of a bidirectional GRU with attention pooling, its gradients and the Adam optimiser.

Both directions are computed in one loop. Arrays are laid out as (step, direction, gate, window, unit), omitting
unused axes. The gate order is update, reset, candidate.
"""

from dataclasses import dataclass

import numpy as np

from adfunnel.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3, 1, hidden_size)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass
class ForwardCache:
    """The `logits` for a batch of windows and the intermediate values needed for the backward pass."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray
    logits: np.ndarray


def forward(weights: Weights, embeddings: np.ndarray, mask: np.ndarray) -> ForwardCache:
    """Run the forward pass on `embeddings` (step, window, input), attending only to steps where `mask` is true."""
    inputs = np.stack([embeddings, embeddings[::-1]], axis=1)
    seq_len, batch_size, _ = embeddings.shape
    hidden_size = weights["recurrent"].shape[-1]
    state = np.zeros((2, batch_size, hidden_size), embeddings.dtype)
    steps = []
    states = np.empty((seq_len, batch_size, 2 * hidden_size), embeddings.dtype)
    gate_bias = np.repeat(weights["gate_bias"], batch_size, axis=2)
    for step in range(seq_len):
        input_proj = inputs[step][:, None] @ weights["input"] + gate_bias
        hidden_proj = state[:, None] @ weights["recurrent"]
        update, reset = sigmoid(input_proj[:, :2] + hidden_proj[:, :2]).swapaxes(0, 1)
        candidate = np.tanh(input_proj[:, 2] + reset * hidden_proj[:, 2])
        steps.append((state, update, reset, hidden_proj[:, 2], candidate))
        state = state + update * (candidate - state)
        states[step, :, :hidden_size], states[-1 - step, :, hidden_size:] = state

    attention_scores = np.where(mask, states @ weights["attention"], -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied before the states are pooled.
    step_logits = states @ weights["output"] + weights["output_bias"]
    return ForwardCache(
        inputs,
        steps,
        states,
        attention,
        step_logits,
        (attention * step_logits).sum(axis=0),
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` through time and return the gradients for the weights and the input embeddings."""
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (cache.votes - cache.logits)
    d_states = (
        d_step_logits[..., None] * weights["output"]
        + d_attention_scores[..., None] * weights["attention"]
    )
    d_forward, d_reverse = np.split(d_states, 2, axis=-1)
    d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)

    d_state, d_recurrent, d_input_proj = 0, 0, []
    for step, (prev_state, update, reset, hidden_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj.append(np.stack([d_update, d_reset, d_candidate], axis=1))
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent = d_recurrent + prev_state[:, None].mT @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ weights["recurrent"].mT
        ).sum(axis=1)

    d_input_proj = np.stack(d_input_proj[::-1])
    d_inputs = (d_input_proj @ weights["input"].mT).sum(axis=2)
    gradients = {
        "input": (cache.inputs[:, :, None].mT @ d_input_proj).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": np.tensordot(d_attention_scores, cache.states),
        "output": np.tensordot(d_step_logits, cache.states),
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba) with the standard decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )
