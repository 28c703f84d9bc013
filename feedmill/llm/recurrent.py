"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

A batch of windows has shape ``(step, feature, window)``, with a ``(step, window)`` mask that is 1
for non-padding words. Both directions run together, stacked on a leading axis of the weights.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Intermediate values saved by the forward pass for backpropagation."""

    inputs: np.ndarray
    mask: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights, biased so that larger inputs increase attention and the logit."""
    weights = {
        "input": rng.normal(
            2 / input_size, 0.5 * input_size**-0.5, (2, 3 * hidden_size, input_size)
        ),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0.3, 0.1, 2 * hidden_size),
        "output": rng.normal(0.3, 0.1, 2 * hidden_size),
        "output_bias": np.full(1, -2.0),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the forward cache. Gates are cached only if ``learning``."""
    n_steps = len(inputs)
    hidden_size = weights["recurrent"].shape[2]
    batch_size = inputs.shape[2]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    stacked_masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None]
    states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    gates = []
    for step in range(n_steps):
        state = states[step]
        input_proj = weights["input"] @ stacked_inputs[step]
        input_proj += weights["gate_bias"]
        state_proj = weights["recurrent"] @ state
        gate_values = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * state_proj[:, :hidden_size]
        )
        np.add(
            state,
            (candidate - state) * update * stacked_masks[step],
            out=states[step + 1],
        )
        if learning:
            gates.append((update, reset, candidate, state_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask > 0, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    logits = (attention * step_logits).sum(axis=0) + weights["output_bias"]
    return logits, ForwardCache(
        stacked_inputs, stacked_masks, states, gates, outputs, attention, step_logits
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    hidden_size = weights["recurrent"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    d_outputs = weights["output"][:, None] * d_step_logits[:, None]
    d_outputs += weights["attention"][:, None] * d_attention_scores[:, None]
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (*d_states.shape[:2], 3 * hidden_size, len(d_logits)), d_states.dtype
    )
    d_state_proj = np.empty_like(d_input_proj)
    d_state = 0
    for step in reversed(range(len(d_states))):
        update, reset, candidate, candidate_state_proj = cache.gates[step]
        d_state = d_state + d_states[step]
        d_state_gated = d_state * cache.mask[step] * update
        d_candidate = d_state_gated * (1 - candidate**2)
        d_update = d_state_gated * (candidate - cache.states[step]) * (1 - update)
        d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
        np.concatenate([d_candidate, d_update, d_reset], axis=1, out=d_input_proj[step])
        np.concatenate(
            [d_candidate * reset, d_update, d_reset], axis=1, out=d_state_proj[step]
        )
        d_state = d_state - d_state_gated + weights["recurrent"].mT @ d_state_proj[step]

    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": np.einsum("sfw,sw->f", cache.outputs, d_attention_scores),
        "output": np.einsum("sfw,sw->f", cache.outputs, d_step_logits),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
