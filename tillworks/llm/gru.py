"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window). Internally, both directions are stacked on the second
axis and computed together, with the time steps reversed for the backward direction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Outputs and activations of the forward pass, cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    attention: np.ndarray
    votes: np.ndarray


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Return small random weights. The first three arrays stack update, reset and candidate rows."""
    weights = {
        "input": rng.normal(0, input_dim**-0.5, (2, 3 * hidden_dim, input_dim)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_dim**-0.5, (2, 3 * hidden_dim, hidden_dim)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
        "heads": rng.normal(0, 0.1, (2, 2, hidden_dim)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    sequence = np.ascontiguousarray(sequence)
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    return stacked[:, 0] + stacked[::-1, 1]


def forward(weights: Weights, inputs: np.ndarray) -> ForwardCache:
    """Compute one logit per window from the attention-weighted mean of the per-step logits."""
    hidden_dim = weights["recurrent"].shape[2]
    inputs = _stack_directions(inputs)
    states = np.zeros((len(inputs) + 1, 2, hidden_dim, inputs.shape[-1]), inputs.dtype)
    gates = []
    for step, state in enumerate(states[:-1]):
        x_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        h_proj = weights["recurrent"] @ state
        gate_values = sigmoid(x_proj[:, : 2 * hidden_dim] + h_proj[:, : 2 * hidden_dim])
        update = gate_values[:, :hidden_dim]
        reset = gate_values[:, hidden_dim:]
        h_cand = h_proj[:, 2 * hidden_dim :]
        candidate = np.tanh(x_proj[:, 2 * hidden_dim :] + reset * h_cand)
        states[step + 1] = state + update * (candidate - state)
        gates.append((update, reset, h_cand, candidate))
    attn_scores, step_logits = _sum_directions(weights["heads"] @ states[1:]).transpose(
        1, 0, 2
    )
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return ForwardCache(logits, inputs, states, gates, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute weight and input gradients using backpropagation through time."""
    d_step_logits = cache.attention * d_logits
    d_attn_scores = d_step_logits * (cache.votes - (cache.logits - weights["bias"]))
    d_heads = _stack_directions(np.stack([d_attn_scores, d_step_logits], axis=1))
    d_outputs = weights["heads"].mT @ d_heads

    d_x_proj, d_h_proj, d_state = [], [], 0
    for step in reversed(range(len(cache.gates))):
        update, reset, h_cand, candidate = cache.gates[step]
        d_state = d_state + d_outputs[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_reset = d_candidate * h_cand * reset * (1 - reset)
        d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_h_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[-1]
    d_x_proj = np.stack(d_x_proj[::-1])
    d_h_proj = np.stack(d_h_proj[::-1])

    gradients = {
        "input": (d_x_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_h_proj @ cache.states[:-1].mT).sum(axis=0),
        "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "heads": (d_heads @ cache.states[1:].mT).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }
    return gradients, _sum_directions(weights["input"].mT @ d_x_proj)
