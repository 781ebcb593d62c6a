"""Forward and backward passes of a bidirectional GRU with attention pooling, in numpy.

Inputs have shape (step, feature, window). With the window axis last, every operation runs over contiguous
memory, and both directions are computed in one batched matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations cached for the backward pass. Per-direction arrays have the direction as their second axis."""

    logits: np.ndarray
    inputs: np.ndarray
    mask: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": rng.normal(0, n_hidden**-0.5, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    # Initialize attention to focus on the words that increase the logit.
    weights["attention"] += 4 * weights["output"]
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardCache:
    """Run the forward pass on a batch of windows. ``mask`` is true at each (step, window) that holds a word."""
    n_hidden = weights["recurrent"].shape[2]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    stacked_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    gates = weights["input"] @ inputs
    gates += weights["gate_bias"]
    states = np.zeros((len(inputs) + 1, 2, n_hidden, inputs.shape[-1]), inputs.dtype)
    candidate_hidden_proj = np.empty_like(states[1:])
    for step, gate in enumerate(gates):
        hidden_proj = weights["recurrent"] @ states[step]
        candidate_hidden_proj[step] = hidden_proj[:, 2 * n_hidden :]
        gate[:, : 2 * n_hidden] = sigmoid(
            gate[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
        )
        update, reset, candidate = _split_gates(gate)
        candidate += reset * candidate_hidden_proj[step]
        np.tanh(candidate, out=candidate)
        states[step + 1] = states[step] + stacked_mask[step] * update * (
            candidate - states[step]
        )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, weights["attention"] @ outputs, -1e9)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    logits = weights["output"] @ pooled + weights["output_bias"]
    return ForwardCache(
        logits,
        inputs,
        stacked_mask,
        gates,
        candidate_hidden_proj,
        states,
        outputs,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
    n_hidden = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("sfw,fw->sw", cache.outputs, d_pooled)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_states = np.stack([d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1)

    prev_states = cache.states[:-1]
    update, reset, candidate = _split_gates(cache.gates)
    candidate_deriv = cache.mask * update * (1 - candidate**2)
    update_deriv = cache.mask * (candidate - prev_states) * update * (1 - update)
    reset_deriv = candidate_deriv * cache.recalled * reset * (1 - reset)
    hidden_proj_deriv = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
    )
    carry = 1 - cache.mask * update
    recurrent_transposed = weights["recurrent"].swapaxes(1, 2)
    for step in range(len(d_states) - 1, 0, -1):
        d_step_proj = (hidden_proj_deriv[step] * d_states[step, :, None]).reshape(
            cache.gates.shape[1:]
        )
        d_states[step - 1] += (
            carry[step] * d_states[step] + recurrent_transposed @ d_step_proj
        )

    d_hidden_proj = (hidden_proj_deriv * d_states[:, :, None]).reshape(
        cache.gates.shape
    )
    d_gates = np.concatenate(
        [d_hidden_proj[:, :, : 2 * n_hidden], candidate_deriv * d_states], axis=2
    )
    gradients = {
        "input": (d_gates @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_gates.sum(axis=(0, 3))[:, :, None],
        "attention": np.einsum("sw,sfw->f", d_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_gates
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = gates.shape[-2] // 3
    return (
        gates[..., :size, :],
        gates[..., size : 2 * size, :],
        gates[..., 2 * size :, :],
    )
