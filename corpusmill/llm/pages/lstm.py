"""A NumPy implementation of a bidirectional LSTM for binary sequence labelling.

Inputs are first projected to a low-dimensional embedding. Variable-length sequences are batched
without padding, and the forward and backward directions are stacked along the leading array axis.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from corpusmill.llm.arrays import lengths_to_offsets

Weights = dict[str, np.ndarray]

_DIRECTIONS = np.arange(2)[:, None]


def initial_weights(
    n_features: int, rng: np.random.Generator, embed_dim: int = 48, hidden_dim: int = 24
) -> Weights:
    def sample_normal(*shape: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape)

    # Gate order is input, forget, output, candidate. The forget bias starts at 1 so that most of
    # the cell state is initially retained.
    weights = {
        "embed": sample_normal(n_features, embed_dim, fan_in=n_features),
        "embed_bias": np.zeros(embed_dim),
        "gates": sample_normal(
            2, embed_dim + hidden_dim, 4 * hidden_dim, fan_in=embed_dim + hidden_dim
        ),
        "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_dim), (2, 1, 1)),
        "read": sample_normal(
            embed_dim + 2 * hidden_dim, fan_in=embed_dim + 2 * hidden_dim
        ),
        "read_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices of all active sequences at each time step."""
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    indices = np.stack((offsets[:-1], offsets[1:] - 1))[:, longest_first]
    stride = np.array([[1], [-1]])
    for n_active in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
        indices = indices[:, :n_active]
        yield indices
        indices = indices + stride


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)


def _forward(
    weights: Weights,
    embeddings: np.ndarray,
    lengths: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Return each item's embedding concatenated with its forward and backward hidden states.

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    hidden_dim = weights["gates"].shape[2] // 4
    states = np.empty((2, len(embeddings), hidden_dim), embeddings.dtype)
    state = cell = np.zeros((2, len(lengths), hidden_dim), embeddings.dtype)
    for indices in _steps(lengths):
        n_active = indices.shape[1]
        inputs = np.concatenate((embeddings[indices], state[:, :n_active]), axis=2)
        preactivations = (inputs @ weights["gates"] + weights["gate_bias"]).reshape(
            2, n_active, 4, hidden_dim
        )
        gates = _sigmoid(preactivations[:, :, :3])
        candidate = np.tanh(preactivations[:, :, 3])
        prev_cell = cell[:, :n_active]
        cell = gates[:, :, 0] * candidate + gates[:, :, 1] * prev_cell
        tanh_cell = np.tanh(cell)
        states[_DIRECTIONS, indices] = state = gates[:, :, 2] * tanh_cell
        if cache is not None:
            cache.append((indices, inputs, gates, candidate, prev_cell, tanh_cell))
    return np.hstack((embeddings, *states))


def probabilities(
    weights: Weights, embeddings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return per-item positive-class probabilities for concatenated sequences of given lengths."""
    return _sigmoid(
        _forward(weights, embeddings, lengths) @ weights["read"] + weights["read_bias"]
    )


def gradients(
    weights: Weights, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    embeddings, cache = embed(weights, features), []
    context = _forward(weights, embeddings, lengths, cache)
    d_logits = (
        _sigmoid(context @ weights["read"] + weights["read_bias"]) - labels
    ) / len(labels)
    embed_dim = embeddings.shape[1]
    hidden_dim = weights["gates"].shape[2] // 4
    d_context = np.outer(d_logits, weights["read"])
    d_states = np.stack(np.hsplit(d_context[:, embed_dim:], 2))

    d_gates = np.zeros_like(weights["gates"])
    d_gate_bias = np.zeros_like(weights["gate_bias"])
    d_embeddings = np.zeros((2, *embeddings.shape), embeddings.dtype)
    d_state_next, d_cell_next = np.zeros(
        (2, 2, len(lengths), hidden_dim), embeddings.dtype
    )
    for indices, inputs, gates, candidate, prev_cell, tanh_cell in reversed(cache):
        n_active = indices.shape[1]
        d_state = d_states[_DIRECTIONS, indices] + d_state_next[:, :n_active]
        d_cell = (
            d_state * gates[:, :, 2] * (1 - tanh_cell**2) + d_cell_next[:, :n_active]
        )
        d_candidate = d_cell * gates[:, :, 0] * (1 - candidate**2)
        d_preactivations = np.stack(
            (d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell, d_candidate),
            2,
        )
        d_preactivations[:, :, :3] *= gates * (1 - gates)
        d_preactivations = d_preactivations.reshape(2, n_active, -1)
        d_gates += inputs.transpose(0, 2, 1) @ d_preactivations
        d_gate_bias += d_preactivations.sum(axis=1, keepdims=True)
        d_inputs = d_preactivations @ weights["gates"].transpose(0, 2, 1)
        d_embeddings[_DIRECTIONS, indices] = d_inputs[:, :, :embed_dim]
        d_state_next[:, :n_active] = d_inputs[:, :, embed_dim:]
        d_cell_next[:, :n_active] = d_cell * gates[:, :, 1]

    d_projected = (d_context[:, :embed_dim] + d_embeddings.sum(axis=0)) * (
        embeddings > 0
    )
    return {
        "embed": features.T @ d_projected,
        "embed_bias": d_projected.sum(axis=0),
        "gates": d_gates,
        "gate_bias": d_gate_bias,
        "read": d_logits @ context,
        "read_bias": d_logits.sum(keepdims=True),
    }


def train(
    features: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    n_steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.012,
    weight_decay: float = 0.1,
) -> Weights:
    """Train with AdamW, using a fixed seed and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    weights = initial_weights(features[0].shape[1], rng)
    first_moments, second_moments = (
        {name: 0 * values for name, values in weights.items()} for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(features), size=batch_size)
        grads = gradients(
            weights,
            np.concatenate([features[i] for i in batch_indices], dtype=np.float32),
            np.concatenate([labels[i] for i in batch_indices], dtype=np.float32),
            np.array([len(labels[i]) for i in batch_indices]),
        )
        current_lr = learning_rate * (1 - (step - 1) / n_steps)
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-5
            weights[name] -= current_lr * (
                first_moments[name] / (1 - 0.9**step) / scale
                + weight_decay * weights[name]
            )
    return weights
