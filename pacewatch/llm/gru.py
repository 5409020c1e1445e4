"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Based on Cho et al. (EMNLP 2014). Computation is vectorized across text segments and both
directions, so each time step takes only a few large array operations.

Segments are right-padded with ``PADDING``. Its embedding is fixed at zero, which leaves a zero
hidden state unchanged, so the backward direction starts from zero at the last non-padding byte.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_BYTES, _GATES, _DIRECTIONS = 256, 3, 2


class Network(NamedTuple):
    """GRU weights. The gate order is update, reset, candidate."""

    embedding: np.ndarray  # (gate, direction * byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def init_network(hidden_size: int, n_labels: int, rng: np.random.Generator) -> Network:
    """Return a randomly initialized network with ``hidden_size`` units per direction."""
    embedding = rng.normal(0, 0.1, (_GATES, _DIRECTIONS * _BYTES, hidden_size))
    # Bias the update gate towards keeping the previous state to reduce vanishing gradients.
    embedding[0] += 1
    embedding[:, PADDING::_BYTES] = 0
    weights = (
        embedding,
        rng.normal(
            0, hidden_size**-0.5, (_GATES, _DIRECTIONS, hidden_size, hidden_size)
        ),
        rng.normal(0, hidden_size**-0.5, (_DIRECTIONS, n_labels, hidden_size)),
        np.zeros(n_labels),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def predict_byte_probabilities(network: Network, segments: np.ndarray) -> np.ndarray:
    """Map bytes shaped (position, segment) to probabilities shaped (label, position, segment)."""
    return _softmax(
        network, _compute_hidden_states(network, _get_embedding_indices(segments))
    )


def compute_loss_and_gradient(
    network: Network, segments: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy and its gradient. Each byte's target is its segment's label."""
    embedding_indices = _get_embedding_indices(segments)
    step_caches = []
    states = _compute_hidden_states(network, embedding_indices, step_caches)
    grad_logits = _softmax(network, states)
    loss_weights = (
        (segments != PADDING) / np.count_nonzero(segments != PADDING)
    ).astype(grad_logits.dtype)
    target_index = labels, slice(None), np.arange(len(labels))
    loss = -(np.log(grad_logits[target_index] + 1e-30).T * loss_weights).sum()
    grad_logits[target_index] -= 1
    grad_logits *= loss_weights

    grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
        _DIRECTIONS, len(grad_logits), -1
    )
    grad_from_output = (grad_by_direction.mT @ network.output).reshape(states.shape)
    gradient = Network(
        *_backprop_through_time(
            network, embedding_indices, step_caches, grad_from_output
        ),
        output=grad_by_direction @ states.reshape(_DIRECTIONS, -1, states.shape[-1]),
        bias=grad_logits.sum(axis=(1, 2)),
    )
    return float(loss), gradient


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step per (segments, labels) batch, using the corresponding learning rate."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        _, gradient = compute_loss_and_gradient(network, *batch)
        norm = max(1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in gradient))))
        for weights, grad, m, v in zip(
            network, gradient, first_moments, second_moments
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * (np.square(grad / norm) - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def _get_embedding_indices(segments: np.ndarray) -> np.ndarray:
    """Return embedding row indices shaped (step, direction, segment)."""
    return np.stack([segments, segments[::-1].astype(np.intp) + _BYTES], axis=1)


def _compute_hidden_states(
    network: Network,
    embedding_indices: np.ndarray,
    step_caches: list[_StepCache] | None = None,
) -> np.ndarray:
    """Return hidden states shaped (direction, step, segment, unit)."""
    n_steps, _, batch_size = embedding_indices.shape
    shape = (_DIRECTIONS, n_steps, batch_size, network.embedding.shape[-1])
    states = np.empty(shape, network.embedding.dtype)
    state = np.zeros_like(states[:, 0])
    for step in range(n_steps):
        gates = network.embedding.take(embedding_indices[step], axis=1)
        hidden_proj = state @ network.recurrent
        (update, reset, candidate), sigmoid_gates = gates, gates[:2]
        sigmoid_gates += hidden_proj[:2]
        _sigmoid_inplace(sigmoid_gates)
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        if step_caches is not None:
            step_caches.append(_StepCache(state, gates, hidden_proj[2]))
        states[:, step] = state = candidate + update * (state - candidate)
    return states


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the logistic function in place."""
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.divide(1, values, out=values)


def _softmax(network: Network, states: np.ndarray) -> np.ndarray:
    flat_states = states.reshape(_DIRECTIONS, -1, states.shape[-1])
    forward, backward = (network.output @ flat_states.mT).reshape(
        _DIRECTIONS, -1, *states.shape[1:3]
    )
    scores = forward + backward[:, ::-1]
    scores += network.bias[:, None, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _backprop_through_time(
    network: Network,
    embedding_indices: np.ndarray,
    step_caches: list[_StepCache],
    grad_from_output: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the embedding and recurrent weights."""
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_inputs = np.empty(
        (_GATES, *embedding_indices.shape, grad_from_output.shape[-1]),
        grad_from_output.dtype,
    )
    grad_from_next_step = np.zeros_like(grad_from_output[:, 0])
    for step in reversed(range(len(step_caches))):
        prev_state, (update, reset, candidate), hidden_proj = step_caches[step]
        grad_state = grad_from_next_step + grad_from_output[:, step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_inputs[:, step] = grad_hidden_proj = np.stack(
            [grad_update, grad_reset, grad_candidate]
        )
        grad_hidden_proj[2] *= reset
        grad_recurrent += prev_state.mT @ grad_hidden_proj
        grad_from_next_step = grad_state * update + (
            grad_hidden_proj @ network.recurrent.mT
        ).sum(axis=0)

    flat_indices = (
        np.arange(network.embedding.size)
        .reshape(network.embedding.shape)
        .take(embedding_indices, axis=1)
    )
    grad_embedding = np.bincount(
        flat_indices.ravel(), grad_inputs.ravel(), network.embedding.size
    )
    grad_embedding = grad_embedding.reshape(network.embedding.shape).astype(
        grad_from_output.dtype
    )
    grad_embedding[:, PADDING::_BYTES] = 0
    return grad_embedding, grad_recurrent
