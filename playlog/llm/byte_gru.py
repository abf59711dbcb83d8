"""Training and inference for a small bidirectional GRU that classifies each byte.

Arrays have shape (step, direction, unit, segment), so one time step in both directions over thousands of
segments takes only a few vectorised operations.
"""

from typing import NamedTuple

import numpy as np

SEGMENT_BYTES = 64
# This byte never occurs in UTF-8.
PADDING = 0xFF


class Network(NamedTuple):
    """GRU weights. Gate rows are ordered as update gate, reset gate, candidate state."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_labels: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, units: int, rng: np.random.Generator, embed_dim: int = 8
    ) -> "Network":
        shapes = (
            (256, embed_dim),
            (2, 3 * units, embed_dim),
            (2, 3 * units, units),
            (2, num_labels, units),
        )
        network = cls(
            *[
                rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
                for shape in shapes
            ]
        )
        # Initialise one embedding dimension to a constant, biasing the update gate to retain most of the state.
        network.embedding[:, 0] = 1
        network.from_input[:, :units, 0] = 1
        return network


def pad_to_segments(text: bytes) -> bytes:
    """Pad the text to a multiple of ``SEGMENT_BYTES``."""
    return text + bytes([PADDING]) * (-len(text) % SEGMENT_BYTES)


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _gru_step(
    network: Network, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next hidden state, the three activations, and the candidate's recurrent term before the reset gate."""
    units = state.shape[1]
    activations = network.from_input @ network.embedding.take(inputs, axis=0).swapaxes(
        1, 2
    )
    recurrent = network.from_state @ state
    gates = activations[:, : 2 * units]
    candidate = activations[:, 2 * units :]
    gates += recurrent[:, : 2 * units]
    # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster in NumPy.
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    candidate += gates[:, units:] * recurrent[:, 2 * units :]
    np.tanh(candidate, out=candidate)
    next_state = state - candidate
    next_state *= gates[:, :units]
    next_state += candidate
    return next_state, activations, recurrent[:, 2 * units :]


def predict_byte_probabilities(
    network: Network, segments: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass over rows of bytes and return probabilities of shape (position, label, segment).

    If ``cache`` is given, each step's intermediate values are appended to it for backpropagation.
    """
    inputs = _stack_bidirectional(segments.T)
    _, num_labels, units = network.to_labels.shape
    state = np.zeros((2, units, len(segments)), network.embedding.dtype)
    scores = np.zeros((len(inputs), num_labels, len(segments)), state.dtype)
    for step, step_inputs in enumerate(inputs):
        prev_state, (state, activations, recurrent) = state, _gru_step(
            network, step_inputs, state
        )
        forward, backward = network.to_labels @ state
        scores[step] += forward
        scores[-1 - step] += backward
        if cache is not None:
            cache.append((prev_state, state, activations, recurrent))
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def loss_and_gradient(
    network: Network, segments: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean cross-entropy over non-padding bytes, and its gradient by backpropagation through time."""
    cache: list = []
    errors = predict_byte_probabilities(network, segments, cache)
    loss_weights = (
        (segments.T != PADDING) / np.count_nonzero(segments != PADDING)
    ).astype(errors.dtype)
    target_index = slice(None), labels, np.arange(len(labels))
    loss = -np.sum(loss_weights * np.log(errors[target_index] + 1e-30))
    errors[target_index] -= 1
    errors = _stack_bidirectional(errors * loss_weights[:, None])

    prev_states, states, activations, recurrent = map(
        np.stack, zip(*cache, strict=True)
    )
    update, reset, candidate = np.split(activations, 3, axis=2)
    cand_grad = (1 - update) * (1 - candidate**2)
    gate_grads = (prev_states - candidate) * 2 * update * (
        1 - update
    ), cand_grad * recurrent * 2 * reset * (1 - reset)
    d_input = np.stack([*gate_grads, cand_grad], axis=2)
    d_recurrent = np.stack([*gate_grads, cand_grad * reset], axis=2)
    d_states = network.to_labels.swapaxes(1, 2) @ errors
    for step in reversed(range(len(cache))):
        d_recurrent[step] *= d_states[step][:, None]
        if step:
            d_state_via_gates = network.from_state.swapaxes(1, 2) @ d_recurrent[
                step
            ].reshape(activations.shape[1:])
            d_states[step - 1] += d_states[step] * update[step] + d_state_via_gates
    d_input = (d_input * d_states[:, :, None]).reshape(activations.shape)

    inputs = _stack_bidirectional(segments.T)
    d_embedded = np.moveaxis(network.from_input.swapaxes(1, 2) @ d_input, 2, 0)
    return float(loss), Network(
        np.stack(
            [
                np.bincount(inputs.ravel(), dim_grad.ravel(), 256)
                for dim_grad in d_embedded
            ],
            axis=1,
        ),
        (d_input @ network.embedding.take(inputs, axis=0)).sum(axis=0),
        (d_recurrent.reshape(activations.shape) @ prev_states.swapaxes(2, 3)).sum(
            axis=0
        ),
        (errors @ states.swapaxes(2, 3)).sum(axis=0),
    )


def train(
    texts: list[list[bytes]],
    units: int,
    steps: int,
    batch_size: int = 48,
    lr: float = 0.03,
) -> Network:
    """Train a network with Adam on segments of each label's non-empty ``texts``, sampling labels uniformly."""
    rng = np.random.default_rng(0)
    network = Network.random(len(texts), units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )

    def sample_segment(label: int) -> bytes:
        text = texts[label][rng.integers(len(texts[label]))]
        start = rng.integers(max(1, len(text) - SEGMENT_BYTES // 2))
        # Randomly truncate some segments to mimic the last segment of a text.
        return pad_to_segments(
            text[start : start + min(SEGMENT_BYTES, rng.integers(1, 5 * SEGMENT_BYTES))]
        )

    for step in range(1, steps + 1):
        labels = rng.integers(len(texts), size=batch_size)
        segments = np.frombuffer(
            b"".join(map(sample_segment, labels)), np.uint8
        ).reshape(batch_size, SEGMENT_BYTES)
        _, gradient = loss_and_gradient(network, segments, labels)
        step_size = (
            lr
            * min(1.0, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, gradient, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
