"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate spans with hashed features.

A labelling segments a token sequence into typed spans and single ``OUTSIDE`` tokens. Its score is the sum of each
span's feature weights for its type, plus the transition weights between the labels of adjacent segments.
Outside tokens and transitions between them score zero, so text without candidates needs no computation.
"""

import heapq
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
NUM_FEATURE_BUCKETS = 1 << 17
MAX_SPAN_TOKENS = 16


class Weights(NamedTuple):
    """CRF weights: ``features`` is indexed by (bucket, label - 1) and ``transitions`` by (label, next label)."""

    features: np.ndarray
    transitions: np.ndarray

    def score(self, feature_buckets: np.ndarray) -> np.ndarray:
        """Return scores indexed by (span, label - 1), given one row of feature buckets per span."""
        return sum(self.features.take(column, axis=0) for column in feature_buckets.T)


class Example(NamedTuple):
    """A training sequence of ``length`` tokens and its candidate spans. Non-entity candidates are labelled ``OUTSIDE``."""

    length: int
    starts: np.ndarray
    ends: np.ndarray
    slots: np.ndarray
    labels: np.ndarray


def viable_span_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the typed spans that could outscore an ``OUTSIDE`` labelling, assuming best-case transitions."""
    max_entry_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    max_exit_gain = (transitions - transitions[OUTSIDE]).max(axis=1)
    return scores + (max_entry_gain + max_exit_gain)[1:] > 0


def decode(
    spans: list[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run Viterbi decoding on (start, end, label, score) spans and return the best path as (start, end, label) tuples.

    Each state holds a score and a linked list of spans. ``best_outside`` is the best one ending in an outside token.
    """
    transition_scores = transitions.tolist()
    best_outside: tuple = (0.0, None)
    states_by_end: dict[int, dict[int, tuple]] = {}
    end_heap: list[int] = []

    def advance_to(position: float) -> None:
        nonlocal best_outside
        while end_heap and end_heap[0] < position:
            for label, (path_score, path) in states_by_end.pop(
                heapq.heappop(end_heap)
            ).items():
                if path_score + transition_scores[label][OUTSIDE] > best_outside[0]:
                    best_outside = path_score + transition_scores[label][OUTSIDE], path

    for start, end, label, score in sorted(spans):
        advance_to(start)
        prev_states = {OUTSIDE: best_outside, **states_by_end.get(start, {})}
        prev_label = max(
            prev_states,
            key=lambda candidate: prev_states[candidate][0]
            + transition_scores[candidate][label],
        )
        path_score = (
            prev_states[prev_label][0] + transition_scores[prev_label][label] + score
        )
        if end not in states_by_end:
            heapq.heappush(end_heap, end)
        best_by_label = states_by_end.setdefault(end, {})
        if label not in best_by_label or path_score > best_by_label[label][0]:
            best_by_label[label] = path_score, (
                (start, end, label),
                prev_states[prev_label][1],
            )
    advance_to(np.inf)
    best_spans, path = [], best_outside[1]
    while path:
        span, path = path
        best_spans.append(span)
    return best_spans[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute span marginal probabilities and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by (sequence, start, length - 1, label) and is ``-inf`` for segments that do not exist.
    """
    batch_size, num_tokens, max_span_len, num_labels = scores.shape
    potentials = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward, backward = np.zeros(
        (2, batch_size, num_tokens + max_span_len + 1, num_labels)
    )
    forward[:, 0, OUTSIDE], backward[:, num_tokens] = 1, 1
    suffix_sums = np.zeros((batch_size, num_tokens, num_labels))
    for start in range(num_tokens):
        forward[:, start + 1 : start + 1 + max_span_len] += (
            forward[:, start] @ exp_transitions
        )[:, None] * potentials[:, start]
    for start in reversed(range(num_tokens)):
        potentials[:, start] *= backward[:, start + 1 : start + 1 + max_span_len]
        suffix_sums[:, start] = potentials[:, start].sum(axis=1)
        backward[:, start] = suffix_sums[:, start] @ exp_transitions.T
    norm_forward = forward[:, :num_tokens] / backward[:, 0, OUTSIDE, None, None]
    return potentials * (norm_forward @ exp_transitions)[
        :, :, None
    ], exp_transitions * np.einsum("bti,btj->ij", norm_forward, suffix_sums)


def train(
    examples: list[Example],
    num_types: int,
    epochs: int = 3,
    batch_size: int = 32,
    learning_rate: float = 0.35,
) -> Weights:
    """Fit the weights with mini-batch AdaGrad, maximizing the conditional likelihood of the labelled spans."""
    weights = Weights(
        np.zeros((NUM_FEATURE_BUCKETS, num_types), np.float32),
        np.zeros((num_types + 1, num_types + 1)),
    )
    squared_grad_sums = Weights(*[np.full_like(array, 0.1) for array in weights])
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), batch_size):
            buckets, feature_grad, transition_grad = _compute_gradient(
                weights, [examples[i] for i in order[start : start + batch_size]]
            )
            squared_grad_sums.features[buckets] += feature_grad**2
            weights.features[buckets] -= (
                learning_rate
                * feature_grad
                / np.sqrt(squared_grad_sums.features[buckets])
            )
            squared_grad_sums.transitions[:] += transition_grad**2
            weights.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(squared_grad_sums.transitions)
            )
    return weights


def _compute_gradient(
    weights: Weights, examples: list[Example]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active feature buckets and the gradients (expected minus observed counts) for them and all transitions."""
    lengths, *columns = zip(*examples, strict=True)
    starts, ends, feature_buckets, labels = map(np.concatenate, columns)
    seq_ids = np.repeat(
        np.arange(len(examples)), [len(example.starts) for example in examples]
    )
    # Pad sequences to a common length with outside tokens, adding at least one to each.
    scores = np.full(
        (len(examples), max(lengths) + 1, MAX_SPAN_TOKENS, len(weights.transitions)),
        -np.inf,
    )
    scores[:, :, 0, OUTSIDE] = 0
    scores[seq_ids, starts, ends - starts - 1, 1:] = weights.score(feature_buckets)
    marginals, transition_grad = compute_marginals(scores, weights.transitions)

    errors = marginals[seq_ids, starts, ends - starts - 1, 1:]
    gold_indices = np.flatnonzero(labels)
    errors[gold_indices, labels[gold_indices] - 1] -= 1
    gold_starts = {(seq_ids[i], starts[i]) for i in gold_indices}
    gold_labels_by_end = {(seq_ids[i], ends[i]): labels[i] for i in gold_indices}
    for i in gold_indices:
        transition_grad[
            gold_labels_by_end.get((seq_ids[i], starts[i]), OUTSIDE), labels[i]
        ] -= 1
        transition_grad[labels[i], OUTSIDE] -= (seq_ids[i], ends[i]) not in gold_starts
    transition_grad[OUTSIDE, OUTSIDE] = 0

    active_buckets, inverse = np.unique(feature_buckets.ravel(), return_inverse=True)
    feature_grad = [
        np.bincount(
            inverse, np.repeat(error, feature_buckets.shape[1]), len(active_buckets)
        )
        for error in errors.T
    ]
    return active_buckets, np.stack(feature_grad, axis=1), transition_grad
