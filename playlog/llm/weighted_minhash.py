"""Weighted MinHash over TF-IDF weighted shingles, using improved consistent weighted sampling (Ioffe, 2010)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlog.llm.words import (
    ODD_MULTIPLIER,
    Hashes,
    bounds_of,
    mix64,
    hash_windows,
    hash_words,
)

NUM_FREQUENCY_BUCKETS = 1 << 18
POOL_SIZE = 1 << 11
SHINGLE_BATCH_SIZE = 384


class WeightedShingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


def hash_shingles(texts: pa.Array, shingle_size: int) -> Hashes:
    """Hash each shingle of ``shingle_size`` lowercased words. Shorter texts are padded to produce one shingle."""
    words = hash_words(pc.utf8_lower(texts))
    pad_counts = np.maximum(shingle_size - words.counts(), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
    return hash_windows(
        Hashes(padded, bounds_of(words.counts() + pad_counts)), shingle_size
    )


def _to_frequency_buckets(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (NUM_FREQUENCY_BUCKETS - 1)


def document_frequency_buckets(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return each text's distinct shingle buckets, plus one entry per text in a final bucket that counts documents."""
    shingles = hash_shingles(texts, shingle_size)
    keys = np.sort(
        shingles.owners() * NUM_FREQUENCY_BUCKETS
        + _to_frequency_buckets(shingles.values)
    )
    return np.append(
        _to_frequency_buckets(keys[np.diff(keys, prepend=-1) > 0]),
        np.full(len(texts), NUM_FREQUENCY_BUCKETS),
    )


def compute_idf(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each bucket's IDF from the ``document_frequency_buckets`` totals.

    The IDF is 1 - ln(fraction of documents), with both the numerator and the denominator smoothed.
    """
    return 1 + np.log((1 + smoothing) / (counts[:-1] / max(counts[-1], 1) + smoothing))


def compute_tfidf_weights(
    texts: pa.Array, shingle_size: int, idf: np.ndarray
) -> Iterator[WeightedShingles]:
    """Yield each text's distinct shingles, weighted by (1 + ln(count)) * IDF."""
    shingles = hash_shingles(texts, shingle_size)
    for start, end in pairwise(shingles.bounds.tolist()):
        distinct, counts = np.unique(shingles.values[start:end], return_counts=True)
        yield WeightedShingles(
            distinct, (1 + np.log(counts)) * idf[_to_frequency_buckets(distinct)]
        )


def weighted_jaccard(one: WeightedShingles, other: WeightedShingles) -> float:
    """Return the weighted Jaccard similarity: the sum of per-shingle minimum weights over the sum of maximum weights."""
    indices = np.searchsorted(other.shingles[:-1], one.shingles)
    intersection = np.minimum(one.weights, other.weights[indices])[
        other.shingles[indices] == one.shingles
    ].sum()
    return intersection / (one.weights.sum() + other.weights.sum() - intersection)


class WeightedMinHashSampler:
    """Draws ``count`` samples from a weighted set. Two sets' samples match with probability equal to their weighted Jaccard.

    Each sample needs three random numbers per shingle. Separate bits of the shingle hash select each one from a
    precomputed pool, which gives billions of combinations for the cost of three lookups.
    """

    def __init__(self, count: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._widths = rng.gamma(2, size=(POOL_SIZE, count)).astype(np.float32)
        self._log_costs = np.log(rng.gamma(2, size=(POOL_SIZE, count))).astype(
            np.float32
        )
        self._phases = rng.random((POOL_SIZE, count), np.float32)

    def sample(self, weighted: WeightedShingles) -> np.ndarray:
        """Return the signature: one value per sample, combining the selected shingle and its quantized weight."""
        count = self._widths.shape[1]
        sample_indices = np.arange(count)
        min_scores = np.full(count, np.inf, np.float32)
        signature = np.zeros(count, np.uint64)
        log_weights = np.log(weighted.weights).astype(np.float32)[:, None]
        pool_indices = (
            weighted.shingles.view(np.int64) >> np.array([[20], [34], [48]])
        ) & (POOL_SIZE - 1)
        for start in range(0, len(log_weights), SHINGLE_BATCH_SIZE):
            batch = slice(start, start + SHINGLE_BATCH_SIZE)
            widths = self._widths.take(pool_indices[0, batch], 0)
            phases = self._phases.take(pool_indices[1, batch], 0)
            # In the paper's notation, steps are t + 1, and scores are ln a = ln c - r (t + 1 - beta).
            steps = log_weights[batch] / widths
            steps += phases
            np.ceil(steps, out=steps)
            phases -= steps
            widths *= phases
            scores = np.add(
                widths, self._log_costs.take(pool_indices[2, batch], 0), out=widths
            )
            min_rows = scores.argmin(axis=0)
            candidates = weighted.shingles[start + min_rows] + steps[
                min_rows, sample_indices
            ].astype(np.int64).view(np.uint64)
            batch_min = scores[min_rows, sample_indices]
            signature = np.where(batch_min < min_scores, candidates, signature)
            min_scores = np.minimum(batch_min, min_scores)
        return signature


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key for each band of each signature."""
    hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * ODD_MULTIPLIER
    )
    return hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
