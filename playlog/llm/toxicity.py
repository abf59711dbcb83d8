"""Compression-based toxicity scoring: toxic windows compress better with a Zstandard dictionary of toxic text.

Toxic documents consist mostly of non-toxic words, so training on the most frequent substrings would produce two
dictionaries that differ only by noise. Instead, the toxic dictionary is trained against the non-toxic one and contains
only windows that are far more frequent in toxic text. Every window of a document is compressed with both. Two mappings
are calibrated on held-out documents: from a pair of compressed lengths to log odds, and from a document's maximum
passage score to a probability.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from playlog.llm.batches import map_texts
from playlog.llm.corpus import materialize_with_count, sample_per_label, text_or_empty
from playlog.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    to_utf8_bytes,
    hash_windows,
    hash_words,
)
from playlog.operators.grouping import aggregate

STRIP_PUNCTUATION_TABLE = bytes(
    byte if kind == 1 else ord(" ")
    for byte, kind in enumerate(PUNCTUATION_BYTE_CLASSES)
)
# Zstandard leaves short inputs uncompressed unless the saving is large. Zero padding makes every saved byte measurable.
WINDOW_TEMPLATE = b"\0" * 16 + b" %b " + b"\0" * 16
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 5,
    "search_log": 5,
    "hash_log": 17,
    "chain_log": 18,
}
LENGTH_STEPS = 16
FOLDS = 4
WINDOW_CACHE_SIZE = 1_000_000
# Minimum frequency ratio and significance level for a window to be considered typical of toxic text.
TYPICAL_RATIO, TYPICAL_CHANCE = 20, 0.03


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``texts_per_label`` texts per label are used, excluding any longer than ``max_chars``."""

    texts_per_label: int = 2000
    max_chars: int = 20_000
    window_words: int = 1
    dictionary_windows: int = 20_000


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes


class ToxicityModel(NamedTuple):
    """Fitted model parameters.

    ``evidence`` holds the log odds for each ``CompressionComparator`` bin, and ``curve`` holds the calibration
    intercept and slope.
    """

    dictionaries: CompressionDictionaries
    evidence: np.ndarray
    curve: np.ndarray
    window_words: int


class CompressionComparator(dict):
    """Cached mapping from a window to its bin.

    A bin encodes the compressed length under the toxic dictionary and the bytes saved relative to the non-toxic one.
    """

    def __init__(self, dictionaries: CompressionDictionaries):
        super().__init__()
        self._dictionaries = dictionaries

    @cached_property
    def _compressors(self) -> list[tuple]:
        compressors = []
        for content in self._dictionaries:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(
                compression_params=zstandard.ZstdCompressionParameters(
                    window_log=19, **COMPRESSION_PARAMS
                )
            )
            compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
            compressors.append((compress, len(compress(WINDOW_TEMPLATE % b""))))
        return compressors

    def __missing__(self, window: bytes) -> int:
        if len(self) >= WINDOW_CACHE_SIZE:
            self.clear()
        padded = WINDOW_TEMPLATE % window
        cap = LENGTH_STEPS - 1
        nontoxic_len, toxic_len = [
            len(compress(padded)) - overhead for compress, overhead in self._compressors
        ]
        bin_id = self[window] = LENGTH_STEPS * min(max(toxic_len, 0), cap) + min(
            max(nontoxic_len - toxic_len, 0), cap
        )
        return bin_id

    def cells(self, windows: list[bytes]) -> np.ndarray:
        return np.frombuffer(bytes(map(self.__getitem__, windows)), np.uint8)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, evidence) using every window of each text. Null or wordless texts get the lowest score."""
    comparator = CompressionComparator(model.dictionaries)

    def score_batch(texts: pa.Array) -> tuple:
        bins_by_text = map(
            comparator.cells, split_into_windows(texts, model.window_words)
        )
        passage_scores = np.array(
            [max_passage_score(model.evidence[bins]) for bins in bins_by_text]
        )
        return (
            _logistic(_build_calibration_features(passage_scores) @ model.curve),
            passage_scores,
        )

    return map_texts(
        docs.select("doc_id", text_or_empty()),
        score_batch,
        "score double, evidence double",
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labeled 0 or 1 in ``labels`` (doc_id, toxic).

    Null ids and labels are ignored, and conflicting labels resolve to 1. If either class has no examples, all texts
    get the same score.
    """
    doc_labels = materialize_with_count(
        aggregate(
            labels.filter("int(toxic) IN (0, 1)"), ["doc_id"], label="max(int(toxic))"
        )
    )
    labeled_docs = docs.select("doc_id", text_or_empty()).join(
        doc_labels.join_side, "doc_id"
    )
    sample = sample_per_label(
        labeled_docs.filter(f"length(text) <= {config.max_chars}"),
        config.texts_per_label,
    )
    prior_odds = doc_labels.rows.selectExpr(
        "(count_if(label = 1) + 1) / (count_if(label = 0) + 1)"
    ).first()[0]
    return train(
        [row.text for row in sample], [row.label for row in sample], prior_odds, config
    )


def train(
    texts: list[str],
    labels: list[int],
    prior_odds: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train dictionaries on all deduplicated texts and calibrate the model on out-of-fold scores.

    ``prior_odds`` is the ratio of toxic to non-toxic documents in the corpus, which may differ from that in ``texts``.
    """
    unique_indices = _deduplicate_by_minhash(texts)
    windows = split_into_windows(
        pa.array([texts[index] for index in unique_indices], pa.string()),
        config.window_words,
    )
    targets = np.array(labels, np.int64)[unique_indices]

    def count_document_frequencies(indices: range) -> tuple[Counter, Counter]:
        counts = Counter(), Counter()
        for index in indices:
            counts[targets[index]].update(set(windows[index]))
        return counts

    total_counts = count_document_frequencies(range(len(windows)))
    bins_by_text = {}
    bin_counts = np.zeros((2, LENGTH_STEPS**2))
    for fold_id in range(FOLDS):
        fold = range(fold_id, len(windows), FOLDS)
        train_counts = [
            total - held_out
            for total, held_out in zip(
                total_counts, count_document_frequencies(fold), strict=True
            )
        ]
        comparator = CompressionComparator(
            train_dictionaries(*train_counts, config.dictionary_windows)
        )
        for index in fold:
            bins_by_text[index] = comparator.cells(windows[index])
            bin_counts[targets[index]] += np.bincount(
                bins_by_text[index], minlength=LENGTH_STEPS**2
            )
    log_odds = _log_odds(bin_counts)
    scores = np.array(
        [
            max_passage_score(log_odds[bins_by_text[index]])
            for index in range(len(windows))
        ]
    )
    curve = _fit_calibration_curve(scores, targets) + [
        math.log(prior_odds * (np.sum(1 - targets) + 1) / (targets.sum() + 1)),
        0,
    ]
    dictionaries = train_dictionaries(*total_counts, config.dictionary_windows)
    return ToxicityModel(dictionaries, log_odds, curve, config.window_words)


def train_dictionaries(
    nontoxic: Counter, toxic: Counter, max_windows: int
) -> CompressionDictionaries:
    """Build a dictionary of at most ``max_windows`` windows per label from the per-label document frequencies."""
    toxic_share = (toxic.total() + 1) / (toxic.total() + nontoxic.total() + 2)
    min_count = max(2, math.log(TYPICAL_CHANCE, toxic_share))
    min_odds = TYPICAL_RATIO * toxic_share / (1 - toxic_share)
    typical = {
        window: count
        for window, count in toxic.items()
        if count >= max(min_count, min_odds * nontoxic[window])
    }

    def serialize(counts: dict[bytes, int]) -> bytes:
        # Put the most frequent windows last, where a match costs the fewest bits.
        ranked = sorted(zip(counts.values(), counts, strict=True))[-max_windows:]
        return b" %b " % b"  ".join(window for _, window in ranked) + b"\1" * 8

    return CompressionDictionaries(
        serialize({w: count for w, count in nontoxic.items() if w not in typical}),
        serialize(typical),
    )


def split_into_windows(texts: pa.Array, size: int) -> list[list[bytes]]:
    """Lowercase each text, strip punctuation and split it into non-overlapping windows of ``size`` words."""
    word_lists = [
        text.translate(STRIP_PUNCTUATION_TABLE).split()
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]
    if size == 1:
        return word_lists
    return [
        [
            b"  ".join(words[start : start + size])
            for start in range(0, len(words), size)
        ]
        for words in word_lists
    ]


def max_passage_score(window_scores: np.ndarray) -> float:
    """Return the maximum sum over consecutive windows, so that long non-toxic text cannot dilute a toxic passage."""
    prefix_sums = np.cumsum(np.append(0, window_scores))
    return float(np.max(prefix_sums - np.minimum.accumulate(prefix_sums)))


def _deduplicate_by_minhash(texts: list[str]) -> list[int]:
    """Return the index of the first text for each minimum shingle hash.

    Duplicates would otherwise make all of their words look typical of their label.
    """
    shingles = hash_windows(hash_words(pa.array(texts, pa.string())), 4)
    first_index_by_key: dict = {}
    for index, text in enumerate(texts):
        text_shingles = shingles.values[
            shingles.bounds[index] : shingles.bounds[index + 1]
        ]
        first_index_by_key.setdefault(
            int(text_shingles.min()) if len(text_shingles) else text, index
        )
    return list(first_index_by_key.values())


def _log_odds(bin_counts: np.ndarray) -> np.ndarray:
    """Return each bin's log-likelihood ratio of toxic to non-toxic text. Bins below the threshold are pooled."""
    totals = bin_counts.sum(axis=1, keepdims=True) + 1
    rates = bin_counts / totals + 2 / totals.sum()
    is_toxic_bin = rates[1] >= 2 * rates[0]
    rates[:, ~is_toxic_bin] = (
        1 - bin_counts[:, is_toxic_bin].sum(axis=1, keepdims=True) / totals
    )
    return (
        np.log(rates[1] / rates[0])
        if bin_counts.any(axis=1).all()
        else np.zeros(bin_counts.shape[1])
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_calibration_features(scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(scores)), np.sqrt(scores)])


def _fit_calibration_curve(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, lightly regularized toward a prior where a zero score is non-toxic."""
    features = _build_calibration_features(scores)
    prior = np.array([-4.0, 1.5])
    coefs = np.zeros(2)
    l2_penalty = 0.2
    for _ in range(30):
        predicted = _logistic(features @ coefs)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, features.T @ (predicted - targets) + l2_penalty * (coefs - prior)
        )
    return coefs
