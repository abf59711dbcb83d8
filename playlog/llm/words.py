"""Compute 64-bit word and word n-gram hashes directly on the UTF-8 buffer of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte class lookup tables. Class 0 is ASCII whitespace, and a word is a run of bytes of the same nonzero class.
WHITESPACE_BYTE_CLASSES = bytes(
    0 if bytes([byte]).isspace() else 1 for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    kind * (1 if byte > 127 or bytes([byte]).isalnum() else 2)
    for byte, kind in enumerate(WHITESPACE_BYTE_CLASSES)
)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts. The hashes of text i are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounds_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the sizes of consecutive groups."""
    bounds = bounds_of(group_sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], group_sizes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return pc.cast(texts, pa.large_binary()).to_pylist()


def hash_words(texts: pa.Array, class_table: bytes = WHITESPACE_BYTE_CLASSES) -> Hashes:
    """Return one hash per word, computed in 8-byte chunks."""
    encoded = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded, b" " * 8])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_indices]
    lengths = boundaries[start_indices + 1] - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(
            (uint64_view[positions] << unused_bits)
            + remaining_bytes.view(np.uint64) * ODD_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * (positions_within_groups(extra_chunks) + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return Hashes(
        hashes,
        np.searchsorted(
            starts, bounds_of(np.array([len(text) + 1 for text in encoded]))
        ),
    )


def hash_windows(words: Hashes, window_size: int) -> Hashes:
    """Hash each sliding window of ``window_size`` words, in order. Windows never cross text boundaries."""
    num_windows = max(len(words.values) - window_size + 1, 0)
    hashes = words.values[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= ODD_MULTIPLIER
        hashes += words.values[offset : offset + num_windows]
    is_valid = np.ones(num_windows, bool)
    cross_boundary_starts = (words.bounds[1:, None] - np.arange(1, window_size)).ravel()
    is_valid[
        cross_boundary_starts[
            (cross_boundary_starts >= 0) & (cross_boundary_starts < num_windows)
        ]
    ] = False
    return Hashes(
        mix64(hashes[is_valid]),
        bounds_of(np.maximum(words.counts() - window_size + 1, 0)),
    )
