"""Tokenize documents into a binary column of token ids, stored as little-endian uint32 values."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playlog.llm.batches import map_texts
from playlog.llm.corpus import text_hash, text_or_empty

ID_BYTES = 4
CACHE_BYTES = 48_000_000
WORDS_PER_CALL = 200
SEPARATOR = "~"
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return (doc_id, text_hash, ids), with ``eos_id`` appended to the ids. Only the driver needs the tokenizer file."""
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_batch(texts: pa.Array) -> list:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in state.value:
            state.value["encoder"] = Encoder(state.value["definition"])
        ids = state.value["encoder"].encode(texts)
        return [
            pc.binary_join_element_wise(ids, eos_id.to_bytes(ID_BYTES, "little"), b"")
        ]

    return map_texts(
        docs.select("doc_id", text_hash(), text_or_empty()), encode_batch, "ids binary"
    )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the distinct words, then concatenate the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            word_lists.offsets, encode(words.dictionary).take(words.indices)
        ),
        b"",
    )


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase ``PLAIN_WORD`` matches and add a space before a trailing period or comma. Other words are unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(pc.match_substring_regex(words, PLAIN_WORD), normalized, words)


class _WordCache:
    """Cache of token ids by word, backed by flat arrays that use a fifth of the memory of a dict."""

    def __init__(self, encode: Callable[[list[str]], Iterator[bytes]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        # Lookups binary-search the sorted hashes, then compare the words. The empty word is a sentinel for cache misses.
        self._words, self._ids = pa.array([""]), pa.array([b""])
        self._hashes, self._rows = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if (
            sum(
                array.nbytes
                for array in (self._words, self._ids, self._hashes, self._rows)
            )
            > CACHE_BYTES
        ):
            self._clear()
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._words.take(rows), distinct_words).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        rows[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_indices])
        self._rows = np.insert(self._rows, positions[is_miss], rows[miss_indices])
        self._words = pa.concat_arrays(
            [self._words, pa.array(words[miss_indices], pa.string())]
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(self._encode(words[miss_indices].tolist()), pa.binary()),
            ]
        )
        pa.default_memory_pool().release_unused()
        return self._ids.take(rows)


class Encoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer ignores case and whitespace."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache(self._encode_words)
        text_ids, *word_ids = self._encode(
            [" One.\tTWé, \n3 ", "one", ".", "twé", ",", "3"]
        )
        self._goes_by_word = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._goes_by_word:
            return pa.array(
                [ids for text in texts.to_pylist() for ids in self._encode([text])],
                pa.binary(),
            )
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(
                _normalize_plain_words(words), self._cache.ids_of
            ),
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches by joining them with a separator and splitting the output on its token id.

        Falls back to encoding a batch's words separately if one of them also produces that id.
        """
        (separator_id,) = self._encode([SEPARATOR])
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            word_ids = (
                self._encode([f" {SEPARATOR} ".join(batch)])[0].split(separator_id)
                if separator_id
                else []
            )
            yield from word_ids if len(word_ids) == len(batch) else self._encode(batch)
