"""Tests for sequence packing (token ID round trips) and the cutting-stock solver."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlog.llm.cutting_stock import (
    solve_pricing_knapsack,
    choose_patterns,
    length_classes,
)
from playlog.llm.packing import PackingConfig, assemble_sequences, pack_documents
from playlog.llm.queries import TOKENIZER, packed_pieces
from playlog.llm.tokenizing import tokenize, resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, read_table_rows
from tests.support import collect_sorted_rows


def compute_expected_token_ids(rows, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    ids_per_doc = (
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        for row in rows
    )
    return [
        (row[0], np.array(token_ids, "<u4").tobytes())
        for row, token_ids in zip(rows, ids_per_doc, strict=True)
    ]


def validate_and_get_padding_ratio(pieces, capacity=2048):
    """Assert that sequence IDs and offsets are contiguous, then return the padding ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_shared_corpus_tokens_are_packed_exactly_once(spark, tables_dir):
    ids_by_doc = dict(compute_expected_token_ids(read_table_rows(tables_dir(0.01))))
    next_start = defaultdict(int)
    pieces = sorted(packed_pieces(spark, tables_dir(0.01)).collect())
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (next_start[doc_id], len(ids_by_doc[doc_id]) // 4)
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][4 * start : 4 * (start + length)]
        )
        next_start[doc_id] += length
    assert (
        next_start == {doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()}
        and validate_and_get_padding_ratio(pieces) < 0.015
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_with_and_without_word_cache(spark, name):
    texts = [
        "a ~ b~ ~~",
        "it's <|endoftext|>x 12,5",
        "e ́é ΟΔΟΣ Σ",
        "a\x1cb\x85c　d\x0b\r\n e",
    ]
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 4] + list(enumerate(texts, 20))
    tokenized = tokenize(documents(spark, rows), resolve_tokenizer_path(name), 1)
    assert collect_sorted_rows(tokenized, "doc_id", "ids") == sort_rows(
        compute_expected_token_ids(rows, name)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed = pack_documents(odd_docs, resolve_tokenizer_path(TOKENIZER))
    pieces = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    actual = [
        (
            p.doc_id,
            p.start,
            bytes(sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length]),
        )
        for p in pieces
    ]
    expected = [
        (doc_id, offset // 4, ids[offset : offset + 8192])
        for doc_id, ids in compute_expected_token_ids(EDGE_CASE_ROWS)
        for offset in range(0, len(ids), 8192)
    ]
    assert (
        Counter(actual) == Counter(expected)
        and validate_and_get_padding_ratio(pieces) < 0.01
    )
    assert all(
        len(row.ids) == 8192 and not any(row.ids[4 * row.n_tokens :])
        for row in sequences.values()
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    sequences = assemble_sequences(
        pack_documents(documents(spark, ["a b c"]), resolve_tokenizer_path(TOKENIZER))
    )
    assert [(row.n_tokens, len(row.ids)) for row in sequences.collect()] == [(4, 16)]


def test_duplicates_just_over_half_capacity_are_split_to_reduce_padding(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a " * 32)] * 600),
        resolve_tokenizer_path(TOKENIZER),
        PackingConfig(64),
    ).collect()
    assert (
        sum(piece.length for piece in pieces) == 33 * 600
        and validate_and_get_padding_ratio(pieces, 64) < 0.02
    )


def test_handles_empty_input(no_docs):
    assert pack_documents(no_docs, resolve_tokenizer_path(TOKENIZER)).collect() == []


def test_pricing_knapsack_matches_brute_force():
    sizes = np.array([3, 5, 7, 11])
    patterns = np.array(
        [counts for counts in product(range(11), repeat=4) if sizes @ counts <= 31]
    )
    for prices in np.random.default_rng(0).uniform(-0.3, 1, (50, 4)) * sizes:
        for size_index, solution in enumerate(
            solve_pricing_knapsack(sizes, prices, 31)
        ):
            patterns_with_size = patterns[patterns[:, size_index] > 0]
            assert sizes @ solution <= 31 and prices @ solution == pytest.approx(
                max(patterns_with_size @ prices)
            )


def test_patterns_are_optimal_where_first_fit_decreasing_is_not():
    demand = {23: 12_000, 26: 6_000, 27: 6_000, 51: 6_000}
    assert choose_patterns(*length_classes(demand, 10), 100) == {
        (51, 26, 23): 6_000,
        (27, 27, 23, 23): 3_000,
    }


def test_common_lengths_are_not_rounded_up():
    sizes, demand = length_classes({10: 1_000, 11: 1, 12: 1, 50: 1}, 2)
    assert (sizes.tolist(), demand.tolist()) == ([10, 50], [1_000, 3])
