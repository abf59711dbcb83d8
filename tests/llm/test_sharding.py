"""Tests for shard balance, slot assignment and edge cut."""

import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from playlog.llm.queries import balanced_shards
from playlog.llm.sharding import (
    ShardingConfig,
    compute_move_quotas,
    shard_documents,
    write_shards,
)
from playlog.session import create_literal_df
from tests.llm.texts import documents, read_table_rows
from tests.support import collect_sorted_rows


def validate_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from 0 and return the shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return np.array(
        [
            sum(row.size for row in rows_by_shard[shard])
            for shard in range(max(rows_by_shard) + 1)
        ]
    )


def test_balances_shards_and_colocates_duplicate_texts(spark, tables_dir):
    texts = [row[1].encode() for row in read_table_rows(tables_dir(0.01))]
    rows = sorted(balanced_shards(spark, tables_dir(0.01)).collect())
    assert [row[:4] for row in rows] == [
        (n, len(text) + 8, zlib.crc32(text), "bytes") for n, text in enumerate(texts)
    ]
    assert validate_and_get_shard_sizes(rows) == pytest.approx(
        [sum(row.size for row in rows) / 24] * 24, rel=0.025
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(set(texts))


def test_oversized_group_fills_one_shard_and_overflows_to_others(spark, no_broadcasts):
    texts = ["copy"] * 400 + [f"{n:04}" for n in range(800)]
    rows = shard_documents(
        documents(spark, texts), sharding=ShardingConfig(6)
    ).collect()
    assert validate_and_get_shard_sizes(rows).tolist() == [200 * 12] * 6
    assert np.bincount([row.shard for row in rows if row.doc_id < 400]).max() >= 190


def test_reduces_edge_cut_and_keeps_balance_when_all_documents_are_linked(spark):
    edges = [
        pair
        for start in range(0, 1_200, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    edges_df = create_literal_df(
        spark, [*edges, (1, 0), (3, 3), (None, 1), (1, -5)], "one BIGINT, other BIGINT"
    )
    rows = sorted(
        shard_documents(
            documents(spark, ["x"] * 1_200), edges_df, ShardingConfig(4, max_passes=4)
        ).collect()
    )
    assert validate_and_get_shard_sizes(rows) == pytest.approx([300 * 9] * 4, rel=0.03)
    assert np.mean([rows[a].shard != rows[b].shard for a, b in edges]) < 0.2


def test_move_quotas_keep_shards_within_size_bounds():
    quotas = compute_move_quotas(
        np.array([[0, 50, 0], [20, 0, 0], [0, 0, 0.0]]), np.full(3, 100.0), 95, 105
    )
    assert quotas == pytest.approx(np.array([[0, 25, 0], [20, 0, 0], [0, 0, 0]]))


def test_write_shards_preserves_edge_case_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), sharding=ShardingConfig(3))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.select("document.*")) == collect_sorted_rows(
        odd_docs
    )
    assert (
        validate_and_get_shard_sizes(
            written_df.selectExpr("shard", "slot", "1 AS size").collect()
        ).sum()
        == odd_docs.count()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert shard_documents(no_docs).collect() == []
