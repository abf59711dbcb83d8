"""Tests for word hashing, batching, prefix sums, order statistics and sampling."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlog.llm import ranks
from playlog.llm.batches import MAX_BATCH_BYTES, split_batches
from playlog.llm.corpus import MAX_LABELS, sample_per_label
from playlog.llm.words import hash_windows, hash_words
from playlog.session import create_literal_df
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaab\0é \n ", max_size=60), max_size=5), st.integers(1, 3))
def test_window_hashes_are_equal_iff_words_are_equal(texts, size):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    windows = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    hashes = hash_windows(hash_words(pa.array(texts, pa.string())), size)
    pairs = set(
        zip(
            (window for doc_windows in windows for window in doc_windows),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert hashes.counts().tolist() == list(map(len, windows))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_splits_batches_by_byte_size_without_dropping_rows():
    texts = ["x" * int(ratio * MAX_BATCH_BYTES) for ratio in (0, 0.4, 0.4, 0.4, 3, 0)]
    batches = list(split_batches([pa.record_batch({"text": texts})]))
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_prefix_sum_accumulates_across_blocks_and_tiers(spark):
    df = spark.range(3_000).selectExpr(
        "id % 3 = 0 AS key", "id % 2 AS tier", "xxhash64(id) AS draw", "id AS value"
    )
    totals = {False: 0, True: 0}
    for key, _, _, value, prefix_sum in collect_sorted_rows(
        ranks.with_exclusive_prefix_sum(df, ["key"], "value", "before", tiers="tier")
    ):
        assert prefix_sum == totals[key]
        totals[key] += value


def test_kth_largest_is_exact_with_ties_and_approximate_quantiles(spark, monkeypatch):
    monkeypatch.setattr(ranks, "QUANTILE_ERROR", 0.02)
    rng = random.Random(0)
    values = [rng.choice([0.5, rng.random(), rng.random()]) for _ in range(900)]
    df = create_literal_df(
        spark, [[value] for value in values], "value DOUBLE"
    ).coalesce(2)
    for k in (1, 123, 450, 900):
        assert ranks.kth_largest(df, "value", len(values), k) == sorted(values)[-k]


def test_sampling_caps_rows_per_label_and_keeps_all_rare_label_rows(spark):
    df = spark.range(2_000).selectExpr("id < 3 AS label", "string(id) AS text")
    assert (
        sorted(row.label for row in sample_per_label(df, 50))
        == [False] * 50 + [True] * 3
    )
    with pytest.raises(ValueError, match="labels"):
        sample_per_label(
            spark.range(MAX_LABELS + 1).selectExpr("id AS label", "'' AS text"), 1
        )
