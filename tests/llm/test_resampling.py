"""Tests for importance resampling, with weights checked against a pure Python n-gram model."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from playlog.llm.queries import quality_sample
from playlog.llm.resampling import fit_log_ratios, resample
from tests.llm.texts import documents, read_table_rows
from tests.support import collect_sorted_rows


def test_weights_match_log_ratio_of_ngram_models(spark):
    def count_ngrams(texts):
        tokenized = [text.lower().replace("!!", " !!").split() for text in texts]
        return Counter(
            ngram for words in tokenized for ngram in [*words, *pairwise(words)]
        )

    raw_texts = ["The cat sat", "the dog sat down", "buy!! now!! buy!!", "cat"]
    num_buckets = 1 << 16
    raw_counts = count_ngrams(raw_texts)
    target_counts = count_ngrams(raw_texts[:2])

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + 0.001 * num_buckets * raw_prob)
            / (target_counts.total() + 0.001 * num_buckets)
            / raw_prob
        )

    docs = documents(spark, raw_texts)
    weighted_df = resample(
        docs,
        fit_log_ratios(
            documents(spark, raw_texts[:2]), docs, num_buckets, prior_per_slot=0.001
        ),
        0.5,
    )
    expected = [
        sum(map(log_ratio, count_ngrams([text]).elements())) for text in raw_texts
    ]
    assert [
        weight for _, weight in collect_sorted_rows(weighted_df, "doc_id", "log_weight")
    ] == pytest.approx(expected)
    assert collect_sorted_rows(weighted_df.filter("kept"), "doc_id") == [(0,), (1,)]


def test_samples_documents_in_proportion_to_importance_weight(spark):
    docs = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    sample_counts = dict(
        resample(docs, np.full(10, math.log(3)), 0.05)
        .filter("kept")
        .groupBy("n_ngrams")
        .count()
        .collect()
    )
    assert sample_counts[0] + sample_counts[1] == 2_000 and sample_counts[
        1
    ] / sample_counts[0] == pytest.approx(3, rel=0.15)


def test_quality_sample_keeps_high_quality_and_drops_low_quality_documents(
    spark, tables_dir
):
    kept_by_doc_id = dict(
        collect_sorted_rows(quality_sample(spark, tables_dir(0.01)), "doc_id", "kept")
    )
    labels = read_table_rows(tables_dir(0.01), "labels")
    bad_keep_rate, good_keep_rate = (
        np.mean(
            [
                kept_by_doc_id[doc_id]
                for doc_id, quality, _ in labels
                if quality == label
            ]
        )
        for label in (0, 1)
    )
    assert good_keep_rate > 0.96 and bad_keep_rate < 0.25


def test_handles_edge_case_rows_and_empty_target(odd_docs, no_docs):
    log_ratios = fit_log_ratios(no_docs, odd_docs)
    rows = collect_sorted_rows(resample(odd_docs, log_ratios, 0.5))
    assert (
        rows == collect_sorted_rows(resample(odd_docs.repartition(3), log_ratios, 0.5))
        and len(rows) == 10
    )
    assert [row[2] for row in rows] == pytest.approx([0] * 10, abs=1e-6)
    priority_cutoff = sorted(row[3] for row in rows)[-5]
    assert (
        all(kept == (priority >= priority_cutoff) for *_, priority, kept in rows)
        and len({row[3] for row in rows}) == 9
    )


def test_empty_input_or_zero_fraction_gives_empty_sample(odd_docs, no_docs):
    assert resample(no_docs, fit_log_ratios(no_docs, no_docs), 0.5).collect() == []
    assert resample(odd_docs, np.zeros(10), 0).filter("kept").isEmpty()
