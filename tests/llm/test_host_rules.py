"""Tests for host verdicts and document quality metrics, using a pure Python reference for the metrics."""

import re
from collections import Counter

import numpy as np
import pytest

from playlog.llm.host_rules import fit_beta_prior, evaluate_documents
from playlog.llm.queries import host_quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD = r"[^\x20\x09-\x0D]+"


def compute_expected_metrics(doc_id, text, *_):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            i + j
            for i, window in enumerate(windows)
            if counts[window] > 1
            for j in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_shared_corpus_metrics_match_reference_and_high_quality_docs_are_kept(
    spark, tables_dir
):
    quality_df = host_quality(spark, tables_dir(0.01))
    assert collect_sorted_rows(quality_df, *METRIC_COLUMNS) == [
        compute_expected_metrics(*row) for row in read_table_rows(tables_dir(0.01))
    ]
    high_quality_ids = {
        doc_id
        for doc_id, quality, _ in read_table_rows(tables_dir(0.01), "labels")
        if quality
    }
    dropped_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            quality_df.filter("NOT kept AND NOT base_failed"), "doc_id"
        )
    }
    assert dropped_ids and not dropped_ids & high_quality_ids


def test_handles_edge_case_rows(spark):
    eight_words = "a b c d e f g h"
    rows = EDGE_CASE_ROWS + [
        (20, "x " * 9),
        (21, f"{eight_words} y {eight_words}"),
        (22, eight_words),
        (23, "a\n \na\r\n \na\n \n <|"),
    ]
    quality_df = evaluate_documents(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(quality_df, *METRIC_COLUMNS) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )
    assert collect_sorted_rows(quality_df.filter("kept"), "doc_id") == [
        (None,),
        (4,),
        (5,),
        (5,),
        (5,),
    ]


def test_host_verdict_uses_failure_rate_and_shrinks_small_samples_toward_prior(
    spark, no_broadcasts
):
    clean_text = generate_text(1)
    table_text = generate_text(2).replace(" ", " | ")
    page_counts = {
        "https://www.Spam.example/a": (10, 90),
        "tables": (199, 1),
        "tiny": (0, 1),
        "new": (1, 0),
        None: (1, 30),
    }
    page_counts |= {f"usual{n}": (45, 5) for n in range(12)}
    rows = [
        (0, text, "en", source)
        for source, (n_good, n_bad) in page_counts.items()
        for text in [clean_text] * n_good + [table_text] * n_bad
    ]
    quality_df = evaluate_documents(documents(spark, rows)).filter(
        "host IS NULL OR host NOT LIKE 'usual%'"
    )
    assert collect_sorted_rows(
        quality_df.select("host", "host_verdict", "style_failed", "kept").distinct()
    ) == [
        *[
            (None, "mixed", False, True),
            (None, "mixed", True, False),
            ("new", "mixed", False, True),
        ],
        *[
            ("spam.example", "rejected", False, False),
            ("spam.example", "rejected", True, False),
        ],
        *[
            ("tables", "trusted", False, True),
            ("tables", "trusted", True, True),
            ("tiny", "mixed", True, False),
        ],
    ]


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(0)
    sizes = rng.integers(2, 50, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 12, len(sizes))) / sizes
    assert fit_beta_prior(
        rates.mean(), rates.var(), np.mean(1 / sizes)
    ) == pytest.approx((3, 12), rel=0.1)


def test_handles_empty_input(no_docs):
    assert evaluate_documents(no_docs).collect() == []
