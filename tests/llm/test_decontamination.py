"""Tests comparing positional index matching with a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from playlog.llm.decontamination import (
    build_benchmark_windows,
    build_contamination_report,
    find_matches,
    build_inverted_index,
)
from playlog.llm.queries import benchmark_contamination
from playlog.session import create_literal_df
from playlog.storage.scratch import materialize
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def find_contamination_brute_force(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


def test_shared_corpus_contamination_matches_brute_force(spark, tables_dir):
    data_dir = tables_dir(0.01)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in find_contamination_brute_force(
            read_table_rows(data_dir), read_table_rows(data_dir, "benchmark")
        )
    ]
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, data_dir).drop("n_near_items")
        )
        == expected
    )
    assert any(row[-1] for row in expected)


def test_splits_words_only_on_ascii_punctuation_spaces_and_control_chars(spark):
    text = "".join(
        f"x{chr(code_point)}"
        for code_point in [*range(0x180), 0x2028, 0x3000, 0xFFFF, 0x1F600]
    )
    assert collect_sorted_rows(
        build_inverted_index(documents(spark, [text])), "position", "term"
    ) == list(enumerate([*tokenize(text), ""]))


def test_handles_edge_case_rows_and_benchmark_items(spark, no_broadcasts):
    items = [
        (10, LONG_TEXT[-200:]),
        (9, LONG_TEXT[-150:]),
        (9, generate_text(5)),
        (None, generate_text(7)),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Short, ONE"), (6, "la " * 12), (7, "É"), (8, "never said")]
    rows = EDGE_CASE_ROWS + [
        (20, "a short_one; short é"),
        (21, "la " * 500),
        (22, "la " * 9),
    ]
    docs, benchmark = map(
        with_clashing_columns, (documents(spark, rows), make_benchmark_df(spark, items))
    )
    report = build_contamination_report(docs, benchmark)
    assert collect_sorted_rows(
        report, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(find_contamination_brute_force(rows, items))


def test_proximity_search_matches_brute_force_without_python_udfs(spark):
    rng, window = random.Random(0), list("abcda")
    texts = [rng.choices("aaabbcddeeff", k=150) for _ in range(8)] + [window]
    counts = Counter(word for words in texts for word in words)
    anchor = min(range(5), key=lambda offset: counts[window[offset]])
    expected = [
        (doc_id, start, words[max(start, 0) : start + 5] == window)
        for doc_id, words in enumerate(texts)
        for start in (
            position - anchor
            for position, word in enumerate(words)
            if word == window[anchor]
        )
        if all(
            term in words[max(0, start + i - 1) : max(0, start + i + 2)]
            for i, term in enumerate(window)
        )
    ]
    index = materialize(
        build_inverted_index(documents(spark, list(map(" ".join, texts))))
    )
    matches = find_matches(
        index,
        build_benchmark_windows(make_benchmark_df(spark, [(1, " ".join(window))])),
        slop=1,
    )
    assert collect_sorted_rows(matches, "doc_id", "start", "exact") == expected and {
        row[2] for row in expected
    } == {True, False}
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(matches)
    )


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        build_contamination_report(
            no_docs, make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    report = build_contamination_report(
        documents(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(report, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
