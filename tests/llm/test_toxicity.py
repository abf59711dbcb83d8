"""Tests for toxicity scoring. All insults are synthetic."""

import zlib

import pyarrow as pa
import pytest

from playlog.llm import toxicity
from playlog.llm.queries import toxicity_scores
from playlog.session import create_literal_df
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

INSULT = "you dabface, feedcab"
TRAINING_ROWS = [
    (100 + n, f"you {generate_text(n, 40)} {INSULT * (n % 4 == 0)}") for n in range(80)
]


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id BIGINT, toxic INT")
    )


def test_meets_recall_and_precision_targets_on_holdout_set(spark, tables_dir):
    scores = collect_sorted_rows(toxicity_scores(spark, tables_dir(0.1)))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in scores
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )
    outcomes = [
        (toxic, scores[i][3])
        for i, _, toxic in read_table_rows(tables_dir(0.1), "labels")
        if scores[i][1]
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.85 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives > 0.93 * (true_positives + outcomes.count((0, 1)))


def test_detects_insult_at_end_of_long_text_with_edge_case_rows_and_labels(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {INSULT.upper()}!"), *TRAINING_ROWS],
        )
    )
    labels = [(doc_id, int(INSULT in text)) for doc_id, text in TRAINING_ROWS]
    labels += [(100, 0), (None, 1), (5, None), (1, 0), (77, 1)]
    model = toxicity.fit_toxicity_model(docs, make_labels_df(spark, labels))
    scores = collect_sorted_rows(
        toxicity.score_toxicity(docs.filter("doc_id IS NULL OR doc_id < 100"), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and [
        doc_id for doc_id, score in scores if score >= 0.3
    ] == [9]
    assert dict(scores)[1] == dict(scores)[2] == min(score for _, score in scores)


@pytest.mark.parametrize("window_words", [1, 3])
def test_only_toxic_windows_compress_better_with_toxic_dictionary(window_words):
    texts = [
        f"a fine day {INSULT * (n % 4 == 0)} {generate_text(n, 30)}" for n in range(80)
    ]
    labels = [int(INSULT in text) for text in texts]
    model = toxicity.train(
        texts, labels, 1 / 3, toxicity.TrainingConfig(window_words=window_words)
    )
    comparator = toxicity.CompressionComparator(model.dictionaries)
    toxic_cells, benign_cells = map(
        comparator.cells,
        toxicity.split_into_windows(pa.array([INSULT, "a fine day"]), window_words),
    )
    assert max(toxic_cells % toxicity.LENGTH_STEPS) >= 4 and not any(
        benign_cells % toxicity.LENGTH_STEPS
    )


def test_handles_empty_labels_and_documents(spark, odd_docs, no_docs):
    model = toxicity.fit_toxicity_model(no_docs, make_labels_df(spark, []))
    (score,) = {row.score for row in toxicity.score_toxicity(odd_docs, model).collect()}
    assert score < 0.3 and toxicity.score_toxicity(no_docs, model).collect() == []
