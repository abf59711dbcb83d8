"""Tests for the corpus pipeline and its stages. The credential used here is fake."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playlog.llm.queries import TOKENIZER
from playlog.llm.tokenizing import resolve_tokenizer_path
from playlog.session import create_literal_df
from playlog.storage.scratch import materialize
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = generate_text("question", 12)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_literal_df(
        spark, [(1, QUESTION)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    injected_texts = [
        generate_text(10, 400),
        replace_words(generate_text(10, 400), 200),
        f"{generate_text(12)} {QUESTION}",
        f"{generate_text(13)} token=k3j9x7q2z",
    ]
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS + list(enumerate(injected_texts, 10)))
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
        assert docs.dtypes == input_dtypes
    retained_ids = [None, 4, 5, 5, 10, 13]
    assert ids_per_stage == [
        [None, 4, 5, 5, 5, 10, 11, 12, 13],
        [None, 4, 5, 5, 10, 12, 13],
        retained_ids,
        retained_ids,
    ]
    assert tuple(docs.filter("doc_id = 13").first()) == (
        13,
        f"{generate_text(13)} token=[ASSIGN]",
        None,
        None,
        *CONFLICTING_COLUMNS,
    )
    pieces = STAGES["packing"](spark, docs, data_dir)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(pieces.filter("start = 0"), "doc_id")
    ] == retained_ids


@pytest.mark.parametrize("name", ["decontamination", "secret_scan"])
def test_edge_case_rows_without_matches_are_unchanged(spark, odd_docs, data_dir, name):
    assert collect_sorted_rows(
        STAGES[name](spark, odd_docs, data_dir)
    ) == collect_sorted_rows(odd_docs)


def test_deduplicates_empty_texts_and_identical_rows(spark, odd_docs, data_dir):
    deduplicated = collect_sorted_rows(
        STAGES["near_dedup"](spark, odd_docs, data_dir),
        "doc_id",
        "text",
        "lang",
        "source",
    )
    assert deduplicated == sort_rows(EDGE_CASE_ROWS[i] for i in (0, 3, 4, 6, 7, 9))


def test_handles_empty_input(spark, no_docs, data_dir):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, data_dir)
    assert (pieces.collect(), pieces.columns[:4]) == (
        [],
        ["doc_id", "start", "length", "ids_crc32"],
    )


def test_cli_writes_token_ids_of_retained_documents(spark, data_dir, capsys):
    texts = [
        generate_text(1),
        generate_text(1),
        "too short",
        f"{generate_text(2)} {QUESTION}",
        generate_text(3),
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/out"])
    assert [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()] == [
        4,
        3,
        2,
        2,
        2,
        1,
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for text in (generate_text(1), generate_text(3))
    ]
    sequence = spark.read.parquet(f"{data_dir}/out/sequences.parquet").first()
    pieces = np.split(
        np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens], sequence.offsets[1:]
    )
    assert sorted(piece.tolist() for piece in pieces) == sorted(expected)


def test_build_resumes_after_failure_and_reruns_on_new_input(
    spark, data_dir, monkeypatch
):
    stage_calls = []

    def make_spy_stage(name):
        def stage(spark, docs, data_dir):
            stage_calls.append(name)
            return (
                docs.filter("raise_error('stopped') IS NULL")
                if stage_calls == ["first", "second"]
                else docs
            )

        return name, stage

    def build():
        return corpus_pipeline.build_sequences(spark, data_dir, f"{data_dir}/out")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_spy_stage("first"), make_spy_stage("second"), corpus_pipeline.STAGES[-1]],
    )
    documents(spark, [generate_text(1)]).write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        build()
    assert build() == build() == {"first": 1, "second": 1, "pieces": 1, "sequences": 1}
    assert stage_calls == ["first", "second", "second"]

    documents(spark, [(7, generate_text(2))]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert build() == {"first": 2, "second": 2, "pieces": 2, "sequences": 1}
