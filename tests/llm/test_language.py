"""Tests for language identification, including held-out accuracy and gradient checking."""

import zlib

import numpy as np
import pytest

from playlog.llm.byte_gru import Network, loss_and_gradient, pad_to_segments
from playlog.llm.language import TrainingConfig, fit_language_model, identify_languages
from playlog.llm.queries import document_languages
from tests.llm.texts import documents, generate_text, read_table_rows
from tests.support import collect_sorted_rows

FAST_TRAINING_CONFIG = TrainingConfig(steps_per_language=20)


def test_identifies_language_of_mislabelled_held_out_documents(
    spark, tables_dir, tmp_path
):
    rows = read_table_rows(tables_dir(0.01))
    held_out_ids = {row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 3 == 1}
    mislabelled = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang, *_ in rows
    ]
    documents(spark, mislabelled).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_sorted_rows(document_languages(spark, str(tmp_path)))
    assert {
        doc_id for doc_id, is_held_out, _, _ in predictions if is_held_out
    } == held_out_ids
    assert (
        np.mean([predictions[doc_id][2] == rows[doc_id][2] for doc_id in held_out_ids])
        > 0.98
    )
    assert all(lang != "xx" and 0 <= score <= 1 for _, _, lang, score in predictions)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*[weights.astype(float) for weights in Network.random(3, 4, rng)])
    segments = np.frombuffer(
        pad_to_segments(generate_text(0, 15).encode()), np.uint8
    ).reshape(2, -1)
    labels = np.array([2, 0])
    for field, gradient in zip(
        Network._fields, loss_and_gradient(network, segments, labels)[1], strict=True
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        perturbed_networks = (
            network._replace(**{field: getattr(network, field) + step})
            for step in (delta, -delta)
        )
        loss_plus, loss_minus = (
            loss_and_gradient(perturbed, segments, labels)[0]
            for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-4
        )


def test_prediction_uses_full_text(spark):
    alphabets = {"one": "abcde", "two": "vwxyé"}
    rows = [
        (n, generate_text(n, 40, alphabet), lang)
        for n in range(10)
        for lang, alphabet in alphabets.items()
    ]
    model = fit_language_model(documents(spark, rows), FAST_TRAINING_CONFIG)
    mixed_text = f"{generate_text(1, 10_000, alphabets['one'])} {generate_text(2, 30_000, alphabets['two'])}"
    ((_, lang, score),) = collect_sorted_rows(
        identify_languages(documents(spark, [mixed_text]), model)
    )
    assert lang == "two" and score == pytest.approx(0.77, abs=0.05)


def test_handles_edge_case_rows(spark, odd_docs):
    model = fit_language_model(odd_docs, FAST_TRAINING_CONFIG)
    predictions = collect_sorted_rows(
        identify_languages(
            odd_docs.unionByName(documents(spark, [(9, "12 + ½ 😀")]), True), model
        )
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(i, 0) for i in (None, 1, 2, 3, 9)]
    assert [lang for doc_id, lang, _ in predictions if doc_id in (4, 5)] == ["en"] * 4


def test_handles_empty_training_and_inference_input(spark, no_docs):
    model = fit_language_model(no_docs)
    assert identify_languages(no_docs, model).collect() == []
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["some text"]), model)
    ) == [(0, "und", 0)]
