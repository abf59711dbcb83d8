"""Tests for PII detection and redaction. All names, addresses and numbers here are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlog.llm import span_crf
from playlog.llm.personal_data import (
    default_model,
    find_personal_data,
    find_pattern_spans,
    redact_personal_data,
    predict_spans,
)
from playlog.llm.personal_examples import generate_synthetic_examples
from playlog.llm.queries import personal_data_spans
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(
        d * (1 + i % 2) - 9 * (i % 2 and d > 4) for i, d in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def enumerate_segmentations(scores, transitions, start=0, prev_label=0):
    """Yield ``(score, spans)`` for every segmentation of the tokens from ``start`` onward."""
    if start == len(scores):
        yield transitions[prev_label, 0], []
        return
    for length, label in np.argwhere(
        np.isfinite(scores[start, : len(scores) - start])
    ) + [1, 0]:
        for suffix_score, suffix_spans in enumerate_segmentations(
            scores, transitions, start + length, label
        ):
            current_spans = [(start, start + length, label)] if label else []
            yield transitions[prev_label, label] + scores[
                start, length - 1, label
            ] + suffix_score, current_spans + suffix_spans


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@@..+- (é1", "b.c", "255", "0256", "1.2", "42424242", "0000"]
        ),
        max_size=25,
    )
)
def test_guarded_patterns_match_reference_patterns(parts):
    assert list(find_pattern_spans("".join(parts))) == find_expected_pii_spans(
        "".join(parts)
    )


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1.5, (7, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, :, 0], transitions[0, 0] = [0, -np.inf, -np.inf], 0
    scores[:, :, 1:][np.add.outer(range(7), range(3)) >= 6] = -np.inf
    segmentations = list(enumerate_segmentations(scores, transitions))

    viable_indices = np.argwhere(
        span_crf.viable_span_mask(scores[:, :, 1:], transitions)
    )
    spans = [
        (
            start,
            start + length_index + 1,
            kind + 1,
            scores[start, length_index, kind + 1],
        )
        for start, length_index, kind in viable_indices
    ]
    assert span_crf.decode(spans, transitions) == max(segmentations)[1]
    normalizer = sum(np.exp(score) for score, _ in segmentations)
    expected = (
        sum(
            np.exp(score)
            for score, segmentation in segmentations
            if (2, 4, 1) in segmentation
        )
        / normalizer
    )
    assert span_crf.compute_marginals(scores[None], transitions)[0][
        0, 2, 1, 1
    ] == pytest.approx(expected)


def test_predicts_exact_span_boundaries_and_labels_on_held_out_sentences():
    texts, ground_truth = zip(*generate_synthetic_examples(600, seed=1), strict=True)
    predictions = predict_spans(default_model(), list(texts))
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, ground_truth, strict=True)
    )
    assert true_positives > 0.97 * max(
        sum(map(len, predictions)), sum(map(len, ground_truth))
    )


def test_shared_corpus_spans_match_reference_and_clean_docs_have_none(
    spark, tables_dir
):
    actual = collect_sorted_rows(personal_data_spans(spark, tables_dir(0.01)))
    for (doc_id, text, *_), row in zip(
        read_table_rows(tables_dir(0.01)), actual, strict=True
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(
                find_expected_pii_spans(text), key=lambda span: span[1]
            )
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row[-1].split(","))
        assert not row[-1] or re.search(r"@|[0-9]{4}|[0-9]\.[0-9]+\.[0-9]", text)


def test_redacts_model_detected_pii_and_preserves_edge_case_rows(spark):
    redactions = {
        "Just ask Dr. Orla Venn or call (415) 555-0132 today.": "Just ask Dr. [CRF_NAME] or call [CRF_PHONE] today.",
        "😀 write to ovenn [at] example [dot] org soon": "😀 write to [CRF_EMAIL] soon",
        "They live at 12 Alder Street now": "They live at [CRF_ADDRESS] now",
        "I was born on 3 May 1971.": "I was born on [CRF_BIRTH_DATE].",
        f"{LONG_TEXT} a@b.example": f"{LONG_TEXT} [EMAIL]",
    }
    clean_rows = EDGE_CASE_ROWS + [(30, "Version 2.0 sold 1,200 copies in 1999.")]
    clean_rows += [(31, "x" * 300_000 + " @"), (32, "7" * 9_000)]
    docs = with_clashing_columns(
        documents(spark, clean_rows + [(None, text) for text in redactions])
    )
    expected = [row[:2] for row in clean_rows] + [
        (None, text) for text in redactions.values()
    ]
    assert collect_sorted_rows(
        redact_personal_data(docs), "doc_id", "text"
    ) == sort_rows(expected)


def test_handles_empty_input(no_docs):
    assert find_personal_data(no_docs).collect() == []
