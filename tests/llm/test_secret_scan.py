"""Tests for secret detection, ownership classification and redaction. All credentials are synthetic."""

import hashlib
import re

import pyarrow as pa

from playlog.llm.queries import secret_spans
from playlog.llm.secret_scan import (
    BASE_KINDS,
    _scan_candidates,
    find_secrets,
    redact_secrets,
)
from playlog.llm.spans import digest
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
OWN_KEY = "ghp_" + "q7Zt2Kx9Lm4Wv8Rn3Jy6"
COPIED_KEY = "ghp_" + "h5Np8Gs2Yw7Uk3Tz9Qm4"


def compute_expected_scan_result(doc_id, text, *_):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_SECRET_RULES]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_matches_reference_on_shared_documents(spark, tables_dir):
    expected = [
        compute_expected_scan_result(*row) for row in read_table_rows(tables_dir(0.01))
    ]
    assert collect_sorted_rows(
        secret_spans(spark, tables_dir(0.01)).drop("spans")
    ) == expected and any(row[1] for row in expected)


def test_handles_edge_case_rows_and_borderline_matches(spark):
    texts = [
        "😀 API_KEY' : \"abc.de",
        "token=short token=token=x",
        "ſecret=abcdefg toKen=abcdefg",
        "passwd:\tabcdef",
    ]
    texts += [
        f"{'a' * 23} x{'0f' * 12}",
        f"AKIA{'Z' * 15} AKIAAKIA{'7' * 12}",
        f"{LONG_TEXT} secret={'c0' * 20}",
    ]
    rows = EDGE_CASE_ROWS + [
        (doc_id, text) for doc_id in (None, 20, 20) for text in texts
    ]
    result_df = digest(
        find_secrets(with_clashing_columns(documents(spark, rows))), list(BASE_KINDS)
    )
    assert collect_sorted_rows(result_df.drop("spans")) == sort_rows(
        compute_expected_scan_result(*row) for row in rows
    )


def test_classifies_single_owner_key_as_live_and_widely_shared_key_as_example(
    spark, no_broadcasts
):
    rows = [(n, f"use {OWN_KEY}", "en", "one owner") for n in range(8)]
    rows += [
        (n, f"use {COPIED_KEY} or token={COPIED_KEY}", "en", f"owner {n}")
        for n in range(10, 16)
    ]
    rows += [(20, "password = changeme", "en", None)]
    spans_df = find_secrets(documents(spark, rows)).selectExpr("inline(spans)")
    assert collect_sorted_rows(
        spans_df.groupBy(
            "kind", "start", "status", "n_owners", "n_repositories"
        ).count()
    ) == [
        ("assign", 0, "weak", 1, 1, 1),
        ("assign", 32, "example", 6, 6, 6),
        ("vendor", 4, "live", 1, 8, 8),
    ]


def test_detects_each_broad_kind_and_does_not_flag_plain_words_as_live():
    random_token = OWN_KEY[4:] + COPIED_KEY[4:]
    expected_by_text = {
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_token}\n-----END": (
            "private_key",
            True,
        ),
        f"eyJhb.eyJzd.{random_token}": ("web_token", True),
        "db://admin:x7Kq2mZ9p@host.invalid": ("url_password", True),
        random_token: ("random", True),
        "a/rather/long/path/to/some_deeply_nested/module": ("random", False),
    }
    (candidates,) = _scan_candidates(pa.array(list(expected_by_text)))
    assert [(candidate[2], candidate[-1]) for (candidate,) in candidates] == list(
        expected_by_text.values()
    )


def test_redaction_masks_only_secret_values(spark):
    secret_text = f'é token = "{"5e" * 15}" and {OWN_KEY}.'
    docs = with_clashing_columns(
        documents(
            spark, [(1, secret_text), (1, secret_text), (1, "clean"), (None, None)]
        )
    )
    redacted_df = redact_secrets(docs.selectExpr("*", "7L AS n_chars"))
    masked_text = 'é token = "[ASSIGN]" and [VENDOR].'
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        (None, 7),
        ("clean", 7),
        *[(masked_text, len(masked_text))] * 2,
    ]
    assert {row[4:-1] for row in redacted_df.collect()} == {tuple(CONFLICTING_COLUMNS)}


def test_empty_input_returns_no_rows(no_docs):
    assert find_secrets(no_docs).collect() == []
