"""Search, summarize and redact text spans.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are in code points.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.corpus import (
    ROW_KEY,
    materialize_with_count,
    text_hash,
    wrap_rows_in_struct,
)
from playlog.operators.joins import lookup_join


def search_with_prefilter(
    texts: pa.Array, pattern: str, search: Callable[[list[str]], Iterable[list]]
) -> list[list]:
    """Return the spans in each text, running ``search`` only on texts that match ``pattern``.

    ``pattern`` must match every text in which ``search`` could find a span.
    """
    spans_by_text = [[] for _ in range(len(texts))]
    matched_indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    for index, spans in zip(
        matched_indices, search(texts.take(matched_indices).to_pylist()), strict=True
    ):
        spans_by_text[index] = spans
    return spans_by_text


def digest(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each row's ordered ``spans`` as a count per base kind, a hash of the base spans and a string of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def mask(text: str, spans: list[dict]) -> str:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Mask the ``spans`` from ``spans_df`` in each document, and recompute ``n_chars`` if that column exists.

    Only documents with spans are shuffled or passed to Python. The rest are returned unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(mask, texts.to_pylist(), spans.to_pylist()), pa.string())

    redactions = materialize_with_count(
        spans_df.filter("size(spans) > 0")
        .select(*ROW_KEY, "spans")
        .dropDuplicates(ROW_KEY)
    )
    keyed_docs = wrap_rows_in_struct(docs, "doc_id", text_hash())
    redaction_keys = redactions.join_side.select(ROW_KEY)
    redacted = (
        lookup_join(
            lookup_join(keyed_docs, redaction_keys, ROW_KEY, "left_semi"),
            redactions.rows,
            ROW_KEY,
        )
        .select(
            F.col("row").withField("text", mask_texts("row.text", "spans")).alias("row")
        )
        .select("row.*")
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        lookup_join(keyed_docs, redaction_keys, ROW_KEY, "left_anti")
        .select("row.*")
        .union(redacted)
    )
