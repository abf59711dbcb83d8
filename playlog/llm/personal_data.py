"""Detect personally identifiable information (PII) with regex patterns and a semi-Markov CRF.

Regexes handle the standard formats. The CRF scores whole candidate spans and jointly predicts their boundaries and
kinds. It covers cases no single regex can: local phone formats, obfuscated email addresses, national IDs, bank
accounts, birth dates, street addresses and names preceded by a title or other cue.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlog.llm import span_crf
from playlog.llm.batches import map_texts
from playlog.llm.corpus import text_hash, text_or_empty
from playlog.llm.personal_examples import LabelledExample, generate_synthetic_examples
from playlog.llm.span_features import PREFILTER_PATTERN, TokenBatch, luhn_sum
from playlog.llm.spans import redact, search_with_prefilter

Span = tuple[str, int, int]

DEFAULT_EXAMPLES = 3000
# Maps each kind to its regex and the characters that cannot directly precede a leftmost match. These become a
# negative lookbehind, which stops the search from restarting at every character of a long run.
BASE_KINDS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "[A-Za-z0-9._%+-]",
    ),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", "[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])+", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", None),
}
PATTERNS = {
    kind: (
        re.compile(pattern),
        re.compile(f"(?<!{lookbehind}){pattern}" if lookbehind else pattern),
    )
    for kind, (pattern, lookbehind) in BASE_KINDS.items()
}


class SpanModel(NamedTuple):
    kinds: list[str]
    weights: span_crf.Weights


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each document's PII ``spans``, sorted by start and then kind (base kinds first, in their listed order).

    A span is ``learned`` if the model predicted it and regex matches do not fully cover it. Model kinds are prefixed
    with ``crf_``. Texts without PII, including null and empty texts, get an empty array.
    """
    kinds, weights = model or default_model()
    weights_bc = docs.sparkSession.sparkContext.broadcast(tuple(weights))

    def detect_spans(texts: list[str]) -> Iterator[list]:
        for text, preds in zip(
            texts,
            predict_spans(SpanModel(kinds, span_crf.Weights(*weights_bc.value)), texts),
            strict=True,
        ):
            spans, covered = [], bytearray(len(text))
            for kind, start, end in find_pattern_spans(text):
                spans.append((kind, start, end, False))
                covered[start:end] = b"\1" * (end - start)
            spans += [
                (f"crf_{kind}", start, end, True)
                for kind, start, end in preds
                if 0 in covered[start:end]
            ]
            yield sorted(spans, key=lambda span: span[1])

    def scan_batch(texts: pa.Array) -> list:
        return [search_with_prefilter(texts, PREFILTER_PATTERN, detect_spans)]

    schema = "spans array<struct<kind string, start long, `end` long, learned boolean>>"
    return map_texts(
        docs.select("doc_id", text_hash(), text_or_empty()), scan_batch, schema
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return all documents with each ``find_personal_data`` span replaced by a placeholder such as ``[EMAIL]``."""
    return redact(docs, find_personal_data(docs, model))


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches that pass validation, one kind at a time."""
    for kind, (pattern, lookbehind_pattern) in PATTERNS.items():
        pos = 0
        while match := pattern.match(text, pos) or lookbehind_pattern.search(text, pos):
            pos = match.end()
            if _is_valid(kind, match[0]):
                yield kind, *match.span()


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def predict_spans(model: SpanModel, texts: list[str]) -> list[list[Span]]:
    """Return the spans of the highest-scoring labelling for each text."""
    tokens, scored_spans = TokenBatch(texts), []
    for starts, ends in tokens.candidates():
        scores = model.weights.score(tokens.features(starts, ends))
        span_idx, kind_idx = np.nonzero(
            span_crf.viable_span_mask(scores, model.weights.transitions)
        )
        columns = (
            starts[span_idx],
            ends[span_idx],
            kind_idx + 1,
            scores[span_idx, kind_idx],
        )
        scored_spans += zip(*[column.tolist() for column in columns], strict=True)
    predictions: list[list[Span]] = [[] for _ in texts]
    for start, end, label in span_crf.decode(scored_spans, model.weights.transitions):
        char_offsets = int(tokens.starts[start]), int(tokens.ends[end - 1])
        predictions[tokens.owners[start]].append(
            (model.kinds[label - 1], *char_offsets)
        )
    return predictions


def fit_span_model(labelled_examples: Iterable[LabelledExample]) -> SpanModel:
    """Train the CRF on sentences labelled with (kind, start, end) spans. Spans that match no candidate are ignored."""
    texts, gold_spans = zip(*labelled_examples, strict=True)
    kinds = sorted({kind for spans in gold_spans for kind, _, _ in spans})
    gold_labels = {
        (i, start, end): kinds.index(kind) + 1
        for i, spans in enumerate(gold_spans)
        for kind, start, end in spans
    }
    tokens = TokenBatch(list(texts))
    blocks = [
        (*block, tokens.features(*block).astype(np.int32))
        for block in tokens.candidates()
    ]
    starts, ends, feature_buckets = map(np.concatenate, zip(*blocks, strict=True))
    text_indices = tokens.owners[starts]
    span_keys = zip(
        text_indices.tolist(),
        tokens.starts[starts].tolist(),
        tokens.ends[ends - 1].tolist(),
        strict=True,
    )
    labels = np.array([gold_labels.get(key, span_crf.OUTSIDE) for key in span_keys])
    examples = []
    for idx in np.split(
        np.arange(len(starts)), np.flatnonzero(np.diff(text_indices)) + 1
    ):
        offset = starts[idx[0]]
        length = ends[idx].max() - offset
        examples.append(
            span_crf.Example(
                length,
                starts[idx] - offset,
                ends[idx] - offset,
                feature_buckets[idx],
                labels[idx],
            )
        )
    return SpanModel(kinds, span_crf.train(examples, len(kinds)))


@cache
def default_model() -> SpanModel:
    """Return a model trained on ``DEFAULT_EXAMPLES`` synthetic sentences. Takes a few seconds, once per process."""
    return fit_span_model(generate_synthetic_examples(DEFAULT_EXAMPLES))
