"""Language identification with a byte-level recurrent network whose predictions are averaged per document."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.batches import map_texts
from playlog.llm.byte_gru import (
    PADDING,
    SEGMENT_BYTES,
    Network,
    predict_byte_probabilities,
    pad_to_segments,
    train,
)
from playlog.llm.corpus import sample_per_label, text_or_empty
from playlog.llm.words import to_utf8_bytes

UNDETERMINED = "und"
SEGMENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses one excerpt from each of up to ``texts_per_language`` documents per language."""

    texts_per_language: int = 1000
    excerpt_chars: int = 1024
    hidden_units: int = 12
    steps_per_language: int = 60


class LanguageModel(NamedTuple):
    languages: list[str]
    network: Network | None


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded sample, skipping rows that are missing either."""
    num_offsets = f"greatest(1, length(text) - {config.excerpt_chars} + 1)"
    excerpt = F.expr(
        f"substring(text, int(1 + pmod(draw, {num_offsets})), {config.excerpt_chars})"
    )
    labelled = docs.select(
        F.col("lang").cast("string").alias("label"), text_or_empty()
    ).filter("label IS NOT NULL")
    texts: dict[str, list[bytes]] = {}
    for row in sample_per_label(labelled, config.texts_per_language, excerpt):
        if row.text:
            texts.setdefault(row.label, []).append(row.text.encode())
    if not texts:
        return LanguageModel([], None)
    languages = sorted(texts)
    steps = config.steps_per_language * len(languages)
    return LanguageModel(
        languages,
        train([texts[language] for language in languages], config.hidden_units, steps),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score), where score is the predicted language's mean probability over all bytes.

    Texts are processed in segments, each bidirectionally. Ties are broken alphabetically. A text that is null or
    has no letters is labelled ``und`` with score 0, as is every text if the model had no training data.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> tuple:
        if model.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = predict_language_probabilities(model.network, texts)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return labels[np.where(has_letters, scores.argmax(axis=1), -1)], np.where(
            has_letters, scores.max(axis=1), 0
        )

    return map_texts(
        docs.select("doc_id", text_or_empty()),
        predict_batch,
        "lang_pred string, score double",
    )


def predict_language_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return mean per-byte probabilities with shape (texts, languages). Empty texts get all zeros."""
    padded = [pad_to_segments(text) for text in to_utf8_bytes(texts)]
    segments = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, SEGMENT_BYTES)
    text_indices = np.repeat(
        np.arange(len(padded)), [len(text) // SEGMENT_BYTES for text in padded]
    )
    totals = np.zeros((len(padded), network.to_labels.shape[1]))
    for start in range(0, len(segments), SEGMENT_BATCH_SIZE):
        batch_slice = slice(start, start + SEGMENT_BATCH_SIZE)
        probabilities = predict_byte_probabilities(network, segments[batch_slice])
        probabilities *= np.ascontiguousarray(
            segments[batch_slice].T != PADDING, np.float32
        )[:, None]
        np.add.at(totals, text_indices[batch_slice], probabilities.sum(axis=0).T)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
