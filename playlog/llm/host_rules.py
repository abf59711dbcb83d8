"""Rule-based quality filtering with per-host verdicts.

Each document is checked against a few rules, and failures are counted per host. A host's failure rate is smoothed
towards a beta prior fitted to all hosts, so that a small site is not rejected or trusted based on a few pages. The
smoothed rate determines the host's verdict, which controls how its documents are filtered.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.batches import map_texts
from playlog.llm.corpus import (
    materialize_with_count,
    text_hash,
    text_or_empty,
    anti_join_null_safe,
)
from playlog.llm.words import Hashes, to_utf8_bytes, hash_windows, hash_words
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.storage.scratch import materialize, materialize_measured

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

# Failing a base rule makes a document unusable on any host. Style rules can wrongly flag tables, code and lyrics.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
STYLE_RULES = {
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeats_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTHS = (4.0, 1000.0)


@dataclass(frozen=True)
class HostThresholds:
    """Thresholds on the smoothed failure rate that determine a host's verdict."""

    trusted_below: float = 0.02
    rejected_above: float = 0.5


def host() -> Column:
    """Return the domain of ``source``, or ``source`` itself if it is not a URL, lowercased and without ``www.``."""
    domain = F.coalesce(
        F.try_parse_url(F.col("source").cast("string"), F.lit("HOST")), "source"
    )
    return F.regexp_replace(F.lower(domain), r"^www\.", "").alias("host")


def evaluate_documents(
    docs: DataFrame, thresholds: HostThresholds = HostThresholds()
) -> DataFrame:
    """Return each document's metrics, failed rules, host failure rate, host verdict and ``kept`` flag.

    Documents that fail a base rule are never kept. The rest are dropped on a ``rejected`` host, kept on a ``trusted``
    host, and kept on a ``mixed`` host only if they also pass the style rules. Documents without a ``source`` have no
    host and are treated as mixed. A null or empty text has no words and is too short. Duplicate rows each count.
    """
    metrics = materialize(
        map_texts(
            docs.select("doc_id", text_hash(), host(), text_or_empty()),
            measure,
            METRICS_SCHEMA,
        )
    )
    rule_results = metrics.withColumns(
        {name: F.expr(rule) for name, rule in (BASE_RULES | STYLE_RULES).items()}
    ).selectExpr(
        "*",
        f"{' OR '.join(BASE_RULES)} AS base_failed",
        f"{' OR '.join(STYLE_RULES)} AS style_failed",
    )
    hosts = materialize_with_count(
        evaluate_hosts(rule_results, thresholds).select(
            "host", "host_failure_rate", "host_verdict"
        )
    )
    passes_host_filter = "CASE host_verdict WHEN 'trusted' THEN true WHEN 'mixed' THEN NOT style_failed ELSE false END"
    return (
        lookup_join(rule_results, hosts.join_side, ["host"], "left")
        .fillna({"host_verdict": "mixed"})
        .selectExpr("*", f"NOT base_failed AND {passes_host_filter} AS kept")
    )


def drop_rejected(
    docs: DataFrame, thresholds: HostThresholds = HostThresholds()
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` marks as ``kept``."""
    return anti_join_null_safe(
        docs,
        evaluate_documents(docs, thresholds).filter("NOT kept"),
        "doc_id",
        text_hash(),
        host(),
    )


def evaluate_hosts(
    rule_results: DataFrame, thresholds: HostThresholds = HostThresholds()
) -> DataFrame:
    """Aggregate ``evaluate_documents`` rows into each host's failures per rule, smoothed failure rate and verdict."""
    failure_counts = {
        f"n_{rule}": f"count_if({rule})" for rule in BASE_RULES | STYLE_RULES
    }
    hosts, moments = materialize_measured(
        aggregate(
            rule_results.filter("host IS NOT NULL"),
            ["host"],
            n_documents="count(*)",
            n_failed="count_if(base_failed OR style_failed)",
            **failure_counts,
        ),
        mean="coalesce(avg(n_failed / n_documents), 0)",
        variance="coalesce(var_samp(n_failed / n_documents), 0)",
        noise="coalesce(avg(1 / n_documents), 1)",
    )
    alpha, beta = fit_beta_prior(**moments)
    rate = F.round(
        (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta), 9
    )
    verdict = F.when(rate > thresholds.rejected_above, "rejected").when(
        rate < thresholds.trusted_below, "trusted"
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_verdict": verdict.otherwise("mixed")}
    )


def fit_beta_prior(mean: float, variance: float, noise: float) -> tuple[float, float]:
    """Estimate (alpha, beta) for the hosts' true failure rates from the mean and variance of the observed rates.

    ``noise`` is the mean of ``1 / n_documents`` across hosts: the fraction of the maximum possible variance that
    sampling alone would cause. The more variance there is beyond that, the more hosts differ and the weaker the prior.
    """
    min_strength, max_strength = PRIOR_STRENGTHS
    max_variance = mean * (1 - mean)
    excess = variance - max_variance * noise
    strength = (
        min(max(max_variance * (1 - noise) / excess - 1, min_strength), max_strength)
        if excess > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def measure(texts: pa.Array) -> tuple:
    """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
    words = hash_words(texts)
    encoded = to_utf8_bytes(texts)
    whitespace_counts = [
        len(text) - len(text.translate(None, b" \t\n\v\f\r")) for text in encoded
    ]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    return (
        words.counts(),
        pc.utf8_length(texts).to_numpy() - np.array(whitespace_counts, np.int64),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_words_in_repeated_ngrams(words),
        [len(lines) for lines in lines_per_text],
    )


def _count_words_in_repeated_ngrams(words: Hashes) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    ngrams = hash_windows(words, REPEAT_WINDOW)
    word_counts = np.zeros(len(words.bounds) - 1, np.int64)
    for text_index in np.flatnonzero(ngrams.counts() > 1):
        hashes = ngrams.values[
            ngrams.bounds[text_index] : ngrams.bounds[text_index + 1]
        ]
        sorted_hashes = np.sort(hashes)
        repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if len(repeated):
            starts = np.flatnonzero(np.isin(hashes, repeated))
            word_counts[text_index] = (
                REPEAT_WINDOW + np.minimum(np.diff(starts), REPEAT_WINDOW).sum()
            )
    return word_counts
