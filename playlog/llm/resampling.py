"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed word unigrams and bigrams. A document's importance
weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, in proportion to their weights.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.batches import count_hash_buckets, map_texts
from playlog.llm.corpus import text_or_empty
from playlog.llm.ranks import kth_largest
from playlog.llm.words import PUNCTUATION_BYTE_CLASSES, Hashes, hash_windows, hash_words
from playlog.storage.scratch import materialize_measured


def hash_ngrams(texts: pa.Array, num_buckets: int) -> list[Hashes]:
    """Return the hash buckets of unigrams and of bigrams. Tokens are lowercased words and runs of punctuation."""
    unigrams = hash_words(pc.utf8_lower(texts), PUNCTUATION_BYTE_CLASSES)
    return [
        Hashes(
            (ngrams.values >> np.uint64(32)).view(np.int64) * num_buckets >> 32,
            ngrams.bounds,
        )
        for ngrams in (unigrams, hash_windows(unigrams, 2))
    ]


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = 10_000,
    prior_per_slot: float = 10.0,
) -> np.ndarray:
    """Estimate ln(target probability / raw probability) for each hash bucket from all documents in both tables.

    To stabilize estimates for a small target corpus, the target model is smoothed towards the raw distribution with
    an average of ``prior_per_slot`` pseudocounts per bucket. An empty target therefore weights all documents equally.
    """

    def hash_to_buckets(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [ngrams.values for ngrams in hash_ngrams(texts, num_buckets)]
        )

    raw_counts = count_hash_buckets(raw, hash_to_buckets, num_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        count_hash_buckets(target, hash_to_buckets, num_buckets)
        + prior_per_slot * num_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Return (doc_id, n_ngrams, log_weight, priority, kept) per document, marking the top ``fraction`` by priority as kept.

    The noise is derived from a hash of the seed, ID and text, so it is deterministic across reruns and task retries.
    Duplicate rows therefore tie, and all rows tied at the threshold are kept. Null and empty texts have a log weight of 0.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to keep must be from 0 to 1, not {fraction}")

    def score_batch(texts: pa.Array) -> tuple:
        ngrams_by_order = hash_ngrams(texts, len(log_ratios))
        return (
            sum(ngrams.counts() for ngrams in ngrams_by_order),
            sum(
                np.bincount(ngrams.owners(), log_ratios[ngrams.values], len(texts))
                for ngrams in ngrams_by_order
            ),
        )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2**52
    docs_with_noise = docs.select(
        "doc_id", (-F.log(-F.log(uniform))).alias("noise"), text_or_empty()
    )
    scored_docs, metrics = materialize_measured(
        map_texts(
            docs_with_noise, score_batch, "n_ngrams long, log_weight double"
        ).selectExpr(
            "doc_id", "n_ngrams", "log_weight", "log_weight + noise AS priority"
        ),
        size="count(*)",
    )
    sample_size = round(fraction * metrics["size"])
    threshold = (
        kth_largest(scored_docs, "priority", metrics["size"], sample_size)
        if sample_size
        else math.inf
    )
    return scored_docs.withColumn("kept", F.col("priority") >= threshold)
