"""Clusters near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

1. Count document frequencies over the whole corpus in a fixed-size hash table.
2. Compute each text's signature by consistent weighted sampling and split it into LSH bands. Identical texts are
   deduplicated for the remaining steps.
3. Verify each text in an LSH bucket against the bucket's most representative text, and cluster the matches by
   connected components. This makes the cost of a bucket linear in its size rather than quadratic.
4. A bucket that still spans multiple clusters may contain more matches. Apply an exact prefix filter to its texts,
   which pairs only texts from different clusters that could reach the threshold, and verify those pairs too.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from playlog.llm import weighted_minhash as minhash
from playlog.llm.batches import count_hash_buckets, map_texts, split_batches
from playlog.llm.corpus import (
    materialize_with_count,
    text_key,
    text_or_empty,
    anti_join_null_safe,
    wrap_rows_in_struct,
)
from playlog.operators.graph import connected_components
from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import fan_out_join, lookup_join
from playlog.storage.scratch import materialize

FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    The default bands have a false negative rate of 1 in 20,000 at the threshold and 1 in two million at 0.85.
    ``idf_smoothing`` is the fraction of documents added to each shingle's frequency. Shingles far rarer than that get
    similar weights, so only boilerplate is down-weighted, and having many duplicates does not lower a text's
    similarity to them.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    idf_smoothing: float = 0.01


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, text_key, class_id, class_size, kept) for each document, clustering matches transitively.

    ``class_id`` is the smallest doc_id in the cluster, and null only if all its ids are null. That document is
    ``kept``, with ties broken by the smallest text key. Null and empty texts are duplicates of each other. Duplicate
    rows each count and get the same result.
    """
    texts = docs.select("doc_id", text_key(), text_or_empty())
    idf = docs.sparkSession.sparkContext.broadcast(fit_idf(docs, config))
    signatures = materialize(_compute_signatures(texts, idf, config))
    members = _find_shared_buckets(signatures)
    candidates = texts.join(
        materialize_with_count(members.select("text_key").distinct()).join_side,
        "text_key",
        "left_semi",
    )
    candidate_texts = materialize(
        candidates.drop("doc_id").dropDuplicates(["text_key"])
    )

    pivots = aggregate(
        members, ["bucket"], b="min(struct(mean_weight, text_key)).text_key"
    )
    pivot_pairs = (
        lookup_join(members, pivots, ["bucket"])
        .selectExpr("text_key AS a", "b")
        .filter("a <> b")
        .distinct()
    )
    clusters = connected_components(
        _verify_pairs(pivot_pairs, candidate_texts, idf, config)
    )

    mixed_members = materialize_with_count(
        _find_mixed_bucket_members(members, clusters)
    )
    if mixed_members.size:
        pairs = _generate_prefix_candidates(
            candidate_texts.join(mixed_members.join_side, "text_key"), idf, config
        )
        edges = materialize_with_count(
            _verify_pairs(pairs, candidate_texts, idf, config)
        )
        if edges.size:
            clusters = connected_components(edges.rows.union(clusters))

    rows = _with_class(signatures.select("doc_id", "text_key"), clusters)
    canonical_doc = "min(struct(doc_id IS NULL, doc_id, text_key))"
    return lookup_join(
        rows,
        aggregate(rows, ["class"], first=canonical_doc, class_size="count(*)"),
        ["class"],
    ).selectExpr(
        "doc_id",
        "text_key",
        "first.doc_id AS class_id",
        "class_size",
        "doc_id <=> first.doc_id AND text_key = first.text_key AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per cluster. Ties between rows with the same id and text are broken by a row hash."""
    join_keys = ["doc_id", "text_key"]
    duplicates = find_near_duplicates(docs, config).filter("class_size > 1")
    duplicate_keys = materialize(
        aggregate(duplicates, [*join_keys, "kept"], n_rows="count(*)").filter(
            "NOT kept OR n_rows > 1"
        )
    )
    unique_docs = anti_join_null_safe(docs, duplicate_keys, "doc_id", text_key())
    tied_keys = materialize_with_count(duplicate_keys.filter("kept").select(join_keys))
    if not tied_keys.size:
        return unique_docs
    tied_rows = lookup_join(
        wrap_rows_in_struct(docs, "doc_id", text_key()),
        tied_keys.join_side,
        join_keys,
        "left_semi",
    )
    return unique_docs.union(
        first_per_key(tied_rows, join_keys, "xxhash64(string(row))").select("row.*")
    )


def fit_idf(docs: DataFrame, config: SimilarityConfig) -> np.ndarray:
    """Compute the IDF table. Hash collisions add the same fraction to every frequency, regardless of corpus size."""
    counts = count_hash_buckets(
        docs,
        lambda texts: minhash.document_frequency_buckets(texts, config.shingle_words),
        minhash.NUM_FREQUENCY_BUCKETS + 1,
    )
    return minhash.compute_idf(counts, config.idf_smoothing)


def _compute_signatures(
    texts: DataFrame, idf: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Compute each text's LSH ``buckets`` and ``mean_weight``, which is lowest for the most representative duplicate."""

    def compute_batch_signatures(batch: pa.Array) -> tuple:
        sampler = minhash.WeightedMinHashSampler(config.bands * config.band_rows)
        vectors = list(
            minhash.compute_tfidf_weights(batch, config.shingle_words, idf.value)
        )
        buckets = minhash.band_keys(
            np.stack([sampler.sample(vector) for vector in vectors]), config.bands
        )
        return list(buckets), [vector.weights.mean() for vector in vectors]

    return map_texts(
        texts, compute_batch_signatures, "buckets array<long>, mean_weight double"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return (bucket, text_key, mean_weight, size) for buckets with more than one distinct text."""
    entries = signatures.dropDuplicates(["text_key"]).selectExpr(
        "explode(buckets) AS bucket", "text_key", "mean_weight"
    )
    shared_buckets = materialize_with_count(
        aggregate(entries, ["bucket"], size="count(*)").filter("size > 1")
    )
    return materialize(entries.join(shared_buckets.join_side, "bucket"))


def _with_class(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, clusters.toDF("text_key", "component"), ["text_key"], "left"
    )
    return joined.selectExpr("*", "coalesce(component, text_key) AS class").drop(
        "component"
    )


def _find_mixed_bucket_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return (text_key, class) for texts in multi-cluster buckets. Buckets of two are already fully verified."""
    clustered_members = _with_class(members.filter("size > 2"), clusters)
    mixed_buckets = aggregate(
        clustered_members, ["bucket"], mixed="min(class) <> max(class)"
    ).filter("mixed")
    return (
        lookup_join(clustered_members, mixed_buckets, ["bucket"], "left_semi")
        .select("text_key", "class")
        .distinct()
    )


def _generate_prefix_candidates(
    texts: DataFrame, idf: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster candidate pairs (a, b), including all that reach the threshold.

    With shingles in a global rarest-first order, the overlap of two texts cannot exceed the remaining weight of
    either at their first common shingle. So only a short prefix of each text can produce a match, and an even shorter
    one for the text with the lower total weight. Texts that only share a template fill their prefixes with shingles
    they do not share.
    """

    def compute_batch_weights(batch: pa.Array) -> tuple:
        shingles, weights = zip(
            *minhash.compute_tfidf_weights(batch, config.shingle_words, idf.value),
            strict=True,
        )
        return (
            [hashes.view(np.int64) for hashes in shingles],
            weights,
            [text_weights.sum() for text_weights in weights],
        )

    vectors = materialize(
        map_texts(
            texts,
            compute_batch_weights,
            "shingle array<long>, weight array<double>, total double",
        )
    )
    postings = vectors.selectExpr(
        "text_key", "class", "total", "inline(arrays_zip(shingle, weight))"
    )
    shingle_stats = aggregate(
        aggregate(postings, ["shingle", "class"], n_texts="count(*)"),
        ["shingle"],
        n_classes="count(*)",
        n_texts="sum(n_texts)",
        main_class="max(struct(n_texts, class)).class",
    )
    threshold = config.threshold - 2 * FLOAT_TOLERANCE
    min_overlap = threshold / (1 + threshold)
    window_spec = (
        "PARTITION BY text_key ORDER BY n_classes DESC, n_texts DESC, shingle DESC"
    )
    prefixes = materialize(
        lookup_join(postings, shingle_stats.filter("n_classes > 1"), ["shingle"])
        .selectExpr(
            "*",
            f"sum(weight) OVER ({window_spec}) AS rest",
            "class = main_class AS main",
        )
        .filter(f"rest >= {threshold}D * total")
        .selectExpr("shingle", "main", "struct(text_key, class, total, rest) AS text")
    )
    low_weight_side = prefixes.filter(
        f"text.rest >= {2 * min_overlap}D * text.total"
    ).withColumnRenamed("text", "a")
    # Texts in a shingle's main cluster join only to other clusters, which avoids a self-join of a large cluster.
    high_weight_side = prefixes.selectExpr(
        "shingle",
        "explode(array_distinct(array(false, NOT main))) AS main",
        "text AS b",
    )
    return (
        fan_out_join(low_weight_side, high_weight_side, ["shingle", "main"])
        .filter("a.class <> b.class AND a.total <= b.total")
        .filter(f"least(a.rest, b.rest) >= {min_overlap}D * (a.total + b.total)")
        .selectExpr("a.text_key AS a", "b.text_key AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, idf: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Return the (a, b) pairs of text keys whose exact weighted Jaccard similarity reaches the threshold."""

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = (
                minhash.compute_tfidf_weights(
                    batch[column], config.shingle_words, idf.value
                )
                for column in ("text", "shorter")
            )
            scores = np.fromiter(map(minhash.weighted_jaccard, *vectors), float)
            yield batch.select(["a", "b"]).filter(
                scores >= config.threshold - FLOAT_TOLERANCE
            )

    text_pairs = lookup_join(
        lookup_join(pairs, texts.toDF("a", "one"), ["a"]),
        texts.toDF("b", "other"),
        ["b"],
    )
    a_is_longer = "octet_length(one) > octet_length(other)"
    ordered = text_pairs.selectExpr(
        "a",
        "b",
        f"if({a_is_longer}, one, other) AS text",
        f"if({a_is_longer}, other, one) AS shorter",
    )
    return ordered.mapInArrow(filter_similar_pairs, "a binary, b binary")
