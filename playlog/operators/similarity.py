"""Set similarity self-join on baskets, given distinct (basket, item) rows of BIGINTs.

To avoid an all-pairs comparison, identical baskets are deduplicated and a search generates candidate pairs.
Candidates are verified exactly, so every returned pair meets the threshold and reports its true overlap.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import settings
from playlog.operators.baskets import collect_basket_items
from playlog.operators.grouping import aggregate
from playlog.operators.joins import fan_out_join, lookup_join
from playlog.operators.skew import find_hot_keys, exclude_hot_keys
from playlog.storage.scratch import materialize, materialize_measured

MINHASH_BAND_LENGTH = 5
MINHASH_MISS_RATE = 0.002
MINHASH_SEED = 20_250_101
SMALLER_FIRST = "size_a < size_b OR (size_a = size_b AND a < b)"


@dataclass(frozen=True)
class SimilarityThreshold:
    """Criteria for two baskets to be similar. Comparisons use integer arithmetic, so boundary cases are exact."""

    jaccard: Fraction
    min_size: int = 1
    min_shared: int = 1

    @property
    def smallest_basket(self) -> int:
        return max(self.min_size, self.min_shared)

    def needed_overlap(self, size_a: str, size_b: str) -> str:
        """Return SQL for the minimum number of items that baskets of these sizes must share to be similar."""
        overlap_ratio = self.jaccard / (1 + self.jaccard)
        return f"greatest({self.min_shared}, {_ceil_fraction_sql(overlap_ratio, f'{size_a} + {size_b}')})"


def _ceil_fraction_sql(fraction: Fraction, expr: str) -> str:
    return f"(({expr}) * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator}"


CandidateSearch = Callable[[DataFrame, SimilarityThreshold], DataFrame]


def by_rare_items(baskets: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with no false negatives. Suits data where most items are rare.

    With items sorted by ascending frequency, two similar baskets must share an item in their prefixes, since enough
    items have to follow the first shared one (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). The most frequent items sort last and so generate no candidates.
    """
    items_df = baskets.selectExpr(
        "basket", "size(items) AS size", "explode(items) AS item"
    )
    min_match_size = _ceil_fraction_sql(threshold.jaccard, "size")
    prefixes_df = materialize(
        lookup_join(
            items_df, aggregate(items_df, ["item"], holders="count(*)"), ["item"]
        )
        .where("holders > 1")
        .selectExpr(
            "item",
            "basket",
            "size",
            "row_number() OVER (PARTITION BY basket ORDER BY holders DESC, item) AS remaining",
        )
        .where(f"remaining >= greatest({threshold.min_shared}, {min_match_size})")
    )
    short_prefixes_df = prefixes_df.where(
        f"remaining >= {threshold.needed_overlap('size', 'size')}"
    )
    candidates_df = fan_out_join(
        short_prefixes_df.toDF("item", "a", "size_a", "remaining_a"),
        prefixes_df.toDF("item", "b", "size_b", "remaining_b"),
        ["item"],
    )
    positional_filter = f"least(remaining_a, remaining_b) >= {threshold.needed_overlap('size_a', 'size_b')}"
    return candidates_df.where(SMALLER_FIRST).where(positional_filter).select("a", "b")


def by_minhash(
    baskets: DataFrame,
    threshold: SimilarityThreshold,
    band_length: int = MINHASH_BAND_LENGTH,
) -> DataFrame:
    """Generate candidate pairs from baskets that share a MinHash LSH band. Suits data without rare items.

    A pair exactly at the threshold is missed with probability ``MINHASH_MISS_RATE``, and more similar pairs far less
    often, regardless of the other baskets. Longer bands produce fewer false positives but require more bands.
    """
    band_match_prob = min(
        float(threshold.jaccard) ** band_length, 1 - MINHASH_MISS_RATE
    )
    num_bands = math.ceil(math.log(MINHASH_MISS_RATE) / math.log(1 - band_match_prob))
    seeds = np.random.default_rng(MINHASH_SEED).integers(
        2**64, size=(num_bands, band_length), dtype=np.uint64
    )

    def mix64(values: np.ndarray) -> np.ndarray:
        # The SplitMix64 finaliser.
        values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> 31)

    @F.pandas_udf("array<bigint>")
    def hash_bands(items: pd.Series) -> pd.Series:
        unique_items, item_indices = np.unique(
            np.concatenate(items.to_list()), return_inverse=True
        )
        item_hashes = mix64(unique_items.astype(np.uint64))
        offsets = np.cumsum([0, *map(len, items)])[:-1]
        keys = np.zeros((len(seeds), len(items)), dtype=np.uint64)
        for band, band_seeds in enumerate(seeds):
            for seed in band_seeds:
                keys[band] = mix64(
                    keys[band]
                    ^ np.minimum.reduceat(
                        mix64(item_hashes ^ seed)[item_indices], offsets
                    )
                )
        return pd.Series(list(np.ascontiguousarray(keys.T).view(np.int64)))

    partitioned_df = baskets.repartition(
        settings.get_shuffle_partitions(baskets.sparkSession), "basket"
    )
    hashed_df = materialize(
        partitioned_df.select(
            "basket",
            F.size("items").alias("size"),
            hash_bands("items").alias("buckets"),
        )
    )
    buckets_df = hashed_df.selectExpr("explode(buckets) AS bucket", "basket", "size")
    shared_buckets_df = aggregate(buckets_df, ["bucket"], holders="count(*)").where(
        "holders > 1"
    )
    index_df = materialize(
        lookup_join(buckets_df, shared_buckets_df, ["bucket"], "left_semi")
    )
    candidates_df = fan_out_join(
        index_df.toDF("bucket", "a", "size_a"),
        index_df.toDF("bucket", "b", "size_b"),
        ["bucket"],
    )
    size_filter = f"size_a >= {threshold.needed_overlap('size_a', 'size_b')}"
    return candidates_df.where(SMALLER_FIRST).where(size_filter).select("a", "b")


def find_similar_baskets(
    items_df: DataFrame, threshold: SimilarityThreshold, search: CandidateSearch
) -> DataFrame:
    """Return (basket_a, basket_b, shared, size_a, size_b, jaccard) for similar baskets, with basket_a < basket_b."""
    oversized_df = find_hot_keys(items_df, "basket")
    arrays_df = collect_basket_items(exclude_hot_keys(items_df, "basket", oversized_df))
    pairs_df = _array_pairs(
        arrays_df.where(f"size(items) >= {threshold.smallest_basket}"),
        threshold,
        search,
    )
    if oversized_df is not None:
        pairs_df = pairs_df.unionByName(
            _oversized_pairs(items_df, oversized_df, threshold)
        )
    return pairs_df.selectExpr(
        "least(a, b) AS basket_a",
        "greatest(a, b) AS basket_b",
        "bigint(shared) AS shared",
        "bigint(if(a < b, size_a, size_b)) AS size_a",
        "bigint(if(a < b, size_b, size_a)) AS size_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def _array_pairs(
    arrays_df: DataFrame, threshold: SimilarityThreshold, search: CandidateSearch
) -> DataFrame:
    """Find similar pairs among deduplicated baskets, then expand the results to include the duplicates."""
    deduped_df, metrics = materialize_measured(
        aggregate(arrays_df, ["items"], original="min(basket)", copies="count(*)"),
        copied="count_if(copies > 1)",
    )
    baskets_df = deduped_df.selectExpr("original AS basket", "items")
    candidates_df = search(baskets_df, threshold).distinct()
    candidates_df = lookup_join(candidates_df, baskets_df.toDF("a", "items_a"), ["a"])
    verified_df = (
        lookup_join(candidates_df, baskets_df.toDF("b", "items_b"), ["b"])
        .selectExpr(
            "a",
            "b",
            "size(array_intersect(items_a, items_b)) AS shared",
            "size(items_a) AS size_a",
            "size(items_b) AS size_b",
        )
        .where(f"shared >= {threshold.needed_overlap('size_a', 'size_b')}")
    )
    if not metrics["copied"]:
        return verified_df
    self_pairs_df = deduped_df.where("copies > 1").selectExpr(
        "original", "original", *["size(items)"] * 3
    )
    pairs_df = verified_df.union(self_pairs_df).withColumnsRenamed(
        {"a": "original_a", "b": "original_b"}
    )
    members_df = materialize(
        lookup_join(arrays_df, deduped_df, ["items"]).select("original", "basket")
    )
    left_expanded_df = materialize(
        lookup_join(pairs_df, members_df.toDF("original_a", "a"), ["original_a"])
    )
    return (
        fan_out_join(
            left_expanded_df, members_df.toDF("original_b", "b"), ["original_b"]
        )
        .where("original_a <> original_b OR a < b")
        .drop("original_a", "original_b")
    )


def _oversized_pairs(
    items_df: DataFrame, oversized_df: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Find similar pairs for baskets too large for an array, by joining on item to baskets of comparable size."""
    min_size = max(
        threshold.smallest_basket,
        int(threshold.jaccard * settings.rows_per_task(items_df.sparkSession)),
    )
    sizes_df = aggregate(items_df, ["basket"], size="count(*)").where(
        f"size >= {min_size}"
    )
    eligible_df = materialize(
        lookup_join(items_df, materialize(sizes_df), ["basket"]).select(
            "item", "basket", "size"
        )
    )
    shared_items_df = fan_out_join(
        eligible_df.toDF("item", "a", "size_a"),
        eligible_df.join(oversized_df, "basket", "left_semi").selectExpr(
            "item", "basket AS b", "size AS size_b"
        ),
        ["item"],
    ).where(SMALLER_FIRST)
    return aggregate(
        shared_items_df, ["a", "b", "size_a", "size_b"], shared="count(*)"
    ).where(f"shared >= {threshold.needed_overlap('size_a', 'size_b')}")
