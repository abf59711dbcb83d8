"""Co-occurrence counting and frequent itemset mining over distinct (basket, item) rows."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import settings
from playlog.operators.grouping import aggregate
from playlog.operators.joins import fan_out_join, lookup_join
from playlog.operators.merge import union_all
from playlog.operators.skew import (
    Transform,
    find_hot_keys,
    apply_per_key,
    exclude_hot_keys,
)
from playlog.storage.scratch import materialize, materialize_measured


def collect_basket_items(basket_items: DataFrame) -> DataFrame:
    """Collect each basket into a sorted ``items`` array, repartitioning to parallelise the downstream fan-out.

    The caller must ensure that every basket fits in a single row.
    """
    repartitioned = basket_items.repartition(
        settings.get_shuffle_partitions(basket_items.sparkSession), "basket"
    )
    return aggregate(repartitioned, ["basket"], items="sort_array(collect_list(item))")


def count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Return (item_a, item_b, shared) for pairs that co-occur in at least two baskets, with item_a < item_b.

    To avoid shuffling pairs, each basket emits one array of subsequent items per item, and these are
    aggregated by item (the "stripes" pattern from Lin and Dyer, "Data-Intensive Text Processing with
    MapReduce", 2010). Baskets whose stripes would exceed the per-task row budget are never collected, and
    are handled by ``_add_large_basket_counts``. Both paths give exact counts.
    """

    def aggregate_stripes(stripes: DataFrame) -> DataFrame:
        pairs = stripes.selectExpr("item AS item_a", "explode(later) AS item_b")
        return aggregate(pairs, ["item_a", "item_b"], shared="count(*)")

    large_baskets = find_hot_keys(
        basket_items,
        "basket",
        math.isqrt(settings.rows_per_task(basket_items.sparkSession)),
    )
    exploded = collect_basket_items(
        exclude_hot_keys(basket_items, "basket", large_baskets)
    ).selectExpr("items", "size(items) AS size", "posexplode(items) AS (place, item)")
    stripes = exploded.filter("place + 1 < size").selectExpr(
        "item", "slice(items, place + 2, size) AS later"
    )
    pair_counts = apply_per_key(
        stripes,
        "item",
        find_hot_keys(exploded, "item", size="sum(size - place - 1)"),
        aggregate_stripes,
    )
    if large_baskets is not None:
        pair_counts = _add_large_basket_counts(
            pair_counts,
            materialize(lookup_join(basket_items, large_baskets, ["basket"])),
        )
    return pair_counts.filter("shared >= 2")


def find_item_neighbours(
    basket_items: DataFrame, score_pairs: Transform = lambda pairs: pairs
) -> DataFrame:
    """Return the pairs from ``count_cooccurrences`` in both directions, as (item, other, shared).

    ``score_pairs`` may replace ``shared`` with other metrics. It sees each pair once, so they must be symmetric.
    """
    pairs = score_pairs(count_cooccurrences(basket_items))
    metric_columns = pairs.drop("item_a", "item_b").columns
    return pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, other)", *metric_columns
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add co-occurrences from large baskets to ``pair_counts`` without expanding any item's largest basket.

    A pair that occurs in two baskets must occur in one other than its first item's largest. The largest
    basket can therefore skip candidate generation and is only probed for pairs found in other baskets.
    """
    largest_baskets = aggregate(
        large_basket_items, ["item"], basket="max(struct(size, basket)).basket"
    )
    left_items = lookup_join(
        large_basket_items, largest_baskets, ["item", "basket"], "left_anti"
    ).selectExpr("basket", "item AS item_a")
    right_items = large_basket_items.selectExpr("basket", "item AS item_b")
    candidate_pairs = fan_out_join(left_items, right_items, ["basket"]).filter(
        "item_a < item_b"
    )
    partial_counts = pair_counts.union(
        candidate_pairs.selectExpr("item_a", "item_b", "1L")
    )
    candidate_counts = aggregate(
        partial_counts, ["item_a", "item_b"], shared="sum(shared)"
    )
    probes = lookup_join(
        candidate_counts, largest_baskets.toDF("item_a", "basket"), ["item_a"], "left"
    )
    probe_results = lookup_join(
        probes, right_items.selectExpr("*", "1 AS also"), ["basket", "item_b"], "left"
    )
    return probe_results.selectExpr(
        "item_a", "item_b", "shared + coalesce(also, 0) AS shared"
    )


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return (itemset, baskets) for sorted itemsets of two or more items found in at least ``min_baskets`` baskets.

    Itemsets grow by one item per pass. Each basket tracks its frequent itemsets and their candidate
    extensions: items that yield a frequent itemset when substituted for the last item. Work is partitioned
    by basket, so unlike in FP-growth, no task needs all the baskets that contain a given item.
    """
    frequent_items = aggregate(basket_items, ["item"], baskets="count(*)").filter(
        f"baskets >= {min_baskets}"
    )
    baskets = collect_basket_items(
        lookup_join(basket_items, frequent_items.select("item"), ["item"], "left_semi")
    )
    candidates = baskets.selectExpr(
        "slice(items, 1, 0) AS itemset", "items AS rest", "1L AS copies"
    )
    levels = []
    for itemset_size in count(2):
        candidates = _extend_itemsets(_checkpoint_candidates(candidates))
        extensions = candidates.selectExpr("itemset", "explode(rest) AS item", "copies")
        frequent, metrics = materialize_measured(
            aggregate(extensions, ["itemset", "item"], baskets="sum(copies)").filter(
                f"baskets >= {min_baskets}"
            ),
            sets="count(*)",
        )
        levels.append(
            frequent.selectExpr("concat(itemset, array(item)) AS itemset", "baskets")
        )
        # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= itemset_size:
            break
        valid_extensions = aggregate(
            frequent, ["itemset"], allowed="collect_list(item)"
        )
        candidates = lookup_join(candidates, valid_extensions, ["itemset"]).withColumn(
            "rest", F.array_intersect("rest", "allowed")
        )
    return union_all(levels)


def _checkpoint_candidates(candidates: DataFrame) -> DataFrame:
    """Materialize the extendable candidates, merging duplicates, to truncate the lineage for later passes."""
    merged = materialize(
        aggregate(
            candidates.filter("size(rest) > 1"),
            ["itemset", "rest"],
            copies="sum(copies)",
        )
    )
    return merged.repartition(
        settings.get_shuffle_partitions(candidates.sparkSession), "itemset", "rest"
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        "concat(itemset, array(item)) AS itemset",
        "slice(rest, place + 2, size(rest)) AS rest",
        "copies",
    )
