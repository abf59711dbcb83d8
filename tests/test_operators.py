"""Compare the operators with brute-force results and check how their plans handle data skew."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from playlog.operators.baskets import frequent_itemsets, count_cooccurrences
from playlog.operators.graph import connected_components, find_roots, page_rank
from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import fan_out_join, lookup_join, range_join
from playlog.operators.running import (
    running_max,
    previous_value,
    with_running_aggregates,
    total,
)
from playlog.operators.similarity import (
    SimilarityThreshold,
    by_minhash,
    by_rare_items,
    find_similar_baskets,
)
from playlog.session import create_literal_df
from playlog.settings import ROWS_PER_TASK_KEY
from tests.support import get_executed_plan, collect_sorted_rows, session_settings


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("split_everything")


def make_basket_items_df(spark, baskets):
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    return create_literal_df(spark, rows, "basket BIGINT, item BIGINT")


def get_max_partition_rows(df):
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def test_first_per_key_reduces_before_shuffle(spark):
    result_df = first_per_key(
        spark.range(1_000).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC"
    )
    assert collect_sorted_rows(result_df) == [(0, 998), (1, 999)]
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, split_everything):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "md5(string(id)) AS text"
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_settings):
        joined_df = lookup_join(
            skewed_df, aggregate(skewed_df, ["key"], size="count(*)"), ["key"]
        )
        regrouped_df = aggregate(joined_df, ["key"], size="max(size)", text="max(text)")
        assert "skew=true" in get_executed_plan(regrouped_df)
    assert regrouped_df.filter("key IS NULL").first().size == 30_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_builtin_join(spark, either_way, how):
    left_rows = [
        (key, n)
        for key, count in {1: 30, 2: 30, 3: 2, 4: 40, None: 9}.items()
        for n in range(count)
    ]
    right_rows = (
        [(1, n) for n in range(40)] + [(2, 0)] * 20 + [(3, 0), (5, 0)] + [(None, 0)] * 9
    )
    left_df = create_literal_df(spark, left_rows, "key INT, a INT")
    right_df = create_literal_df(spark, right_rows, "key INT, b INT")
    assert collect_sorted_rows(
        fan_out_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(20).selectExpr("id DIV 20 AS key", "id AS a")
    right_df = spark.range(5_000)
    with session_settings(spark, {ROWS_PER_TASK_KEY: "2000"}):
        joined_df = fan_out_join(
            left_df,
            right_df.selectExpr("id DIV 5000 AS key", "id AS b"),
            ["key"],
            "left",
        )
    assert joined_df.count() == 100_000
    assert get_max_partition_rows(joined_df) < 35_000


def test_fan_out_join_distributes_unmatched_rows_across_partitions(spark):
    left_df = spark.range(10_000).selectExpr(
        "if(id % 2 = 0, NULL, -1) AS key", "id AS a"
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        joined_df = fan_out_join(
            left_df,
            spark.range(3).selectExpr("int(id) AS key", "id AS b"),
            ["key"],
            "left",
        )
    assert joined_df.count() == 10_000
    assert get_max_partition_rows(joined_df) < 3_500


def test_range_join_handles_ranges_of_any_width(spark):
    rng = random.Random(1)
    min_long = -(2**63)
    max_long = 2**63 - 1
    ranges = [
        (start, start + rng.randrange(4 ** rng.randrange(12)))
        for start in range(-300, 300, 7)
    ]
    ranges += [
        (min_long, max_long),
        (max_long, max_long),
        (min_long, -1),
        (5, 4),
        (None, 3),
        (3, None),
        (0, 15),
        (0, 15),
        (0, 16),
    ]
    points = [min_long, max_long, *range(-320, 320), 10**6, 10**12]
    joined_df = range_join(
        create_literal_df(
            spark, [[point] for point in [*points, None]], "point BIGINT"
        ),
        "point",
        create_literal_df(spark, ranges, "first BIGINT, last BIGINT"),
        "first",
        "last",
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (p, *r) for p in points for r in ranges if None not in r and r[0] <= p <= r[1]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_cover_exactly_the_preceding_rows(spark, either_way, keys):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, 1, 2, n]), n, rng.choice([None, *range(-9, 9)]))
        for n in range(200)
    ]
    expected = {}
    for key, n, _ in rows:
        preceding_rows = [row for row in rows[:n] if not keys or row[0] == key]
        values = [value for _, _, value in preceding_rows if value is not None]
        expected[n] = (
            n,
            sum(values),
            max(values, default=None),
            preceding_rows[-1][1] if preceding_rows else None,
        )
    df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "key INT, n INT, value INT"
    )
    result_df = with_running_aggregates(
        df,
        keys,
        ["n"],
        sum=total("value"),
        top=running_max("value"),
        last=previous_value("n"),
    )
    assert collect_sorted_rows(result_df, "n", "sum", "top", "last") == list(
        expected.values()
    )


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 70)]
    cycles = [(100, 101), (101, 100), (102, 101), (103, 104), (104, 103)]
    roots_df = find_roots(
        create_literal_df(spark, chain + cycles, "node BIGINT, target BIGINT")
    )
    assert collect_sorted_rows(roots_df) == [(n, 0, n) for n in range(1, 70)] + [
        (n, None, None) for n in range(100, 105)
    ]


def test_connected_components_on_long_paths_with_random_node_ids(spark):
    nodes = random.Random(4).sample(range(-50, 500), 90)
    paths = [nodes[:70], nodes[70:88], nodes[88:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [(999, 999)]
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "a BIGINT, b BIGINT")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_page_rank_meets_tolerance_on_slow_mixing_graph(spark):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 5),
        (2, 3, 1),
        (4, 4, 2),
        (5, 4, 1),
        (5, 2, 1),
    ]
    weights = np.zeros((7, 7))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.linalg.solve(
        np.eye(7) - 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T,
        np.full(7, 0.15 / 7),
    )
    edges_df = create_literal_df(
        spark, edges, "source BIGINT, target BIGINT, weight BIGINT"
    )
    scores_df = page_rank(spark.range(7).toDF("node"), edges_df, tolerance=1e-2)
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-2
    )


def test_cooccurrence_counts_are_exact_for_small_and_large_baskets(spark, either_way):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 5, 9])) for _ in range(40)
    ] + [range(60), range(30, 50)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert collect_sorted_rows(
        count_cooccurrences(make_basket_items_df(spark, baskets))
    ) == sorted((*p, n) for p, n in counts.items() if n > 1)


def test_single_huge_basket_is_not_exploded_into_pairs(spark):
    huge_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    assert collect_sorted_rows(
        count_cooccurrences(
            make_basket_items_df(spark, [[5, 6, -7]]).union(huge_basket_df)
        )
    ) == [(5, 6, 2)]


def test_frequent_itemsets_of_every_size(spark):
    rng = random.Random(6)
    baskets = [sorted(rng.sample(range(10), rng.randint(1, 6))) for _ in range(40)] + [
        [1, 3, 5, 7, 9]
    ] * 4
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 7)
        for subset in combinations(basket, size)
    )
    expected = sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 4
    )
    assert (
        collect_sorted_rows(frequent_itemsets(make_basket_items_df(spark, baskets), 4))
        == expected
    )


@pytest.mark.parametrize(
    ("search", "recall"), [(by_rare_items, 1.0), (by_minhash, 0.98)]
)
def test_similar_baskets_against_brute_force(spark, either_way, search, recall):
    rng = random.Random(7)
    item_pools = [
        rng.sample(range(-20, 300), size) for size in [4, 6, 9, 12, 12, 15, 20, 28, 40]
    ]
    baskets = [
        {0, *rng.sample(pool, rng.randint(len(pool) // 2, len(pool)))}
        for pool in item_pools * 14
    ]
    expected = {
        (a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(baskets), 2)
        if len(x & y) >= 4 and 2 * len(x & y) >= len(x | y)
    }
    actual = collect_sorted_rows(
        find_similar_baskets(
            make_basket_items_df(spark, baskets),
            SimilarityThreshold(Fraction(1, 2), min_shared=4),
            search,
        )
    )
    assert len(actual) == len(set(actual)) >= recall * len(expected)
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected
