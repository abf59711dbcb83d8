"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from playlog.analytics import queries as analytics
from playlog.models import setlists, songs
from playlog.models.facts import attendee_setlists, read_staged
from playlog.monitoring import queries as monitoring
from playlog.operators import baskets, graph
from playlog.operators.joins import filter_by_keys
from playlog.session import create_literal_df
from playlog.settings import DEFAULT_HEADLINER
from playlog.sources.snapshots import counted_pages, page_status
from playlog.sources.tables import read_table, read_tables
from playlog.sources.users import (
    make_landed_fetcher,
    extract_attendance_rows,
    get_latest_responses,
)
from playlog.storage.scratch import materialize, materialize_measured
from tests.support import (
    answer,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)

RESPONSES = "attendance_responses"


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with session_settings(spark, settings):
        yield


def test_song_stats_prunes_columns_and_broadcasts_only_the_calendar(spark, awkward_dir):
    staged_df = read_staged(spark, awkward_dir, "setlists")
    plan = get_executed_plan(
        songs.song_stats(
            setlists.filter_stats_eligible(staged_df), setlists.show_date_gap(staged_df)
        )
    )
    scans = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema: struct<(.*?)>", plan)
    assert len(scans) == 3 and plan.count("BroadcastExchange") == 1
    assert all(
        f"EqualTo(artist_name,{DEFAULT_HEADLINER})" in pushed_filters
        and read_schema.count(":") <= 8
        for pushed_filters, read_schema in scans
    )


def test_responses_are_parsed_in_one_plan_node_and_shuffled_once(spark, awkward_dir):
    plan = get_executed_plan(
        extract_attendance_rows(
            get_latest_responses(read_table(spark, awkward_dir, "attendance_responses"))
        )
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "EqualTo(http_status,200)" in plan
    )


@pytest.mark.parametrize(("lowest", "highest"), [(11, 20), (8, 20)])
def test_uid_range_is_pushed_down_to_landed_responses_scan(
    spark, archive, lowest, highest
):
    uids = [*map(str, range(250)), "012", " 13", "+14", "20 "]
    (responses_df,) = read_tables(
        spark, archive(attendance_responses=[answer(1, u, []) for u in uids]), RESPONSES
    )
    fetched_df = make_landed_fetcher(responses_df)(
        spark.range(lowest, highest + 1).toDF("uid")
    )
    assert sorted(uid for uid in uids if lowest <= int(uid) <= highest) == [
        uid for (uid,) in collect_sorted_rows(fetched_df, "uid")
    ]
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\(uid,{lowest}\)",
        get_executed_plan(fetched_df),
    )


def test_counted_pages_filters_before_parsing_and_does_not_shuffle_records(
    spark, awkward_dir
):
    responses_df = read_table(spark, awkward_dir, "core_responses")
    plan = get_executed_plan(
        counted_pages(
            responses_df, materialize(page_status(responses_df)), "setlists", [1, 2]
        )
    )
    downstream_plan = plan[: plan.index("from_json")]
    upstream_plan = plan[plan.rindex("from_json") :]
    assert "Exchange" not in downstream_plan and "LeftSemi" in upstream_plan


def test_itemsets_are_extended_only_by_items_frequent_with_their_prefix(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        baskets,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    # Item 9 is frequent on its own but is not part of any frequent pair.
    basket_items = [
        (basket, item)
        for basket, items in enumerate([[1, 2, 3, 9], [1, 2, 3], [9]])
        for item in items
    ]
    baskets.frequent_itemsets(
        create_literal_df(spark, basket_items, "basket BIGINT, item BIGINT"), 2
    )
    assert collect_sorted_rows(materialized_dfs[-1], "itemset", "rest", "copies") == [
        ([1], [2, 3], 2)
    ]


def test_bfs_materializes_each_member_once_regardless_of_depth(spark, monkeypatch):
    row_counts = []

    def materialize_and_record_count(df, **metric_exprs):
        materialized_df, metrics = materialize_measured(df, **metric_exprs)
        row_counts.append(materialized_df.count())
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_measured", materialize_and_record_count)
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_and_record_count(df)[0]
    )
    chain_df = spark.range(4).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS group_id"
    )
    assert (
        graph.bfs_over_groups(chain_df, spark.range(1).toDF("member")).count()
        == sum(row_counts)
        == 4
    )


def test_outlier_key_does_not_cause_full_table_scan(spark):
    keys_df = create_literal_df(spark, [[3], [9_000], [9_001]], "id BIGINT")
    matched_df = filter_by_keys(materialize(spark.range(10_000)), keys_df, "id")
    assert collect_sorted_rows(matched_df) == [(3,), (9_000,), (9_001,)]
    assert re.findall(r"OrEqual\(id,(\d+)\)", get_executed_plan(matched_df)) == [
        "3",
        "3",
        "9000",
        "9001",
    ]


def test_wide_rows_are_shuffled_only_for_sets_with_an_opener(spark, awkward_dir):
    plan = get_executed_plan(
        setlists.with_slot_flags(
            read_staged(spark, awkward_dir, "setlists"), "is_", is_wide=True
        )
    )
    other_sets_plan = plan[plan.index("\n      +- ") :]
    assert (
        "Not(In(set, [2,e]))" in other_sets_plan and "Exchange" not in other_sets_plan
    )


def test_attendee_join_is_not_salted_without_hot_keys(spark, awkward_dir):
    joined_df = attendee_setlists(
        *read_tables(spark, awkward_dir, "raw_setlists", "user_attendance")
    )
    assert "_slice" not in get_executed_plan(joined_df)


def test_no_shuffle_after_exploding_visits_into_songs(spark, awkward_dir):
    plan = get_executed_plan(analytics.user_top_songs(spark, awkward_dir))
    assert "Exchange" not in plan[: plan.index("Generate inline")]


@pytest.mark.parametrize(
    "query",
    [
        monitoring.user_last_synced,
        monitoring.show_attendance_lower_bound,
        analytics.song_era_ranking,
    ],
)
def test_range_joins_are_planned_as_equi_joins(spark, awkward_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian", get_executed_plan(query(spark, awkward_dir))
    )
