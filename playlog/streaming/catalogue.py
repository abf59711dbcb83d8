"""Streaming jobs that maintain the song and show tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playlog.functions.text import as_id, as_time
from playlog.models.facts import visits
from playlog.models.setlists import IS_ENCORE
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join, filter_by_keys
from playlog.plans.stats_refresh import (
    PERFORMANCES_TABLE,
    STATS_TABLE,
    TALLY_TABLE,
    apply_performances,
    empty_stats,
    store_stats,
)
from playlog.schemas import RESOURCE_FIELDS
from playlog.sources.responses import filter_valid_responses, explode_records
from playlog.storage.scratch import materialize
from playlog.storage.warehouse import Transaction, Warehouse
from playlog.streaming.runner import (
    ensure_table_exists,
    build_warehouse_writer,
    build_upsert_writer,
)

LATEST_SHOWS = "latest_shows"
SONG_LISTENS = "song_listens"
SONG_LISTENS_SCHEMA = (
    "song_id BIGINT, listens BIGINT, encore_listens BIGINT, last_heard DATE"
)


def song_stats_job(performances: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update ``song_stats`` with every batch of raw performances.

    A late row can displace an already counted row as the opener, which a running aggregate cannot retract.
    Each batch therefore goes through the incremental refresh, which recomputes the affected shows.
    On its first run, the job bootstraps from the performances already in the warehouse.
    """
    if (
        PERFORMANCES_TABLE in warehouse.tables()
        and TALLY_TABLE not in warehouse.tables()
    ):
        store_stats(warehouse)
    ensure_table_exists(warehouse, STATS_TABLE, empty_stats(warehouse.spark).schema)
    return build_warehouse_writer(
        performances, warehouse, STATS_TABLE, apply_performances
    )


def show_updates_job(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each show's latest version and its count of distinct edit timestamps into ``latest_shows``."""
    fields = RESOURCE_FIELDS["shows"]
    pages = filter_valid_responses(responses.filter("resource = 'shows'"), fields)
    show_records = (
        explode_records(pages, "fetched_at", "response_id")
        .selectExpr(
            "*",
            f"{as_id('record.showid')} AS show_id",
            f"{as_time('record.updated_at')} AS edited_at",
        )
        .filter("show_id IS NOT NULL")
    )
    # Streaming aggregations do not support distinct counts, so deduplicate first and then count.
    distinct_edits = (
        show_records.select("show_id", "edited_at").dropna().dropDuplicates()
    )
    events = show_records.selectExpr(
        "show_id",
        "struct(edited_at, fetched_at, response_id, record_no, record) AS sighting",
    ).unionByName(distinct_edits, allowMissingColumns=True)
    shows = aggregate(
        events, ["show_id"], newest="max(sighting)", versions="count(edited_at)"
    ).selectExpr(
        "show_id",
        "newest.edited_at AS updated_at",
        *[
            f"newest.record.{field}"
            for field in fields
            if field not in ("showid", "updated_at")
        ],
        "versions",
    )
    return build_upsert_writer(shows, warehouse, LATEST_SHOWS, ["show_id"])


def song_listens_job(
    attendance: DataFrame, plays: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain per-song listen counts in ``song_listens`` from streaming attendance and static ``plays``.

    Each batch is aggregated by show before the join to songs, so the join cost is independent of a show's attendance.
    The songs are stored sorted by show, so a batch reads only the ranges that contain its shows.
    """
    plays_by_show_song = aggregate(
        plays,
        ["show_id", "song_id"],
        in_encore=f"count_if({IS_ENCORE}) > 0",
        last_heard="max(show_date)",
    )
    show_songs = materialize(plays_by_show_song.orderBy("show_id"))

    def add_listens(transaction: Transaction, batch: DataFrame) -> None:
        visit_counts = materialize(
            aggregate(visits(batch), ["show_id"], crowd="count(*)")
        )
        deltas = lookup_join(
            filter_by_keys(show_songs, visit_counts, "show_id"),
            visit_counts,
            ["show_id"],
        ).selectExpr(
            "song_id",
            "crowd AS listens",
            "if(in_encore, crowd, 0) AS encore_listens",
            "last_heard",
        )
        totals = aggregate(
            warehouse.read(SONG_LISTENS).unionByName(deltas),
            ["song_id"],
            listens="sum(listens)",
            encore_listens="sum(encore_listens)",
            last_heard="max(last_heard)",
        )
        transaction.replace(SONG_LISTENS, totals)

    ensure_table_exists(warehouse, SONG_LISTENS, SONG_LISTENS_SCHEMA)
    return build_warehouse_writer(
        attendance.select("uid", "showid"), warehouse, SONG_LISTENS, add_listens
    )
