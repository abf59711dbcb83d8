"""Reports on sweep history and attendance data freshness, derived from the sweep log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.ids import with_numeric_ids
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join, range_join
from playlog.operators.running import running_max, with_running_aggregates


def _max_over_completed_sweeps(sweep_log: DataFrame, column: str) -> Column:
    return sweep_log.filter("sweep_completed").selectExpr(f"max({column})").scalar()


def _join_covering_chunks(uids: DataFrame, sweep_log: DataFrame) -> DataFrame:
    """Join each uid to every logged range that contains it. Ranges are deduplicated within each sweep."""
    ranges = aggregate(
        sweep_log,
        ["sweep_started_at", "chunk_start_uid", "chunk_end_uid"],
        recorded_at="max(recorded_at)",
    )
    return range_join(uids, "uid", ranges, "chunk_start_uid", "chunk_end_uid")


def sweep_log_audit(sweep_log: DataFrame) -> DataFrame:
    """Summarise each sweep's status, size, duration and stalled chunks (those that did not advance the watermark).

    Chunks with the same timestamp are ordered by ascending end uid so that they cannot mark each other as stalled.
    """
    order_by = ["recorded_at", "chunk_end_uid"]
    chunk_totals = aggregate(
        sweep_log.distinct(),
        ["sweep_started_at", *order_by],
        chunks="count(*)",
        users="sum(user_count)",
        completed="bool_or(sweep_completed)",
    )
    sweeps = aggregate(
        with_running_aggregates(
            chunk_totals,
            ["sweep_started_at"],
            order_by,
            reached=running_max("chunk_end_uid"),
        ),
        ["sweep_started_at"],
        status="CASE WHEN bool_or(completed) THEN 'completed' END",
        chunks="sum(chunks)",
        users_fetched="sum(users)",
        max_uid="max(chunk_end_uid)",
        stalled_chunks="sum(if(chunk_end_uid <= reached, chunks, 0))",
        elapsed_seconds="bigint(floor((max(unix_micros(recorded_at)) - unix_micros(sweep_started_at)) / 1e6BD))",
    )
    is_latest = (
        F.col("sweep_started_at")
        == sweep_log.selectExpr("max(sweep_started_at)").scalar()
    )
    return sweeps.withColumn(
        "status", F.coalesce("status", F.when(is_latest, "open").otherwise("abandoned"))
    )


def user_last_synced(raw_users: DataFrame, sweep_log: DataFrame) -> DataFrame:
    """Return each user's last sync time, sweep count, and whether the last completed sweep covered them."""
    uids = with_numeric_ids(raw_users.select("uid"), "uid")
    user_chunks = _join_covering_chunks(uids, sweep_log).withColumn(
        "last_full", _max_over_completed_sweeps(sweep_log, "sweep_started_at")
    )
    # Sweeps run weekly, so collect_set stays small, and partial aggregation emits one row per user per task.
    user_syncs = aggregate(
        user_chunks,
        ["uid"],
        last_synced_at="max(recorded_at)",
        sweeps_seen="bigint(size(collect_set(sweep_started_at)))",
        in_last_full_sweep="bool_or(sweep_started_at = last_full)",
    )
    return (
        uids.join(user_syncs, "uid", "left")
        .withColumn(
            "last_full_synced_at", _max_over_completed_sweeps(sweep_log, "recorded_at")
        )
        .select(
            "uid",
            "last_synced_at",
            "sweeps_seen",
            "last_full_synced_at",
            "in_last_full_sweep",
        )
        .fillna({"sweeps_seen": 0, "in_last_full_sweep": False})
    )


def show_attendance_lower_bound(
    shows: DataFrame, visits: DataFrame, sweep_log: DataFrame
) -> DataFrame:
    """Return each show's attendee count and freshness. Counts are lower bounds, as users record attendance late."""
    user_syncs = aggregate(
        _join_covering_chunks(visits.select("uid").distinct(), sweep_log),
        ["uid"],
        synced_at="max(recorded_at)",
    )
    show_attendance = aggregate(
        lookup_join(visits, user_syncs, ["uid"], "left"),
        ["show_id"],
        attendees="count(*)",
        unswept_attendees="count_if(synced_at IS NULL)",
        oldest_synced_at="min(synced_at)",
    )
    return (
        shows.select("show_id", "show_date")
        .join(show_attendance, "show_id", "left")
        .fillna({"attendees": 0, "unswept_attendees": 0})
        .withColumn(
            "last_full_synced_at", _max_over_completed_sweeps(sweep_log, "recorded_at")
        )
    )
