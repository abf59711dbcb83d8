"""Streaming jobs that maintain the user, attendance and load monitoring tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playlog.functions.ids import with_numeric_ids
from playlog.functions.text import as_id
from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import filter_by_keys
from playlog.plans.user_tables import ATTENDANCE_TABLE, as_stored_attendance
from playlog.schemas import TABLE_SCHEMAS
from playlog.sources.responses import LATEST_FIRST, filter_valid_responses, with_records
from playlog.sources.users import HISTORY_FIELDS, extract_attendance_rows
from playlog.storage.scratch import materialize
from playlog.storage.warehouse import Transaction, Warehouse
from playlog.streaming.runner import (
    ensure_table_exists,
    build_warehouse_writer,
    build_upsert_writer,
)

STREAMED_ATTENDANCE_SCHEMA = TABLE_SCHEMAS[ATTENDANCE_TABLE] + ", response_id BIGINT"
APPLIED_RESPONSES = "applied_responses"
APPLIED_SCHEMA = "uid BIGINT, fetched_at TIMESTAMP, response_id BIGINT"
FIRST_SYNCS = "first_syncs"
FETCH_HEALTH = "fetch_health"
SWEEP_RUNS = "sweep_runs"

HEALTH_WINDOW = "10 minutes"
SESSION_GAP_MINUTES = 30


def attendance_merge_job(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Replace a user's stored attendance whenever a newer response with at least one show lands.

    ``applied_responses`` tracks which response each user's rows came from, so that an older, late-arriving
    response is ignored. It is stored sorted by uid, so a batch reads only the uid ranges that it affects.
    """

    def merge_newer_responses(transaction: Transaction, batch: DataFrame) -> None:
        latest = materialize(first_per_key(batch, ["uid"], LATEST_FIRST))
        applied = filter_by_keys(
            warehouse.read(APPLIED_RESPONSES, APPLIED_SCHEMA), latest, "uid"
        ).selectExpr("uid", "struct(fetched_at, response_id) AS applied")
        stale = applied.join(latest, "uid").filter(
            "applied >= struct(fetched_at, response_id)"
        )
        updates = latest.join(stale.select("uid"), "uid", "left_anti")
        transaction.merge(
            APPLIED_RESPONSES,
            updates.drop("records").sortWithinPartitions("uid"),
            ["uid"],
        )
        transaction.merge(
            ATTENDANCE_TABLE,
            as_stored_attendance(
                extract_attendance_rows(updates, "response_id"), "response_id"
            ),
            ["uid"],
        )

    valid_responses = filter_valid_responses(
        with_numeric_ids(responses, "uid"), HISTORY_FIELDS
    ).filter(f"exists(records, record -> {as_id('record.showid')} IS NOT NULL)")
    histories = valid_responses.select("uid", "fetched_at", "response_id", "records")
    return build_warehouse_writer(
        histories, warehouse, ATTENDANCE_TABLE, merge_newer_responses
    )


def first_sync_job(
    listing: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each listed account's first valid response into ``first_syncs``.

    The listing entry and the response may arrive in either order. A stream-stream join would keep every row of
    both streams in state indefinitely. Aggregating their union by uid keeps one small row per account, and
    updates it if an earlier response or a newer username arrives.
    """
    entries = listing.selectExpr("uid", "struct(entry_no, username) AS entry")
    valid_responses = filter_valid_responses(responses, []).selectExpr(
        "uid",
        "struct(fetched_at, response_id, bigint(size(records)) AS record_count) AS answer",
    )
    events = with_numeric_ids(
        entries.unionByName(valid_responses, allowMissingColumns=True), "uid"
    )
    accounts = aggregate(
        events.filter("uid IS NOT NULL"),
        ["uid"],
        entry="max(entry)",
        answer="min(answer)",
    )
    synced_accounts = accounts.filter(
        "entry IS NOT NULL AND answer IS NOT NULL"
    ).selectExpr(
        "uid",
        "entry.username",
        "answer.response_id",
        "answer.fetched_at AS first_synced_at",
        "answer.record_count",
    )
    return build_upsert_writer(synced_accounts, warehouse, FIRST_SYNCS, ["uid"])


def fetch_health_job(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count distinct valid, rate-limited and failed responses per 10-minute window in ``fetch_health``."""
    outcomes = with_records(responses, []).selectExpr(
        "response_id",
        f"window(fetched_at, '{HEALTH_WINDOW}').start AS window_start",
        "http_status",
        "array_size(records) AS records",
    )
    window_metrics = aggregate(
        outcomes.dropDuplicates(["response_id"]),
        ["window_start"],
        requests="count(*)",
        good="count(records)",
        rate_limited="count_if(http_status = 429)",
        failed="count(*) - count(records) - count_if(http_status = 429)",
        record_count="coalesce(sum(records), 0)",
        failure_share="(count(*) - count(records)) / count(*)",
    )
    return build_upsert_writer(
        window_metrics, warehouse, FETCH_HEALTH, ["window_start"]
    )


def sweep_runs_job(sweep_log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each sweep's runs in ``sweep_runs`` by sessionizing its deduplicated log rows.

    A gap of more than 30 minutes starts a new session and cannot fall within a 30-minute tumbling window, so the
    stream pre-aggregates by window and sessions are built from those aggregates. This limits the window function
    to 48 rows per sweep per day regardless of sweep size, and lets a late row merge two sessions.
    """
    windowed_log = sweep_log.dropDuplicates().selectExpr(
        "*", f"window(recorded_at, '{SESSION_GAP_MINUTES} minutes').start AS half_hour"
    )
    activity = aggregate(
        windowed_log,
        ["sweep_started_at", "half_hour"],
        first_recorded_at="min(recorded_at)",
        last_recorded_at="max(recorded_at)",
        chunks="count(*)",
        users_fetched="sum(user_count)",
        max_uid="max(chunk_end_uid)",
        finished_sweep="bool_or(sweep_completed)",
    )

    def replace_runs(transaction: Transaction, all_windows: DataFrame) -> None:
        transaction.replace(SWEEP_RUNS, _sessionize(all_windows))

    ensure_table_exists(warehouse, SWEEP_RUNS, activity.drop("half_hour").schema)
    return build_warehouse_writer(
        activity, warehouse, SWEEP_RUNS, replace_runs
    ).outputMode("complete")


def _sessionize(activity: DataFrame) -> DataFrame:
    over_clause = "OVER (PARTITION BY sweep_started_at ORDER BY half_hour)"
    gap_micros = f"unix_micros(first_recorded_at) - unix_micros(lag(last_recorded_at) {over_clause})"
    flagged = activity.selectExpr(
        "*", f"{gap_micros} > {SESSION_GAP_MINUTES * 60 * 10**6} AS follows_pause"
    )
    return aggregate(
        flagged.selectExpr("*", f"count_if(follows_pause) {over_clause} AS session"),
        ["sweep_started_at", "session"],
        first_recorded_at="min(first_recorded_at)",
        last_recorded_at="max(last_recorded_at)",
        chunks="sum(chunks)",
        users_fetched="sum(users_fetched)",
        max_uid="max(max_uid)",
        finished_sweep="bool_or(finished_sweep)",
    ).drop("session")
