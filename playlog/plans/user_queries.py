"""User jobs, each run in a scratch warehouse using the tables in ``data_dir`` as input.

They preview the effect of a job, or a series of invocations, without modifying the source tables.
"""

import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.ids import with_numeric_ids
from playlog.functions.text import as_id
from playlog.operators.grouping import aggregate
from playlog.operators.merge import union_all
from playlog.plans import merges
from playlog.plans.sweep import SweepLimits, chunk_report, run_sweep
from playlog.plans.sweep_state import SweepState
from playlog.plans.user_load import CURSOR_KEY, import_user_tables, load_users
from playlog.plans.user_tables import (
    ATTENDANCE_TABLE,
    USERS_TABLE,
    as_numeric_attendance,
    aggregate_by_stored_uid,
)
from playlog.session import create_literal_df
from playlog.sources.tables import read_table, read_tables, create_working_copy
from playlog.sources.users import Fetch, make_landed_fetcher, listed_uids, listed_users
from playlog.storage.warehouse import Warehouse

TO_THE_END = SweepLimits(budget_minutes=None)
ONE_CHUNK = replace(TO_THE_END, max_chunks=1)


class _SimulatedCrash(Exception):
    """Raised to interrupt a sweep when testing crash recovery."""


def _init_user_warehouse(
    spark: SparkSession, data_dir: str, with_log: bool = False
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    import_user_tables(warehouse, data_dir, with_log)
    return warehouse


def _read_landed_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Fetch]:
    listing, responses = read_tables(
        spark, data_dir, "user_listing", "attendance_responses"
    )
    return listing, make_landed_fetcher(responses)


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with only its committed state, as a new invocation would."""
    return Warehouse(warehouse.spark, warehouse.root)


def _count_table_rows(warehouse: Warehouse) -> tuple[int, int]:
    tables = USERS_TABLE, ATTENDANCE_TABLE
    counts = union_all(
        aggregate_by_stored_uid(warehouse, table, held="count(*)").selectExpr(
            f"'{table}' AS name", "held"
        )
        for table in tables
    )
    return tuple(
        counts.selectExpr(
            *[f"coalesce(sum(held) FILTER (WHERE name = '{t}'), 0)" for t in tables]
        ).first()
    )


def user_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accounts above the uid cursor with their attendance, and return all attendance."""
    warehouse = _init_user_warehouse(spark, data_dir)
    load_users(warehouse, *_read_landed_inputs(spark, data_dir), mode="daily")
    return as_numeric_attendance(warehouse.read(ATTENDANCE_TABLE))


def user_first_load_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the user tables with two daily loads limited to 200 users, then one unlimited; one row per run."""
    warehouse = Warehouse.scratch(spark)
    inputs = _read_landed_inputs(spark, data_dir)
    runs = []
    for run_no, limit in enumerate([200, 200, None], start=1):
        users_loaded = load_users(
            _reopen_warehouse(warehouse), *inputs, mode="daily", limit=limit
        )["users_loaded"]
        runs.append(
            (
                run_no,
                users_loaded,
                warehouse.state(CURSOR_KEY),
                *_count_table_rows(warehouse),
            )
        )
    schema = "run_no INT, users_loaded BIGINT, cursor_after BIGINT, users_total BIGINT, attendance_total BIGINT"
    return create_literal_df(spark, runs, schema)


def attendance_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch every listed user in a single run and return all attendance."""
    warehouse = _init_user_warehouse(spark, data_dir)
    load_users(warehouse, *_read_landed_inputs(spark, data_dir), mode="refresh")
    return as_numeric_attendance(warehouse.read(ATTENDANCE_TABLE))


def attendance_chunked_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new sweep to completion and return one row per committed chunk."""
    warehouse, (listing, fetch) = _init_user_warehouse(
        spark, data_dir
    ), _read_landed_inputs(spark, data_dir)
    load_users(warehouse, listing, fetch, mode="sweep", sweep_limits=TO_THE_END)
    return chunk_report(warehouse, listed_uids(listing))


def attendance_sweep_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the logged sweep for one chunk, finish it in a second invocation, and return one row per new chunk."""
    warehouse, (listing, fetch) = _init_user_warehouse(
        spark, data_dir, with_log=True
    ), _read_landed_inputs(spark, data_dir)
    load_users(
        _reopen_warehouse(warehouse),
        listing,
        fetch,
        mode="sweep",
        sweep_limits=ONE_CHUNK,
    )
    paused_state = SweepState.stored(warehouse)
    if paused_state.is_open:
        load_users(
            _reopen_warehouse(warehouse),
            listing,
            fetch,
            mode="sweep",
            sweep_limits=TO_THE_END,
        )
    invocation_expr = (
        f"if(chunk_no <= {paused_state.chunks_completed}, 1, 2) AS invocation"
    )
    return chunk_report(warehouse, listed_uids(listing)).selectExpr(
        invocation_expr, "*"
    )


def attendance_sweep_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash just before a sweep's middle chunk commits, then restart the sweep.

    Returns a per-user summary of the attendance visible to readers in the 'crashed' and 'recovered' phases.
    """
    warehouse, (listing, fetch) = _init_user_warehouse(
        spark, data_dir
    ), _read_landed_inputs(spark, data_dir)
    num_chunks = -(-listed_uids(listing).count() // TO_THE_END.chunk_size)

    def crash_on_middle_chunk(chunk_no: int) -> None:
        if chunk_no == num_chunks // 2 + 1:
            raise _SimulatedCrash

    def summarise_committed_attendance(phase: str) -> DataFrame:
        aggregations = {
            f"_{name}": f"{name}({as_id('showid')})" for name in ("count", "min", "max")
        }
        stored_stats = aggregate_by_stored_uid(
            _reopen_warehouse(warehouse), ATTENDANCE_TABLE, **aggregations
        )
        valid_stats = with_numeric_ids(stored_stats, "uid").filter(
            "uid IS NOT NULL AND _count > 0"
        )
        user_stats = aggregate(
            valid_stats,
            ["uid"],
            shows="sum(_count)",
            min_showid="min(_min)",
            max_showid="max(_max)",
        )
        return user_stats.selectExpr(f"'{phase}' AS phase", "*")

    with suppress(_SimulatedCrash):
        run_sweep(
            warehouse,
            listed_users(listing),
            fetch,
            TO_THE_END,
            before_commit=crash_on_middle_chunk,
        )
    crash_summary = summarise_committed_attendance("crashed")
    run_sweep(_reopen_warehouse(warehouse), listed_users(listing), fetch, TO_THE_END)
    return crash_summary.unionByName(summarise_committed_attendance("recovered"))


def attendance_sweep_time_budget(
    spark: SparkSession,
    data_dir: str,
    limits: SweepLimits = SweepLimits(),
    clock: Callable[[], float] = time.monotonic,
) -> DataFrame:
    """Invoke a sweep with a time budget (default 100 minutes) until it completes; return one row per invocation."""
    warehouse, (listing, fetch), invocations = (
        _init_user_warehouse(spark, data_dir),
        _read_landed_inputs(spark, data_dir),
        [],
    )
    while True:
        outcome = run_sweep(
            _reopen_warehouse(warehouse), listed_users(listing), fetch, limits, clock
        )
        state = SweepState.stored(warehouse)
        progress = (
            state.watermark_uid,
            state.chunks_completed,
            *_count_table_rows(warehouse),
        )
        invocations.append((len(invocations) + 1, *outcome, *progress))
        if outcome.ended != "time_budget" or not outcome.chunks:
            break
    schema = (
        "invocation INT, chunks BIGINT, ended STRING, watermark_uid BIGINT, chunks_completed BIGINT, "
        "users_total BIGINT, attendance_total BIGINT"
    )
    return create_literal_df(spark, invocations, schema)


def user_load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user load in a fixed sequence of modes and return one row of state after each invocation."""
    schedule = [
        {"mode": "daily", "enabled": False},
        {"mode": "sweep", "sweep_limits": ONE_CHUNK},
        {"mode": "sweep", "sweep_limits": TO_THE_END},
        {"mode": "daily"},
        {"mode": "sweep", "sweep_limits": ONE_CHUNK},
    ]
    warehouse = _init_user_warehouse(spark, data_dir)
    inputs = _read_landed_inputs(spark, data_dir)
    steps = []
    for step_no, options in enumerate(schedule, start=1):
        load_users(_reopen_warehouse(warehouse), *inputs, **options)
        state = SweepState.stored(warehouse)
        progress = (
            state.watermark_uid,
            state.chunks_completed,
            state.last_completed_at is not None,
        )
        steps.append(
            (
                step_no,
                warehouse.state(CURSOR_KEY),
                *progress,
                *_count_table_rows(warehouse),
            )
        )
    schema = (
        "step_no INT, daily_cursor BIGINT, watermark_uid BIGINT, chunks_completed BIGINT, "
        "ever_completed BOOLEAN, users_total BIGINT, attendance_total BIGINT"
    )
    return create_literal_df(spark, steps, schema)


def attendance_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-only load once, and return the appended records."""
    warehouse, (listing, fetch) = Warehouse.scratch(spark), _read_landed_inputs(
        spark, data_dir
    )
    merges.append_attendance(warehouse, listed_users(listing), fetch)
    return warehouse.read(merges.APPEND_TABLE)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current user listing into the users table and return the merge action for each user."""
    return merges.upsert_users(
        create_working_copy(spark, data_dir, USERS_TABLE),
        read_table(spark, data_dir, "user_listing"),
    )


def attendance_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid responses on (uid, showid) without deleting rows, and return all attendance."""
    warehouse = create_working_copy(spark, data_dir, ATTENDANCE_TABLE)
    merges.upsert_attendance(
        warehouse, read_table(spark, data_dir, "attendance_responses")
    )
    return as_numeric_attendance(warehouse.read(ATTENDANCE_TABLE), "response_id")


def attendance_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a full refresh would insert, delete or update."""
    listing, fetch = _read_landed_inputs(spark, data_dir)
    return merges.preview_attendance_changes(
        read_table(spark, data_dir, ATTENDANCE_TABLE), listed_uids(listing), fetch
    )


def attendance_merge_clear_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the listed users, deleting a user's attendance on an empty response; return one row per user."""
    listing, fetch = _read_landed_inputs(spark, data_dir)
    return merges.merge_clearing_empty(
        create_working_copy(spark, data_dir, ATTENDANCE_TABLE),
        listed_uids(listing),
        fetch,
    )
