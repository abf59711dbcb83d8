"""Tests for the daily user load, attendance refresh and resumable sweep."""

import pytest

from playlog.plans import sweep
from playlog.plans.sweep import SweepLimits
from playlog.plans.sweep_state import SweepState
from playlog.plans.user_load import import_user_tables, load_users
from playlog.plans.user_queries import (
    attendance_sweep_crash_replay,
    attendance_sweep_time_budget,
)
from playlog.sources.tables import read_tables
from playlog.sources.users import extract_attendance_rows, get_latest_responses
from tests.support import (
    answer,
    get_executed_plan,
    make_user_listing_rows,
    marks,
    collect_sorted_rows,
)

UIDS = [0, 2, 9, 10, 11, 100, 2**40]
STORED_ATTENDANCE = {2: [1, 2], 9: [1], 10: [1], 7: [1]}
REFRESHED_ATTENDANCE = {
    0: [5],
    2: [2],
    7: [1],
    9: [1],
    10: [1],
    11: [3],
    100: [4],
    2**40: [4],
}
TABLES = {
    "raw_users": [{"uid": str(uid)} for uid in STORED_ATTENDANCE],
    "user_attendance": marks(STORED_ATTENDANCE),
    "user_listing": make_user_listing_rows([*UIDS, " 011 ", "guest", -1]),
    "attendance_responses": [
        answer(1, 0, [5]),
        answer(2, 2, [2, 2]),
        answer(3, 9, []),
        answer(4, 10, [8], status=429),
        answer(5, 7, [8]),
        answer(6, 11, [3], minute=1),
        answer(7, 11, [8]),
        answer(8, 100, [4]),
        answer(9, 2**40, [4]),
    ],
}


@pytest.fixture
def waves(monkeypatch):
    """Record the number of chunks in each staged wave (a batch of chunks)."""
    chunk_counts = []
    original_stage_wave = sweep._stage_wave

    def stage_wave_spy(*args):
        wave = original_stage_wave(*args)
        chunk_counts.append(len(wave.chunks))
        return wave

    monkeypatch.setattr(sweep, "_stage_wave", stage_wave_spy)
    return chunk_counts


def test_wave_size_is_capped_to_limit_work_lost_on_crash():
    assert SweepLimits(budget_minutes=None).next_wave(12_500, 300, 0.02) == 2_000
    assert (
        SweepLimits(budget_minutes=None, wave_chunks=5_000).next_wave(12_500, 300, 0.02)
        == 5_000
    )


def test_deduplication_keeps_last_record_per_show_without_full_sort(spark, archive):
    (responses_df,) = read_tables(spark, archive(**TABLES), "attendance_responses")
    assert (
        get_executed_plan(
            extract_attendance_rows(get_latest_responses(responses_df))
        ).count("Window [")
        == 1
    )
    records = [
        ("7", "first"),
        ("x", "unreadable"),
        ("3", "only"),
        (" 007", None),
        (None, "missing"),
    ]
    parsed_df = spark.createDataFrame(
        [(1, records)], "uid BIGINT, records ARRAY<STRUCT<showid STRING, venue STRING>>"
    )
    assert collect_sorted_rows(extract_attendance_rows(parsed_df)) == [
        (1, 3, "only"),
        (1, 7, None),
    ]


def test_crash_replay_aggregates_by_normalized_uid_and_skips_invalid_ids(
    spark, archive
):
    stored = [
        ("7", "10"),
        ("07", "9"),
        ("7", "x"),
        ("8", "x"),
        ("guest", "1"),
        ("2", "1"),
        ("2", "3"),
    ]
    data_dir = archive(
        **TABLES
        | {"user_attendance": [{"uid": uid, "showid": show} for uid, show in stored]}
    )
    phases_df = attendance_sweep_crash_replay(spark, data_dir).filter(
        "phase = 'crashed' OR uid IN (2, 7, 8)"
    )
    crashed_rows = [("crashed", 2, 2, 1, 3), ("crashed", 7, 2, 9, 10)]
    assert collect_sorted_rows(phases_df) == [
        *crashed_rows,
        ("recovered", 2, 1, 2, 2),
        ("recovered", 7, 2, 9, 10),
    ]


@pytest.mark.parametrize("chunks", [102, 103])
def test_crash_replay_crashes_at_middle_chunk_of_long_sweep(spark, archive, chunks):
    responses = [answer(chunk, 500 * chunk, [1]) for chunk in range(chunks)]
    data_dir = archive(
        user_listing=make_user_listing_rows(range(500 * chunks)),
        attendance_responses=responses,
    )
    phase_counts_df = (
        attendance_sweep_crash_replay(spark, data_dir).groupBy("phase").count()
    )
    assert collect_sorted_rows(phase_counts_df) == [
        ("crashed", 51),
        ("recovered", chunks),
    ]


@pytest.mark.parametrize(
    ("elapsed", "last_chunk", "runs"),
    [(0, 0, True), (6_001, 0, False), (5_700, 200, True), (5_701, 200, False)],
)
def test_time_budget_boundary_is_inclusive(elapsed, last_chunk, runs):
    assert SweepLimits().reason_to_stop(1, elapsed, last_chunk) == (
        None if runs else "time_budget"
    )


@pytest.mark.parametrize(
    ("elapsed", "last_chunk", "chunks"),
    [(60, 1 / 128, 4_000), (60, 1 / 16, 640), (5_997, 1 / 16, 32), (60, 40, 1)],
)
def test_wave_size_under_time_budget_grows_only_for_fast_chunks(
    elapsed, last_chunk, chunks
):
    assert SweepLimits().next_wave(1_000, elapsed, last_chunk) == chunks
    assert SweepLimits(wave_chunks=20).next_wave(1_000, elapsed, last_chunk) == min(
        20, chunks
    )


def test_sweep_resumes_and_completes_after_exhausting_time_budget(spark, archive):
    # Each call advances the clock by 25 minutes, so one chunk exhausts the 100-minute budget.
    fake_clock = iter(range(0, 10**6, 25 * 60)).__next__
    invocations_df = attendance_sweep_time_budget(
        spark, archive(**TABLES), SweepLimits(chunk_size=4), fake_clock
    )
    assert collect_sorted_rows(invocations_df) == [
        (1, 1, "time_budget", 10, 1, 5, 5),
        (2, 1, "completed", None, 2, 8, 8),
    ]
