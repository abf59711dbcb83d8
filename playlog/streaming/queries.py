"""Backfill streaming jobs into a scratch warehouse by replaying the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playlog.models.facts import read_plays
from playlog.plans.stats_refresh import STATS_TABLE
from playlog.plans.user_tables import ATTENDANCE_TABLE, as_numeric_attendance
from playlog.sources.tables import create_working_copy
from playlog.streaming import catalogue, users
from playlog.streaming.runner import run_available_now, replay_table


def stream_attendance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed responses into a working copy of the stored attendance and return the result."""
    warehouse = create_working_copy(spark, data_dir, ATTENDANCE_TABLE)
    run_available_now(
        users.attendance_merge_job(
            replay_table(spark, data_dir, "attendance_responses"), warehouse
        )
    )
    return as_numeric_attendance(
        warehouse.read(ATTENDANCE_TABLE, users.STREAMED_ATTENDANCE_SCHEMA),
        "response_id",
    )
