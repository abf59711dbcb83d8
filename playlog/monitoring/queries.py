"""Entry points that run the monitoring reports on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playlog.models.facts import read_staged, read_visits
from playlog.monitoring import fetches, sweeps
from playlog.plans import sweep_state
from playlog.plans.user_tables import get_max_uid
from playlog.sources.tables import read_table, read_tables


def sweep_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sweep progress, the daily cursor and pending work, derived solely from the tables."""
    sweep_log, users, listing = read_tables(
        spark, data_dir, "sweep_log", "raw_users", "user_listing"
    )
    return sweep_state.sweep_status(
        sweep_state.SweepState.from_log(sweep_log), get_max_uid(users), listing
    )


def sweep_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged sweep, including whether it was abandoned or stalled."""
    return sweeps.sweep_log_audit(read_table(spark, data_dir, "sweep_log"))


def user_last_synced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each user was last synced by a sweep."""
    return sweeps.user_last_synced(
        *read_tables(spark, data_dir, "raw_users", "sweep_log")
    )


def show_attendance_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each show's attendee count and its freshness."""
    shows = read_staged(spark, data_dir, "shows")
    sweep_log = read_table(spark, data_dir, "sweep_log")
    return sweeps.show_attendance_lower_bound(
        shows, read_visits(spark, data_dir), sweep_log
    )


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose attendance still needs to be fetched."""
    return fetches.fetch_retry_list(
        *read_tables(spark, data_dir, "user_listing", "attendance_responses")
    )


def attendance_backfill_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance added or removed by existing users per show year. The daily load misses these changes."""
    tables = read_tables(
        spark, data_dir, "raw_users", "user_attendance", "attendance_responses"
    )
    return fetches.attendance_backfill_by_year(
        *tables, read_staged(spark, data_dir, "shows")
    )
