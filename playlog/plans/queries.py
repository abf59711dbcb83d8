"""Catalogue jobs, each run on a scratch warehouse seeded from the tables in ``data_dir``.

Each query shows what a job would do to those tables without modifying them.
"""

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.text import as_id, as_time
from playlog.operators.merge import union_all
from playlog.plans import build, core_load, evolving_load, feed, merges, stats_refresh
from playlog.plans.user_tables import ATTENDANCE_TABLE, USERS_TABLE
from playlog.schemas import RESOURCE_FIELDS
from playlog.session import clone_session, create_literal_df
from playlog.sources.era_file import write_era_file
from playlog.sources.tables import (
    read_raw_tables,
    read_table,
    read_tables,
    create_working_copy,
)
from playlog.sources.users import make_landed_fetcher, listed_users
from playlog.storage.publication import Publication
from playlog.storage.scratch import scratch_path

SAMPLE_SIZE = 5
SAMPLE_SCHEMA = "resource STRING, record_no INT, record_key STRING, label STRING"
LABELS = {
    "artists": "artist",
    "shows": "showdate",
    "songs": "song",
    "venues": "venuename",
    "setlists": "song",
}
# The models that dashboards read most, mapped to the column used to measure their freshness.
WATCHED_MODELS = {"stage_setlists": "show_date"}


def _prepare_era_file(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "eras")
    write_era_file(read_table(spark, data_dir, "era_periods"), path)
    return path


def schema_evolving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load catalogue and attendance data, including undeclared fields, and profile every stored column."""
    session = clone_session(spark, evolving_load.CASE_SENSITIVE_CONF)
    warehouse = create_working_copy(session, data_dir, USERS_TABLE, ATTENDANCE_TABLE)
    pages, listing, responses = read_tables(
        session, data_dir, "core_responses", "user_listing", "attendance_responses"
    )
    evolving_load.load_catalogue(warehouse, pages)
    evolving_load.refresh_attendance(
        warehouse, listed_users(listing), make_landed_fetcher(responses)
    )
    return evolving_load.profile_stored_columns(warehouse)


def shows_cursor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shows edited after the cursor and return all shows with their source run."""
    warehouse = create_working_copy(spark, data_dir, merges.SHOWS_TABLE)
    merges.merge_edited_shows(warehouse, read_table(spark, data_dir, "core_responses"))
    return warehouse.read(merges.SHOWS_TABLE, merges.SHOWS_SCHEMA).selectExpr(
        f"{as_id('showid')} AS show_id",
        f"{as_time('updated_at')} AS updated_at",
        "showdate",
        "tour_name",
        "setlist_notes",
        "source_run",
    )


def song_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the song statistics, then update them incrementally with the latest snapshot's performances."""
    warehouse = create_working_copy(spark, data_dir, stats_refresh.PERFORMANCES_TABLE)
    stats_refresh.store_stats(warehouse)
    stats_refresh.refresh_from_snapshot(
        warehouse, read_table(spark, data_dir, "core_responses")
    )
    return warehouse.read(stats_refresh.STATS_TABLE)
