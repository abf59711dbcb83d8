"""Standalone queries that build each model from the raw tables in ``data_dir``.

Models materialized as tables are written to a scratch warehouse and tested there, as in the full build.
"""

from pyspark.sql import DataFrame, SparkSession

from playlog.models import facts, setlists, songs
from playlog.models.facts import read_staged
from playlog.quality.key_tests import warn_if_failing
from playlog.sources.tables import read_tables
from playlog.storage.export import export_json
from playlog.storage.publication import Publication
from playlog.storage.scratch import scratch_path


def stage_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with typed columns, warning on null or duplicate ids."""
    return warn_if_failing("stage_artists", read_staged(spark, data_dir, "artists"))


def stage_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shows with typed columns."""
    return read_staged(spark, data_dir, "shows")


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song catalog with conformed columns, keeping duplicates."""
    return read_staged(spark, data_dir, "songs")


def stage_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venues with typed columns."""
    return read_staged(spark, data_dir, "venues")


def stage_setlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all performances with the column names and types used by downstream models."""
    return read_staged(spark, data_dir, "setlists")


def songs_last_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's debut, latest performance, play count and gap."""
    staged = stage_setlists(spark, data_dir)
    return songs.songs_last_played(staged, setlists.show_date_gap(staged))


def performances_with_song_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the setlist report and song statistics into one wide table."""
    staged = stage_setlists(spark, data_dir)
    calendar = setlists.show_date_gap(staged)
    report = setlists.setlists_report(staged, calendar, setlists.standard_eras(spark))
    return songs.performances_with_stats(
        report, songs.song_stats(setlists.filter_stats_eligible(staged), calendar)
    )


def recent_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the setlist order for the headliner's three latest show dates."""
    return setlists.recent_shows(stage_setlists(spark, data_dir))


def attendee_setlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each performance to its attendees and register the result as the temp view ``attendee_setlists``."""
    joined = facts.attendee_setlists(
        *read_tables(spark, data_dir, "raw_setlists", "user_attendance")
    )
    joined.createOrReplaceTempView("attendee_setlists")
    return joined


def attendee_setlists_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``attendee_setlists`` as JSON documents in Parquet files of about 100 MB, and read them back."""
    joined = facts.attendee_setlists(
        *read_tables(spark, data_dir, "raw_setlists", "user_attendance")
    )
    return export_json(
        joined, Publication(spark, scratch_path(spark, "export")), "attendee_setlists"
    )
