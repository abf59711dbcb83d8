"""Entry points that run the data quality checks on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playlog.models.facts import read_staged
from playlog.quality import audits, drift, key_tests
from playlog.quality.quarantine import quarantine
from playlog.sources.tables import read_raw_tables, read_table


def duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows with a duplicate song ID, compared as raw strings."""
    return key_tests.find_duplicate_rows(
        read_table(spark, data_dir, "raw_songs"), "songid"
    )


def snapshot_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key tests on every landed snapshot, per run and resource."""
    return key_tests.snapshot_key_tests(read_table(spark, data_dir, "core_responses"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in API payloads, and the runs they appear in."""
    return drift.payload_schema_drift(read_table(spark, data_dir, "core_responses"))


def setlist_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performances added, removed or changed between consecutive complete snapshots."""
    return drift.setlist_snapshot_diff(read_table(spark, data_dir, "core_responses"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that reference missing shows, songs, artists, venues or users."""
    return audits.orphan_references(
        {name: read_table(spark, data_dir, name) for name in audits.LINKED_TABLES}
    )


def setlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shows with duplicate or missing positions, unknown set labels, no opener or conflicting dates."""
    return audits.setlist_audit(
        read_staged(spark, data_dir, "setlists"), read_staged(spark, data_dir, "shows")
    )


def song_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the site's play counts and last-played dates with those computed from the setlists."""
    raw_songs = read_table(spark, data_dir, "raw_songs")
    return audits.song_catalog_reconcile(
        raw_songs, read_staged(spark, data_dir, "setlists")
    )
