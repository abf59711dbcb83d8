"""Entry points that run the file source queries on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playlog.sources.landing import land_pages, read_pages
from playlog.sources.snapshots import page_status
from playlog.sources.tables import read_table
from playlog.storage.scratch import scratch_path

SCANNED_FIELDS = "uniqueid showid showdate artist_name songid song set position exclude footnote".split()


def setlist_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every run's setlist pages as JSON files, then read them back as rows tagged with their source page."""
    landing_dir = scratch_path(spark, "landing")
    land_pages(read_table(spark, data_dir, "core_responses"), "setlists", landing_dir)
    return read_pages(spark, landing_dir, SCANNED_FIELDS)


def snapshot_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested snapshot page, whether it has a valid response, and its latest attempt's status."""
    return page_status(read_table(spark, data_dir, "core_responses")).drop("counted_id")
