"""The core fact tables (plays and visits) and the view that joins performances to attendance."""

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.text import as_id
from playlog.models.setlists import filter_stats_eligible
from playlog.models.staging import stage
from playlog.operators.joins import fan_out_join
from playlog.schemas import ATTENDANCE_FIELDS, RAW_TABLES
from playlog.sources.tables import read_table

PERFORMANCE_COLUMNS = (
    "showid showdate songid position set tourname tourwhen artist_name song".split()
)
ATTENDEE_COLUMNS = ["uid", "username", "venueid", "venue", "city", "state"]


def plays(setlists: DataFrame) -> DataFrame:
    """Return the stats-eligible staged performances with a non-null show id, show date and song id."""
    return filter_stats_eligible(setlists).filter(
        "show_id IS NOT NULL AND show_date IS NOT NULL AND song_id IS NOT NULL"
    )


def visits(attendance: DataFrame) -> DataFrame:
    """Return numeric (uid, show_id) pairs. They are the table's primary key, so no deduplication is needed."""
    return attendance.selectExpr(
        f"{as_id('uid')} AS uid", f"{as_id('showid')} AS show_id"
    ).dropna()


def attendee_setlists(raw_setlists: DataFrame, attendance: DataFrame) -> DataFrame:
    """Left join each raw performance to its show's attendees, with null attendee columns if there are none.

    The join keys, show id and artist name, are compared as raw strings. Skewed keys, such as festivals, are spread
    across many tasks.
    """
    performances = raw_setlists.select("uniqueid", *PERFORMANCE_COLUMNS)
    joined = fan_out_join(
        performances,
        attendance.select(*ATTENDANCE_FIELDS),
        ["showid", "artist_name"],
        "left",
    )
    return joined.select(*PERFORMANCE_COLUMNS, *ATTENDEE_COLUMNS)


def read_staged(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    return stage(read_table(spark, data_dir, RAW_TABLES[resource]), resource)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays(read_staged(spark, data_dir, "setlists"))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(read_table(spark, data_dir, "user_attendance"))


def read_show_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show with its numeric venue id, which staging leaves as a string."""
    return read_staged(spark, data_dir, "shows").selectExpr(
        "show_id", f"{as_id('venue_id')} AS venue_id"
    )
