"""Read and write the manually maintained era CSV file."""

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.text import as_date
from playlog.schemas import TABLE_SCHEMAS

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_era_file(era_periods: DataFrame, path: str) -> None:
    """Write ``era_periods`` as CSV with a header."""
    era_periods.write.options(**CSV_OPTIONS).csv(path)


def read_era_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid periods with typed columns, and the rejected rows with a rejection reason.

    Labels remain strings, so '1.10' never becomes 1.1. An empty end date means the era is open-ended; any other
    unparseable date causes the row to be rejected.
    """
    reader = spark.read.schema(TABLE_SCHEMAS["era_periods"]).options(**CSV_OPTIONS)
    flagged_df = reader.csv(path, multiLine=True).selectExpr(
        "*",
        f"""CASE WHEN {as_date("start_date")} IS NULL THEN 'unreadable start_date'
                 WHEN {as_date("end_date")} IS NULL AND end_date <> '' THEN 'unreadable end_date'
            END AS reason""",
    )
    valid_df = flagged_df.filter("reason IS NULL").selectExpr(
        "nullif(era, '') AS era",
        f"{as_date('start_date')} AS start_date",
        f"{as_date('end_date')} AS end_date",
    )
    return valid_df, flagged_df.filter("reason IS NOT NULL")
