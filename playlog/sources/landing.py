"""Read and write snapshot pages as tool-agnostic JSON files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.envelope import records
from playlog.sources.responses import latest_good, explode_records

LINE_SCHEMA = "run_no INT, page_no BIGINT, envelope STRING"


def land_pages(responses: DataFrame, resource: str, landing_dir: str) -> None:
    """Write a resource's latest valid response per page to a new directory as JSON Lines (run_no, page_no, envelope).

    Each file holds multiple pages to avoid the small files problem. Well-formed JSON only allows line breaks
    between tokens, so they can safely be replaced with spaces.
    """
    pages_df = latest_good(
        responses.filter(f"resource = '{resource}'"), ["run_no", "page_no"], []
    )
    body_sql = r"replace(replace(body, '\n', ' '), '\r', ' ')"
    json_line_sql = f"""concat('{{"run_no":', run_no, ',"page_no":', page_no, ',"envelope":', {body_sql}, '}}')"""
    pages_df.selectExpr(json_line_sql).write.text(landing_dir)


def read_pages(spark: SparkSession, landing_dir: str, fields: list[str]) -> DataFrame:
    """Read the records in a landing directory as run_no, page_no, record_no and the raw ``fields``."""
    lines_df = spark.read.schema(LINE_SCHEMA).json(landing_dir, mode="FAILFAST")
    pages_df = lines_df.selectExpr(
        "run_no", "page_no", f"explode(array({records('envelope', fields)})) AS records"
    )
    return explode_records(pages_df, "run_no", "page_no").select(
        "run_no", "page_no", "record_no", "record.*"
    )
