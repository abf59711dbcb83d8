"""Read the nightly catalog snapshots in ``core_responses``.

A run fetches every resource page by page. Only the latest valid response for each page (``counted_id``) is
used, and a run is *complete* if every requested page has one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import settings
from playlog.operators.grouping import aggregate, first_per_key
from playlog.schemas import RESOURCE_FIELDS
from playlog.sources.responses import explode_records, with_records

PAGE_KEY = ["run_no", "resource", "page_no"]
LAST_RECORD_FIRST = "page_no DESC, record_no DESC"


def page_status(responses: DataFrame) -> DataFrame:
    """Return one row per requested page with ``is_good``, its latest attempt's time and status, and ``counted_id``."""
    return aggregate(
        with_records(responses, []),
        PAGE_KEY,
        is_good="bool_or(records IS NOT NULL)",
        last_attempt_at="max(fetched_at)",
        last_http_status="max_by(http_status, struct(fetched_at, response_id))",
        counted_id="max_by(response_id, struct(fetched_at, response_id)) FILTER (WHERE records IS NOT NULL)",
    )


def complete_runs(status_df: DataFrame) -> list[int]:
    """Return the sorted complete run numbers from ``page_status`` output. Runs are nightly, so the list is small."""
    runs_df = aggregate(status_df, ["run_no"], is_complete="bool_and(is_good)").filter(
        "is_complete"
    )
    return sorted(row.run_no for row in runs_df.collect())


def counted_pages(
    responses: DataFrame, status_df: DataFrame, resource: str, runs: list[int]
) -> DataFrame:
    """Return a resource's latest valid response per page in the given runs, with parsed ``records``.

    ``status_df`` is materialized ``page_status`` output. It identifies the responses to use, so no others are reparsed.
    """
    predicate = (F.col("resource") == resource) & F.col("run_no").isin(runs)
    ids_df = status_df.filter(predicate).selectExpr("counted_id AS response_id")
    latest_df = responses.filter(predicate).join(ids_df, "response_id", "left_semi")
    repartitioned_df = latest_df.repartition(
        settings.get_shuffle_partitions(responses.sparkSession), "response_id"
    )
    return with_records(
        first_per_key(repartitioned_df, ["response_id"], "fetched_at"),
        RESOURCE_FIELDS[resource],
    )


def resource_records(
    responses: DataFrame, status_df: DataFrame, resource: str, runs: list[int]
) -> DataFrame:
    """Explode ``counted_pages`` into run_no, page_no, record_no and the resource's declared string fields."""
    records_df = explode_records(
        counted_pages(responses, status_df, resource, runs), "run_no", "page_no"
    )
    return records_df.select("run_no", "page_no", "record_no", "record.*")
