"""Parse and filter landed HTTP responses, stored as one row per attempt.

A response is *valid* if its status is 200 and its body is a JSON envelope. Responses are ordered by
``fetched_at``, then ``response_id``; rows that were landed twice share a ``response_id``.
"""

from pyspark.sql import DataFrame

from playlog.functions.envelope import records
from playlog.operators.grouping import first_per_key

LATEST_FIRST = "fetched_at DESC, response_id DESC"


def with_records(responses: DataFrame, fields: list[str]) -> DataFrame:
    """Add a ``records`` column: an array of structs of ``fields``, or null if the response is invalid."""
    records_sql = f"CASE WHEN http_status = 200 THEN {records('body', fields)} END"
    # explode(array(...)) blocks predicate pushdown, which would otherwise parse every body a second time.
    return responses.selectExpr("*", f"explode(array({records_sql})) AS records")


def filter_valid_responses(responses: DataFrame, fields: list[str]) -> DataFrame:
    """Return only the valid responses, with their parsed ``records``."""
    return with_records(responses.filter("http_status = 200"), fields).filter(
        "records IS NOT NULL"
    )


def latest_good(
    responses: DataFrame, key_columns: list[str], fields: list[str]
) -> DataFrame:
    """Return the latest valid response per ``key_columns``, with its parsed ``records``."""
    return first_per_key(
        filter_valid_responses(responses, fields), key_columns, LATEST_FIRST
    )


def explode_records(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``records`` into rows of ``passthrough_columns``, a 1-based ``record_no`` and the ``record`` struct."""
    exploded_df = responses.selectExpr(
        *passthrough_columns, "posexplode(records) AS (place, record)"
    )
    return exploded_df.selectExpr(
        *passthrough_columns, "place + 1 AS record_no", "record"
    )
