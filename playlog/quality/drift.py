"""Detect schema drift in API payloads and data changes between snapshots."""

from pyspark.sql import DataFrame

from playlog.functions.envelope import field_types
from playlog.functions.text import as_id
from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.merge import changed_columns_sql
from playlog.schemas import RESOURCE_FIELDS
from playlog.session import create_literal_df
from playlog.sources.responses import latest_good
from playlog.sources.snapshots import (
    LAST_RECORD_FIRST,
    PAGE_KEY,
    complete_runs,
    page_status,
    resource_records,
)
from playlog.storage.scratch import materialize


def payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Return each field and JSON type in the latest valid responses, with its run range and whether it is declared."""
    fields_df = latest_good(responses, PAGE_KEY, []).selectExpr(
        "resource", "run_no", f"inline({field_types('body')})"
    )
    is_declared_cases = " ".join(
        f"WHEN '{resource}' THEN field_name IN {tuple(names)}"
        for resource, names in RESOURCE_FIELDS.items()
    )
    return aggregate(
        fields_df,
        ["resource", "field_name", "json_type"],
        record_count="count(*)",
        first_run="min(run_no)",
        last_run="max(run_no)",
    ).selectExpr(
        "*", f"CASE resource {is_declared_cases} ELSE false END AS is_declared"
    )


def setlist_snapshot_diff(responses: DataFrame) -> DataFrame:
    """Return the performances added, removed or changed between consecutive complete runs.

    Each performance has one version per run, so a single window pass over its versions compares
    all runs.
    """
    status_df = materialize(page_status(responses))
    runs = complete_runs(status_df)
    adjacent_runs_df = create_literal_df(
        responses.sparkSession,
        list(zip(runs, [None, *runs], [*runs[1:], None])),
        "run_no INT, previous_run INT, next_run INT",
    )
    key_column, *compare_columns = RESOURCE_FIELDS["setlists"]
    records_df = resource_records(responses, status_df, "setlists", runs).selectExpr(
        "run_no",
        "page_no",
        "record_no",
        f"{as_id(key_column)} AS unique_id",
        f"struct(`{'`, `'.join(compare_columns)}`) AS version",
    )
    versions_df = first_per_key(
        records_df.filter("unique_id IS NOT NULL"),
        ["unique_id", "run_no"],
        LAST_RECORD_FIRST,
    )
    window_sql = "OVER (PARTITION BY unique_id ORDER BY run_no)"
    windowed_df = versions_df.selectExpr(
        "*",
        f"lag(version) {window_sql} AS older",
        f"lag(run_no) {window_sql} AS seen_before",
        f"lead(run_no) {window_sql} AS seen_next",
    )
    flagged_df = windowed_df.join(adjacent_runs_df, "run_no").selectExpr(
        "*",
        "NOT seen_before <=> previous_run AS is_new",
        "NOT seen_next <=> next_run AS is_dropped",
        f"CASE WHEN seen_before = previous_run THEN {changed_columns_sql('older', 'version', compare_columns)} END AS edits",
    )
    changes_df = flagged_df.selectExpr("""stack(2,
            run_no, unique_id, CASE WHEN is_new THEN 'added' WHEN edits <> '' THEN 'changed' END, edits,
            next_run, unique_id, CASE WHEN is_dropped THEN 'removed' END, NULL
        ) AS (run_no, unique_id, change_type, changed_columns)""")
    return changes_df.filter("change_type IS NOT NULL")
