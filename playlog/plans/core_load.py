"""Load landed snapshots into the five raw catalogue tables."""

import logging

from pyspark.sql import DataFrame

from playlog.operators.grouping import aggregate
from playlog.operators.merge import union_all
from playlog.schemas import RAW_TABLES, RESOURCE_FIELDS, TABLE_SCHEMAS
from playlog.session import run_concurrently
from playlog.sources.snapshots import complete_runs, page_status, resource_records
from playlog.storage.scratch import materialize
from playlog.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

STATE_KEY = "core_load"
FAILED_PAGES = "failed_pages"


def get_loaded_run(warehouse: Warehouse) -> int | None:
    """Return the number of the run currently loaded in the raw tables."""
    return warehouse.state(STATE_KEY, {}).get("run_no")


def raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the five raw tables, keyed by resource. They are empty before the first load."""
    return {
        resource: warehouse.read(table, TABLE_SCHEMAS[table])
        for resource, table in RAW_TABLES.items()
    }


def load_core(
    warehouse: Warehouse, responses_df: DataFrame, limit: int | None = None
) -> int | None:
    """Process the runs newer than the last loaded one and return the run number now in the tables.

    Every run is a full snapshot that replaces all five tables atomically, so only the latest complete run is
    written. A run with a missing page is not loaded; such pages are listed in the ``failed_pages`` table.
    ``limit`` keeps only the first records of each resource, for a development copy.

    Return None to signal failure if there are new runs but none is complete, or if there are no runs at all.
    """
    with warehouse.transaction() as transaction:
        state = warehouse.state(STATE_KEY)
        if state:
            first_unloaded_run = state["run_no"] + (state["limit"] == limit)
            responses_df = responses_df.filter(f"run_no >= {first_unloaded_run}")
        pages_df = materialize(page_status(responses_df))

        failed_batch = warehouse.stage(
            FAILED_PAGES,
            pages_df.filter("NOT is_good").drop("is_good", "counted_id"),
            n="count(*)",
        )
        transaction.replace(FAILED_PAGES, failed_batch)
        if failed_batch.measured["n"]:
            logger.warning(
                "%d pages have no good response; see %s",
                failed_batch.measured["n"],
                FAILED_PAGES,
            )

        runs_to_load = complete_runs(pages_df)[-1:]

        def replace_table(resource: str) -> None:
            records_df = resource_records(
                responses_df, pages_df, resource, runs_to_load
            )
            if limit:
                records_df = records_df.orderBy("page_no", "record_no").limit(limit)
            transaction.replace(
                RAW_TABLES[resource], records_df.drop("run_no", "page_no", "record_no")
            )

        if runs_to_load:
            run_concurrently(warehouse.spark, replace_table, RESOURCE_FIELDS)
            transaction.set_state(
                STATE_KEY, {"run_no": runs_to_load[0], "limit": limit}
            )
    return (
        None
        if failed_batch.measured["n"] and not runs_to_load
        else get_loaded_run(warehouse)
    )


def profile_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per raw table with its run number and its row, key and character counts."""

    def profile_table(resource: str, df: DataFrame) -> DataFrame:
        key = RESOURCE_FIELDS[resource][0]
        char_count_sql = " + ".join(
            f"coalesce(length(`{column}`), 0L)" for column in df.columns
        )
        return aggregate(
            aggregate(
                df, [key], row_count="count(*)", text_chars=f"sum({char_count_sql})"
            ),
            [],
            resource=f"'{resource}'",
            run_no=f"int({run_no})",
            row_count="coalesce(sum(row_count), 0)",
            distinct_keys=f"count({key})",
            null_keys=f"coalesce(sum(row_count) FILTER (WHERE {key} IS NULL), 0)",
            text_chars="coalesce(sum(text_chars), 0)",
        )

    run_no = "NULL" if get_loaded_run(warehouse) is None else get_loaded_run(warehouse)
    return union_all(
        profile_table(resource, df) for resource, df in raw_tables(warehouse).items()
    )
