"""Find raw values that fail to cast during staging, and quarantine the rows that contain them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playlog.models.staging import typed_columns
from playlog.operators.merge import union_all
from playlog.schemas import RAW_TABLES, RESOURCE_FIELDS
from playlog.session import run_concurrently
from playlog.storage.warehouse import Warehouse

TARGET_TYPES = {"id": "number", "int": "number", "date": "date", "flag": "flag"}


def _has_cast_failure_sql(resource: str) -> str:
    return " OR ".join(column.is_unreadable for column in typed_columns(resource))


def _explode_cast_failures(resource: str, raw_df: DataFrame) -> DataFrame:
    failure_exprs = ", ".join(
        f"CASE WHEN {column.is_unreadable} THEN struct('{column.raw_name}' AS column_name, "
        f"'{TARGET_TYPES[column.kind]}' AS target_type, {column.raw} AS raw_value) END"
        for column in typed_columns(resource)
    )
    return raw_df.selectExpr(
        f"'{RAW_TABLES[resource]}' AS table_name",
        f"{RESOURCE_FIELDS[resource][0]} AS row_key",
        f"inline(array_compact(array({failure_exprs})))",
    )


def find_cast_failures(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per populated cell that fails to cast to its staged type. ``raw_tables`` is keyed by resource."""
    return union_all(
        _explode_cast_failures(resource, df) for resource, df in raw_tables.items()
    )


def quarantine(warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Split each raw table into ``clean_<resource>`` and ``quarantined_<resource>`` without modifying rows.

    Returns the cast failures, read back from the quarantine tables.
    """
    outputs = {}
    for resource, df in raw_tables.items():
        outputs[f"quarantined_{resource}"] = df.filter(_has_cast_failure_sql(resource))
        outputs[f"clean_{resource}"] = df.filter(
            f"NOT ({_has_cast_failure_sql(resource)})"
        )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda table: transaction.replace(table, outputs[table]),
            outputs,
        )
    return find_cast_failures(
        {resource: warehouse.read(f"quarantined_{resource}") for resource in raw_tables}
    )
