"""Loads with schema evolution, so that undeclared fields added by the source site reach the stored tables.

Undeclared values are stored as strings. Objects are flattened into ``parent__child`` columns, and each array becomes
a child table ``table__column`` with one row per element. A column is added with its first value and is never dropped.
Names are case-sensitive, so these tables need a session with ``spark.sql.caseSensitive``.

Metadata columns start with ``#``: ``#row`` is the row id, and a child row also has its ``#parent`` id and its 1-based
array position, ``#place``. A source field name that starts with ``#`` is escaped with an extra ``#``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions import envelope
from playlog.functions.ids import with_numeric_ids, with_text_ids
from playlog.operators.grouping import first_per_key
from playlog.operators.joins import lookup_join
from playlog.plans.user_tables import ATTENDANCE_TABLE, USERS_TABLE
from playlog.quality.profile import profile_columns
from playlog.schemas import ATTENDANCE_FIELDS, RAW_TABLES, RESOURCE_FIELDS
from playlog.session import run_concurrently, create_literal_df
from playlog.sources.responses import latest_good
from playlog.sources.snapshots import complete_runs, counted_pages, page_status
from playlog.sources.users import HISTORY_FIELDS, Fetch
from playlog.storage.scratch import materialize, materialize_measured
from playlog.storage.warehouse import Transaction, Warehouse

CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
STATE_KEY = "evolving_load_run"
METADATA_COLUMNS = {"row_name": "#row", "parent_name": "#parent", "place": "#place"}
MAX_NEW_NAMES = 2_000


def load_catalogue(warehouse: Warehouse, responses_df: DataFrame) -> bool:
    """Overwrite the raw tables and their child tables with the latest complete run. Earlier new runs only add columns.

    Return False, leaving existing tables unchanged, if there are new runs but none is complete.
    """
    last_run = warehouse.state(STATE_KEY)
    pages_df = materialize(
        page_status(
            responses_df
            if last_run is None
            else responses_df.filter(f"run_no > {last_run}")
        )
    )
    runs = complete_runs(pages_df)
    with warehouse.transaction() as transaction:

        def replace_table(resource: str) -> None:
            table = RAW_TABLES[resource]
            declared_fields = RESOURCE_FIELDS[resource]
            if runs or table not in warehouse.tables():
                records_df = _parse_record_fields(
                    counted_pages(responses_df, pages_df, resource, runs),
                    declared_fields,
                    "run_no",
                    "page_no",
                )
                df = records_df.withColumns(
                    {
                        "row_name": F.concat_ws(":", "page_no", "record_no"),
                        "stays": F.col("run_no").isin(runs[-1:]),
                    }
                )
                _TableHierarchy(
                    transaction, table, lambda existing_df: existing_df.limit(0)
                ).store(df, declared_fields, key=None)

        run_concurrently(warehouse.spark, replace_table, RESOURCE_FIELDS)
        if runs:
            transaction.set_state(STATE_KEY, runs[-1])
    return bool(runs) or pages_df.isEmpty()


def refresh_attendance(warehouse: Warehouse, users_df: DataFrame, fetch: Fetch) -> None:
    """Upsert ``users_df``. Each non-empty history replaces that user's attendance and all its child rows."""
    users_df = materialize(users_df)
    responses_df = latest_good(
        with_numeric_ids(fetch(users_df), "uid"), ["uid"], HISTORY_FIELDS
    ).join(users_df, "uid", "semi")
    attendance_df = with_numeric_ids(
        _parse_record_fields(responses_df, ATTENDANCE_FIELDS, "uid"), "showid"
    ).filter("showid IS NOT NULL")
    latest_df = with_text_ids(
        first_per_key(attendance_df, ["uid", "showid"], "record_no DESC"),
        "uid",
        "showid",
    )
    updates_df = materialize(
        latest_df.selectExpr(
            "*", "concat(uid, ':', showid) AS row_name", "true AS stays"
        )
    )

    def exclude_refreshed_users(existing_df: DataFrame) -> DataFrame:
        keyed_df = existing_df.select(
            F.struct("*").alias("row"), F.substring_index("#row", ":", 1).alias("uid")
        )
        return lookup_join(
            keyed_df, updates_df.select("uid").distinct(), ["uid"], "left_anti"
        ).select("row.*")

    with warehouse.transaction() as transaction:
        transaction.merge(USERS_TABLE, with_text_ids(users_df, "uid"), ["uid"])
        _TableHierarchy(transaction, ATTENDANCE_TABLE, exclude_refreshed_users).store(
            updates_df, ATTENDANCE_FIELDS, key=["uid"]
        )


def profile_stored_columns(warehouse: Warehouse) -> DataFrame:
    """Run ``profile_columns`` on the catalogue, attendance and child tables, reporting source field names."""
    root_tables = {*RAW_TABLES.values(), ATTENDANCE_TABLE}
    tables = [
        table for table in warehouse.tables() if table.split("__")[0] in root_tables
    ]
    profile_df = profile_columns(
        {
            table: warehouse.read(table).drop(*METADATA_COLUMNS.values())
            for table in tables
        }
    )
    return profile_df.withColumn(
        "column_name", F.regexp_replace("column_name", "^#", "")
    )


def _parse_record_fields(
    responses_df: DataFrame, declared_fields: list[str], *keep_cols: str
) -> DataFrame:
    """Explode valid responses to one row per record, with declared columns and tagged undeclared ``fields``."""
    parsed_df = responses_df.selectExpr(
        *keep_cols,
        "records AS record",
        f"{envelope.parse_tagged_records('body')} AS tagged",
    )
    is_undeclared = f"field.name NOT IN ({', '.join(map(repr, declared_fields))})"
    return parsed_df.selectExpr(
        *keep_cols, "posexplode(arrays_zip(record, tagged)) AS (record_no, pair)"
    ).selectExpr(
        *keep_cols,
        "record_no",
        "pair.record.*",
        f"filter({envelope.parse_object_entries('pair.tagged')}, field -> {is_undeclared}) AS fields",
    )


def _flatten_objects(df: DataFrame) -> DataFrame:
    """Flatten the nested objects in ``fields``, one level per pass."""
    add_prefix_sql = "member -> struct(concat(field.name, '__', member.name) AS name, member.value AS value)"
    members_sql = (
        f"transform({envelope.parse_object_entries('field.value')}, {add_prefix_sql})"
    )
    expand_field_sql = f"if(startswith(field.value, '{{'), {members_sql}, array(field))"
    while True:
        df, metrics = materialize_measured(
            df.withColumn(
                "fields",
                F.expr(f"flatten(transform(fields, field -> {expand_field_sql}))"),
            ),
            objects="count_if(exists(fields, field -> startswith(field.value, '{')))",
        )
        if not metrics["objects"]:
            return df.withColumn(
                "fields",
                F.expr(f"map_from_entries({envelope.deduplicate_entries('fields')})"),
            )


@dataclass(frozen=True)
class _TableHierarchy:
    """A root table and its descendants. ``surviving`` selects existing child rows whose parents are not replaced."""

    transaction: Transaction
    root: str
    surviving: Callable[[DataFrame], DataFrame]

    def store(
        self, df: DataFrame, declared_fields: list[str], key: list[str] | None
    ) -> None:
        warehouse = self.transaction.warehouse
        tables: dict[str, DataFrame] = {}
        self._unfold(self.root, df, [*declared_fields, "row_name"], tables)
        if key:
            self.transaction.merge(self.root, tables.pop(self.root), key)
        for table in warehouse.tables():
            if table in tables or table.startswith(f"{self.root}__"):
                new_df = tables.get(
                    table, create_literal_df(warehouse.spark, [], "`#row` STRING")
                )
                tables[table] = self.surviving(warehouse.read(table)).unionByName(
                    new_df, allowMissingColumns=True
                )
        for table, table_df in tables.items():
            self.transaction.replace(table, table_df)

    def _unfold(
        self,
        table: str,
        df: DataFrame,
        fixed_cols: list[str],
        tables: dict[str, DataFrame],
    ) -> None:
        """Add ``df`` and its child tables to ``tables``. All rows contribute to the schema, even those not stored."""
        df = _flatten_objects(df.select(*fixed_cols, "stays", "fields"))
        values_df = df.select(
            "row_name", "stays", F.explode("fields").alias("name", "value")
        ).dropna(subset="value")
        values_df = values_df.withColumn("is_array", F.col("value").startswith("["))
        fields = sorted(
            values_df.select("name", "is_array")
            .distinct()
            .limit(MAX_NEW_NAMES + 1)
            .collect()
        )
        if len(fields) > MAX_NEW_NAMES:
            raise ValueError(
                f"{table} would get more than {MAX_NEW_NAMES} columns; its field names look like data"
            )

        untagged_fields = F.expr(
            f"transform_values(fields, (name, value) -> {envelope.untag_value('value')})"
        )
        table_df = (
            df.filter("stays")
            .withColumn("fields", untagged_fields)
            .select(
                *[
                    F.col(name).alias(METADATA_COLUMNS.get(name, name))
                    for name in fixed_cols
                ],
                *[
                    F.col("fields")[name].alias("#" * name.startswith("#") + name)
                    for name, is_array in fields
                    if not is_array
                ],
            )
        )
        tables[table] = (
            tables[table].unionByName(table_df, allowMissingColumns=True)
            if table in tables
            else table_df
        )

        single_field_sql = "array(struct('value' AS name, element AS value))"
        for name in (name for name, is_array in fields if is_array):
            elements_df = values_df.filter(
                F.col("is_array") & (F.col("name") == name)
            ).selectExpr(
                "row_name AS parent_name",
                "stays",
                "posexplode(from_json(value, 'ARRAY<STRING>')) AS (index, element)",
            )
            child_df = elements_df.selectExpr(
                "*",
                "index + 1 AS place",
                "concat(parent_name, '/', place) AS row_name",
                f"if(startswith(element, '{{'), {envelope.parse_object_entries('element')}, {single_field_sql}) AS fields",
            )
            self._unfold(f"{table}__{name}", child_df, list(METADATA_COLUMNS), tables)
