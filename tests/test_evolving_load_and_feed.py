"""Tests for schema-evolving loads, which preserve undeclared fields, and the nightly dashboard feed."""

import json
from collections import defaultdict
from datetime import date

import pytest
from playlog.plans.queries import schema_evolving_load
from playlog.schemas import ATTENDANCE_FIELDS, RESOURCE_FIELDS
from playlog.sources.tables import read_table
from tests.support import collect_sorted_rows, run_reference_sql


def flatten_record(table, record, declared_fields, rows_by_table):
    """Flatten a record into ``rows_by_table`` in pure Python, unnesting arrays into child tables."""

    def flatten_fields(fields, prefix):
        for name, value in fields.items():
            yield from (
                flatten_fields(value, f"{prefix}{name}__")
                if isinstance(value, dict)
                else [(prefix + name, value)]
            )

    row = dict.fromkeys(declared_fields)
    for name, value in dict(
        flatten_fields(record if isinstance(record, dict) else {"value": record}, "")
    ).items():
        if isinstance(value, list):
            for element in value:
                flatten_record(f"{table}__{name}", element, [], rows_by_table)
        elif value is not None:
            row[name] = json.dumps(value) if isinstance(value, bool) else value
    rows_by_table[table].append(row)


def test_catalog_columns_and_stats_match_reference_load(spark, tables_dir):
    data_dir = tables_dir(0.01)
    pages_by_run = defaultdict(dict)
    responses_sql = """SELECT run_no, resource, page_no, if(http_status = 200 AND json_valid(body), body, '{}')
        FROM core_responses ORDER BY fetched_at, response_id"""
    for run_no, *page_key, body in run_reference_sql(data_dir, responses_sql):
        data = json.loads(body, parse_int=str, parse_float=str).get("data")
        pages_by_run[run_no][tuple(page_key)] = (
            pages_by_run[run_no].get(tuple(page_key)) if data is None else data
        )
    columns = set()
    for pages in (
        pages_by_run[run_no]
        for run_no in sorted(pages_by_run)
        if None not in pages_by_run[run_no].values()
    ):
        rows_by_table = defaultdict(list)
        for (resource, _), data in pages.items():
            for record in data:
                flatten_record(
                    f"raw_{resource}", record, RESOURCE_FIELDS[resource], rows_by_table
                )
        columns |= {
            (table, name)
            for table, rows in rows_by_table.items()
            for row in rows
            for name in row
        }
    values_by_column = {
        (table, name): [row.get(name) for row in rows_by_table[table]]
        for table, name in sorted(columns)
    }
    assert collect_sorted_rows(
        schema_evolving_load(spark, data_dir).filter("table_name LIKE 'raw%'")
    ) == [
        (
            *column,
            len(values),
            values.count(None),
            len(set(values) - {None}),
            sum(len(value or "") for value in values),
        )
        for column, values in values_by_column.items()
    ]
    assert len(columns) > sum(map(len, RESOURCE_FIELDS.values()))


def test_declared_columns_exist_without_responses(spark, archive):
    column_stats = collect_sorted_rows(schema_evolving_load(spark, archive()))
    assert len(column_stats) == sum(
        map(len, [*RESOURCE_FIELDS.values(), ATTENDANCE_FIELDS])
    )
    assert {row[2:] for row in column_stats} == {(0, 0, 0, 0)}
