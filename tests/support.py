"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import os
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playlog.schemas import TABLE_SCHEMAS
from playlog.settings import DEFAULT_HEADLINER, ROWS_PER_TASK_KEY

# Simulate a much larger dataset by lowering the hot-key threshold and disabling automatic broadcast joins.
FORCE_SHUFFLE_CONF = {
    ROWS_PER_TASK_KEY: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def get_test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


def at(minutes=0.0):
    return datetime(2025, 12, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def envelope(records):
    return json.dumps({"error": False, "data": records})


def make_setlist_row(
    unique_id, show_id, show_date, song, set_name="1", position=1, **other
):
    """Build a raw_setlists row that is stats-eligible by default. Fields in ``other`` override the defaults."""
    values = {
        "uniqueid": unique_id,
        "showid": show_id,
        "showdate": show_date,
        "songid": song,
        "song": f"Song {song}",
    }
    values |= {
        "set": set_name,
        "position": position,
        "artist_name": DEFAULT_HEADLINER,
        "exclude": 0,
    } | other
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def marks(shows_by_uid):
    return [
        {"uid": str(uid), "showid": str(show_id)}
        for uid, show_ids in shows_by_uid.items()
        for show_id in show_ids
    ]


def make_user_listing_rows(uids):
    return [
        {"entry_no": entry_no, "uid": str(uid)} for entry_no, uid in enumerate(uids)
    ]


def answer(response_id, uid, show_ids, minute=0, status=200):
    body = envelope(
        [
            {"showid": str(show_id), "artist_name": DEFAULT_HEADLINER}
            for show_id in show_ids
        ]
    )
    return {
        "response_id": response_id,
        "uid": str(uid),
        "fetched_at": at(minute),
        "http_status": status,
        "body": body,
    }


def page(response_id, run_no, resource, records, page_no=1, status=200):
    request = {
        "response_id": response_id,
        "run_no": run_no,
        "resource": resource,
        "page_no": page_no,
    }
    return request | {
        "fetched_at": at(response_id),
        "http_status": status,
        "body": envelope(records),
    }


def write_table(path, table, rows):
    columns = (field.split() for field in TABLE_SCHEMAS[table].split(","))
    schema = pa.schema(
        [(name.strip("`"), ARROW_TYPES[dtype]) for name, dtype in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_archive(data_dir, **tables):
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _connect(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_reference_sql(data_dir, sql):
    return _connect(data_dir).sql(sql).fetchall()


def assert_matches_sql(result_df, data_dir, sql, may_be_empty=False):
    """Assert that columns and rows, including duplicates, match the SQL. Compare doubles to nine significant digits."""
    connection = _connect(data_dir)
    connection.register("actual", result_df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    assert result_df.columns == connection.table("expected").columns
    expr_templates = {
        "double": "printf('%.8e', \"{}\" * pi())",
        "timestamp": 'epoch_us("{}")',
    }
    columns = ", ".join(
        expr_templates.get(dtype, '"{}"').format(name)
        for name, dtype in result_df.dtypes
    )

    def diff_rows(left, right):
        return connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        ).fetchall()[:5]

    assert (diff_rows("actual", "expected"), diff_rows("expected", "actual")) == (
        [],
        [],
    )
    assert may_be_empty or connection.sql("FROM expected LIMIT 1").fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
