"""Uniqueness and not-null tests for tables and snapshots."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import lookup_join
from playlog.operators.merge import union_all
from playlog.schemas import RESOURCE_FIELDS
from playlog.sources.responses import LATEST_FIRST, with_records
from playlog.sources.snapshots import PAGE_KEY

logger = logging.getLogger(__name__)


class KeyTest(NamedTuple):
    """A column test: ``unique`` counts duplicated non-null values, ``not_null`` counts null rows. Passes at 0."""

    kind: str
    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"

    def offenders(self, df: DataFrame) -> DataFrame:
        if self.kind == "unique":
            return find_duplicate_values(df, self.column)
        return df.filter(f"{self.column} IS NULL")


def _primary_key_tests(table: str, column: str) -> list[KeyTest]:
    return [KeyTest("unique", table, column), KeyTest("not_null", table, column)]


# The catalog is known to contain duplicate song IDs, so raw_songs has no tests.
KEY_TESTS = [
    *_primary_key_tests("raw_artists", "id"),
    *_primary_key_tests("raw_shows", "showid"),
    *_primary_key_tests("raw_venues", "venueid"),
    *_primary_key_tests("raw_setlists", "uniqueid"),
    *_primary_key_tests("stage_artists", "artist_id"),
    KeyTest("not_null", "setlists_report", "era"),
    KeyTest("unique", "song_stats", "song_id"),
]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their occurrence count in ``cnt``."""
    return aggregate(
        df.filter(f"{column} IS NOT NULL"), [column], cnt="count(*)"
    ).filter("cnt > 1")


def find_duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the full rows that violate uniqueness on ``column``, each with its value's occurrence count."""
    return lookup_join(df, find_duplicate_values(df, column), [column])


def run_key_tests(tables: Mapping[str, DataFrame]) -> dict[KeyTest, int]:
    """Count the violations of every test on the given tables in a single Spark query."""
    tests = [test for test in KEY_TESTS if test.table in tables]
    if not tests:
        return {}
    violations_df = union_all(
        test.offenders(tables[test.table]).selectExpr(f"{index} AS test")
        for index, test in enumerate(tests)
    )
    counts = dict(violations_df.groupBy("test").count().collect())
    return {test: counts.get(index, 0) for index, test in enumerate(tests)}


def warn_if_failing(table: str, df: DataFrame) -> DataFrame:
    """Run a table's tests, log a warning for each failure, and return ``df`` unchanged."""
    for test, violation_count in run_key_tests({table: df}).items():
        if violation_count:
            logger.warning(
                "Test %s failed with a count of %d", test.name, violation_count
            )
    return df


def snapshot_key_tests(responses: DataFrame) -> DataFrame:
    """Count missing pages, null keys and duplicate keys per landed run and resource, before loading."""
    key_fields = {resource: fields[0] for resource, fields in RESOURCE_FIELDS.items()}
    key_cases = " ".join(
        f"WHEN '{resource}' THEN records.{key}" for resource, key in key_fields.items()
    )
    attempts_df = with_records(
        responses.filter(responses.resource.isin(*key_fields)),
        list(key_fields.values()),
    )
    pages_df = first_per_key(
        attempts_df.selectExpr(
            *PAGE_KEY,
            "fetched_at",
            "response_id",
            f"CASE resource {key_cases} END AS keys",
        ),
        PAGE_KEY,
        f"keys IS NULL, {LATEST_FIRST}",
    )
    key_counts_df = aggregate(
        pages_df.selectExpr(
            "run_no", "resource", "keys IS NULL AS is_missing", "posexplode_outer(keys)"
        ),
        ["run_no", "resource", "col"],
        missing_pages="count_if(is_missing)",
        records="count(pos)",
    ).withColumnRenamed("col", "key")
    return aggregate(
        key_counts_df,
        ["run_no", "resource"],
        missing_pages="sum(missing_pages)",
        record_count="sum(records)",
        null_keys="sum(if(key IS NULL, records, 0))",
        duplicate_keys="count_if(key IS NOT NULL AND records > 1)",
    ).selectExpr(
        "*",
        "missing_pages = 0 AND (resource = 'songs' OR null_keys + duplicate_keys = 0) AS passed",
    )
