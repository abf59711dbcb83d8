"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlog import settings
from playlog.storage.files import Folder

ROWS_PER_SORTED_PAGE = 1_000

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    if configured_dir := settings.scratch_folder(spark):
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_application_dir(spark: SparkSession, root: str) -> str:
    return Folder(spark, root).subfolder_until_exit("playlog")


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scoped_scratch_dir.get() or _get_application_dir(
        spark, _get_scratch_root(spark)
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the Spark application."""
    return f"{_get_current_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in this context when it exits, for long-running applications."""
    with Folder(spark, _get_current_scratch_dir(spark)).temporary_subfolder(
        "block"
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def write_with_metrics(
    rows: DataFrame, path: str, **metric_exprs: str
) -> dict[str, Any]:
    """Write a new Parquet directory and compute the SQL aggregates in ``metric_exprs`` in the same pass."""
    if not metric_exprs:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in metric_exprs.items()
    ]
    rows.observe(observation, *aggregates).write.parquet(path)
    return observation.get


def materialize_measured(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the aggregates in ``metric_exprs`` without an extra pass."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    metrics = write_with_metrics(rows, path, **metric_exprs)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, a written table also gives Spark accurate size statistics for planning later joins.
    """
    return materialize_measured(rows)[0]


def materialize_sorted(rows: DataFrame, column: str) -> DataFrame:
    """Like ``materialize``, but sort within partitions for range scans on ``column``.

    A range scan reads at least one Parquet page per file, so pages are kept small.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.sortWithinPartitions(column).write.option(
        "parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
