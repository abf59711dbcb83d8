"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlog import settings

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}
CONCURRENT_JOBS = 8

K = TypeVar("K")
V = TypeVar("V")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("playlog").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``conf`` overrides, leaving ``spark`` unchanged.

    Application-level configs can be set on a builder but not on a running session, so they are not copied. The
    scratch directory is one of them, and is propagated under a dedicated key.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    scratch_conf = (
        {settings.SCRATCH_KEY: scratch_dir}
        if (scratch_dir := settings.scratch_folder(spark))
        else {}
    )
    for key, value in {**spark.conf.getAll, **scratch_conf, **conf}.items():
        try:
            if inherited_conf.get(key) != value:
                session.conf.set(key, value)
        except AnalysisException as exc:
            if key in conf or not exc.getCondition().startswith("CANNOT_MODIFY"):
                raise
    return session


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with known size statistics from literal rows, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def to_arrow_table(rows: Sequence[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run ``func`` on each item in a thread pool, so small Spark jobs don't leave the cluster underutilized."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
