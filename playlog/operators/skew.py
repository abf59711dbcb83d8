"""Data skew handling: process each key in a single task, except for hot keys that are too large."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlog import settings
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join, materialise_keys

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    df: DataFrame, key: str, limit: int | None = None, size: str = "count(*)"
) -> DataFrame | None:
    """Return the keys whose SQL aggregate ``size`` exceeds ``limit`` (default: rows per task), or None if none do."""
    limit = limit or settings.rows_per_task(df.sparkSession)
    return materialise_keys(aggregate(df, [key], size=size).filter(f"size > {limit}"))


def exclude_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame | None
) -> DataFrame:
    """Return the rows whose key is not in ``hot_keys_df``, the result of ``find_hot_keys``."""
    return (
        df
        if hot_keys_df is None
        else lookup_join(df, hot_keys_df.select(key), [key], "left_anti")
    )


def apply_per_key(
    df: DataFrame,
    key: str,
    hot_keys_df: DataFrame | None,
    transform: Transform,
    hot_work: Transform | None = None,
) -> DataFrame:
    """Apply ``transform``, which may fan out rows and then aggregates or ranks them within each ``key``.

    Regular rows are partitioned by key before the fan-out, so no step of ``transform`` needs another shuffle.
    Rows with hot keys are repartitioned round-robin instead, and each step shuffles partial aggregates. If a step
    has no partial aggregation, such as a window, ``hot_work`` must be given to replace ``transform`` for hot keys.
    """
    num_partitions = settings.get_shuffle_partitions(df.sparkSession)
    regular_result_df = transform(
        exclude_hot_keys(df, key, hot_keys_df).repartition(num_partitions, key)
    )
    if hot_keys_df is None:
        return regular_result_df
    skewed_df = lookup_join(
        df, hot_keys_df.select(key), [key], "left_semi"
    ).repartition(num_partitions)
    return regular_result_df.unionByName((hot_work or transform)(skewed_df))
