"""Grouped aggregation and top-N per key, both reduced map-side before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, keys: list[str], /, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute one column for each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS `{name}`") for name, expr in aggregations.items()]
    )


def over(keys: list[str], order_by: str) -> str:
    """Build the window specification for a SQL OVER clause."""
    return (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
        if keys
        else f"ORDER BY {order_by}"
    )


def top_per_key(
    rows: DataFrame, keys: list[str], order_by: str, limit: int, rank: str = "pick_no"
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL ``order_by``, numbered from 1 in the column ``rank``.

    Spark optimises this pattern with a window group limit: each task emits at most ``limit`` rows per key,
    which avoids shuffling all of a hot key's rows to one partition.
    """
    ranked = rows.withColumn(
        rank, F.expr(f"row_number() OVER ({over(keys, order_by)})")
    )
    return ranked.filter(f"{rank} <= {limit}")


def first_per_key(rows: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Return the first row per key by the SQL ``order_by``."""
    return top_per_key(rows, keys, order_by, 1, rank="_rank").drop("_rank")
