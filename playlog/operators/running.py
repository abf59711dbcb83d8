"""Running aggregates over ordered groups of any size."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from playlog import settings
from playlog.operators.grouping import aggregate, over
from playlog.operators.joins import lookup_join
from playlog.storage.scratch import materialize


class RunningAggregate(NamedTuple):
    """An associative aggregate of a SQL expression, with templates for its window, per-block and combine steps."""

    value: str
    in_window: str
    of_block: str
    combined: str


def total(expr: str) -> RunningAggregate:
    """Define a running sum, which is 0 if there are no preceding values."""
    return RunningAggregate(
        expr, "coalesce(sum({0}) OVER ({1}), 0)", "sum({0})", "{0} + {1}"
    )


def running_max(expr: str) -> RunningAggregate:
    """Define a running maximum, which is null if there are no preceding values."""
    return RunningAggregate(
        expr, "max({0}) OVER ({1})", "max({0})", "greatest({0}, {1})"
    )


def previous_value(expr: str) -> RunningAggregate:
    """Define a one-row lag, which is null for the first row. ``expr`` itself must not evaluate to null."""
    return RunningAggregate(
        expr, "last({0}) OVER ({1})", "max_by({0}, _place)", "coalesce({0}, {1})"
    )


def with_running_aggregates(
    df: DataFrame, keys: list[str], order_by: list[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add aggregates over the rows preceding each row in its group, sorted ascending by ``order_by``.

    A plain window sorts each group in a single task, so group sizes are checked first. If any group is too
    large, the rows are range-partitioned into sorted blocks. Each block runs its own window and combines the
    result with the aggregate of all preceding blocks. Empty ``keys`` treats all rows as one group.
    """
    limit = settings.rows_per_task(df.sparkSession)
    max_group_size, row_count = (
        df.groupBy(*keys).count().selectExpr("max(count)", "sum(count)").first()
    )
    if (max_group_size or 0) <= limit:
        window = _preceding_rows_window(keys, order_by)
        return df.selectExpr(
            "*",
            *[
                f"{agg.in_window.format(agg.value, window)} AS {name}"
                for name, agg in aggs.items()
            ],
        )
    return _aggregate_in_blocks(df, keys, order_by, aggs, math.ceil(row_count / limit))


def _preceding_rows_window(keys: list[str], order_by: list[str]) -> str:
    return f"{over(keys, ', '.join(order_by))} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _aggregate_in_blocks(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    aggs: dict[str, RunningAggregate],
    block_count: int,
) -> DataFrame:
    # Range partition bounds are sampled, so materialize the blocks to keep both reads consistent.
    blocks_df = materialize(
        df.repartitionByRange(
            min(block_count, settings.get_shuffle_partitions(df.sparkSession)),
            *keys,
            *order_by,
        )
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _place",
        )
    )
    block_keys = [*keys, "_block"]
    block_window = _preceding_rows_window(keys, ["_block"])
    row_window = _preceding_rows_window(block_keys, ["_place"])
    totals_df = aggregate(
        blocks_df,
        block_keys,
        **{name: agg.of_block.format(agg.value) for name, agg in aggs.items()},
    )
    offsets_df = totals_df.selectExpr(
        *block_keys,
        *[
            f"{agg.in_window.format(name, block_window)} AS _carried_{name}"
            for name, agg in aggs.items()
        ],
    )
    return lookup_join(blocks_df, offsets_df, block_keys).selectExpr(
        *[f"`{column}`" for column in df.columns],
        *[
            f"{agg.combined.format(agg.in_window.format(agg.value, row_window), f'_carried_{name}')} AS {name}"
            for name, agg in aggs.items()
        ],
    )


def popularity_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return each ``column`` value with its ``row_count`` and 0-based ``rank``, by descending count, then by value."""
    counts_df = materialize(
        aggregate(df, [column], row_count="count(*)", _scarcity="-count(*)")
    )
    return materialize(
        with_running_aggregates(
            counts_df, [], ["_scarcity", column], rank=total("1L")
        ).drop("_scarcity")
    )
