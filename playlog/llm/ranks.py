"""Distributed prefix sums and order statistics that avoid sorting a whole group in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.grouping import aggregate, over

BLOCK_BITS = 12
QUANTILE_ERROR = 0.0005


def with_exclusive_prefix_sum(
    rows: DataFrame, keys: list[str], value: str, name: str, tiers: str = "0"
) -> DataFrame:
    """Add column ``name``, the sum of SQL expression ``value`` over preceding rows with the same non-null ``keys``.

    Rows are ordered by ``tiers``, a low-cardinality expression, and then by the 64-bit hash in the ``draw`` column.
    The hash's leading bits split each group, however large, into evenly sized blocks. Each block is summed
    independently and then offset by the total of the preceding blocks.
    """
    block_keys = [*keys, "_tier", "_block"]
    rows = rows.selectExpr(
        "*", f"{tiers} AS _tier", f"shiftright(draw, {64 - BLOCK_BITS}) AS _block"
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_offsets = aggregate(rows, block_keys, _total=f"sum({value})").selectExpr(
        *block_keys,
        f"coalesce(sum(_total) OVER ({over(keys, '_tier, _block')} {window_frame}), 0) AS _carried",
    )
    block_prefix_sum = (
        f"coalesce(sum({value}) OVER ({over(block_keys, 'draw')} {window_frame}), 0)"
    )
    result = rows.join(block_offsets, block_keys).selectExpr(
        "*", f"_carried + {block_prefix_sum} AS {name}"
    )
    return result.drop("_tier", "_block", "_carried")


def kth_largest(rows: DataFrame, column: str, count: int, k: int) -> float:
    """Return the exact k-th largest value (1-based) in a double column of a materialized table with ``count`` rows.

    Each iteration brackets the result between two approximate quantiles and filters to the rows between them,
    reducing the row count by a factor of a few hundred.
    """
    value = F.col(column)
    while True:
        quantile = 1 - (k - 0.5) / count
        probabilities = [
            max(0.0, quantile - 2 * QUANTILE_ERROR),
            min(1.0, quantile + 2 * QUANTILE_ERROR),
        ]
        low, high = rows.approxQuantile(column, probabilities, QUANTILE_ERROR)
        num_gt_high, num_ge_high, num_gt_low, num_ge_low = rows.select(
            *[
                F.count_if(condition)
                for condition in (
                    value > high,
                    value >= high,
                    value > low,
                    value >= low,
                )
            ]
        ).first()
        if k <= num_gt_high:
            rows = rows.filter(value > high)
            count = num_gt_high
        elif k <= num_ge_high:
            return high
        elif k <= num_gt_low:
            rows = rows.filter((value > low) & (value < high))
            count = num_gt_low - num_ge_high
            k = k - num_ge_high
        elif k <= num_ge_low:
            return low
        else:
            rows = rows.filter(value < low)
            count = count - num_ge_low
            k = k - num_ge_low
