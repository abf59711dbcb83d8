"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

import math
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import settings
from playlog.operators.grouping import aggregate
from playlog.storage.scratch import materialize_measured

MAX_BROADCAST_KEYS = 1_000_000
MAX_PUSHDOWN_RANGES = 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, such as an aggregate, using null-safe equality.

    Adaptive query execution (AQE) only splits a hot key if both sides come directly from a shuffle, which is
    not the case when one was just grouped by the join key. A null-safe join shuffles both sides by derived keys,
    so it can always be split. Spark still broadcasts ``lookup_df`` if runtime statistics show it is small.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose numeric ``key``, including null, is in the small, materialized ``keys_df``.

    The keys are pushed down to the scan as a few range predicates, split at the largest gaps, so that an outlier
    key does not force a scan of everything in between.
    """
    # Log-scale bins (200 per doubling of the key) bound the number of rows collected to the driver.
    bins = (
        keys_df.groupBy(F.expr(f"floor(asinh({key}) * 200 / ln(2))"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    ranges = sorted(
        (min_key, max_key) for _, min_key, max_key in bins if min_key is not None
    )
    splits = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: MAX_PUSHDOWN_RANGES - 1]
    boundaries = sorted({0, *splits, len(ranges)})
    predicates = [
        F.col(key).between(ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(boundaries)
    ]
    range_filter = reduce(
        or_,
        predicates,
        F.col(key).isNull() if len(ranges) < len(bins) else F.lit(False),
    )
    return lookup_join(df.filter(range_filter), keys_df.select(key), [key], "left_semi")


def materialise_keys(keys_df: DataFrame) -> DataFrame | None:
    """Materialize a narrow table with one row per key and broadcast it if small enough. Return None if empty."""
    materialized_df, metrics = materialize_measured(keys_df, keys="count(*)")
    if not metrics["keys"]:
        return None
    return (
        F.broadcast(materialized_df)
        if metrics["keys"] <= MAX_BROADCAST_KEYS
        else materialized_df
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-many ``inner`` or ``left`` join, salting keys by their output size. Null keys never match.

    AQE only considers input sizes and cannot split the right side of a left join. This join salts keys
    with a large output on both sides: each row gets one salt for its own side and is replicated across
    every salt of the other, so each pair is still produced exactly once. Salts are a hash of the row's content,
    which is deterministic across task retries, so rows that could be identical should include their id.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type {how!r}")
    right = right.dropna(subset=keys)
    num_partitions = settings.get_shuffle_partitions(left.sparkSession)
    salt_counts_df = materialise_keys(_hot_key_salt_counts(left, right, keys))
    if salt_counts_df is None:
        return left.repartition(num_partitions, *keys).join(right, keys, how)
    salted_keys = [*keys, "_left_slice", "_right_slice"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [f"`{column}`" for column in df.columns]
        salted_df = lookup_join(df, salt_counts_df, keys, "left").selectExpr(
            *columns,
            f"coalesce(_{other_side}_slices, 1) AS _{side}_copies",
            f"if(_{side}_slices > 1, pmod(xxhash64({', '.join(columns)}), _{side}_slices), 0) AS _{side}_slice",
            f"explode(sequence(0L, coalesce(_{other_side}_slices, 1) - 1)) AS _{other_side}_slice",
        )
        return salted_df.repartition(num_partitions, *salted_keys)

    joined_df = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), salted_keys, how
    )
    if how == "left":
        # Only rows with matches are replicated, so an unmatched replica just hit an empty salt bucket.
        joined_df = joined_df.filter("_left_copies = 1 OR _right_copies IS NOT NULL")
    return joined_df.drop(
        "_left_slice", "_right_slice", "_left_copies", "_right_copies"
    )


def _hot_key_salt_counts(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the number of salts per side for keys whose input or output exceeds the per-task row limit."""
    limit = settings.rows_per_task(left.sparkSession)
    max_salts = 4 * settings.get_shuffle_partitions(left.sparkSession)

    def salt_count_sql(side: str, other_side: str) -> str:
        rows_per_salt = f"greatest({math.isqrt(limit)}, {limit} / _{other_side}_rows)"
        return f"least({max_salts}, ceil(_{side}_rows / {rows_per_salt})) AS _{side}_slices"

    tagged_df = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    counts_df = aggregate(
        tagged_df,
        keys,
        _left_rows="greatest(1, count_if(_is_left))",
        _right_rows="greatest(1, count_if(NOT _is_left))",
    )
    hot_keys_df = counts_df.filter(f"double(_left_rows) * _right_rows > {limit}")
    return hot_keys_df.selectExpr(
        *keys, salt_count_sql("left", "right"), salt_count_sql("right", "left")
    )


def range_join(
    points_df: DataFrame,
    point_col: str,
    ranges_df: DataFrame,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each BIGINT ``point_col`` value to every inclusive range containing it, using a binned equi-join.

    Ranges may overlap and differ in width by any factor. Each range gets a bin size based on its width,
    so it spans at most about 17 bins, and each point probes one bin for every bin size in use.
    """
    ranges_df = ranges_df.filter(f"{start_col} <= {end_col}").selectExpr(
        "*",
        f"least(60, int(log2(cast({end_col} AS DECIMAL(20)) - {start_col} + 1) / 4) * 4) AS _cell_bits",
    )
    # Safe to collect: there are only 16 bin sizes (1, 16, 256 and so on).
    bin_bits = [
        row[0] for row in ranges_df.select("_cell_bits").distinct().collect()
    ] or [0]
    binned_ranges_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(shiftright({start_col}, _cell_bits), shiftright({end_col}, _cell_bits))) AS _cell",
    )
    probes_df = points_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, bin_bits))})) AS _cell_bits"
    )
    return (
        probes_df.selectExpr("*", f"shiftright({point_col}, _cell_bits) AS _cell")
        .join(binned_ranges_df, ["_cell_bits", "_cell"])
        .filter(f"{point_col} BETWEEN {start_col} AND {end_col}")
        .drop("_cell_bits", "_cell")
    )
