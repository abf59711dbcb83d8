"""Merging and comparing tables by key."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def replace_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Delete the target rows whose key occurs in ``source``, then append ``source``.

    With a primary key this is an upsert; with a coarser key it replaces whole groups. A key with no source
    rows is only deleted if it is listed in ``replaced``, which must include every key in ``source``.
    """
    delete_keys_df = (source if replaced is None else replaced).select(*keys).distinct()
    return lookup_join(target, delete_keys_df, keys, "left_anti").unionByName(source)


def merge_in_order(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Apply ``replace_by_key`` to a base table and a sequence of change batches, scanning the table only once."""
    base_df, *change_dfs = dfs
    if len(change_dfs) <= 1:
        return replace_by_key(base_df, change_dfs[0], keys) if change_dfs else base_df
    versioned_df = union_all(
        df.selectExpr("*", f"{i} AS _change") for i, df in enumerate(change_dfs)
    )
    changed_keys_df = aggregate(
        versioned_df, keys, _oldest="min(_change)", _newest="max(_change)"
    )
    # Few keys appear in multiple batches. Joining only those avoids sorting all changed rows.
    repeated_keys_df = changed_keys_df.filter("_oldest < _newest").drop("_oldest")
    latest_df = lookup_join(versioned_df, repeated_keys_df, keys, "left").filter(
        "_newest IS NULL OR _change = _newest"
    )
    return replace_by_key(
        base_df, latest_df.drop("_change", "_newest"), keys, replaced=changed_keys_df
    )


def aggregate_merged(
    dfs: list[DataFrame], keys: list[str], /, **measures: str
) -> DataFrame:
    """Aggregate the ``merge_in_order`` result by key, taking each key's measures from the last input containing it."""
    aggregates_df = union_all(
        aggregate(df, keys, **measures).selectExpr("*", f"{i} AS _change")
        for i, df in enumerate(dfs)
    )
    return aggregate(
        aggregates_df, keys, **{name: f"max_by(`{name}`, _change)" for name in measures}
    )


def changed_columns_sql(before: str, after: str, columns: list[str]) -> str:
    """Return SQL for the sorted, comma-separated names of the fields that differ between two structs.

    The comparison is null-safe. The expression evaluates to '' if nothing differs.
    """
    case_exprs = (
        f"CASE WHEN NOT {before}.`{c}` <=> {after}.`{c}` THEN '{c}' END"
        for c in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


def join_before_after(
    before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Full outer join on the primary key, with ``columns`` in ``before`` and ``after`` structs (null if absent)."""
    fields = ", ".join(f"`{column}`" for column in columns)
    return before.selectExpr(*keys, f"struct({fields}) AS before").join(
        after.selectExpr(*keys, f"struct({fields}) AS after"), keys, "full"
    )
