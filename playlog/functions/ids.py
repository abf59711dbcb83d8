"""Helpers for IDs, which are stored as strings but must join and sort numerically ('9' sorts after '10')."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.text import as_id


def with_numeric_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    """Parse the given string columns as numbers. Unparseable values become null."""
    return df.selectExpr(
        *[f"{as_id(c)} AS {c}" if c in id_columns else f"`{c}`" for c in df.columns]
    )


def id_between(column: str, min_id: int | None, max_id: int | None) -> Column:
    """Build a numeric range filter on a string ID, with a looser string predicate for Parquet pushdown if possible."""
    in_range = F.expr(as_id(column)).between(min_id, max_id)
    raw_id = F.col(column)
    if min_id is None or min_id < 1 or len(str(max_id)) > len(str(min_id)) + 1:
        return in_range
    # Leading signs, spaces and zeros sort before '1'; trailing spaces sort before '!'.
    meets_lower_bound = raw_id >= str(min_id)
    meets_upper_bound = raw_id < f"{max_id}!"
    if len(str(min_id)) == len(str(max_id)):
        return ((meets_lower_bound & meets_upper_bound) | (raw_id < "1")) & in_range
    return (meets_lower_bound | meets_upper_bound) & in_range


def with_text_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    """Cast the given numeric columns to strings to match the stored tables."""
    return df.selectExpr(
        *[f"string({c}) AS {c}" if c in id_columns else f"`{c}`" for c in df.columns]
    )
