"""Exact column-level profiling statistics for multiple tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

from playlog.operators.grouping import aggregate
from playlog.operators.merge import union_all
from playlog.session import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row_count, null_count, distinct_count and text_chars per table and column; zeros for empty tables."""
    columns = [(table, column) for table, df in tables.items() for column in df.columns]

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        # Unpivoting to one narrow row per cell is much cheaper than a count(DISTINCT) on each of many columns.
        renamed_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
        value_exprs = (
            (
                f"string(unix_micros({f.name}))"
                if f.dataType == TimestampType()
                else f"string({f.name})"
            )
            for f in renamed_df.schema
        )
        exploded_df = renamed_df.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (place, value)"
        )
        return exploded_df.selectExpr(
            f"{columns.index((table, df.columns[0]))} + place AS column_no", "value"
        )

    unpivoted_df = union_all(
        unpivot_table(table, df) for table, df in tables.items() if df.columns
    )
    stats_df = aggregate(
        aggregate(unpivoted_df, ["column_no", "value"], cells="count(*)"),
        ["column_no"],
        row_count="sum(cells)",
        null_count="sum(cells) FILTER (WHERE value IS NULL)",
        distinct_count="count(value)",
        text_chars="sum(cells * length(value))",
    )
    column_names_df = create_literal_df(
        unpivoted_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no INT, table_name STRING, column_name STRING",
    )
    return (
        column_names_df.join(stats_df, "column_no", "left").drop("column_no").fillna(0)
    )
