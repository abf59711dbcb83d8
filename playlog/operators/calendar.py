"""Event calendars, which measure gaps in distinct event dates rather than days.

Parseable dates have four-digit years, so a calendar has under 3.7 million rows regardless of the event
table's size. This bound makes it safe to rank a calendar in a single task and to broadcast it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.grouping import over


def date_gaps(
    rows: DataFrame, date_column: str, per: list[str] | None = None
) -> DataFrame:
    """Return the distinct dates with ``gap``, the number of later dates. A null date ranks last.

    If ``per`` is given, the calendar is partitioned by those columns.
    """
    keys = per or []
    window = over(keys, f"{date_column} DESC NULLS LAST")
    return (
        rows.select(*keys, date_column)
        .distinct()
        .selectExpr("*", f"row_number() OVER ({window}) - 1L AS gap")
    )


def with_gap(
    rows: DataFrame,
    calendar: DataFrame,
    date_column: str,
    gap_column: str,
    how: str = "inner",
) -> DataFrame:
    """Look up ``date_column`` in an unpartitioned calendar and add its gap as ``gap_column``."""
    return rows.join(
        F.broadcast(calendar.toDF(date_column, gap_column)), date_column, how
    ).select(*rows.columns, gap_column)


def with_period(rows: DataFrame, date_column: str, periods: DataFrame) -> DataFrame:
    """Add the attributes of each period whose ``start_date`` to ``end_date`` range contains ``date_column``.

    Each row appears once per matching period, or once with nulls if none matches. Periods are exploded
    by year to turn the range join into an equi-join.
    """
    periods_by_year = periods.filter("start_date <= end_date").selectExpr(
        "*", "explode(sequence(year(start_date), year(end_date))) AS _year"
    )
    join_condition = F.expr(
        f"year({date_column}) = _year AND {date_column} BETWEEN start_date AND end_date"
    )
    return rows.join(periods_by_year, join_condition, "left").drop(
        "_year", "start_date", "end_date"
    )
