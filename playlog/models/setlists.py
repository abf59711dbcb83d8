"""Stats eligibility, recency and setlist slots for the headliner's performances."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import settings
from playlog.operators.calendar import date_gaps, with_gap, with_period
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.session import create_literal_df

# Default eras when the era file is not used: (label, start date, inclusive end date or None if open-ended).
STANDARD_ERAS = [
    ("1.0", date(1883, 1, 1), date(2000, 12, 31)),
    ("2.0", date(2002, 12, 31), date(2004, 12, 31)),
    ("3.0", date(2009, 1, 1), None),
]
OPEN_ERA_END = date(4000, 12, 13)

# A first set that starts at position 2 has no opener, and sets 'E' and 'e2' are not treated as the encore.
IS_SHOW_OPENER = "(_set = '1' AND position = 1)"
IS_ENCORE = "(_set = 'e')"
SLOT_RULES = {
    "show_opener": IS_SHOW_OPENER,
    "second_set_opener": "_set = '2' AND position = _first_position",
    "encore_opener": f"{IS_ENCORE} AND position = _first_position",
    "encore": IS_ENCORE,
}


def standard_eras(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark, STANDARD_ERAS, "era STRING, start_date DATE, end_date DATE"
    )


def with_era(performances: DataFrame, eras: DataFrame) -> DataFrame:
    """Add ``era``, returning one row per era containing the show date, or one row with a null era if none matches."""
    bounded_eras = eras.selectExpr(
        "era", "start_date", f"coalesce(end_date, DATE '{OPEN_ERA_END}') AS end_date"
    )
    return with_period(performances, "show_date", bounded_eras)


def is_stats_eligible(spark: SparkSession) -> Column:
    """Return a predicate matching the headliner's staged performances where ``is_excluded`` is false (not null)."""
    return (F.col("artist_name") == settings.headliner(spark)) & F.expr(
        "NOT is_excluded"
    )


def filter_stats_eligible(setlists: DataFrame) -> DataFrame:
    return setlists.filter(is_stats_eligible(setlists.sparkSession))


def with_slot_flags(
    performances: DataFrame, prefix: str, is_wide: bool = False
) -> DataFrame:
    """Add a boolean column for each rule in ``SLOT_RULES``. Tied positions are all flagged; unknown results are null.

    Each set's first position is aggregated and joined back, because a window function would put all rows of a
    show, or all rows with a null show id, into one partition. Only sets whose flags need it are aggregated. With
    ``is_wide``, the other sets are scanned separately, which is cheaper than passing wide rows through the join.
    """
    needs_first_position = F.expr("_set IN ('2', 'e') OR _set IS NULL")
    opener_candidates = performances.filter(needs_first_position)
    join_keys = ["show_id", "_set"]
    first_positions = aggregate(
        opener_candidates, join_keys, _first_position="min(position)"
    )
    enriched = lookup_join(
        opener_candidates if is_wide else performances,
        first_positions,
        join_keys,
        "left",
    )
    if is_wide:
        enriched = enriched.unionByName(
            performances.filter(~needs_first_position), allowMissingColumns=True
        )
    return enriched.selectExpr(
        *performances.columns,
        *[f"{rule} AS {prefix}{slot}" for slot, rule in SLOT_RULES.items()],
    )


def show_date_gap(setlists: DataFrame) -> DataFrame:
    """Number the headliner's show dates from newest to oldest. Multiple shows on the same date count once."""
    return date_gaps(filter_stats_eligible(setlists), "show_date")


def setlists_report(
    setlists: DataFrame, calendar: DataFrame, eras: DataFrame
) -> DataFrame:
    """Return stats-eligible performances that have a show date, with their recency, era and slot flags."""
    flagged = with_slot_flags(filter_stats_eligible(setlists), "is_cur_", is_wide=True)
    return with_era(
        with_gap(flagged, calendar, "show_date", "shows_ago"), eras
    ).selectExpr(
        *setlists.columns,
        "shows_ago",
        "shows_ago = 0 AS is_current_show",
        "era",
        *[f"is_cur_{slot}" for slot in SLOT_RULES],
    )


def recent_shows(setlists: DataFrame, num_dates: int = 3) -> DataFrame:
    """Return the setlist order for the latest ``num_dates`` show dates, newest first."""
    performances = filter_stats_eligible(setlists).filter("show_date IS NOT NULL")
    latest_dates = (
        performances.select("show_date")
        .distinct()
        .orderBy(F.desc("show_date"))
        .limit(num_dates)
    )
    return (
        performances.join(F.broadcast(latest_dates), "show_date")
        .select("show_date", "position", "_set")
        .orderBy(F.desc("show_date"), F.asc_nulls_last("position"))
    )
