"""Per-song statistics. Gaps are measured in show dates rather than calendar days."""

from pyspark.sql import DataFrame

from playlog.models.setlists import SLOT_RULES, filter_stats_eligible, with_slot_flags
from playlog.operators.calendar import with_gap
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join

# Maps each slot to its (date column suffix, gap column name).
SLOT_COLUMNS = {
    "show_opener": ("opener_date", "gap_opener"),
    "second_set_opener": ("second_set_opener_date", "gap_second_opener"),
    "encore_opener": ("encore_opener_date", "gap_encore_opener"),
    "encore": ("encore_date", "gap_encore"),
}
PLAY_COUNT_KEY = [
    "song_id",
    "song",
    "show_date",
    *[f"is_{slot}" for slot in SLOT_RULES],
]


def _aggregate_by_song(rows: DataFrame, **aggregations: tuple[str, str]) -> DataFrame:
    """Compute (function, expression) ``aggregations`` per song id and join its distinct titles with '|'.

    Rows are pre-aggregated by title so that the full input only goes through a code-generated aggregate
    with fixed-width buffers. Each function is then reapplied to merge its partial results.
    """
    per_title = aggregate(
        rows.filter("song_id IS NOT NULL"),
        ["song_id", "song"],
        **{
            name: f"{function}({expr})"
            for name, (function, expr) in aggregations.items()
        },
    )
    return aggregate(
        per_title,
        ["song_id"],
        song="CASE WHEN count(song) > 0 THEN array_join(sort_array(collect_list(song)), '|') END",
        **{name: f"{function}({name})" for name, (function, _) in aggregations.items()},
    )


def song_totals(setlists: DataFrame) -> DataFrame:
    """Return the titles, first and last dates and play count of each song with a dated performance."""
    return _aggregate_by_song(
        filter_stats_eligible(setlists),
        last_played_date=("max", "show_date"),
        times_played=("sum", "1L"),
        debut_date=("min", "show_date"),
    ).filter("last_played_date IS NOT NULL")


def songs_last_played(setlists: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``song_totals`` with the gap since each song's last performance."""
    return with_gap(song_totals(setlists), calendar, "last_played_date", "gap")


def to_play_counts(performances: DataFrame) -> DataFrame:
    """Map each stats-eligible performance to the ``PLAY_COUNT_KEY`` columns and a play count of 1.

    Undated performances are dropped before the slot flags are computed.
    """
    dated = performances.filter("show_date IS NOT NULL")
    projected = dated.select(
        "show_id", "_set", "position", "song_id", "song", "show_date"
    )
    return with_slot_flags(projected, "is_").selectExpr(*PLAY_COUNT_KEY, "1L AS plays")


def stats_from_play_counts(play_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the 26 statistics columns from individual or pre-aggregated play counts in a single pass.

    Later dates have smaller gaps, so the gap at a slot's last date is the minimum over its performances.
    A slot's statistics are null if its flag is always null for a song; if never filled, its count is zero.
    """
    slot_aggregations = {}
    for slot, (date_column, gap_column) in SLOT_COLUMNS.items():
        slot_aggregations |= {
            f"is_{slot}": ("bool_or", f"is_{slot}"),
            f"last_{date_column}": ("max", f"if(is_{slot}, show_date, NULL)"),
            f"first_{date_column}": ("min", f"if(is_{slot}, show_date, NULL)"),
            f"{slot}_count": ("sum", f"plays * int(is_{slot})"),
            gap_column: ("min", f"if(is_{slot}, gap, NULL)"),
        }
    return _aggregate_by_song(
        with_gap(play_counts, calendar, "show_date", "gap"),
        times_played=("sum", "plays"),
        last_played_date=("max", "show_date"),
        debut_date=("min", "show_date"),
        current_gap=("min", "gap"),
        **slot_aggregations,
    )


def song_stats(performances: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each song's counts, dates and gaps, overall and per slot, from stats-eligible performances."""
    return stats_from_play_counts(to_play_counts(performances), calendar)


def performances_with_stats(report: DataFrame, stats: DataFrame) -> DataFrame:
    """Join report rows to song statistics for dashboards, renaming the statistics' song column to song_1."""
    return lookup_join(report, stats.withColumnRenamed("song", "song_1"), ["song_id"])
