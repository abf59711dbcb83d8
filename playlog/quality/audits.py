"""Cross-table consistency checks. Tables are refreshed independently and can get out of sync."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playlog.functions.text import as_date, as_id, as_int
from playlog.models.setlists import IS_SHOW_OPENER
from playlog.models.songs import song_totals
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.operators.merge import union_all

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    "raw_setlists.showid": "raw_shows.showid",
    "raw_setlists.songid": "raw_songs.songid",
    "raw_setlists.artistid": "raw_artists.id",
    "raw_shows.venueid": "raw_venues.venueid",
    "user_attendance.showid": "raw_shows.showid",
    "user_attendance.uid": "user_listing.uid",
}
LINKED_TABLES = sorted(
    {column.split(".")[0] for fk_pair in FOREIGN_KEYS.items() for column in fk_pair}
)
KNOWN_SETS = ("1", "2", "3", "e", "e2")


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return parseable foreign key values that have no parent row, with the child row count for each."""

    def count_rows_by_id(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        ids_df = tables[table].selectExpr(f"{as_id(column)} AS missing_id")
        return aggregate(ids_df, ["missing_id"], child_rows="count(missing_id)").filter(
            "child_rows > 0"
        )

    return union_all(
        count_rows_by_id(child)
        .join(count_rows_by_id(parent), "missing_id", "left_anti")
        .selectExpr(f"'{child}' AS child_column", "*")
        for child, parent in FOREIGN_KEYS.items()
    )


def setlist_audit(setlists: DataFrame, shows: DataFrame) -> DataFrame:
    """Return shows, for any artist, whose staged setlist would distort opener, encore or gap statistics.

    Positions are encoded as a bitmap of 64-bit words starting at position 1, so a show is shuffled as a single row.
    """
    count_aggs = {
        "row_count": "count(*)",
        "placed_rows": "count(position)",
        "odd_set_rows": f"count(*) - count_if(_set IN {KNOWN_SETS})",
        "openers": f"count_if({IS_SHOW_OPENER})",
    }
    position_aggs = {"taken": "bit_or(taken)", "position": "max(position)"}
    bitmap_df = setlists.filter("show_id IS NOT NULL").selectExpr(
        "*",
        "shiftright(position - 1L, 6) AS word",
        "shiftleft(1L, int(pmod(position - 1L, 64))) AS taken",
    )
    per_date_df = aggregate(
        bitmap_df, ["show_id", "word", "show_date"], **count_aggs, **position_aggs
    )
    per_word_df = aggregate(
        lookup_join(
            per_date_df,
            shows.selectExpr("show_id", "show_date AS listed_date"),
            ["show_id"],
            "left",
        ),
        ["show_id", "word"],
        date_conflicts="sum(if(show_date <> listed_date, row_count, 0))",
        **{name: f"sum({name})" for name in count_aggs},
        **position_aggs,
    )
    return aggregate(
        per_word_df,
        ["show_id"],
        row_count="sum(row_count)",
        tied_rows="sum(placed_rows - coalesce(bit_count(taken), 0))",
        missing_positions="greatest(max(position), 0) - sum(if(word >= 0, bit_count(taken), 0))",
        odd_set_rows="sum(odd_set_rows)",
        has_opener="sum(openers) > 0",
        date_conflicts="sum(date_conflicts)",
    ).filter(
        "NOT has_opener OR tied_rows + missing_positions + odd_set_rows + date_conflicts > 0"
    )


def song_catalog_reconcile(raw_songs: DataFrame, setlists: DataFrame) -> DataFrame:
    """Compare each song's site-reported play count and last-played date with those computed from the setlists."""
    site_stats_df = aggregate(
        raw_songs.selectExpr("*", f"{as_id('songid')} AS song_id").filter(
            "song_id IS NOT NULL"
        ),
        ["song_id"],
        is_listed="true",
        site_times=f"bigint(max({as_int('times_played')}))",
        site_last=f"max({as_date('last_played')})",
    )
    return site_stats_df.join(song_totals(setlists), "song_id", "full").selectExpr(
        "song_id",
        """CASE WHEN is_listed IS NULL THEN 'setlists_only'
                WHEN times_played IS NULL THEN 'catalog_only' ELSE 'both' END AS presence""",
        "site_times",
        "site_last",
        "times_played AS computed_times",
        "last_played_date AS computed_last",
        "times_played - site_times AS times_diff",
        "datediff(last_played_date, site_last) AS days_diff",
    )
