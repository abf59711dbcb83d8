"""Staging layer: rename and cast raw columns for downstream models, without filtering rows or altering text."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from playlog.functions.text import as_date, as_flag, as_id, as_int

TYPE_PARSERS = {"id": as_id, "int": as_int, "date": as_date, "flag": as_flag}


class StagedColumn(NamedTuple):
    """A staged column's name, its source column (if named differently) and the type to parse it as."""

    name: str
    source: str | None = None
    kind: str | None = None

    @property
    def raw_name(self) -> str:
        return self.source or self.name

    @property
    def raw(self) -> str:
        return f"`{self.raw_name}`"

    @property
    def value(self) -> str:
        return TYPE_PARSERS[self.kind](self.raw) if self.kind else self.raw

    @property
    def is_unreadable(self) -> str:
        return f"({self.raw} IS NOT NULL AND {self.value} IS NULL)"


def _passthrough_columns(names: str) -> list[StagedColumn]:
    return [StagedColumn(name) for name in names.split()]


# The columns of each staged resource, in output order.
STAGED_COLUMNS = {
    "artists": [
        StagedColumn("artist_id", "id", "id"),
        *_passthrough_columns("artist slug"),
    ],
    "shows": [
        StagedColumn("show_id", "showid", "id"),
        StagedColumn("tour_id", "tourid"),
        StagedColumn("venue_id", "venueid"),
        *_passthrough_columns("venue country"),
        StagedColumn("show_year", "showyear", "int"),
        *_passthrough_columns("city artist_name tour_name"),
        StagedColumn("show_day", "showday", "int"),
        StagedColumn("artist_id", "artistid", "id"),
        StagedColumn("show_month", "showmonth", "int"),
        StagedColumn("updated_at"),
        StagedColumn("is_excluded_from_stats", "exclude_from_stats", "flag"),
        *_passthrough_columns("state setlist_notes permalink"),
        StagedColumn("show_date", "showdate", "date"),
    ],
    "songs": [
        StagedColumn("song_id", "songid"),
        *_passthrough_columns("song debut artist gap"),
        StagedColumn("last_played", kind="date"),
        StagedColumn("abbreviation", "abbr"),
        *_passthrough_columns("slug debut_permalink last_permalink"),
    ],
    "venues": [
        StagedColumn("venue_id", "venueid", "id"),
        StagedColumn("venue_name", "venuename"),
        *_passthrough_columns("short_name city state country alias"),
        StagedColumn("venue_notes", "venuenotes"),
    ],
    "setlists": [
        StagedColumn("unique_id", "uniqueid", "id"),
        StagedColumn("song_id", "songid", "id"),
        StagedColumn("show_id", "showid", "id"),
        StagedColumn("tour_id", "tourid", "id"),
        StagedColumn("artist_id", "artistid", "id"),
        StagedColumn("venue_id", "venueid", "id"),
        StagedColumn("song"),
        StagedColumn("position", kind="int"),
        StagedColumn("_set", "set"),
        StagedColumn("tour_name", "tourname"),
        StagedColumn("tour_when", "tourwhen"),
        *_passthrough_columns("venue city state country"),
        StagedColumn("show_date", "showdate", "date"),
        *_passthrough_columns("showyear setlistnotes artist_name"),
        StagedColumn("is_jame_chart", "isjamchart", "flag"),
        StagedColumn("sound_check_songs", "soundcheck"),
        StagedColumn("is_original", kind="flag"),
        StagedColumn("is_excluded", "exclude", "flag"),
        *_passthrough_columns("gap transition tracktime nickname"),
        StagedColumn("is_reprise", "isreprise"),
        *_passthrough_columns(
            "meta jamchart_description reviews artist_slug permalink trans_mark"
        ),
        StagedColumn("is_jam", "isjam"),
        *_passthrough_columns("footnote slug"),
    ],
}


def typed_columns(resource: str) -> list[StagedColumn]:
    return [column for column in STAGED_COLUMNS[resource] if column.kind]


def stage(raw: DataFrame, resource: str) -> DataFrame:
    """Rename and cast a raw table's columns to the staged schema. Unparseable values become null."""
    columns = [
        f"{column.value} AS {column.name}" for column in STAGED_COLUMNS[resource]
    ]
    if resource == "setlists":
        columns.append("1 AS row_count")
    return raw.selectExpr(*columns)
