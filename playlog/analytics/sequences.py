"""Song sequence analysis. Plays within a set are ordered by position (nulls last), then by ``unique_id``."""

from pyspark.sql import DataFrame

from playlog import settings
from playlog.operators.graph import page_rank
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.operators.running import previous_value, with_running_aggregates, total
from playlog.storage.scratch import materialize

SET_KEY = ["show_id", "_set"]
PLAY_ORDER_COLUMNS = ["turn", "unique_id"]
NULL_POSITION_SENTINEL = 2**31


def _with_play_order(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the set key, ``PLAY_ORDER_COLUMNS``, song id, ``runs_on`` (segues into the next song) and any extras."""
    return plays.selectExpr(
        *SET_KEY,
        f"coalesce(position, {NULL_POSITION_SENTINEL}) AS turn",
        "unique_id",
        "song_id",
        "coalesce(contains(trans_mark, '>'), false) AS runs_on",
        *extra_columns,
    )


def transition_counts(plays: DataFrame) -> DataFrame:
    """Count transitions and segues for each pair of consecutive songs in a set, with the latest transition date."""
    with_previous = with_running_aggregates(
        _with_play_order(plays, "show_date"),
        SET_KEY,
        PLAY_ORDER_COLUMNS,
        previous=previous_value("struct(song_id, show_date, runs_on)"),
    )
    transitions = with_previous.filter("previous IS NOT NULL").selectExpr(
        "previous.song_id AS from_song_id", "song_id AS to_song_id", "previous"
    )
    return aggregate(
        transitions,
        ["from_song_id", "to_song_id"],
        transitions="count(*)",
        segues="count_if(previous.runs_on)",
        last_date="max(previous.show_date)",
    )


def song_transitions(plays: DataFrame) -> DataFrame:
    """Return ``transition_counts`` with the transition probability of each song pair."""
    counts = materialize(transition_counts(plays))
    outgoing_totals = aggregate(counts, ["from_song_id"], departures="sum(transitions)")
    return lookup_join(counts, outgoing_totals, ["from_song_id"]).selectExpr(
        "from_song_id",
        "to_song_id",
        "transitions",
        "segues",
        "transitions / departures AS probability",
        "last_date",
    )


def song_transition_rank(plays: DataFrame) -> DataFrame:
    """Compute each song's PageRank and in-degree (``predecessors``) in the transition graph."""
    edges = materialize(
        transition_counts(plays).selectExpr(
            "from_song_id AS source", "to_song_id AS target", "transitions AS weight"
        )
    )
    scores = page_rank(plays.selectExpr("song_id AS node").distinct(), edges)
    in_degrees = aggregate(
        edges, ["target"], predecessors="count(*)"
    ).withColumnRenamed("target", "node")
    return scores.join(in_degrees, "node", "left").selectExpr(
        "node AS song_id", "score", "coalesce(predecessors, 0) AS predecessors"
    )


def _concat_play_text(
    numbered_plays: DataFrame, keys: list[str], **aggregations: str
) -> DataFrame:
    """Concatenate each group's ``text`` in ``place`` order, and return it with the play count and first play.

    Aggregation runs in two stages over task-sized chunks, so only the concatenated text of a large group is ever
    held in a single task. The ``aggregations`` are applied first to plays and then to the partial results.
    """
    chunk_expr = (
        f"place DIV {settings.rows_per_task(numbered_plays.sparkSession)} AS piece"
    )
    plays = numbered_plays.selectExpr(
        "*", chunk_expr, "1L AS songs", "struct(turn, unique_id, song_id) AS first_play"
    )
    aggregations |= {
        "text": "array_join(sort_array(collect_list(struct(place, text))).text, '')",
        "place": "min(place)",
        "songs": "sum(songs)",
        "first_play": "min(first_play)",
    }
    return aggregate(
        aggregate(plays, [*keys, "piece"], **aggregations), keys, **aggregations
    )


def segue_chains(plays: DataFrame) -> DataFrame:
    """Find chains of two or more songs played without a pause.

    A sandwich is a chain of three or more songs that starts and ends with the same song.
    """
    numbered_plays = with_running_aggregates(
        _with_play_order(plays),
        SET_KEY,
        PLAY_ORDER_COLUMNS,
        place=total("1L"),
        pauses=total("int(NOT runs_on)"),
    )
    with_text = numbered_plays.selectExpr(
        "*", "'>' || song_id AS text", "song_id AS last_song_id"
    )
    chains = _concat_play_text(
        with_text, [*SET_KEY, "pauses"], last_song_id="max_by(last_song_id, place)"
    )
    return chains.filter("songs >= 2").selectExpr(
        "first_play.unique_id AS first_unique_id",
        *SET_KEY,
        "int(songs) AS songs",
        "substr(text, 2) AS song_ids",
        "songs >= 3 AND first_play.song_id = last_song_id AS is_sandwich",
    )


def show_setlist_text(plays: DataFrame) -> DataFrame:
    """Format each show's setlist as one line, e.g. ``1: Alpha > Beta, Gamma | e: Delta``. Null names become '?'."""
    named_plays = _with_play_order(plays, "show_date", "song").fillna(
        "?", ["_set", "song"]
    )
    numbered_plays = with_running_aggregates(
        named_plays,
        SET_KEY,
        PLAY_ORDER_COLUMNS,
        place=total("1L"),
        is_linked=previous_value("runs_on"),
    )
    prefix_expr = (
        "CASE WHEN place = 0 THEN _set || ': ' WHEN is_linked THEN ' > ' ELSE ', ' END"
    )
    sets = _concat_play_text(
        numbered_plays.selectExpr("*", f"{prefix_expr} || song AS text"),
        SET_KEY,
        show_date="min(show_date)",
    )
    return aggregate(
        sets,
        ["show_id"],
        show_date="min(show_date)",
        songs="sum(songs)",
        setlist="array_join(sort_array(collect_list(struct(first_play, text))).text, ' | ')",
    )
