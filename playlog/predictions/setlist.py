"""Predict the full setlist of the next show."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import lookup_join
from playlog.predictions.results import Prediction
from playlog.predictions.songs import recency_weight
from playlog.storage.scratch import materialize, materialize_measured

# Valid set names, in playing order.
SETS = ("1", "2", "3", "e", "e2")
USUAL_SET_SHARE = 0.5


def predict_next_setlist(plays: DataFrame, holdout_days: int = 365) -> Prediction:
    """Predict the next setlist, one row per song: position, _set, song_id, song, probability and segues_into_next.

    Shows are weighted by recency. The prediction includes the commonly played sets at their average length. To
    avoid duplicates, each song is a candidate only for the set it fits best. Selected songs are ordered by average
    position, and each set's expected number of segues is assigned to the songs that segue most often.
    ``probability`` is the chance that the song appears in that set. Set names are case-insensitive, and plays in an
    unknown set are allocated proportionally across the song's known sets.

    For evaluation, a setlist is predicted without the last ``holdout_days`` and scored by the fraction of its
    songs played at each holdout show. The baseline predicts the same number of most played songs.
    """
    latest_epoch_day = plays.selectExpr("unix_date(max(show_date))").first()[0] or 0
    normalised_set = F.expr(
        f"CASE WHEN lower(trim(_set)) IN {SETS} THEN lower(trim(_set)) END"
    )
    appearances = materialize(
        aggregate(
            plays.withColumn("_set", normalised_set).selectExpr(
                "*", f"{latest_epoch_day} - unix_date(show_date) AS days_ago"
            ),
            ["show_id", "days_ago", "_set", "song_id"],
            weight=recency_weight("-days_ago"),
            position="min(position)",
            runs_on="int(count_if(contains(trans_mark, '>')) > 0)",
        )
    )
    training = appearances.filter(f"days_ago >= {holdout_days}")
    backtest_songs, metrics = materialize_measured(
        _select_sets_and_songs(training).select("song_id"), songs="count(*)"
    )
    most_played = (
        training.groupBy("song_id").count().orderBy(F.desc("count"), "song_id")
    )
    outcomes = (
        appearances.filter(f"days_ago < {holdout_days}")
        .select("show_id", "song_id")
        .distinct()
        .join(
            backtest_songs.selectExpr("song_id", "true AS proposed"), "song_id", "left"
        )
        .join(
            most_played.limit(metrics["songs"]).toDF("song_id", "favourite"),
            "song_id",
            "left",
        )
    )
    prediction_count_expr = f"count(DISTINCT show_id) * {metrics['songs']}"
    quality = aggregate(
        outcomes,
        [],
        cases="count(DISTINCT show_id)",
        hit_rate=f"try_divide(count(proposed), {prediction_count_expr})",
        baseline_hit_rate=f"try_divide(count(favourite), {prediction_count_expr})",
    )
    return Prediction(
        _with_song_titles(
            _assign_positions(_select_sets_and_songs(appearances)), plays
        ),
        quality,
    )


def _select_sets_and_songs(appearances: DataFrame) -> DataFrame:
    """Select the commonly played sets and the most likely songs for each."""
    # The windows stay small: there are at most five set types, each bounded by the size of the song catalogue.
    with_known_set = appearances.filter("_set IS NOT NULL")
    played_sets = aggregate(
        with_known_set, ["show_id", "_set"], weight="max(weight)", songs="count(*)"
    )
    common_sets = (
        aggregate(
            played_sets,
            ["_set"],
            set_weight="sum(weight)",
            length="rint(sum(songs * weight) / sum(weight))",
        )
        .selectExpr("*", "set_weight / max(set_weight) OVER () AS share")
        .filter(f"share >= {USUAL_SET_SHARE}")
    )
    song_stats = aggregate(
        appearances,
        ["_set", "song_id"],
        song_weight="sum(weight)",
        usual_position="sum(position * weight) / sum(weight) FILTER (WHERE position IS NOT NULL)",
        segue_share="sum(runs_on * weight) / sum(weight)",
    )
    song_window = "OVER (PARTITION BY song_id)"
    known_share_expr = f"sum(if(_set IS NULL, 0, song_weight)) {song_window} / sum(song_weight) {song_window} AS placed_share"
    candidates = (
        song_stats.selectExpr("*", known_share_expr)
        .join(F.broadcast(common_sets), "_set")
        .selectExpr(
            "*",
            "least(1, song_weight / placed_share / set_weight) AS probability",
            f"array_position(array{SETS}, _set) AS set_no",
        )
    )
    best_set_per_song = first_per_key(
        candidates, ["song_id"], "probability / length DESC, set_no"
    )
    return best_set_per_song.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY _set ORDER BY probability DESC, song_id) AS place",
    ).filter("place <= length")


def _assign_positions(selected_songs: DataFrame) -> DataFrame:
    """Assign positions and segue flags to the songs of a single predicted show."""
    numbered = selected_songs.selectExpr(
        "*",
        "row_number() OVER (ORDER BY set_no, usual_position NULLS LAST, song_id) AS position",
    )
    with_segue_chance = numbered.selectExpr(
        "*",
        "if(position < max(position) OVER (PARTITION BY _set), segue_share, 0) AS segue_chance",
    )
    return with_segue_chance.selectExpr(
        "*",
        """row_number() OVER (PARTITION BY _set ORDER BY segue_chance DESC, position)
           <= rint(sum(segue_chance) OVER (PARTITION BY _set)) AS segues_into_next""",
    )


def _with_song_titles(setlist: DataFrame, plays: DataFrame) -> DataFrame:
    title_counts = aggregate(
        plays.filter("song IS NOT NULL"), ["song_id", "song"], uses="count(*)"
    )
    titles = first_per_key(title_counts, ["song_id"], "uses DESC, song")
    return (
        lookup_join(setlist, titles, ["song_id"], "left")
        .select(
            "position", "_set", "song_id", "song", "probability", "segues_into_next"
        )
        .orderBy("position")
    )
