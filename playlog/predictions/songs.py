"""Predict which songs will be played at the next show, and which will open or close it.

A song's ``rate`` is the fraction of earlier shows that included it, exponentially weighted with a one-year
half-life because the repertoire drifts. When there are few recent shows, such as after a long break, the rate is
smoothed towards the song's all-time frequency. How often a song fills a slot, given that it is played, is stable
over time and is computed over its full history. All features are running sums, so every date is predicted from
earlier dates only, and all dates are computed in one pass.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import settings
from playlog.operators.grouping import aggregate, top_per_key
from playlog.operators.joins import lookup_join
from playlog.predictions.results import Prediction
from playlog.storage.scratch import materialize

BACKTEST_START_DATE = date(2020, 1, 1)
HALF_LIFE_DAYS = 365
# Smoothing weight of a song's all-time frequency, expressed as a number of new shows.
HISTORY_SHOWS = 10
# Smoothing prior for rarely played songs: two pseudo-observations with a 6% slot share.
PRIOR_SHOWS = 2
PRIOR_SLOT_SHARE = 0.06


def recency_weight(days_expr: str) -> str:
    """Return SQL for the weight of a show ``days_expr`` days after a reference date.

    The exponent is clamped so that the weight stays finite for extreme dates.
    """
    return f"pow(2, greatest(-500, least(500, {days_expr} / {HALF_LIFE_DAYS})))"


def _build_weighted_calendar(plays: DataFrame, start_date: date) -> DataFrame:
    """Return one row per show date with its show count, recency weight, running totals and next show date."""
    date_window = "OVER (ORDER BY show_date)"
    weight_expr = recency_weight(f"datediff(show_date, DATE '{start_date}')")
    dates = aggregate(
        plays, ["show_date"], all_shows="count(DISTINCT show_id)", weight=weight_expr
    )
    return materialize(
        dates.selectExpr(
            "*",
            f"row_number() {date_window} AS date_no",
            f"sum(all_shows) {date_window} AS shows_so_far",
            f"sum(all_shows * weight) {date_window} AS weight_so_far",
            f"lead(show_date) {date_window} AS next_date",
            f"int(count_if(show_date < DATE '{start_date}') OVER ()) AS untested_dates",
            "int(count(*) OVER ()) AS dates",
        )
    )


def _count_appearances(plays: DataFrame, slot_condition: str) -> DataFrame:
    """Count, per song and date, the shows that included it and those where it matched the SQL ``slot_condition``."""
    per_show = aggregate(
        plays, ["song_id", "show_date", "show_id"], in_slot=f"bool_or({slot_condition})"
    )
    return aggregate(
        per_show,
        ["song_id", "show_date"],
        shows="count(*)",
        in_slot="count_if(in_slot)",
    )


def _point_in_time_features(appearances: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each song's features as known before each backtest date and before the next show (null date)."""
    running_window = "OVER (PARTITION BY song_id ORDER BY date_no)"
    running_totals = (
        appearances.join(F.broadcast(calendar), "show_date")
        .repartition(settings.get_shuffle_partitions(calendar.sparkSession), "song_id")
        .selectExpr(
            "song_id",
            f"min(show_date) {running_window} AS debut_date",
            f"sum(shows) {running_window} AS song_shows",
            f"sum(shows * weight) {running_window} AS song_weight",
            f"""(sum(in_slot) {running_window} + {PRIOR_SHOWS * PRIOR_SLOT_SHARE}D)
                / (sum(shows) {running_window} + {PRIOR_SHOWS}) AS slot_share""",
            "greatest(date_no, untested_dates) AS holds_from",
            f"coalesce(lead(date_no) {running_window} - 1, dates) AS holds_until",
        )
    )
    daily_totals = running_totals.filter("holds_from <= holds_until").selectExpr(
        "*", "explode(sequence(holds_from, holds_until)) AS date_no"
    )
    prior_weight = f"{HISTORY_SHOWS} * weight"
    return daily_totals.join(F.broadcast(calendar), "date_no").selectExpr(
        "next_date AS show_date",
        "song_id",
        "debut_date",
        f"least(1, (song_weight + {prior_weight} * song_shows / shows_so_far) / (weight_so_far + {prior_weight})) AS rate",
        "slot_share",
    )


def predict_slot(
    plays: DataFrame,
    slot_condition: str,
    start_date: date = BACKTEST_START_DATE,
    picks: int = 5,
) -> Prediction:
    """Predict the songs most likely to match the SQL ``slot_condition`` on each date from ``start_date`` onwards.

    A show counts as a hit if a predicted song filled the slot. The baseline always predicts the songs that
    filled it most often before ``start_date``.
    """
    scored = _point_in_time_features(
        _count_appearances(plays, slot_condition),
        _build_weighted_calendar(plays, start_date),
    ).selectExpr("show_date", "song_id", "rate * slot_share AS score")
    top_songs = materialize(
        top_per_key(scored, ["show_date"], "score DESC, song_id", picks).select(
            "show_date", "pick_no", "song_id", "score"
        )
    )
    slot_plays = plays.filter(slot_condition)
    is_holdout = F.col("show_date") >= start_date
    most_played = (
        slot_plays.filter(~is_holdout)
        .groupBy("song_id")
        .count()
        .orderBy(F.desc("count"), "song_id")
    )
    outcomes = (
        slot_plays.filter(is_holdout)
        .join(top_songs, ["show_date", "song_id"], "left")
        .join(F.broadcast(most_played.limit(picks)), "song_id", "left")
    )
    show_hits = aggregate(
        outcomes,
        ["show_id", "show_date"],
        hit="count(score) > 0",
        baseline="count(count) > 0",
    )
    quality = aggregate(
        show_hits,
        [],
        cases="count(*)",
        hit_rate="avg(int(hit))",
        baseline_hit_rate="avg(int(baseline))",
    )
    return Prediction(
        top_songs.filter("show_date IS NOT NULL"),
        quality,
        top_songs.filter("show_date IS NULL").drop("show_date"),
    )


def predict_song_played(
    plays: DataFrame, start_date: date = BACKTEST_START_DATE
) -> Prediction:
    """Predict each song's probability of being played at a show, for each date from ``start_date`` onwards.

    The backtest covers songs that debuted before ``start_date``. The quality metric is the mean squared error over
    all shows and those songs. The baseline is the fraction of shows before ``start_date`` that included the song.
    """
    calendar = _build_weighted_calendar(plays, start_date)
    appearances = materialize(_count_appearances(plays, "true"))
    probabilities = _point_in_time_features(appearances, calendar).withColumnRenamed(
        "rate", "probability"
    )
    predictions = probabilities.filter(
        f"show_date IS NOT NULL AND debut_date < DATE '{start_date}'"
    ).select("show_date", "song_id", "probability")
    is_training = F.col("show_date") < start_date
    training_show_count = (
        calendar.filter(is_training).selectExpr("sum(all_shows)").scalar()
    )
    baseline = aggregate(
        appearances.filter(is_training), ["song_id"], held="sum(shows)"
    ).select("song_id", (F.col("held") / training_show_count).alias("baseline"))
    outcomes = (
        lookup_join(
            predictions.join(F.broadcast(calendar), "show_date"), baseline, ["song_id"]
        )
        .join(appearances.filter(~is_training), ["song_id", "show_date"], "left")
        .fillna({"shows": 0})
    )

    def build_mse_expr(prediction_col: str) -> str:
        # Shows on the same date share a prediction, so weight by show counts instead of expanding to one row per show.
        squared_error = f"shows * pow(1 - {prediction_col}, 2) + (all_shows - shows) * pow({prediction_col}, 2)"
        return f"sum({squared_error}) / sum(all_shows)"

    quality = aggregate(
        outcomes,
        [],
        cases="coalesce(sum(all_shows), 0)",
        mean_squared_error=build_mse_expr("probability"),
        baseline_error=build_mse_expr("baseline"),
    )
    return Prediction(
        predictions,
        quality,
        probabilities.filter("show_date IS NULL").select("song_id", "probability"),
    )
