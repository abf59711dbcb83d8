"""Song play statistics over time. Plays are pre-aggregated by song and date to bound window partition sizes."""

from pyspark.sql import DataFrame

from playlog.functions.text import as_seconds
from playlog.models.setlists import IS_ENCORE, IS_SHOW_OPENER, with_era
from playlog.operators.calendar import date_gaps, with_gap
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join

SONG_DATE_WINDOW = "OVER (PARTITION BY song_id ORDER BY show_date)"
QUANTILE_ACCURACY = 1_000


def artist_song_stats(setlists: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute song statistics per artist, measuring gaps against each artist's own show calendar."""
    valid_plays = setlists.filter("NOT is_excluded").dropna(
        subset=["artist_id", "song_id", "show_date"]
    )
    totals = aggregate(
        valid_plays,
        ["artist_id", "song_id"],
        times_played="count(*)",
        debut_date="min(show_date)",
        last_played_date="max(show_date)",
        show_opener_count=f"count_if({IS_SHOW_OPENER})",
        encore_count=f"count_if({IS_ENCORE})",
    )
    calendars = date_gaps(valid_plays, "show_date", per=["artist_id"]).toDF(
        "artist_id", "last_played_date", "gap"
    )
    with_gaps = lookup_join(totals, calendars, ["artist_id", "last_played_date"])
    return lookup_join(
        with_gaps, artists.select("artist_id", "artist"), ["artist_id"], "left"
    ).selectExpr(
        "artist_id",
        "song_id",
        "artist",
        "times_played",
        "debut_date",
        "last_played_date",
        "gap AS current_gap",
        "show_opener_count",
        "encore_count",
    )


def _aggregate_song_dates(plays: DataFrame) -> DataFrame:
    """Count plays per song and date, adding the date's ``shows_ago`` and the ``gap`` since the song's previous date."""
    daily_plays = aggregate(plays, ["song_id", "show_date"], plays="count(*)")
    return with_gap(
        daily_plays, date_gaps(plays, "show_date"), "show_date", "shows_ago"
    ).selectExpr("*", f"lag(shows_ago) {SONG_DATE_WINDOW} - shows_ago - 1 AS gap")


def song_play_gaps(plays: DataFrame) -> DataFrame:
    """Compute play counts and gaps per song and date, to identify debuts and returns after long absences."""
    return _aggregate_song_dates(plays).selectExpr(
        "song_id",
        "show_date",
        "plays",
        f"sum(plays) {SONG_DATE_WINDOW} - plays AS plays_before",
        f"lag(show_date) {SONG_DATE_WINDOW} AS previous_date",
        "gap",
        f"datediff(show_date, lag(show_date) {SONG_DATE_WINDOW}) AS days_since",
    )


def song_rotation(plays: DataFrame) -> DataFrame:
    """Compute each song's play gap statistics and how overdue it is relative to its mean gap."""
    return aggregate(
        _aggregate_song_dates(plays),
        ["song_id"],
        dates_played="count(*)",
        mean_gap="avg(gap)",
        median_gap="median(gap)",
        max_gap="max(gap)",
        stddev_gap="CASE WHEN count(gap) > 1 THEN stddev_samp(gap) END",
        current_gap="min(shows_ago)",
        overdue_ratio="(min(shows_ago) + 1) / (avg(gap) + 1)",
    )


def song_streaks(plays: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive show dates on which a song was played."""
    # Gaps and islands: within a streak, row_number rises as shows_ago falls, so their sum is constant.
    with_streak_id = _aggregate_song_dates(plays).selectExpr(
        "*", f"shows_ago + row_number() {SONG_DATE_WINDOW} AS streak"
    )
    streaks = aggregate(
        with_streak_id,
        ["song_id", "streak"],
        start_date="min(show_date)",
        end_date="max(show_date)",
        dates_in_streak="count(*)",
        is_current="min(shows_ago) = 0",
    )
    return streaks.filter("dates_in_streak >= 2").drop("streak")


def song_era_ranking(plays: DataFrame, eras: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each era's most played songs overall, as show opener and in the encore. Ties share a rank and are kept."""
    counts = aggregate(
        with_era(plays, eras).filter("era IS NOT NULL"),
        ["era", "song_id"],
        overall="count(*)",
        opener=f"count_if({IS_SHOW_OPENER})",
        encore=f"count_if({IS_ENCORE})",
    )
    slot_counts = counts.selectExpr(
        "era",
        "song_id",
        "stack(3, 'any', overall, 'opener', opener, 'encore', encore) AS (slot, plays)",
    ).filter("plays > 0")
    ranked = slot_counts.selectExpr(
        "*", "rank() OVER (PARTITION BY era, slot ORDER BY plays DESC) AS song_rank"
    )
    totals = aggregate(slot_counts, ["era", "slot"], all_plays="sum(plays)")
    return lookup_join(
        ranked.filter(f"song_rank <= {top_n}"), totals, ["era", "slot"]
    ).selectExpr(
        "era",
        "slot",
        "song_id",
        "plays",
        "song_rank",
        "plays / all_plays AS play_share",
    )


def tour_summary(plays: DataFrame) -> DataFrame:
    """Summarize each tour's date range, shows, venues, distinct songs, debuts, cover share and total duration."""
    per_song = aggregate(plays, ["tour_id", "song_id"], first_date="min(show_date)")
    debuts = aggregate(per_song, ["song_id"], debut_date="min(first_date)")
    song_counts = aggregate(
        lookup_join(per_song, debuts, ["song_id"]),
        ["tour_id"],
        distinct_songs="count(*)",
        debuts="count_if(first_date = debut_date)",
    )
    per_show = aggregate(
        plays,
        ["tour_id", "show_id", "venue_id", "show_date", "tour_name"],
        plays="count(*)",
        covers="count_if(NOT is_original)",
        of_known_origin="count(is_original)",
        seconds=f"sum({as_seconds('tracktime')})",
    )
    tours = aggregate(
        per_show,
        ["tour_id"],
        tour_name="min(tour_name)",
        first_date="min(show_date)",
        last_date="max(show_date)",
        shows="count(DISTINCT show_id)",
        venues="count(DISTINCT venue_id)",
        plays="sum(plays)",
        cover_share="try_divide(sum(covers), sum(of_known_origin))",
        total_seconds="coalesce(sum(seconds), 0)",
    )
    return tours.join(song_counts, "tour_id").select(
        *"tour_id tour_name first_date last_date shows venues distinct_songs plays debuts".split(),
        "cover_share",
        "total_seconds",
    )


def track_time_quantiles(plays: DataFrame) -> DataFrame:
    """Compute each song's minimum and maximum duration, and approximate quantiles within 0.1% rank error."""
    durations = plays.selectExpr(
        "song_id", f"{as_seconds('tracktime')} AS seconds"
    ).filter("seconds IS NOT NULL")
    quantiles_expr = (
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return aggregate(
        durations,
        ["song_id"],
        timed_plays="count(*)",
        min_seconds="min(seconds)",
        max_seconds="max(seconds)",
        p50_seconds=f"{quantiles_expr}[0]",
        p90_seconds=f"{quantiles_expr}[1]",
        p99_seconds=f"{quantiles_expr}[2]",
    )
