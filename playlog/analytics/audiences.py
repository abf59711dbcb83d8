"""Audience metrics by show, location, period and song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.baskets import find_item_neighbours
from playlog.operators.grouping import aggregate, top_per_key
from playlog.operators.joins import lookup_join
from playlog.operators.running import previous_value, with_running_aggregates
from playlog.operators.skew import find_hot_keys, apply_per_key
from playlog.storage.scratch import materialize

LOCATION_COLUMNS = ["country", "state", "city"]
GEO_LEVELS = ("city", "state", "country", "all")

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and are exact at low cardinalities.
USER_SKETCH_EXPR = "hll_sketch_agg(uid, 14)"
SKETCH_ESTIMATE_EXPR = "hll_sketch_estimate(hll_union_agg(sketch))"


def _join_show_dates(visits: DataFrame, shows: DataFrame) -> DataFrame:
    return visits.join(
        shows.select("show_id", "show_date").filter("show_date IS NOT NULL"), "show_id"
    )


def attendance_geo_rollup(
    visits: DataFrame, show_venues: DataFrame, venues: DataFrame
) -> DataFrame:
    """Count visits, distinct users and shows by city, state, country and overall.

    Unknown locations are '' and rolled-up levels are '*'.

    Sorting each user's visits by location identifies exactly one first visit per city, state and country.
    Counting those makes the distinct user counts additive, so visits are shuffled once instead of once per level.
    """
    locations = lookup_join(
        show_venues, venues.select("venue_id", *LOCATION_COLUMNS), ["venue_id"], "left"
    ).fillna("", LOCATION_COLUMNS)
    visit_locations = lookup_join(
        visits, materialize(locations.drop("venue_id")), ["show_id"]
    )
    with_previous = with_running_aggregates(
        visit_locations,
        ["uid"],
        LOCATION_COLUMNS,
        previous=previous_value("array(country, state, city)"),
    )
    show_counts = aggregate(
        with_previous,
        ["show_id", *LOCATION_COLUMNS],
        visits="count(*)",
        new_to_city="count_if(NOT previous <=> array(country, state, city))",
        new_to_state="count_if(NOT slice(previous, 1, 2) <=> array(country, state))",
        new_to_country="count_if(NOT previous[0] <=> country)",
        new_to_all="count_if(previous IS NULL)",
    )
    level_expr = "bit_count(grouping_id())"
    rolled_up = show_counts.rollup(*LOCATION_COLUMNS).agg(
        F.expr(f"array{GEO_LEVELS}[{level_expr}] AS geo_level"),
        F.expr("sum(visits) AS visits"),
        F.expr(
            f"array({', '.join(f'sum(new_to_{level})' for level in GEO_LEVELS)})[{level_expr}] AS attendees"
        ),
        F.expr("count(*) AS shows"),
    )
    return rolled_up.fillna("*", LOCATION_COLUMNS).select(
        "geo_level", *LOCATION_COLUMNS, "visits", "attendees", "shows"
    )


def show_first_timers(visits: DataFrame, shows: DataFrame) -> DataFrame:
    """Count each show's first-time attendees and those who later returned, and compute mean prior attendance."""
    dated_visits = _join_show_dates(visits, shows)
    return aggregate(
        apply_per_key(
            dated_visits,
            "uid",
            find_hot_keys(visits, "uid"),
            _with_attendance_history,
            hot_work=_with_attendance_history_by_date,
        ),
        ["show_id", "show_date"],
        attendees="count(*)",
        first_timers="count_if(prior_shows = 0)",
        first_timers_returned="count_if(prior_shows = 0 AND came_back)",
        mean_prior_shows="avg(prior_shows)",
    )


def _with_attendance_history(visits: DataFrame, shows: str = "1L") -> DataFrame:
    """Add ``prior_shows`` (the user's show count on earlier dates) and ``came_back`` (attended on a later date)."""
    prior_dates_window = "PARTITION BY uid ORDER BY show_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return visits.selectExpr(
        "*",
        f"coalesce(sum({shows}) OVER ({prior_dates_window}), 0) AS prior_shows",
        "show_date < max(show_date) OVER (PARTITION BY uid) AS came_back",
    )


def _with_attendance_history_by_date(visits: DataFrame) -> DataFrame:
    """Add attendance history for hot keys, pre-aggregating by user and date to bound the window partition size."""
    daily_history = _with_attendance_history(
        aggregate(visits, ["uid", "show_date"], shows="count(*)"), "shows"
    )
    return lookup_join(visits, daily_history.drop("shows"), ["uid", "show_date"])


def show_shared_audience(visits: DataFrame, top_n: int = 5) -> DataFrame:
    """For each show, return the ``top_n`` other shows by audience overlap, requiring at least two shared users."""
    basket_items = visits.selectExpr("uid AS basket", "show_id AS item")
    audience_sizes = aggregate(basket_items, ["item"], crowd="count(*)")
    top_neighbours = top_per_key(
        find_item_neighbours(basket_items), ["item"], "shared DESC, other", top_n
    )
    with_sizes = lookup_join(
        lookup_join(top_neighbours, audience_sizes, ["item"]),
        audience_sizes.toDF("other", "other_crowd"),
        ["other"],
    )
    return with_sizes.selectExpr(
        "item AS show_id",
        "pick_no",
        "other AS other_show_id",
        "shared AS shared_users",
        "shared / (crowd + other_crowd - shared) AS jaccard",
    )


def song_audience(visits: DataFrame, plays: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who heard each song.

    One HyperLogLog sketch is built per show and the sketches are merged per song, which avoids a user-song join.
    """
    show_songs = plays.select("show_id", "song_id").distinct()
    with_sketches = lookup_join(
        show_songs, aggregate(visits, ["show_id"], sketch=USER_SKETCH_EXPR), ["show_id"]
    )
    return aggregate(
        with_sketches,
        ["song_id"],
        attended_shows="count(*)",
        listeners=SKETCH_ESTIMATE_EXPR,
    )


def monthly_audience_sketches(visits: DataFrame, shows: DataFrame) -> DataFrame:
    """Compute a visit count and a user sketch per month, which can be persisted and merged later."""
    monthly_visits = _join_show_dates(visits, shows).selectExpr(
        "uid", "left(string(show_date), 7) AS month"
    )
    return aggregate(
        monthly_visits, ["month"], visits="count(*)", sketch=USER_SKETCH_EXPR
    )


def audience_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up ``monthly_audience_sketches`` to exact visits and estimated distinct users by month, year and overall."""
    periods = monthly_sketches.selectExpr(
        "*", "explode(array(month, left(month, 4), 'all')) AS period_label"
    )
    return aggregate(
        periods, ["period_label"], visits="sum(visits)", attendees=SKETCH_ESTIMATE_EXPR
    )
