"""Forecast each show's eventual attendance count, since users keep marking shows as attended for years.

Attendance records (marks) have no timestamp, so growth is estimated from refetched users as net new records per
stored record, by show age. As in the actuarial chain-ladder method, each show is then projected through the growth
rates of its remaining ages. These are scaled by a per-show multiplier (``pace``), which gives more weight to the
show's own observed growth the larger its attendance is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.models.facts import visits
from playlog.monitoring.fetches import compare_refetched_attendance
from playlog.operators.grouping import aggregate
from playlog.predictions.results import IS_HOLDOUT_USER, Prediction
from playlog.sources.users import get_latest_responses
from playlog.storage.scratch import materialize

# Smoothing priors: the sample size at which a per-age or per-show estimate has the same weight as its group average.
AGE_PRIOR_MARKS = 1_000
SHOW_PRIOR_GAIN = 20


def forecast_eventual_attendance(
    attendance: DataFrame,
    responses: DataFrame,
    shows: DataFrame,
    horizon_years: int = 10,
    years_between_fetches: float = 1.0,
) -> Prediction:
    """Return known, expected current and eventual attendee counts for each show younger than the horizon.

    'Eventual' means at the age of ``horizon_years``. ``years_between_fetches`` is the period over which growth
    was observed, which cannot be derived from the tables. For evaluation, every fifth user is held out and their
    new records are predicted per show from the other users. The baseline predicts no new records.
    """
    refetch_counts = aggregate(
        compare_refetched_attendance(
            attendance, get_latest_responses(responses, ["showid"])
        ),
        ["show_id"],
        marks="count_if(was_stored)",
        gain="count_if(is_fetched) - count_if(was_stored)",
        held_marks=f"count_if(was_stored AND {IS_HOLDOUT_USER})",
        held_gain=f"sum(if({IS_HOLDOUT_USER}, int(is_fetched) - int(was_stored), 0))",
    )
    show_counts = materialize(
        _with_age(shows, responses)
        .filter(f"age_years < {horizon_years}")
        .join(
            aggregate(visits(attendance), ["show_id"], stored="count(*)"),
            "show_id",
            "left",
        )
        .join(refetch_counts, "show_id", "left")
        .fillna(0)
    )
    expected_now_expr = "stored + gain + (stored - marks) * growth * pace"
    forecast = _with_growth(show_counts, horizon_years).selectExpr(
        "show_id",
        "show_date",
        "age_years",
        "stored + gain AS known_attendees",
        f"{expected_now_expr} AS expected_attendees_now",
        f"({expected_now_expr}) * exp(log_growth_ahead * pace / {years_between_fetches}) AS eventual_attendees",
    )

    training = show_counts.withColumns(
        {"marks": F.expr("marks - held_marks"), "gain": F.expr("gain - held_gain")}
    )
    quality = aggregate(
        _with_growth(training, horizon_years).selectExpr(
            "held_gain", "held_marks * growth * pace AS expected"
        ),
        [],
        cases="count(*)",
        new_marks="sum(held_gain)",
        expected_new_marks="sum(expected)",
        mean_squared_error="avg(pow(expected - held_gain, 2))",
        baseline_error="avg(pow(held_gain, 2))",
    )
    return Prediction(forecast, quality)


def _with_age(shows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the shows played as of the latest fetch, with their age on that date in whole years."""
    last_fetch = responses.selectExpr(
        "date_from_unix_date(int(unix_seconds(max(fetched_at)) DIV 86400))"
    )
    return (
        shows.withColumn("as_of", F.coalesce(last_fetch.scalar(), F.current_date()))
        .filter("show_date <= as_of")
        .selectExpr(
            "show_id",
            "show_date",
            "int(months_between(as_of, show_date) / 12) AS age_years",
        )
    )


def _with_growth(show_counts: DataFrame, horizon_years: int) -> DataFrame:
    """Add the ``growth`` rate for each show's age, the remaining ``log_growth_ahead`` and its ``pace`` multiplier."""
    observations = show_counts.select("age_years", "marks", "gain")
    age_spine = show_counts.sparkSession.range(
        horizon_years, numPartitions=1
    ).selectExpr("int(id)", "0", "0")
    age_totals = aggregate(
        observations.union(age_spine),
        ["age_years"],
        marks="sum(marks)",
        gain="sum(gain)",
    )

    # The unpartitioned windows only process one row per year of the horizon.
    # Growth is clamped at zero because attendance is not expected to shrink.
    overall_rate_expr = "coalesce(try_divide(sum(gain) OVER (), sum(marks) OVER ()), 0)"
    growth_expr = f"greatest(0, (gain + {AGE_PRIOR_MARKS} * {overall_rate_expr}) / (marks + {AGE_PRIOR_MARKS}))"
    later_ages_window = (
        "OVER (ORDER BY age_years ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    )
    rates = age_totals.selectExpr("age_years", f"{growth_expr} AS growth").selectExpr(
        "*", f"coalesce(sum(log1p(growth)) {later_ages_window}, 0) AS log_growth_ahead"
    )
    pace_expr = (
        f"greatest(0, gain + {SHOW_PRIOR_GAIN}) / (marks * growth + {SHOW_PRIOR_GAIN})"
    )
    return show_counts.join(F.broadcast(rates), "age_years").selectExpr(
        "*", f"{pace_expr} AS pace"
    )
