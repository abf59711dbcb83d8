"""Reports on landed attendance responses: fetches to retry and changes detected by refetching."""

from pyspark.sql import DataFrame

from playlog.functions.ids import with_numeric_ids
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.plans.merges import join_stored_and_fetched
from playlog.sources.responses import with_records
from playlog.sources.site import MAX_ATTEMPTS
from playlog.sources.users import (
    extract_attendance_rows,
    get_latest_responses,
    listed_uids,
)
from playlog.storage.scratch import materialize


def fetch_retry_list(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Return listed users whose latest fetch is missing or failed, with the reason and a retries-exhausted flag."""
    # Materialize the attempt statuses: they are read twice and are much smaller than the response bodies.
    attempts = materialize(
        with_records(with_numeric_ids(responses, "uid"), []).selectExpr(
            "uid",
            "struct(fetched_at, response_id) AS attempt",
            "http_status",
            "records IS NOT NULL AS is_good",
        )
    )
    latest_attempts = aggregate(
        attempts,
        ["uid"],
        latest="max(attempt)",
        latest_good="max(attempt) FILTER (WHERE is_good)",
        http_status="max_by(http_status, attempt)",
    )
    failures = lookup_join(
        attempts.filter("NOT is_good"),
        latest_attempts.select("uid", "latest_good"),
        ["uid"],
    )
    unresolved_failures = failures.filter(
        "latest_good IS NULL OR attempt > latest_good"
    )
    return (
        listed_uids(listing)
        .join(latest_attempts, "uid", "left")
        .join(
            aggregate(
                unresolved_failures,
                ["uid"],
                failures="count(DISTINCT attempt.response_id)",
            ),
            "uid",
            "left",
        )
        .filter("latest IS NULL OR failures > 0")
        .selectExpr(
            "uid",
            """CASE WHEN latest IS NULL THEN 'never_asked' WHEN http_status IS NULL THEN 'no_answer'
                    WHEN http_status = 429 THEN 'rate_limited' WHEN http_status = 200 THEN 'bad_body'
                    ELSE 'http_error' END AS reason""",
            "coalesce(failures, 0) AS failed_attempts",
            f"coalesce(failures, 0) >= {MAX_ATTEMPTS} AS exhausted",
            "latest.fetched_at AS last_attempt_at",
            "latest_good.fetched_at AS last_good_at",
        )
    )


def compare_refetched_attendance(
    attendance: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Return (uid, show_id, was_stored, is_fetched) for users whose latest response contains at least one show."""
    compared = join_stored_and_fetched(
        attendance, extract_attendance_rows(latest_responses), ["showid"]
    )
    return compared.selectExpr(
        "uid",
        "showid AS show_id",
        "before IS NOT NULL AS was_stored",
        "after IS NOT NULL AS is_fetched",
    )


def attendance_backfill_by_year(
    raw_users: DataFrame, attendance: DataFrame, responses: DataFrame, shows: DataFrame
) -> DataFrame:
    """Count the attendance records that existing users kept, added and removed, by show year (0 if unknown)."""
    existing_users = with_numeric_ids(raw_users, "uid")
    diff = compare_refetched_attendance(
        attendance,
        get_latest_responses(responses, ["showid"]).join(
            existing_users, "uid", "left_semi"
        ),
    )
    show_years = shows.selectExpr("show_id", "year(show_date) AS show_year")
    return aggregate(
        lookup_join(diff, show_years, ["show_id"], "left").fillna({"show_year": 0}),
        ["show_year"],
        kept="count_if(was_stored AND is_fetched)",
        added="count_if(NOT was_stored)",
        removed="count_if(NOT is_fetched)",
        users_adding="count(DISTINCT if(was_stored, NULL, uid))",
    ).selectExpr("*", "try_divide(added, kept + removed) AS backfill_rate")
