"""Reference DuckDB SQL for the monitoring reports."""

from playlog.functions.sql import to_utc_timestamp
from playlog.models.sql import SHOWS_CTE, VISITS_CTE
from playlog.sources.sql import RESPONSE_CTES, LISTED_USERS_CTE, STORED_ATTENDANCE_CTE

SWEEP_LOG_CTE = f"""
log AS (
    SELECT DISTINCT * REPLACE ({to_utc_timestamp("sweep_started_at")} AS sweep_started_at, {to_utc_timestamp("recorded_at")} AS recorded_at)
    FROM sweep_log)"""
_LAST_COMPLETED_AT = "(SELECT max(recorded_at) FROM log WHERE sweep_completed)"
_LATEST_SWEEP_START = "(SELECT max(sweep_started_at) FROM log)"

SWEEP_STATUS_SQL = f"""
WITH {SWEEP_LOG_CTE}, {LISTED_USERS_CTE},
state AS (
    SELECT max(sweep_started_at) AS sweep_started_at, coalesce(NOT bool_or(sweep_completed), false) AS is_open,
        CASE WHEN is_open THEN max(chunk_end_uid) END AS watermark_uid,
        count(DISTINCT (chunk_start_uid, chunk_end_uid)) AS chunks_completed,
        {_LAST_COMPLETED_AT} AS last_sweep_completed_at, (SELECT max(uid::BIGINT) FROM raw_users) AS daily_cursor
    FROM log WHERE log.sweep_started_at = {_LATEST_SWEEP_START})
SELECT *, (SELECT count(*) FROM listed WHERE uid > watermark_uid) AS users_remaining,
    (SELECT count(*) FROM listed WHERE daily_cursor IS NULL OR uid > daily_cursor) AS users_new
FROM state"""

SWEEP_LOG_AUDIT_SQL = f"""
WITH {SWEEP_LOG_CTE},
judged AS (
    SELECT *, chunk_end_uid <= max(chunk_end_uid) OVER (
        PARTITION BY sweep_started_at ORDER BY recorded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS stalled
    FROM log)
SELECT sweep_started_at,
    CASE WHEN bool_or(sweep_completed) THEN 'completed' WHEN sweep_started_at = {_LATEST_SWEEP_START} THEN 'open'
        ELSE 'abandoned' END AS status,
    count(*) AS chunks, sum(user_count)::BIGINT AS users_fetched, max(chunk_end_uid) AS max_uid,
    count(*) FILTER (stalled) AS stalled_chunks,
    floor((epoch_us(max(recorded_at)) - epoch_us(sweep_started_at)) / 1e6)::BIGINT AS elapsed_seconds
FROM judged GROUP BY sweep_started_at"""

USER_LAST_SYNCED_SQL = f"""
WITH {SWEEP_LOG_CTE}
SELECT uid, max(recorded_at) AS last_synced_at, count(DISTINCT sweep_started_at) AS sweeps_seen,
    {_LAST_COMPLETED_AT} AS last_full_synced_at,
    count(*) FILTER (sweep_started_at = (SELECT max(sweep_started_at) FROM log WHERE sweep_completed)) > 0
        AS in_last_full_sweep
FROM (SELECT uid::BIGINT AS uid FROM raw_users) LEFT JOIN log ON uid >= chunk_start_uid AND uid <= chunk_end_uid
GROUP BY uid"""

SHOW_ATTENDANCE_LOWER_BOUND_SQL = f"""
WITH {SWEEP_LOG_CTE}, {SHOWS_CTE}, {VISITS_CTE},
synced AS (
    SELECT uid, max(recorded_at) AS synced_at
    FROM (SELECT DISTINCT uid FROM visits) JOIN log ON uid >= chunk_start_uid AND uid <= chunk_end_uid
    GROUP BY uid)
SELECT show_id, show_date, count(uid) AS attendees, count(uid) - count(synced_at) AS unswept_attendees,
    min(synced_at) AS oldest_synced_at, {_LAST_COMPLETED_AT} AS last_full_synced_at
FROM shows LEFT JOIN visits USING (show_id) LEFT JOIN synced USING (uid) GROUP BY show_id, show_date"""

FETCH_RETRY_LIST_SQL = f"""
WITH {LISTED_USERS_CTE}, {RESPONSE_CTES},
users AS (
    SELECT listed.uid, max(r.fetched_at) AS last_attempt_at, max(g.fetched_at) AS last_good_at,
        last(r.http_status ORDER BY r.fetched_at, r.response_id) AS status,
        count(r.uid) FILTER (g.uid IS NULL OR (r.fetched_at, r.response_id) > (g.fetched_at, g.response_id))
            AS failed_attempts
    FROM listed LEFT JOIN responses r ON r.uid = listed.uid LEFT JOIN latest_good g ON g.uid = listed.uid
    GROUP BY listed.uid)
SELECT uid,
    CASE WHEN last_attempt_at IS NULL THEN 'never_asked' WHEN status IS NULL THEN 'no_answer'
        WHEN status = 429 THEN 'rate_limited' WHEN status = 200 THEN 'bad_body' ELSE 'http_error' END AS reason,
    failed_attempts, failed_attempts >= 10 AS exhausted, last_attempt_at, last_good_at
FROM users WHERE last_attempt_at IS NULL OR failed_attempts > 0"""

ATTENDANCE_BACKFILL_BY_YEAR_SQL = f"""
WITH {RESPONSE_CTES}, {STORED_ATTENDANCE_CTE}, {SHOWS_CTE},
pairs AS (
    SELECT uid, showid, s.uid IS NOT NULL AS was_stored, h.uid IS NOT NULL AS is_fetched
    FROM stored_marks s FULL JOIN histories h USING (uid, showid))
SELECT coalesce(year(show_date), 0)::INT AS show_year, count(*) FILTER (was_stored AND is_fetched) AS kept,
    count(*) FILTER (NOT was_stored) AS added, count(*) FILTER (NOT is_fetched) AS removed,
    count(DISTINCT uid) FILTER (NOT was_stored) AS users_adding, added / nullif(kept + removed, 0) AS backfill_rate
FROM pairs LEFT JOIN shows ON show_id = showid
WHERE uid IN (SELECT uid FROM histories INTERSECT SELECT uid::BIGINT FROM raw_users) GROUP BY 1"""
