"""DuckDB SQL for the expected contents of each streaming job's table after all input is processed."""

from playlog.functions.sql import fields, number, time
from playlog.models.sql import PLAYS_CTES, SONG_STATS_SQL, VISITS_CTE
from playlog.monitoring.sql import SWEEP_LOG_CTE
from playlog.schemas import RESOURCE_FIELDS
from playlog.sources.sql import (
    RESPONSE_CTES,
    DETAIL_COLUMNS_SQL,
    SNAPSHOT_CTES,
    STORED_ATTENDANCE_CTE,
)

STREAM_SONG_STATS_SQL = SONG_STATS_SQL

STREAM_SHOW_UPDATES_SQL = f"""
WITH {SNAPSHOT_CTES},
sightings AS (
    SELECT fetched_at, response_id, place, {fields("record", RESOURCE_FIELDS["shows"])}
    FROM (SELECT *, generate_subscripts(records, 1) AS place, unnest(records) AS record
        FROM attempts WHERE resource = 'shows'))
SELECT show_id, edited_at AS updated_at, showdate, tour_name, setlist_notes,
    count(DISTINCT edited_at) OVER (PARTITION BY show_id) AS versions
FROM (SELECT *, {number("showid")} AS show_id, {time("updated_at")} AS edited_at FROM sightings)
WHERE show_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY show_id ORDER BY edited_at DESC NULLS LAST, fetched_at DESC, response_id DESC, place DESC) = 1"""

STREAM_SONG_LISTENS_SQL = f"""
WITH {PLAYS_CTES}, {VISITS_CTE}
SELECT song_id, count(DISTINCT (uid, show_id)) AS listens,
    count(DISTINCT (uid, show_id)) FILTER (_set = 'e') AS encore_listens, max(show_date) AS last_heard
FROM visits JOIN plays USING (show_id) GROUP BY song_id"""

STREAM_ATTENDANCE_MERGE_SQL = f"""
WITH {RESPONSE_CTES}, {STORED_ATTENDANCE_CTE}
SELECT uid, showid, {DETAIL_COLUMNS_SQL}, response_id FROM (FROM marks UNION ALL BY NAME FROM stored_marks)
QUALIFY rank() OVER (PARTITION BY uid ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1"""

STREAM_USER_FIRST_SYNC_SQL = f"""
WITH {RESPONSE_CTES}
SELECT r.uid, username, response_id, fetched_at AS first_synced_at, len(records) AS record_count
FROM user_listing l JOIN responses r ON r.uid = {number("l.uid")} WHERE records IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.uid ORDER BY entry_no DESC, fetched_at, response_id) = 1"""

STREAM_FETCH_HEALTH_SQL = f"""
WITH {RESPONSE_CTES}
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS requests, count(records) AS good,
    count(*) FILTER (http_status = 429) AS rate_limited, requests - good - rate_limited AS failed,
    coalesce(sum(len(records)), 0)::BIGINT AS record_count, (requests - good) / requests AS failure_share
FROM responses GROUP BY window_start"""

STREAM_SWEEP_RUNS_SQL = f"""
WITH {SWEEP_LOG_CTE},
marked AS (
    SELECT *, recorded_at > INTERVAL 30 MINUTE
        + lag(recorded_at) OVER (PARTITION BY sweep_started_at ORDER BY recorded_at) AS follows_pause
    FROM log),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY sweep_started_at ORDER BY recorded_at) AS run
    FROM marked)
SELECT sweep_started_at, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
    count(*) AS chunks, sum(user_count)::BIGINT AS users_fetched, max(chunk_end_uid) AS max_uid,
    bool_or(sweep_completed) AS finished_sweep
FROM numbered GROUP BY sweep_started_at, run"""
