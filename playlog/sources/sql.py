"""DuckDB SQL for the source data. Constants without the ``_SQL`` suffix are common table expressions."""

from playlog.functions.sql import RECORDS, date, fields, number, to_utc_timestamp
from playlog.schemas import ATTENDANCE_DETAILS, RESOURCE_FIELDS

DETAIL_COLUMNS_SQL = ", ".join(ATTENDANCE_DETAILS)

SNAPSHOT_CTES = f"""
attempts AS MATERIALIZED (SELECT * EXCLUDE (body), {RECORDS} AS records FROM core_responses),
pages AS (
    SELECT * FROM attempts QUALIFY row_number() OVER (
        PARTITION BY run_no, resource, page_no ORDER BY records IS NULL, fetched_at DESC, response_id DESC) = 1),
complete_runs AS (SELECT run_no FROM pages GROUP BY run_no HAVING count(records) = count(*)),
snapshot_records AS (
    SELECT run_no, resource, page_no, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM pages),
newest_records AS (SELECT * FROM snapshot_records WHERE run_no = (SELECT max(run_no) FROM complete_runs))"""

LISTED_USERS_CTE = f"listed AS (SELECT DISTINCT {number('uid')} AS uid FROM user_listing WHERE {number('uid')} >= 0)"

RESPONSE_CTES = f"""
responses AS MATERIALIZED (
    SELECT response_id, uid::BIGINT AS uid, {to_utc_timestamp("fetched_at")} AS fetched_at, http_status, {RECORDS} AS records
    FROM (SELECT DISTINCT * FROM attendance_responses)),
latest_good AS (
    SELECT * FROM responses WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, response_id DESC) = 1),
response_records AS (
    SELECT response_id, uid, fetched_at, generate_subscripts(records, 1)::INT AS record_no,
        unnest(records) AS record
    FROM responses),
marks AS (
    SELECT uid, {number("json_extract_string(record, '$.showid')")} AS showid,
        {fields("record", ATTENDANCE_DETAILS)}, response_id, fetched_at
    FROM response_records WHERE showid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, showid ORDER BY record_no DESC) = 1),
histories AS (
    SELECT uid, showid, {DETAIL_COLUMNS_SQL} FROM marks WHERE response_id IN (SELECT response_id FROM latest_good))"""

STORED_ATTENDANCE_CTE = f"""
stored_marks AS (SELECT uid::BIGINT AS uid, showid::BIGINT AS showid, {DETAIL_COLUMNS_SQL} FROM user_attendance)"""

ACCEPTED_ERAS_SQL = f"""
SELECT nullif(era, '') AS era, {date("p.start_date")} AS start_date, {date("p.end_date")} AS end_date
FROM era_periods p
WHERE {date("p.start_date")} IS NOT NULL AND (coalesce(p.end_date, '') = '' OR {date("p.end_date")} IS NOT NULL)"""

_SCANNED_FIELDS = "uniqueid showid showdate artist_name songid song set position exclude footnote".split()
SETLIST_ENVELOPE_SCAN_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT run_no, page_no, record_no, {fields("record", _SCANNED_FIELDS)} FROM snapshot_records WHERE resource = 'setlists'"""

SNAPSHOT_PAGE_STATUS_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT run_no, resource, page_no, count(records) > 0 AS is_good, {to_utc_timestamp("max(fetched_at)")} AS last_attempt_at,
    last(http_status ORDER BY fetched_at, response_id) AS last_http_status
FROM attempts GROUP BY ALL"""


def resource_records_sql(resource: str, source: str = "newest_records") -> str:
    """Build a subquery that selects the position and text fields of each record of a resource."""
    return f"""(SELECT run_no, page_no, record_no, {fields("record", RESOURCE_FIELDS[resource])}
        FROM {source} WHERE resource = '{resource}')"""
