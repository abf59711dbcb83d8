"""DuckDB reference SQL for the output of each job."""

from playlog.functions.sql import fields, number, time
from playlog.models.sql import STAGE_ARTISTS_SQL, STANDARD_ERAS_SQL, build_model_ctes
from playlog.schemas import ATTENDANCE_DETAILS, ATTENDANCE_FIELDS, RESOURCE_FIELDS
from playlog.sources.sql import (
    ACCEPTED_ERAS_SQL,
    RESPONSE_CTES,
    DETAIL_COLUMNS_SQL,
    LISTED_USERS_CTE,
    SNAPSHOT_CTES,
    STORED_ATTENDANCE_CTE,
    resource_records_sql,
)


def _profile_sql(resource: str, columns: list[str]) -> str:
    char_count_expr = " + ".join(
        f'coalesce(length("{column}"), 0)' for column in columns
    )
    return f"""
    SELECT '{resource}' AS resource, (SELECT max(run_no) FROM complete_runs) AS run_no, count(*) AS row_count,
        count(DISTINCT {columns[0]}) AS distinct_keys, count(*) - count({columns[0]}) AS null_keys,
        coalesce(sum({char_count_expr}), 0)::BIGINT AS text_chars
    FROM {resource_records_sql(resource)}"""


CORE_SNAPSHOT_LOAD_SQL = f"WITH {SNAPSHOT_CTES}" + " UNION ALL ".join(
    _profile_sql(resource, columns) for resource, columns in RESOURCE_FIELDS.items()
)

_LABEL_COLUMNS = {
    "artists": "artist",
    "shows": "showdate",
    "songs": "song",
    "venues": "venuename",
    "setlists": "song",
}
CORE_LOAD_DEV_SAMPLE_SQL = f"WITH {SNAPSHOT_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{resource}' AS resource, (row_number() OVER delivery)::INT AS record_no,
        {RESOURCE_FIELDS[resource][0]} AS record_key, {label} AS label
    FROM {resource_records_sql(resource)} r WINDOW delivery AS (ORDER BY page_no, r.record_no)
    QUALIFY row_number() OVER delivery <= 5"""
    for resource, label in _LABEL_COLUMNS.items()
)

ERA_CSV_LOAD_SQL = ACCEPTED_ERAS_SQL


def _duplicate_count_sql(table: str, column: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1))"


def _null_count_sql(table: str, column: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"


def _primary_key_check_sql(table: str, column: str) -> str:
    return (
        f"{_duplicate_count_sql(table, column)} + {_null_count_sql(table, column)} = 0"
    )


def _build_results_sql(eras_sql: str) -> str:
    primary_keys = {
        "raw_artists": "id",
        "raw_shows": "showid",
        "raw_venues": "venueid",
        "raw_setlists": "uniqueid",
    }
    key_checks = {
        table: _primary_key_check_sql(table, column)
        for table, column in primary_keys.items()
    } | {"raw_songs": "true"}
    has_eras = (
        f"{key_checks['raw_setlists']} AND {_null_count_sql('report', 'era')} = 0"
    )
    models = [
        ("era_periods", f"({ACCEPTED_ERAS_SQL})", "true"),
        ("stage_eras", "eras", "true"),
        *[
            (table.replace("raw", "stage"), table, run_condition)
            for table, run_condition in key_checks.items()
        ],
        ("show_date_gap", "date_gaps", key_checks["raw_setlists"]),
        ("songs_last_played", "last_played", key_checks["raw_setlists"]),
        ("setlists_report", "report", key_checks["raw_setlists"]),
        ("song_stats", "stats", has_eras),
    ]
    tests = [
        (
            "not_null:setlists_report.era",
            _null_count_sql("report", "era"),
            key_checks["raw_setlists"],
        ),
        (
            "unique:song_stats.song_id",
            _duplicate_count_sql("stats", "song_id"),
            has_eras,
        ),
    ]
    for test_type, count_fn in (
        ("unique", _duplicate_count_sql),
        ("not_null", _null_count_sql),
    ):
        tests += [
            (f"{test_type}:{table}.{column}", count_fn(table, column), "true")
            for table, column in primary_keys.items()
        ]
        staged_count_sql = count_fn(f"({STAGE_ARTISTS_SQL})", "artist_id")
        tests.append(
            (
                f"{test_type}:stage_artists.artist_id",
                staged_count_sql,
                key_checks["raw_artists"],
            )
        )
    nodes = [
        (name, f"(SELECT count(*) FROM {relation})", run_condition)
        for name, relation, run_condition in models
    ] + tests
    nodes_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS node, {count_sql} AS n, {run_condition} AS runs"
        for name, count_sql, run_condition in nodes
    )
    return f"""
    WITH {build_model_ctes(eras=eras_sql)}
    SELECT node, CASE WHEN NOT runs THEN 'skipped' WHEN node NOT LIKE '%:%' THEN 'built' WHEN n = 0 THEN 'pass'
        ELSE 'fail' END AS status, CASE WHEN runs THEN n END AS row_count
    FROM ({nodes_sql})"""


WAREHOUSE_BUILD_SQL = _build_results_sql(STANDARD_ERAS_SQL)
WAREHOUSE_BUILD_CSV_ERAS_SQL = _build_results_sql(ACCEPTED_ERAS_SQL)

LOAD_THEN_BUILD_SQL = f"""
WITH {SNAPSHOT_CTES}, performances AS {resource_records_sql("setlists")}, {build_model_ctes("performances")}
SELECT * FROM stats WHERE {_primary_key_check_sql("performances", "uniqueid")} AND {_null_count_sql("report", "era")} = 0"""

SONG_STATS_INCREMENTAL_SQL = f"""
WITH {SNAPSHOT_CTES},
corrected AS (
    SELECT * FROM (FROM {resource_records_sql("setlists")} UNION ALL BY NAME FROM raw_setlists)
    WHERE {number("uniqueid")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {number("uniqueid")} ORDER BY page_no DESC NULLS LAST, record_no DESC) = 1),
{build_model_ctes("corrected")}
SELECT * FROM stats"""

SHOWS_CURSOR_MERGE_SQL = f"""
WITH {SNAPSHOT_CTES},
versions AS (
    SELECT *, {number("showid")} AS show_id, {time("updated_at")} AS edited_at
    FROM (FROM {resource_records_sql("shows", "snapshot_records")} SEMI JOIN complete_runs USING (run_no)
        UNION ALL BY NAME FROM raw_shows)
    WHERE show_id IS NOT NULL),
cursors AS (
    SELECT run_no, max(max(edited_at)) OVER (
        ORDER BY run_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM versions GROUP BY run_no)
SELECT show_id, edited_at AS updated_at, showdate, tour_name, setlist_notes, run_no AS source_run
FROM versions LEFT JOIN cursors USING (run_no)
WHERE run_no IS NULL OR edited_at > coalesce(reached, '-infinity')
QUALIFY row_number() OVER (
    PARTITION BY show_id ORDER BY run_no DESC NULLS LAST, edited_at DESC, page_no DESC, record_no DESC) = 1"""

_USER_LOAD_CTES = f"""{LISTED_USERS_CTE}, {RESPONSE_CTES}, {STORED_ATTENDANCE_CTE},
numbered AS (
    SELECT uid, row_number() OVER (ORDER BY uid) AS place, (place - 1) // 500 + 1 AS chunk_no FROM listed),
new_users AS (SELECT uid FROM listed WHERE coalesce(uid > (SELECT max(uid::BIGINT) FROM raw_users), true))"""


def _attendance_after_fetch_sql(users: str) -> str:
    """Build a subquery for the stored attendance after fetching ``users``, given as a FROM clause."""
    fetched = f"histories WHERE uid IN (SELECT uid FROM {users})"
    return f"(FROM stored_marks WHERE uid NOT IN (SELECT uid FROM {fetched}) UNION ALL FROM {fetched})"


USER_DAILY_LOAD_SQL = (
    f"WITH {_USER_LOAD_CTES} SELECT * FROM {_attendance_after_fetch_sql('new_users')}"
)
ATTENDANCE_FULL_REFRESH_SQL = (
    f"WITH {_USER_LOAD_CTES} SELECT * FROM {_attendance_after_fetch_sql('listed')}"
)

USER_FIRST_LOAD_LIMITED_SQL = f"WITH {_USER_LOAD_CTES}" + " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, count(*) FILTER ({is_new}) AS users_loaded, max(uid) AS cursor_after,
        count(*) AS users_total,
        (SELECT count(*) FROM histories JOIN numbered USING (uid) WHERE {is_loaded}) AS attendance_total
    FROM numbered WHERE {is_loaded}"""
    for run_no, is_loaded, is_new in [
        (1, "place <= 200", "true"),
        (2, "place <= 200", "false"),
        (3, "true", "place > 200"),
    ]
)


def _chunks_sql(watermark: str) -> str:
    return f"""
    SELECT step, min(uid) AS chunk_start_uid, max(uid) AS chunk_end_uid, count(*) AS user_count,
        step = max(step) OVER () AS sweep_completed,
        CASE WHEN NOT sweep_completed THEN max(uid) END AS watermark_uid,
        coalesce(sum(marks), 0)::BIGINT AS attendance_rows
    FROM (SELECT uid, (row_number() OVER (ORDER BY uid) - 1) // 500 + 1 AS step FROM listed WHERE uid > {watermark})
    LEFT JOIN (SELECT uid, count(*) AS marks FROM {_attendance_after_fetch_sql("listed")} GROUP BY uid) USING (uid)
    GROUP BY step"""


ATTENDANCE_CHUNKED_SWEEP_SQL = f"WITH {_USER_LOAD_CTES} SELECT * RENAME (step AS chunk_no) FROM ({_chunks_sql('-1')})"

ATTENDANCE_SWEEP_RESUME_SQL = f"""
WITH {_USER_LOAD_CTES},
resumed AS (
    SELECT max(chunk_end_uid) AS watermark, count(DISTINCT (chunk_start_uid, chunk_end_uid)) AS done
    FROM sweep_log WHERE sweep_started_at = (SELECT max(sweep_started_at) FROM sweep_log)
    HAVING NOT bool_or(sweep_completed) AND watermark IS NOT NULL),
filled AS ({_chunks_sql("coalesce((SELECT watermark FROM resumed), -1)")}),
chunks AS (
    FROM filled UNION ALL
    SELECT 1, NULL, NULL, 0, true, NULL, 0 WHERE EXISTS (FROM listed) AND NOT EXISTS (FROM filled))
SELECT least(step, 2)::INT AS invocation, step + coalesce((SELECT done FROM resumed), 0) AS chunk_no,
    * EXCLUDE (step)
FROM chunks"""

ATTENDANCE_SWEEP_CRASH_REPLAY_SQL = f"WITH {_USER_LOAD_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{phase}' AS phase, uid, count(*) AS shows, min(showid) AS min_showid, max(showid) AS max_showid
    FROM {_attendance_after_fetch_sql(users)} GROUP BY uid"""
    for phase, users in [
        (
            "crashed",
            "numbered WHERE chunk_no <= (SELECT max(chunk_no) // 2 FROM numbered)",
        ),
        ("recovered", "listed"),
    ]
)

USER_LOAD_SCHEDULE_SQL = f"""
WITH {_USER_LOAD_CTES},
sweep AS (
    SELECT coalesce(max(chunk_no), 0) AS chunks,
        CASE WHEN chunks > 1 THEN max(uid) FILTER (chunk_no = 1) END AS first_watermark,
        (SELECT max(uid::BIGINT) FROM raw_users) AS old_cursor,
        greatest((SELECT max(uid::BIGINT) FROM raw_users), max(uid)) AS new_cursor
    FROM numbered)""" + " UNION ALL ".join(
    f"""
    SELECT {step_no} AS step_no, {cursor} AS daily_cursor, {watermark} AS watermark_uid,
        {chunks}::BIGINT AS chunks_completed, {completed} AS ever_completed,
        (SELECT count(*) FROM (SELECT uid::BIGINT FROM raw_users UNION SELECT uid FROM {users})) AS users_total,
        (SELECT count(*) FROM {_attendance_after_fetch_sql(users)}) AS attendance_total
    FROM sweep"""
    for step_no, cursor, watermark, chunks, completed, users in [
        (1, "old_cursor", "NULL", "0", "false", "listed WHERE false"),
        (
            2,
            "old_cursor",
            "first_watermark",
            "least(chunks, 1)",
            "chunks = 1",
            "numbered WHERE chunk_no = 1",
        ),
        (3, "old_cursor", "NULL", "chunks", "chunks > 0", "listed"),
        (4, "new_cursor", "NULL", "chunks", "chunks > 0", "listed"),
        (
            5,
            "new_cursor",
            "first_watermark",
            "least(chunks, 1)",
            "chunks > 0",
            "listed",
        ),
    ]
)

ATTENDANCE_APPEND_LOAD_SQL = f"""
WITH {LISTED_USERS_CTE}, {RESPONSE_CTES}
SELECT r.uid AS user_id, record_no, {fields("record", ATTENDANCE_FIELDS)}
FROM response_records r
WHERE r.uid IN (FROM listed) AND response_id IN (SELECT response_id FROM latest_good)"""

USERS_UPSERT_SQL = f"""
WITH source AS (
    SELECT {number("l.uid")} AS uid, username, hometown, bio FROM user_listing l
    WHERE {number("l.uid")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {number("l.uid")} ORDER BY entry_no DESC) = 1),
target AS (SELECT uid::BIGINT AS uid, username, hometown, bio FROM raw_users)
SELECT *, 'kept' AS outcome FROM target ANTI JOIN source USING (uid)
UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN target USING (uid)
UNION ALL SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM target)
UNION ALL SELECT *, 'updated' FROM (FROM source EXCEPT FROM target) SEMI JOIN target USING (uid)"""

ATTENDANCE_KEY_UPSERT_SQL = f"""
WITH {RESPONSE_CTES}, {STORED_ATTENDANCE_CTE}
SELECT uid, showid, {DETAIL_COLUMNS_SQL}, response_id FROM (FROM marks UNION ALL BY NAME FROM stored_marks)
QUALIFY row_number() OVER (PARTITION BY uid, showid ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(b.{c} IS DISTINCT FROM a.{c}, '{c}', NULL)" for c in sorted(ATTENDANCE_DETAILS)
)
ATTENDANCE_MERGE_CHANGES_SQL = f"""
WITH {_USER_LOAD_CTES}
SELECT uid, showid,
    CASE WHEN b.uid IS NULL THEN 'insert' WHEN a.uid IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM stored_marks b FULL JOIN {_attendance_after_fetch_sql("listed")} a USING (uid, showid)
WHERE changed_columns IS DISTINCT FROM ''"""

ATTENDANCE_MERGE_CLEAR_EMPTY_SQL = f"""
WITH {_USER_LOAD_CTES},
answered AS (SELECT uid FROM latest_good SEMI JOIN listed USING (uid)),
merged AS (FROM stored_marks ANTI JOIN answered USING (uid) UNION ALL FROM histories SEMI JOIN listed USING (uid))
SELECT uid, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
    CASE WHEN uid NOT IN (FROM answered) THEN 'untouched' WHEN a.n > 0 THEN 'replaced' ELSE 'cleared' END AS outcome
FROM (SELECT uid, count(*) AS n FROM stored_marks GROUP BY uid) b
FULL JOIN (SELECT uid, count(*) AS n FROM merged GROUP BY uid) a USING (uid)"""
