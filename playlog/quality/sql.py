"""DuckDB SQL equivalents of the data quality checks."""

from playlog.functions.sql import date, flag, number
from playlog.models.sql import SHOWS_CTE, build_model_ctes
from playlog.schemas import RESOURCE_FIELDS
from playlog.sources.sql import SNAPSHOT_CTES, resource_records_sql

DUPLICATE_SONGS_SQL = "SELECT *, count(songid) OVER (PARTITION BY songid) AS cnt FROM raw_songs QUALIFY cnt > 1"

_KEY_FIELDS = ", ".join(
    f"('{resource}', '$.{names[0]}')" for resource, names in RESOURCE_FIELDS.items()
)
SNAPSHOT_KEY_TESTS_SQL = f"""
WITH {SNAPSHOT_CTES},
key_fields(resource, path) AS (VALUES {_KEY_FIELDS}),
keyed AS (
    SELECT run_no, resource, json_extract_string(record, path) AS k, count(*) AS n
    FROM snapshot_records JOIN key_fields USING (resource) GROUP BY ALL),
asked AS (
    SELECT run_no, resource, count(*) - count(records) AS missing_pages
    FROM pages JOIN key_fields USING (resource) GROUP BY ALL)
SELECT run_no, resource, missing_pages, coalesce(sum(n), 0)::BIGINT AS record_count,
    coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_keys, count(k) FILTER (n > 1) AS duplicate_keys,
    missing_pages = 0 AND (resource = 'songs' OR (null_keys = 0 AND duplicate_keys = 0)) AS passed
FROM asked LEFT JOIN keyed USING (run_no, resource) GROUP BY run_no, resource, missing_pages"""

_TYPE_PARSERS = {
    "id": number,
    "int": lambda expr: number(expr, "INT"),
    "date": date,
    "flag": flag,
}
_TYPED_COLUMNS = [
    ("artists", "id", "id"),
    ("venues", "id", "venueid"),
    ("shows", "id", "showid artistid"),
    ("shows", "int", "showyear showmonth showday"),
    ("shows", "date", "showdate"),
    ("shows", "flag", "exclude_from_stats"),
    ("songs", "date", "last_played"),
    ("setlists", "id", "uniqueid songid showid tourid artistid venueid"),
    ("setlists", "int", "position"),
    ("setlists", "date", "showdate"),
    ("setlists", "flag", "isjamchart is_original exclude"),
]
CAST_FAILURE_QUARANTINE_SQL = " UNION ALL ".join(
    f"""
    SELECT 'raw_{resource}' AS table_name, {RESOURCE_FIELDS[resource][0]} AS row_key, '{column}' AS column_name,
        '{"number" if kind in ("id", "int") else kind}' AS target_type, {column} AS raw_value
    FROM raw_{resource} WHERE {column} IS NOT NULL AND {_TYPE_PARSERS[kind](column)} IS NULL"""
    for resource, kind, columns in _TYPED_COLUMNS
    for column in columns.split()
)

_DECLARED_FIELDS = ", ".join(
    f"('{resource}', {names})" for resource, names in RESOURCE_FIELDS.items()
)
PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {SNAPSHOT_CTES},
declared(resource, names) AS (VALUES {_DECLARED_FIELDS}),
entries AS (
    SELECT * EXCLUDE (record), unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind,
        generate_subscripts(json_keys(record), 1) AS place
    FROM snapshot_records),
last_values AS (
    SELECT resource, run_no, field_name, arg_max(kind, place) AS kind
    FROM entries GROUP BY resource, run_no, page_no, record_no, field_name)
SELECT resource, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS record_count, min(run_no) AS first_run, max(run_no) AS last_run,
    coalesce(list_contains(names, field_name), false) AS is_declared
FROM last_values LEFT JOIN declared USING (resource) GROUP BY ALL"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"""if(b."{name}" IS DISTINCT FROM a."{name}", '{name}', NULL)"""
    for name in sorted(RESOURCE_FIELDS["setlists"][1:])
)
SETLIST_SNAPSHOT_DIFF_SQL = f"""
WITH {SNAPSHOT_CTES},
steps AS (
    SELECT lag(run_no) OVER (ORDER BY run_no) AS earlier, run_no AS later FROM complete_runs
    QUALIFY earlier IS NOT NULL),
versions AS (
    SELECT *, {number("uniqueid")} AS unique_id FROM {resource_records_sql("setlists", "snapshot_records")}
    WHERE unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, unique_id ORDER BY page_no DESC, record_no DESC) = 1)
SELECT later AS run_no, unique_id,
    CASE WHEN b.run_no IS NULL THEN 'added' WHEN a.run_no IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM (FROM versions JOIN steps ON run_no = earlier) b
FULL JOIN (FROM versions JOIN steps ON run_no = later) a USING (later, unique_id)
WHERE changed_columns IS DISTINCT FROM ''"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}.{foreign_key}' AS child_column, missing_id, count(*) AS child_rows
    FROM (SELECT {number(foreign_key)} AS missing_id FROM {child})
    ANTI JOIN (SELECT {number(parent_key)} AS missing_id FROM {parent}) USING (missing_id)
    WHERE missing_id IS NOT NULL GROUP BY missing_id"""
    for child, foreign_key, parent, parent_key in [
        ("raw_setlists", "showid", "raw_shows", "showid"),
        ("raw_setlists", "songid", "raw_songs", "songid"),
        ("raw_setlists", "artistid", "raw_artists", "id"),
        ("raw_shows", "venueid", "raw_venues", "venueid"),
        ("user_attendance", "showid", "raw_shows", "showid"),
        ("user_attendance", "uid", "user_listing", "uid"),
    ]
)

SETLIST_AUDIT_SQL = f"""
WITH {build_model_ctes()}, {SHOWS_CTE}
SELECT show_id, count(*) AS row_count, count(position) - count(DISTINCT position) AS tied_rows,
    coalesce(max(position) FILTER (position > 0), 0) - count(DISTINCT position) FILTER (position > 0)
        AS missing_positions,
    count(*) FILTER (_set IS NULL OR _set NOT IN ('1', '2', '3', 'e', 'e2')) AS odd_set_rows,
    count(*) FILTER (_set = '1' AND position = 1) > 0 AS has_opener,
    count(*) FILTER (staged.show_date <> shows.show_date) AS date_conflicts
FROM staged LEFT JOIN shows USING (show_id) WHERE show_id IS NOT NULL GROUP BY show_id
HAVING NOT has_opener OR tied_rows > 0 OR missing_positions > 0 OR odd_set_rows > 0 OR date_conflicts > 0"""

SONG_CATALOG_RECONCILE_SQL = f"""
WITH {build_model_ctes()},
site AS (
    SELECT {number("songid")} AS song_id, max({number("times_played", "INT")})::BIGINT AS site_times,
        max({date("last_played")}) AS site_last
    FROM raw_songs WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT song_id,
    CASE WHEN site.song_id IS NULL THEN 'setlists_only' WHEN own.song_id IS NULL THEN 'catalog_only'
        ELSE 'both' END AS presence,
    site_times, site_last, times_played AS computed_times, last_played_date AS computed_last,
    times_played - site_times AS times_diff, (last_played_date - site_last)::INT AS days_diff
FROM site FULL JOIN last_played own USING (song_id)"""
