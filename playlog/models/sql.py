"""Reference DuckDB SQL for the models. Names without ``_SQL`` are common table expressions."""

from playlog.functions.sql import date, flag, number
from playlog.settings import DEFAULT_HEADLINER

STAGE_ARTISTS_SQL = f"SELECT {number('id')} AS artist_id, artist, slug FROM raw_artists"

STAGE_SHOWS_SQL = f"""
SELECT {number("showid")} AS show_id, tourid AS tour_id, venueid AS venue_id, venue, country,
    {number("showyear", "INT")} AS show_year, city, artist_name, tour_name, {number("showday", "INT")} AS show_day,
    {number("artistid")} AS artist_id, {number("showmonth", "INT")} AS show_month, updated_at,
    {flag("exclude_from_stats")} AS is_excluded_from_stats, state, setlist_notes, permalink,
    {date("showdate")} AS show_date
FROM raw_shows"""

STAGE_SONGS_SQL = f"""
SELECT songid AS song_id, song, debut, artist, gap, {date("last_played")} AS last_played, abbr AS abbreviation,
    slug, debut_permalink, last_permalink
FROM raw_songs"""

STAGE_VENUES_SQL = f"""
SELECT {number("venueid")} AS venue_id, venuename AS venue_name, short_name, city, state, country, alias,
    venuenotes AS venue_notes
FROM raw_venues"""

_STAGED_PERFORMANCE = f"""
    {number("uniqueid")} AS unique_id, {number("songid")} AS song_id, {number("showid")} AS show_id,
    {number("tourid")} AS tour_id, {number("artistid")} AS artist_id, {number("venueid")} AS venue_id, song,
    {number("position", "INT")} AS position, "set" AS _set, tourname AS tour_name, tourwhen AS tour_when, venue,
    city, state, country, {date("showdate")} AS show_date, showyear, setlistnotes, artist_name,
    {flag("isjamchart")} AS is_jame_chart, soundcheck AS sound_check_songs, {flag("is_original")} AS is_original,
    {flag("exclude")} AS is_excluded, gap, transition, tracktime, nickname, isreprise AS is_reprise, meta,
    jamchart_description, reviews, artist_slug, permalink, trans_mark, isjam AS is_jam, footnote, slug,
    1 AS row_count"""

STAGE_SETLISTS_SQL = f"SELECT {_STAGED_PERFORMANCE} FROM raw_setlists"

STANDARD_ERAS_SQL = """
SELECT * FROM (VALUES ('1.0', DATE '1883-01-01', DATE '2000-12-31'), ('2.0', DATE '2002-12-31', DATE '2004-12-31'),
    ('3.0', DATE '2009-01-01', NULL)) eras(era, start_date, end_date)"""

_FLAGS = (
    "is_cur_show_opener, is_cur_second_set_opener, is_cur_encore_opener, is_cur_encore"
)


def _slot_flags_sql(prefix: str) -> str:
    is_set_opener = "position = min(position) OVER (PARTITION BY show_id, _set)"
    return f"""position = 1 AND _set = '1' AS {prefix}show_opener,
        {is_set_opener} AND _set = '2' AS {prefix}second_set_opener,
        {is_set_opener} AND _set = 'e' AS {prefix}encore_opener, _set = 'e' AS {prefix}encore"""


def _slot_aggregates_sql(slot: str, date_label: str, gap_column: str) -> str:
    return f"""bool_or(fills_{slot}) AS is_{slot}, max(show_date) FILTER (fills_{slot}) AS last_{date_label}_date,
        min(show_date) FILTER (fills_{slot}) AS first_{date_label}_date,
        sum(fills_{slot}::INT)::BIGINT AS {slot}_count, arg_max(shows_ago, show_date) FILTER (fills_{slot}) AS {gap_column}"""


def build_model_ctes(
    raw_table: str = "raw_setlists", eras: str = STANDARD_ERAS_SQL
) -> str:
    """Build the model CTEs from a relation of raw performances and an eras query."""
    return f"""
staged AS (SELECT {_STAGED_PERFORMANCE} FROM {raw_table}),
eras AS ({eras}),
counted AS (SELECT * FROM staged WHERE artist_name = '{DEFAULT_HEADLINER}' AND is_excluded = false),
date_gaps AS (
    SELECT DISTINCT show_date, dense_rank() OVER (ORDER BY show_date DESC NULLS LAST) - 1 AS gap FROM counted),
song_totals AS (
    SELECT song_id, string_agg(DISTINCT song, '|' ORDER BY song) AS song, max(show_date) AS last_played_date,
        count(*) AS times_played, min(show_date) AS debut_date
    FROM counted WHERE song_id IS NOT NULL GROUP BY song_id),
last_played AS (SELECT t.*, gap FROM song_totals t JOIN date_gaps ON show_date = last_played_date),
report AS (
    SELECT c.* EXCLUDE ({_FLAGS}), d.gap AS shows_ago, d.gap = 0 AS is_current_show, era, {_FLAGS}
    FROM (SELECT *, {_slot_flags_sql("is_cur_")} FROM counted) c JOIN date_gaps d USING (show_date)
    LEFT JOIN eras ON show_date >= start_date AND show_date <= coalesce(end_date, DATE '4000-12-13')),
stats AS (
    SELECT song_id, string_agg(DISTINCT song, '|' ORDER BY song) AS song, count(*) AS times_played,
        max(show_date) AS last_played_date, min(show_date) AS debut_date,
        arg_max(shows_ago, show_date) AS current_gap,
        {_slot_aggregates_sql("show_opener", "opener", "gap_opener")},
        {_slot_aggregates_sql("second_set_opener", "second_set_opener", "gap_second_opener")},
        {_slot_aggregates_sql("encore_opener", "encore_opener", "gap_encore_opener")},
        {_slot_aggregates_sql("encore", "encore", "gap_encore")}
    FROM (SELECT *, {_slot_flags_sql("fills_")} FROM report) WHERE song_id IS NOT NULL GROUP BY song_id)"""


PLAYS_CTES = f"""{build_model_ctes()},
plays AS (SELECT * FROM counted WHERE show_id IS NOT NULL AND show_date IS NOT NULL AND song_id IS NOT NULL),
calendar AS (SELECT DISTINCT show_date, dense_rank() OVER (ORDER BY show_date DESC) - 1 AS shows_ago FROM plays)"""

VISITS_CTE = "visits AS (SELECT DISTINCT uid::BIGINT AS uid, showid::BIGINT AS show_id FROM user_attendance)"
SHOWS_CTE = f"shows AS ({STAGE_SHOWS_SQL})"

SHOW_DATE_GAP_SQL = f"WITH {build_model_ctes()} SELECT * FROM date_gaps"
SONGS_LAST_PLAYED_SQL = f"WITH {build_model_ctes()} SELECT * FROM last_played"
SETLISTS_REPORT_SQL = f"WITH {build_model_ctes()} SELECT * FROM report"
SONG_STATS_SQL = f"WITH {build_model_ctes()} SELECT * FROM stats"
RECENT_SHOWS_SQL = f"WITH {build_model_ctes()} SELECT show_date, position, _set FROM report WHERE shows_ago < 3"

PERFORMANCES_WITH_SONG_STATS_SQL = f"""
WITH {build_model_ctes()}
SELECT r.*, s.song AS song_1, s.* EXCLUDE (song_id, song) FROM report r JOIN stats s ON r.song_id = s.song_id"""

ATTENDEE_SETLISTS_SQL = """
SELECT s.showid, showdate, songid, position, "set", tourname, tourwhen, s.artist_name, song, uid, username,
    a.venueid, a.venue, a.city, a.state
FROM raw_setlists s LEFT JOIN user_attendance a ON s.showid = a.showid AND s.artist_name = a.artist_name"""

ATTENDEE_SETLISTS_EXPORT_SQL = (
    f"SELECT to_json(heard)::VARCHAR AS json_data FROM ({ATTENDEE_SETLISTS_SQL}) heard"
)
