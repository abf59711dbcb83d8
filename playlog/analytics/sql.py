"""What the exact analyses return, in plain SQL for DuckDB."""

from string import ascii_lowercase, ascii_uppercase

from playlog.functions.sql import number, seconds
from playlog.models.sql import (
    PLAYS_CTES,
    SHOWS_CTE,
    STAGE_ARTISTS_SQL,
    STAGE_VENUES_SQL,
    VISITS_CTE,
    build_model_ctes,
)

ARTIST_SONG_STATS_SQL = f"""
WITH {build_model_ctes()},
taken AS (
    SELECT *, dense_rank() OVER (PARTITION BY artist_id ORDER BY show_date DESC) - 1 AS shows_ago FROM staged
    WHERE NOT is_excluded AND artist_id IS NOT NULL AND song_id IS NOT NULL AND show_date IS NOT NULL)
SELECT artist_id, song_id, artist, count(*) AS times_played, min(show_date) AS debut_date,
    max(show_date) AS last_played_date, min(shows_ago) AS current_gap,
    count(*) FILTER (_set = '1' AND position = 1) AS show_opener_count, count(*) FILTER (_set = 'e') AS encore_count
FROM taken LEFT JOIN ({STAGE_ARTISTS_SQL}) USING (artist_id) GROUP BY ALL"""

_SONG_DATES = f"""{PLAYS_CTES},
song_dates AS (
    SELECT song_id, show_date, shows_ago, count(*) AS plays,
        coalesce(sum(count(*)) OVER (dates ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
            AS plays_before,
        lag(show_date) OVER dates AS previous_date, lag(shows_ago) OVER dates - shows_ago - 1 AS gap
    FROM plays JOIN calendar USING (show_date) GROUP BY song_id, show_date, shows_ago
    WINDOW dates AS (PARTITION BY song_id ORDER BY show_date))"""

SONG_PLAY_GAPS_SQL = f"""
WITH {_SONG_DATES} SELECT * EXCLUDE (shows_ago), (show_date - previous_date)::INT AS days_since FROM song_dates"""

SONG_ROTATION_SQL = f"""
WITH {_SONG_DATES}
SELECT song_id, count(*) AS dates_played, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS max_gap,
    stddev_samp(gap) AS stddev_gap, min(shows_ago) AS current_gap,
    (current_gap + 1) / (mean_gap + 1) AS overdue_ratio
FROM song_dates GROUP BY song_id"""

SONG_STREAKS_SQL = f"""
WITH {_SONG_DATES}
SELECT song_id, min(show_date) AS start_date, max(show_date) AS end_date, count(*) AS dates_in_streak,
    min(shows_ago) = 0 AS is_current
FROM (SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY song_id ORDER BY show_date) AS breaks FROM song_dates)
GROUP BY song_id, breaks HAVING count(*) > 1"""

SONG_ERA_RANKING_SQL = f"""
WITH {PLAYS_CTES},
slotted AS (
    SELECT era, song_id,
        unnest(['any', if(_set = '1' AND position = 1, 'opener', NULL), if(_set = 'e', 'encore', NULL)]) AS slot
    FROM report WHERE show_id IS NOT NULL AND song_id IS NOT NULL AND era IS NOT NULL)
SELECT era, slot, song_id, count(*) AS plays,
    (rank() OVER (PARTITION BY era, slot ORDER BY count(*) DESC))::INT AS song_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY era, slot) AS play_share
FROM slotted WHERE slot IS NOT NULL GROUP BY era, slot, song_id QUALIFY song_rank <= 10"""

TOUR_SUMMARY_SQL = f"""
WITH {PLAYS_CTES}
SELECT tour_id, min(tour_name) AS tour_name, min(show_date) AS first_date, max(show_date) AS last_date,
    count(DISTINCT show_id) AS shows, count(DISTINCT venue_id) AS venues, count(DISTINCT song_id) AS distinct_songs,
    count(*) AS plays, count(DISTINCT song_id) FILTER (show_date = debut) AS debuts,
    avg((NOT is_original)::INT) AS cover_share, coalesce(sum({seconds("tracktime")}), 0)::BIGINT AS total_seconds
FROM (SELECT *, min(show_date) OVER (PARTITION BY song_id) AS debut FROM plays)
WHERE tour_id IS NOT NULL GROUP BY tour_id"""

_SEQUENCED = f"""{PLAYS_CTES},
sequenced AS (
    SELECT *, coalesce(trans_mark LIKE '%>%', false) AS runs_on, row_number() OVER in_set AS turn,
        lead(song_id) OVER in_set AS next_song_id, coalesce(lag(trans_mark) OVER in_set LIKE '%>%', false) AS linked
    FROM plays WINDOW in_set AS (PARTITION BY show_id, _set ORDER BY position NULLS LAST, unique_id))"""

SONG_TRANSITIONS_SQL = f"""
WITH {_SEQUENCED}
SELECT song_id AS from_song_id, next_song_id AS to_song_id, count(*) AS transitions,
    count(*) FILTER (runs_on) AS segues, count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability,
    max(show_date) AS last_date
FROM sequenced WHERE next_song_id IS NOT NULL GROUP BY song_id, next_song_id"""

SEGUE_CHAINS_SQL = f"""
WITH {_SEQUENCED}
SELECT arg_min(unique_id, turn) AS first_unique_id, show_id, _set, count(*)::INT AS songs,
    string_agg(song_id, '>' ORDER BY turn) AS song_ids,
    count(*) > 2 AND arg_min(song_id, turn) = arg_max(song_id, turn) AS is_sandwich
FROM (SELECT *, max(turn) FILTER (NOT linked) OVER (PARTITION BY show_id, _set ORDER BY turn) AS head FROM sequenced)
GROUP BY show_id, _set, head HAVING count(*) > 1"""

SHOW_SETLIST_TEXT_SQL = f"""
WITH {PLAYS_CTES},
titles AS (
    SELECT show_id, show_date, coalesce(_set, '?') AS set_name,
        row_number() OVER (PARTITION BY show_id ORDER BY position NULLS LAST, unique_id) AS turn,
        coalesce(song, '?') || CASE
            WHEN lead(1) OVER (PARTITION BY show_id, set_name ORDER BY position NULLS LAST, unique_id) IS NULL
            THEN '' WHEN trans_mark LIKE '%>%' THEN ' > ' ELSE ', ' END AS title
    FROM plays),
lines AS (
    SELECT show_id, min(show_date) AS show_date, count(*) AS songs, min(turn) AS turn,
        set_name || ': ' || string_agg(title, '' ORDER BY turn) AS line
    FROM titles GROUP BY show_id, set_name)
SELECT show_id, min(show_date) AS show_date, sum(songs)::BIGINT AS songs,
    string_agg(line, ' | ' ORDER BY turn) AS setlist
FROM lines GROUP BY show_id"""

_SHOW_SONGS = f"{PLAYS_CTES}, show_songs AS MATERIALIZED (SELECT DISTINCT show_id, song_id FROM plays)"
_SHOW_COUNT = "(SELECT count(DISTINCT show_id) FROM show_songs)"

SONG_PAIRS_SQL = f"""
WITH {_SHOW_SONGS}, held AS (SELECT *, count(*) OVER (PARTITION BY song_id) AS shows FROM show_songs)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS shows_together, a.shows AS shows_a, b.shows AS shows_b,
    count(*) / a.shows AS confidence_ab, count(*) * {_SHOW_COUNT} / (a.shows * b.shows) AS lift
FROM held a JOIN held b ON a.show_id = b.show_id AND a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.shows, b.shows HAVING count(*) > 1"""

FREQUENT_SONG_SETS_SQL = f"""
WITH RECURSIVE {_SHOW_SONGS},
held(songs, show_id, shows) AS (
    SELECT [song_id], show_id, count(*) OVER (PARTITION BY song_id) FROM show_songs
    UNION ALL
    SELECT list_append(songs, song_id), show_id, count(*) OVER (PARTITION BY songs, song_id)
    FROM held JOIN show_songs USING (show_id)
    WHERE song_id > songs[-1] AND shows >= 5 AND shows * 50 >= {_SHOW_COUNT})
SELECT DISTINCT array_to_string(songs, ',') AS song_ids, len(songs)::INT AS set_size, shows,
    shows / {_SHOW_COUNT} AS support
FROM held WHERE len(songs) > 1 AND shows >= 5 AND shows * 50 >= {_SHOW_COUNT}"""

# Every qualifying pair. The job itself may miss a few that are not identical.
ALL_SIMILAR_SETLISTS_SQL = f"""
WITH {build_model_ctes()},
held AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS songs
    FROM (SELECT DISTINCT show_id, song_id FROM staged WHERE show_id IS NOT NULL AND song_id IS NOT NULL)
    QUALIFY songs >= 8)
SELECT a.show_id AS show_a, b.show_id AS show_b, count(*)::INT AS shared_songs,
    count(*) / (a.songs + b.songs - count(*)) AS jaccard
FROM held a JOIN held b ON a.song_id = b.song_id AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.songs, b.songs HAVING 5 * count(*) >= 3 * (a.songs + b.songs - count(*))"""

USER_STATS_SQL = f"""
WITH {PLAYS_CTES}, {VISITS_CTE},
users AS (
    SELECT uid, count(DISTINCT visits.show_id) AS shows_attended, count(DISTINCT plays.show_id) AS shows_heard,
        count(song_id) AS plays_heard, count(DISTINCT song_id) AS distinct_songs, min(show_date) AS first_date,
        max(show_date) AS last_date
    FROM visits LEFT JOIN plays ON plays.show_id = visits.show_id GROUP BY uid)
SELECT users.*, shows_ago FROM users LEFT JOIN calendar ON show_date = last_date"""

USER_TOP_SONGS_SQL = f"""
WITH {PLAYS_CTES}, {VISITS_CTE}
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY count(DISTINCT show_id) DESC, song_id))::INT AS pick_no,
    song_id, count(DISTINCT show_id) AS shows_heard, min(show_date) AS first_heard, max(show_date) AS last_heard
FROM visits JOIN plays USING (show_id) GROUP BY uid, song_id QUALIFY pick_no <= 3"""

USER_UNHEARD_SONGS_SQL = f"""
WITH {PLAYS_CTES}, {VISITS_CTE},
heard AS (SELECT DISTINCT uid, song_id FROM visits JOIN plays USING (show_id)),
songs AS (
    SELECT song_id, count(*) AS times_played, row_number() OVER (ORDER BY count(*) DESC, song_id) AS place
    FROM plays GROUP BY song_id),
within_reach AS (SELECT uid, unnest(generate_series(1, count(*) + 3)) AS place FROM heard GROUP BY uid)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY place))::INT AS pick_no, song_id, times_played
FROM within_reach JOIN songs USING (place) ANTI JOIN heard USING (uid, song_id) QUALIFY pick_no <= 3"""

SHOW_COMPANIONS_SQL = f"""
WITH {VISITS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY uid) AS shows FROM visits QUALIFY shows >= 8)
SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) AS shared_shows, a.shows AS shows_a, b.shows AS shows_b,
    count(*) / (a.shows + b.shows - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.show_id = b.show_id AND a.uid < b.uid
GROUP BY a.uid, b.uid, a.shows, b.shows HAVING count(*) >= 8 AND 2 * count(*) >= a.shows + b.shows - count(*)"""

ATTENDANCE_GEO_ROLLUP_SQL = f"""
WITH {VISITS_CTE}, {SHOWS_CTE},
placed AS (
    SELECT uid, show_id, coalesce(v.country, '') AS country, coalesce(v.state, '') AS state,
        coalesce(v.city, '') AS city
    FROM visits JOIN shows USING (show_id)
    LEFT JOIN ({STAGE_VENUES_SQL}) v ON v.venue_id = {number("shows.venue_id")})
SELECT CASE grouping(p.country, p.state, p.city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
        ELSE 'all' END AS geo_level,
    coalesce(p.country, '*') AS country, coalesce(p.state, '*') AS state, coalesce(p.city, '*') AS city,
    count(*) AS visits, count(DISTINCT uid) AS attendees, count(DISTINCT show_id) AS shows
FROM placed p GROUP BY ROLLUP (p.country, p.state, p.city) HAVING count(*) > 0"""

SHOW_FIRST_TIMERS_SQL = f"""
WITH {VISITS_CTE}, {SHOWS_CTE},
careers AS (
    SELECT show_id, show_date, rank() OVER (PARTITION BY uid ORDER BY show_date) - 1 AS earlier,
        max(show_date) OVER (PARTITION BY uid) > show_date AS came_back
    FROM visits JOIN shows USING (show_id) WHERE show_date IS NOT NULL)
SELECT show_id, show_date, count(*) AS attendees, count(*) FILTER (earlier = 0) AS first_timers,
    count(*) FILTER (earlier = 0 AND came_back) AS first_timers_returned, avg(earlier) AS mean_prior_shows
FROM careers GROUP BY ALL"""

SHOW_SHARED_AUDIENCE_SQL = f"""
WITH {VISITS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY show_id) AS crowd FROM visits)
SELECT a.show_id, (row_number() OVER (PARTITION BY a.show_id ORDER BY count(*) DESC, b.show_id))::INT AS pick_no,
    b.show_id AS other_show_id, count(*) AS shared_users, count(*) / (a.crowd + b.crowd - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.uid = b.uid AND a.show_id <> b.show_id
GROUP BY a.show_id, b.show_id, a.crowd, b.crowd HAVING count(*) > 1 QUALIFY pick_no <= 5"""

VENUE_ALIAS_RESOLUTION_SQL = f"""
WITH RECURSIVE venues AS (SELECT *, {number("alias")} AS target FROM ({STAGE_VENUES_SQL})),
aliases AS (FROM venues WHERE target <> 0 AND target <> venue_id AND target IN (SELECT venue_id FROM venues)),
trees(venue_id, root_id, root_name, hops) AS (
    SELECT venue_id, venue_id, venue_name, 0 FROM venues ANTI JOIN aliases USING (venue_id)
    UNION ALL
    SELECT aliases.venue_id, root_id, root_name, hops + 1 FROM trees JOIN aliases ON target = trees.venue_id),
played AS (
    SELECT root_id, count(showid) AS root_shows
    FROM trees LEFT JOIN raw_shows ON venue_id = {number("venueid")} GROUP BY root_id)
SELECT venue_id, root_id, root_name, hops, root_shows
FROM venues LEFT JOIN trees USING (venue_id) LEFT JOIN played USING (root_id)"""

SONG_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT {number("songid")} AS song_id,
        translate(trim(song, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS title, sum(performed) AS performances
    FROM (SELECT songid, song, 0 AS performed FROM raw_songs UNION ALL SELECT songid, song, 1 FROM raw_setlists)
    WHERE song_id IS NOT NULL GROUP BY ALL),
links AS (SELECT a.song_id AS a, b.song_id AS b FROM named a JOIN named b USING (title) WHERE title <> ''),
reached(song_id, other) AS (
    SELECT song_id, song_id FROM named UNION SELECT song_id, b FROM reached JOIN links ON a = other)
SELECT song_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    (sum(sum(performances)) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_rows
FROM named JOIN (SELECT song_id, min(other) AS cluster_id FROM reached GROUP BY song_id) USING (song_id)
GROUP BY song_id, cluster_id"""
