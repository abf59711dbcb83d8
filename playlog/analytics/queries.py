"""Query entry points that run each analysis on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics import audiences, fans, identity, repertoire, sequences, songs
from playlog.models.facts import read_plays, read_show_venues, read_staged, read_visits
from playlog.models.setlists import standard_eras
from playlog.sources.tables import read_tables


def artist_song_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song statistics per artist, using each artist's own show calendar."""
    setlists, artists = (
        read_staged(spark, data_dir, resource) for resource in ("setlists", "artists")
    )
    return songs.artist_song_stats(setlists, artists)


def song_play_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play counts and the gap since the previous play for each song and date."""
    return songs.song_play_gaps(read_plays(spark, data_dir))


def song_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's play gap statistics and overdue ratio."""
    return songs.song_rotation(read_plays(spark, data_dir))


def song_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive show dates on which a song was played."""
    return songs.song_streaks(read_plays(spark, data_dir))


def song_era_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each era's ten most played songs overall, as opener and in the encore."""
    return songs.song_era_ranking(read_plays(spark, data_dir), standard_eras(spark))


def tour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tour's date range, shows, venues, distinct songs, debuts, covers and total duration."""
    return songs.tour_summary(read_plays(spark, data_dir))


def approx_track_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration quantiles for each song."""
    return songs.track_time_quantiles(read_plays(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song-to-song transitions and segues within sets."""
    return sequences.song_transitions(read_plays(spark, data_dir))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the transition graph."""
    return sequences.song_transition_rank(read_plays(spark, data_dir))


def segue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of songs played without a pause."""
    return sequences.segue_chains(read_plays(spark, data_dir))


def show_setlist_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each show's setlist as a single human-readable line."""
    return sequences.show_setlist_text(read_plays(spark, data_dir))


def song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song pairs that co-occur in shows, with confidence and lift."""
    return repertoire.song_pairs(read_plays(spark, data_dir))


def frequent_song_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of songs played in the same show, with no maximum size."""
    return repertoire.frequent_song_sets(read_plays(spark, data_dir))


def similar_setlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of shows with similar sets of songs."""
    return repertoire.similar_setlists(read_staged(spark, data_dir, "setlists"))


def setlist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shows by repertoire to identify musical periods."""
    return repertoire.setlist_clusters(read_plays(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance and listening statistics for each user."""
    return fans.user_stats(read_visits(spark, data_dir), read_plays(spark, data_dir))


def user_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs each user has heard at the most shows."""
    return fans.user_top_songs(
        read_visits(spark, data_dir), read_plays(spark, data_dir)
    )


def user_unheard_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs each user has never heard."""
    return fans.user_unheard_songs(
        read_visits(spark, data_dir), read_plays(spark, data_dir)
    )


def show_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of users who attended mostly the same shows."""
    return fans.show_companions(read_visits(spark, data_dir))


def fan_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's degrees of separation from the user with the most visits."""
    return fans.fan_separation(read_visits(spark, data_dir))


def attendance_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attendance by city, state and country, with exact distinct user counts at every level."""
    return audiences.attendance_geo_rollup(
        read_visits(spark, data_dir),
        read_show_venues(spark, data_dir),
        read_staged(spark, data_dir, "venues"),
    )


def show_first_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each show's first-time attendees and how many of them later returned."""
    return audiences.show_first_timers(
        read_visits(spark, data_dir), read_staged(spark, data_dir, "shows")
    )


def show_shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each show, return the five other shows with the largest audience overlap."""
    return audiences.show_shared_audience(read_visits(spark, data_dir))


def approx_song_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who have heard each song."""
    return audiences.song_audience(
        read_visits(spark, data_dir), read_plays(spark, data_dir)
    )


def venue_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each venue to its canonical venue and count shows across all its aliases."""
    venues = read_staged(spark, data_dir, "venues")
    return identity.venue_alias_resolution(venues, read_show_venues(spark, data_dir))


def song_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster song ids that are linked by shared titles."""
    return identity.song_identity_clusters(
        *read_tables(spark, data_dir, "raw_songs", "raw_setlists")
    )
