"""Per-user attendance and listening statistics, and co-attendance between users."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.calendar import date_gaps, with_gap
from playlog.operators.graph import bfs_over_groups
from playlog.operators.grouping import aggregate, top_per_key
from playlog.operators.joins import lookup_join
from playlog.operators.running import popularity_ranks
from playlog.operators.similarity import (
    SimilarityThreshold,
    by_rare_items,
    find_similar_baskets,
)
from playlog.operators.skew import find_hot_keys, apply_per_key
from playlog.storage.scratch import materialize

COMPANION_THRESHOLDS = SimilarityThreshold(jaccard=Fraction(1, 2), min_shared=8)
WORD_BITS = 64
SONGS_PER_ARRAY = 4_096
PLAY_AGGREGATIONS = {
    "plays": "sum(plays)",
    "first_date": "min(first_date)",
    "last_date": "max(last_date)",
}


def _summarize_shows(plays: DataFrame, song_ranks: DataFrame) -> DataFrame:
    """Return each show's play count, date range and song bitmap, stored as 64-bit ``words``.

    Bits are indexed by popularity rank. Popular songs share the first words, so a show has far fewer words than
    songs, and the union over a user's shows is a simple bitwise OR aggregation. ``top_songs`` is word 0.
    """
    ranked_plays = lookup_join(
        plays.select("show_id", "show_date", "song_id"), song_ranks, ["song_id"]
    )
    bitmap_words = aggregate(
        ranked_plays.selectExpr("*", f"rank DIV {WORD_BITS} AS word"),
        ["show_id", "word"],
        mask=f"bit_or(shiftleft(1L, int(rank % {WORD_BITS})))",
        plays="count(*)",
        first_date="min(show_date)",
        last_date="max(show_date)",
    )
    show_summaries = aggregate(
        bitmap_words,
        ["show_id"],
        words="collect_list(struct(word, mask))",
        top_songs="bit_or(if(word = 0, mask, 0))",
        **PLAY_AGGREGATIONS,
    )
    return materialize(show_summaries)


def user_stats(visits: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute each user's show, play and distinct song counts, first and last dates, and show dates missed since."""

    def aggregate_user_totals(user_shows: DataFrame) -> DataFrame:
        # Each visit explodes into one row per bitmap word. Count only the first to avoid double counting.
        exploded = user_shows.selectExpr(
            "*", "posexplode_outer(words) AS (place, songs)"
        ).selectExpr(
            "uid",
            "songs.*",
            "place",
            "if(place = 0, plays, 0) AS plays",
            "first_date",
            "last_date",
        )
        bitmap_words = aggregate(
            exploded,
            ["uid", "word"],
            mask="bit_or(mask)",
            silent="count_if(place IS NULL)",
            heard="count_if(place = 0)",
            **PLAY_AGGREGATIONS,
        )
        return aggregate(
            bitmap_words,
            ["uid"],
            shows_attended="sum(silent + heard)",
            shows_heard="sum(heard)",
            distinct_songs="coalesce(sum(bit_count(mask)), 0)",
            **PLAY_AGGREGATIONS,
        )

    show_summaries = _summarize_shows(plays, popularity_ranks(plays, "song_id"))
    user_totals = apply_per_key(
        lookup_join(visits, show_summaries, ["show_id"], "left"),
        "uid",
        find_hot_keys(visits, "uid"),
        aggregate_user_totals,
    )
    return with_gap(
        user_totals, date_gaps(plays, "show_date"), "last_date", "shows_ago", "left"
    ).selectExpr(
        "uid",
        "shows_attended",
        "shows_heard",
        "plays AS plays_heard",
        "distinct_songs",
        "first_date",
        "last_date",
        "shows_ago",
    )


def user_top_songs(visits: DataFrame, plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` songs each user heard at the most shows, breaking ties by smallest song id.

    Each show's songs are joined to visits as arrays, one per range of 4,096 ids. The arrays are exploded only
    after the shuffle, in the per-user aggregation.
    """

    def get_top_songs(user_shows: DataFrame) -> DataFrame:
        song_counts = aggregate(
            user_shows.selectExpr("uid", "inline(songs)"),
            ["uid", "song_id"],
            shows_heard="count(*)",
            first_heard="min(first_date)",
            last_heard="max(last_date)",
        )
        return top_per_key(song_counts, ["uid"], "shows_heard DESC, song_id", top_n)

    show_songs = aggregate(
        plays,
        ["show_id", "song_id"],
        first_date="min(show_date)",
        last_date="max(show_date)",
    )
    song_arrays = aggregate(
        show_songs.selectExpr("*", f"song_id DIV {SONGS_PER_ARRAY} AS id_range"),
        ["show_id", "id_range"],
        songs="collect_list(struct(song_id, first_date, last_date))",
    )
    user_shows = lookup_join(visits, materialize(song_arrays), ["show_id"])
    return apply_per_key(
        user_shows, "uid", find_hot_keys(visits, "uid"), get_top_songs
    ).select("uid", "pick_no", "song_id", "shows_heard", "first_heard", "last_heard")


def user_unheard_songs(
    visits: DataFrame, plays: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most played songs each user has never heard, excluding users who have heard none.

    Avoids a cross join of users and songs. Nearly all users are missing enough of the top 64 songs to be resolved
    from one bitmap word per visit; only the remaining users need the full bitmaps.
    """
    song_ranks = popularity_ranks(plays, "song_id")
    show_summaries = _summarize_shows(plays, song_ranks)
    top_song_masks = materialize(
        aggregate(
            lookup_join(visits, show_summaries, ["show_id"]),
            ["uid"],
            mask="bit_or(top_songs)",
        )
    )
    has_enough_unheard = f"bit_count(mask) + {top_n} <= {WORD_BITS}"

    unresolved_visits = lookup_join(
        visits, top_song_masks.filter(f"NOT {has_enough_unheard}"), ["uid"], "left_semi"
    )
    bitmap_words = lookup_join(
        unresolved_visits, show_summaries, ["show_id"]
    ).selectExpr("uid", "inline(words)")
    user_bitmaps = aggregate(
        aggregate(bitmap_words, ["uid", "word"], mask="bit_or(mask)"),
        ["uid"],
        masks="map_from_entries(collect_list(struct(word, mask)))",
        songs="sum(bit_count(mask))",
    ).union(
        top_song_masks.filter(has_enough_unheard).selectExpr(
            "uid", "map(0L, mask)", "bit_count(mask)"
        )
    )

    is_unheard = (
        f"getbit(coalesce(masks[r DIV {WORD_BITS}], 0), int(r % {WORD_BITS})) = 0"
    )
    top_unheard_expr = f"slice(filter(sequence(0L, songs + {top_n - 1}), r -> {is_unheard}), 1, {top_n})"
    unheard_ranks = user_bitmaps.selectExpr(
        "uid", f"posexplode({top_unheard_expr}) AS (place, rank)"
    )
    return lookup_join(unheard_ranks, song_ranks, ["rank"]).selectExpr(
        "uid", "place + 1 AS pick_no", "song_id", "row_count AS times_played"
    )


def show_companions(
    visits: DataFrame, thresholds: SimilarityThreshold = COMPANION_THRESHOLDS
) -> DataFrame:
    """Find all user pairs whose sets of attended shows meet the similarity ``thresholds``."""
    basket_items = visits.selectExpr("uid AS basket", "show_id AS item")
    return find_similar_baskets(basket_items, thresholds, by_rare_items).toDF(
        "uid_a", "uid_b", "shared_shows", "shows_a", "shows_b", "jaccard"
    )


def fan_separation(visits: DataFrame) -> DataFrame:
    """Compute each user's distance in shared-show hops from the user with the most visits; null if unreachable."""
    memberships = materialize(visits.selectExpr("uid AS member", "show_id AS group_id"))
    users = materialize(aggregate(memberships, ["member"], visits="count(*)"))
    source_user = users.orderBy(F.desc("visits"), "member").limit(1)
    return users.join(
        bfs_over_groups(memberships, source_user), "member", "left"
    ).selectExpr("member AS uid", "hops", "via AS via_show_id")
