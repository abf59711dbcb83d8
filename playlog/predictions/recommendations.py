"""Recommend shows that a user probably attended but has not marked yet, using item-based collaborative filtering."""

from pyspark.sql import DataFrame

from playlog.operators.baskets import find_item_neighbours
from playlog.operators.grouping import aggregate, top_per_key
from playlog.operators.joins import lookup_join
from playlog.operators.running import with_running_aggregates, popularity_ranks, total
from playlog.operators.skew import find_hot_keys, apply_per_key
from playlog.predictions.results import Prediction
from playlog.storage.scratch import materialize

NEIGHBOURS_PER_PAGE = 32
MIN_VISITS = 5
SCORE_SCALE = 10**6


def recommend_shows(visits: DataFrame, users: DataFrame, picks: int = 10) -> DataFrame:
    """Return the top ``picks`` unvisited shows for each of ``users`` as (uid, pick_no, show_id, score).

    A show's score is its highest cosine similarity, by attendees, to any show the user visited. The ranking is exact
    over all shows with visits. Users with too few similar shows fall back to the most popular remaining shows.
    """
    return _recommend(visits, users, popularity_ranks(visits, "show_id"), picks)


def backtest_recommendations(visits: DataFrame, picks: int = 10) -> Prediction:
    """Run a leave-one-out backtest, holding out the highest show id of each user with at least five visits.

    A user counts as a hit if the held-out show is recommended. The baseline recommends the most popular shows
    that the user has not visited.
    """
    user_stats = aggregate(visits, ["uid"], visits="count(*)", show_id="max(show_id)")
    holdout = materialize(user_stats.filter(f"visits >= {MIN_VISITS}").drop("visits"))
    training = materialize(visits.join(holdout, ["uid", "show_id"], "left_anti"))
    ranks = popularity_ranks(training, "show_id")
    recommendations = materialize(
        _recommend(training, holdout.select("uid"), ranks, picks)
    )

    # The baseline hits if fewer than `picks` unvisited shows rank above the held-out show.
    targets = lookup_join(holdout, ranks, ["show_id"], "left").selectExpr(
        "uid", "show_id AS wanted", "rank AS wanted_rank"
    )
    baseline = aggregate(
        lookup_join(lookup_join(training, ranks, ["show_id"]), targets, ["uid"]),
        ["uid", "wanted", "wanted_rank"],
        is_hit=f"coalesce(wanted_rank - count_if(rank < wanted_rank) < {picks}, false)",
    )
    quality = aggregate(
        baseline.withColumnRenamed("wanted", "show_id").join(
            recommendations, ["uid", "show_id"], "left"
        ),
        [],
        cases="count(*)",
        hit_rate="avg(int(score IS NOT NULL))",
        baseline_hit_rate="avg(int(is_hit))",
    )
    return Prediction(recommendations, quality)


def _build_neighbour_pages(visits: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return all neighbours of each show, nearest first, in zero-indexed pages of ``others`` and ``scores`` arrays."""

    def with_distance(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            attendee_counts = ranks.selectExpr(
                f"show_id AS item_{side}", f"row_count AS crowd_{side}"
            )
            pairs = pairs.join(attendee_counts, f"item_{side}")
        similarity_expr = (
            f"ceil(shared / sqrt(double(crowd_a) * crowd_b) * {SCORE_SCALE})"
        )
        return pairs.selectExpr("item_a", "item_b", f"-{similarity_expr} AS distance")

    neighbours = find_item_neighbours(
        visits.selectExpr("uid AS basket", "show_id AS item"), with_distance
    )
    scored = materialize(neighbours.withColumnRenamed("item", "show_id"))
    ranked = with_running_aggregates(
        scored, ["show_id"], ["distance", "other"], place=total("1L")
    )
    paged = ranked.selectExpr("*", f"place DIV {NEIGHBOURS_PER_PAGE} AS page")
    neighbours_expr = (
        "sort_array(collect_list(struct(place, other, -distance AS score)))"
    )
    pages = aggregate(paged, ["show_id", "page"], votes=neighbours_expr)
    return materialize(
        pages.selectExpr(
            "show_id", "page", "votes.other AS others", "votes.score AS scores"
        )
    )


def _with_neighbour_scores(
    user_visits: DataFrame, neighbour_pages: DataFrame, picks: int
) -> DataFrame:
    """Join each visit to its show's pruned ``others`` and ``scores`` arrays, with one row per page.

    The search depth is ``picks`` plus the user's visit count, so at least ``picks`` neighbours within that depth are
    unvisited. Later neighbours cannot reach the top picks through this show, and pruning them limits join fan-out
    for popular shows such as festivals. A show scoring below the score at that depth cannot qualify either, so the
    highest such score is a lower bound for all of the user's candidates.
    """
    visit_depths = lookup_join(
        user_visits,
        aggregate(user_visits, ["uid"], depth=f"count(*) + {picks}"),
        ["uid"],
    )
    cutoff_pages = visit_depths.selectExpr(
        "*", f"depth DIV {NEIGHBOURS_PER_PAGE} AS page"
    )
    bounds = aggregate(
        lookup_join(
            cutoff_pages, neighbour_pages.drop("others"), ["show_id", "page"], "left"
        ),
        ["uid"],
        depth="max(depth)",
        floor=f"coalesce(max(get(scores, int(depth % {NEIGHBOURS_PER_PAGE}))), 0)",
    )
    last_pages = aggregate(neighbour_pages, ["show_id"], last_page="max(page)")
    shows = lookup_join(
        lookup_join(user_visits, bounds, ["uid"]), last_pages, ["show_id"], "left"
    )
    max_page_expr = f"least(coalesce(last_page, 0), depth DIV {NEIGHBOURS_PER_PAGE})"
    pages = shows.selectExpr(
        "uid",
        "show_id",
        "depth",
        "floor",
        f"explode(sequence(0L, {max_page_expr})) AS page",
    )
    eligible_count_expr = (
        "size(filter(coalesce(scores, array()), score -> score >= floor))"
    )
    pages_with_limits = lookup_join(
        pages, neighbour_pages, ["show_id", "page"], "left"
    ).selectExpr(
        "*",
        f"int(least({eligible_count_expr}, depth + 1 - page * {NEIGHBOURS_PER_PAGE})) AS kept",
    )
    slice_exprs = [
        f"slice(coalesce({column}, array()), 1, kept) AS {column}"
        for column in ("others", "scores")
    ]
    return pages_with_limits.selectExpr("uid", "show_id", *slice_exprs)


def _recommend(
    visits: DataFrame, users: DataFrame, ranks: DataFrame, picks: int
) -> DataFrame:
    def select_top_candidates(candidates: DataFrame) -> DataFrame:
        """Return the top candidates per user. A null score flags a visited show and excludes it."""
        scored = aggregate(
            candidates,
            ["uid", "show_id"],
            is_own="bool_or(score IS NULL)",
            score="max(score)",
        )
        return top_per_key(
            scored.filter("NOT is_own").drop("is_own"),
            ["uid"],
            "score DESC, show_id",
            picks,
        )

    def select_top_neighbours(neighbour_scores: DataFrame) -> DataFrame:
        """Explode and rank the neighbours. The visited show is appended so that it is zipped with a null score."""
        candidates_expr = "inline(arrays_zip(array_append(others, show_id), scores)) AS (show_id, score)"
        return select_top_candidates(
            neighbour_scores.selectExpr("uid", candidates_expr)
        )

    user_visits = lookup_join(visits, users, ["uid"], "left_semi")
    neighbour_scores = _with_neighbour_scores(
        user_visits, _build_neighbour_pages(visits, ranks), picks
    )
    top_similar = materialize(
        apply_per_key(
            neighbour_scores, "uid", find_hot_keys(visits, "uid"), select_top_neighbours
        )
    )

    # Fall back to popularity for users with too few recommendations. Their most popular unvisited shows
    # rank either at the very top or just below a show they visited.
    fallback_users = materialize(
        users.join(top_similar.filter(f"pick_no = {picks}"), "uid", "left_anti")
    )
    fallback_visits = lookup_join(
        lookup_join(visits, fallback_users, ["uid"], "left_semi"), ranks, ["show_id"]
    )
    start_ranks = fallback_visits.select("uid", "rank").union(
        fallback_users.selectExpr("uid", "-1L")
    )
    popular = start_ranks.selectExpr(
        "uid", f"explode(sequence(rank + 1, rank + {picks})) AS rank"
    ).join(ranks, "rank")
    fallback_candidates = (
        top_similar.join(fallback_users, "uid", "left_semi")
        .drop("pick_no")
        .union(popular.selectExpr("uid", "show_id", "-rank"))
        .union(fallback_visits.selectExpr("uid", "show_id", "NULL"))
    )
    return (
        top_similar.join(fallback_users, "uid", "left_anti")
        .unionByName(select_top_candidates(fallback_candidates))
        .selectExpr("uid", "pick_no", "show_id", f"score / {SCORE_SCALE} AS score")
    )
