"""Iterative graph algorithms. Each pass runs a few joins and materializes its result to shared storage."""

from itertools import count

from pyspark.sql import DataFrame

from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.operators.merge import union_all
from playlog.storage.scratch import materialize, materialize_measured

STEPS_PER_PASS = 4


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) pointers, at most one per node, to their roots (nodes with no outgoing pointer).

    Returns (node, root, hops), with nulls for nodes on or leading into a cycle. Pointer jumping doubles
    the distance covered on each pass, so a chain of length n takes about log2(n) passes.
    """
    state = materialize(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    )
    resolved_count = 0
    while True:
        successors = state.toDF("target", "next_target", "next_hops", "next_arrived")
        next_state = lookup_join(state, successors, ["target"], "left").selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_arrived, true) AS arrived",
        )
        state, metrics = materialize_measured(
            next_state, arrived="count_if(arrived)", nodes="count(*)"
        )
        # Chains have a node at every depth, so if a pass resolves no new nodes, the rest all lead into cycles.
        if metrics["arrived"] in (resolved_count, metrics["nodes"]):
            return state.selectExpr(
                "node",
                "CASE WHEN arrived THEN target END AS root",
                "CASE WHEN arrived THEN hops END AS hops",
            )
        resolved_count = metrics["arrived"]


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return (node, component) from undirected (a, b) edges, omitting each component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which shorten long chains geometrically and never increase the edge count.
    """
    edges = materialize(
        undirected_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = aggregate(
        _symmetrise_edges(edges), ["node"], degree="count(*)", smallest="min(other)"
    )
    return nodes.filter("degree > 1 AND smallest < node").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["node"], smallest="min(other)").toDF(
        "other", "smallest"
    )
    return lookup_join(edges, min_neighbours, ["other"], "left").selectExpr(
        "node", "least(other, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, aggregate(edges, ["node"], smallest="min(other)"), ["node"])
        .selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def bfs_over_groups(memberships: DataFrame, start: DataFrame) -> DataFrame:
    """Run a breadth-first search over (member, group_id) rows, where members of a group are neighbours.

    Returns (member, hops, via) for every member reachable from ``start``; ``via`` is the lowest group id
    shared with a member of the previous level. The search traverses the bipartite member-group graph, so
    cost is linear rather than quadratic in group size. Each hop materializes only the new frontier.
    """
    frontier = materialize(
        start.selectExpr("member", "0 AS hops", "cast(NULL AS BIGINT) AS via")
    )
    levels = [frontier]
    for hops in count(1):
        groups = (
            lookup_join(memberships, frontier.select("member"), ["member"], "left_semi")
            .select("group_id")
            .distinct()
        )
        group_members = lookup_join(memberships, groups, ["group_id"], "left_semi")
        unvisited = lookup_join(
            group_members,
            union_all(levels[-2:]).select("member"),
            ["member"],
            "left_anti",
        )
        frontier, metrics = materialize_measured(
            aggregate(unvisited, ["member"], hops=str(hops), via="min(group_id)"),
            size="count(*)",
        )
        if not metrics["size"]:
            break
        levels.append(frontier)
    return union_all(levels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute weighted PageRank over (source, target, weight) edges and return (node, score).

    The random walk follows an edge with probability ``damping``; otherwise, or at a dangling node, it
    teleports to a random node. Scores are accurate to relative ``tolerance``: if a step changes no score by
    more than a fraction of the per-node teleport mass, every score is within that fraction of its limit.
    """
    out_weights = aggregate(edges, ["source"], outgoing="sum(weight)")
    transitions = lookup_join(edges, out_weights, ["source"]).selectExpr(
        "source AS node", "target", f"{damping}D * weight / outgoing AS share"
    )
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped.
    transitions = materialize(transitions.union(nodes.selectExpr("node", "node", "0D")))
    out_probabilities, metrics = materialize_measured(
        aggregate(transitions, ["node"], passed_on="sum(share)"),
        nodes="count(*)",
        jumping="sum(1 - passed_on)",
    )
    scores = out_probabilities.selectExpr("node", "1D AS score")
    node_count = metrics["nodes"]
    if not node_count:
        return scores
    while True:
        teleport_mass = metrics["jumping"] / node_count
        for _ in range(STEPS_PER_PASS):
            previous_scores = scores
            scores = aggregate(
                lookup_join(transitions, scores, ["node"]),
                ["target"],
                score=f"{teleport_mass}D + sum(share * score)",
            ).toDF("node", "score")
        scores, metrics = materialize_measured(
            scores.join(previous_scores.toDF("node", "before"), "node").join(
                out_probabilities, "node"
            ),
            moved="max(abs(score - before))",
            jumping="sum(score * (1 - passed_on))",
            total="sum(score)",
        )
        scores = scores.select("node", "score")
        # Halve the tolerance because normalising by the total can double the error.
        if metrics["moved"] <= teleport_mass * tolerance / 2:
            return scores.selectExpr("node", f"score / {metrics['total']}D AS score")
