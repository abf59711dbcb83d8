"""Partition documents into size-balanced shards, co-locating linked documents with balanced label propagation.

Linked documents are initially distributed evenly. Each iteration proposes moving them to the shard with most of their
neighbours and approves the highest-gain moves, up to a byte quota for each pair of shards (based on Ugander and
Backstrom, 2013). Unlinked documents are assigned last to balance the shard sizes. Only aggregates per shard and per
shard pair are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.corpus import (
    CountedTable,
    materialize_with_count,
    text_key,
    text_or_empty,
)
from playlog.llm.ranks import with_exclusive_prefix_sum
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.session import create_literal_df
from playlog.storage.scratch import materialize, materialize_measured

ROW_OVERHEAD_BYTES = 8
QUOTA_PASSES = 200
NODE_COLUMNS = ["node", "draw", "size"]


@dataclass(frozen=True)
class ShardingConfig:
    """``slack`` is the allowed relative deviation from the mean shard size when unlinked documents are too few to balance it."""

    shards: int = 24
    slack: float = 0.01
    max_passes: int = 12


def shard_documents(
    docs: DataFrame,
    links: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
    content: Column | None = None,
) -> DataFrame:
    """Return (doc_id, size, content, shard, slot) per document. ``slot`` is a shuffled, 0-based position in the shard.

    ``links`` has two doc_id columns; if omitted, duplicate texts are linked. ``content`` is the payload column and
    defaults to the whole row. ``size`` is the text's UTF-8 byte length (0 for null) plus 8. Rows are assigned
    individually, so a linked group or set of duplicates too large for one shard spans several. A link to a duplicate
    ID applies to one of its rows, and links to null or unknown IDs are ignored. Ties are broken by a hash of ID and text.
    """
    nodes, metrics = materialize_measured(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            (F.struct("*") if content is None else content).alias("content"),
            text_key(),
        ).selectExpr(
            "*",
            "xxhash64(doc_id, text_key) AS draw",
            "monotonically_increasing_id() AS node",
        ),
        mean_size="coalesce(avg(size), 0)",
    )
    pairs = (
        _link_duplicate_texts(nodes)
        if links is None
        else _resolve_explicit_links(nodes, links)
    )
    bidirectional_expr = (
        "stack(2, node, leader, true, leader, node, false) AS (node, other, leads)"
    )
    edges = materialize_with_count(pairs.selectExpr(bidirectional_expr, "group_size"))

    # Assign small documents last so that final shard sizes differ by at most one small document.
    linked, unlinked = (
        nodes.select(NODE_COLUMNS).join(edges.join_side, "node", how)
        for how in ("left_semi", "left_anti")
    )
    size_class_expr = f"if(size > {metrics['mean_size']}, 'large', 'small')"
    tagged_nodes = linked.selectExpr("*", "'linked' AS wave").union(
        unlinked.selectExpr("*", size_class_expr)
    )
    node_offsets, wave_bytes = materialize_measured(
        with_exclusive_prefix_sum(tagged_nodes, ["wave"], "size", "before"),
        **{
            wave: f"coalesce(sum(if(wave = '{wave}', size, 0)), 0)"
            for wave in ("linked", "large", "small")
        },
    )

    def assign_shards(wave: str, loads: np.ndarray) -> DataFrame:
        return node_offsets.filter(F.col("wave") == wave).select(
            *NODE_COLUMNS, _assign_shard_by_water_filling(wave_bytes[wave], loads)
        )

    initial_assignments = materialize_with_count(
        assign_shards("linked", np.zeros(sharding.shards))
    )
    assignments = _propagate_labels(
        initial_assignments,
        edges.rows,
        sum(wave_bytes.values()) / sharding.shards,
        sharding,
    )
    for wave in ("large", "small"):
        assignments = assignments.union(
            assign_shards(wave, _collect_shard_loads(assignments, sharding.shards))
        )
    slots = with_exclusive_prefix_sum(
        assignments.selectExpr("node", "shard", "xxhash64(draw) AS draw"),
        ["shard"],
        "1L",
        "slot",
    )
    return nodes.join(slots, "node").select(
        "doc_id", "size", "content", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    links: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> None:
    """Write a new Parquet dataset partitioned by shard, with ``slot`` and ``document`` columns."""
    sharded = shard_documents(docs, links, sharding).selectExpr(
        "shard", "slot", "content AS document"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _link_duplicate_texts(nodes: DataFrame) -> DataFrame:
    """Return (node, leader, group_size) edges from each duplicate to its group's leader: n - 1 edges for n copies."""
    leaders = aggregate(
        nodes,
        ["text_key"],
        leader="min(struct(draw, node)).node",
        group_size="count(*)",
    )
    duplicates = lookup_join(
        nodes,
        materialize_with_count(leaders.filter("group_size > 1")).join_side,
        ["text_key"],
    )
    return duplicates.filter("node <> leader").select("node", "leader", "group_size")


def _resolve_explicit_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return (node, leader, group_size) for each distinct link, as a group of two with the smaller ID as leader."""
    node_lookup = aggregate(nodes, ["doc_id"], node="min(struct(draw, node)).node")
    endpoints = (
        links.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS later", "least(a, b) AS earlier")
    )
    followers = lookup_join(
        endpoints.distinct(), node_lookup.toDF("later", "node"), ["later"]
    )
    return lookup_join(
        followers, node_lookup.toDF("earlier", "leader"), ["earlier"]
    ).withColumn("group_size", F.lit(2))


def _collect_shard_loads(assignments: DataFrame, num_shards: int) -> np.ndarray:
    bytes_by_shard = dict(
        assignments.groupBy("shard").sum("size").coalesce(1).collect()
    )
    return np.array(
        [bytes_by_shard.get(shard, 0) for shard in range(num_shards)], float
    )


def _assign_shard_by_water_filling(incoming_bytes: int, loads: np.ndarray) -> Column:
    """Map each node's byte offset (``before``) to a shard so that ``incoming_bytes`` equalize the least-loaded shards."""
    target_load = np.min(
        (incoming_bytes + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    boundaries = F.lit(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
    ).cast("array<double>")
    return F.size(
        F.filter(
            boundaries, lambda boundary: boundary <= F.col("before") + F.col("size") / 2
        )
    ).alias("shard")


def _propagate_labels(
    assignments: CountedTable,
    edges: DataFrame,
    final_mean: float,
    sharding: ShardingConfig,
) -> DataFrame:
    """Move nodes until convergence or ``max_passes``, alternating edge direction so endpoints do not swap indefinitely."""
    direction = "to_leader"
    opposite_direction = "to_follower"
    for _ in range(sharding.max_passes):
        proposals = materialize(_propose_moves(assignments.join_side, edges))
        loads = _collect_shard_loads(assignments.rows, sharding.shards)
        load_limits = _compute_load_limits(loads.mean(), final_mean, sharding.slack)
        if approved := _approve_moves(proposals.filter(direction), loads, load_limits):
            direction, opposite_direction = opposite_direction, direction
        elif not (
            approved := _approve_moves(
                proposals.filter(opposite_direction), loads, load_limits
            )
        ):
            break
        with_targets = assignments.rows.join(approved.join_side, "node", "left")
        assignments = materialize_with_count(
            with_targets.selectExpr(*NODE_COLUMNS, "coalesce(target, shard) AS shard")
        )
    return assignments.rows


def _approve_moves(
    proposals: DataFrame, loads: np.ndarray, load_limits: tuple[float, float]
) -> CountedTable | None:
    """Return the (node, target) moves that fit within the quotas, or None if there are none."""
    shard_pairs = (
        aggregate(
            proposals, ["shard", "target"], asked="sum(size)", smallest="min(size)"
        )
        .coalesce(1)
        .collect()
    )
    requested_bytes = np.zeros((len(loads), len(loads)))
    for pair in shard_pairs:
        requested_bytes[pair.shard, pair.target] = pair.asked
    quotas = compute_move_quotas(requested_bytes, loads, *load_limits)
    if not any(
        pair.smallest <= quotas[pair.shard, pair.target] for pair in shard_pairs
    ):
        return None
    within_quota = (
        proposals
        if np.all(quotas >= requested_bytes)
        else _apply_quotas(proposals, quotas)
    )
    approved = materialize_with_count(within_quota.select("node", "target"))
    return approved if approved.size else None


def _compute_load_limits(
    linked_mean: float, final_mean: float, slack: float
) -> tuple[float, float]:
    """Return the (min, max) bytes of linked documents per shard. Unlinked documents can fill any shortfall."""
    if linked_mean * (1 + slack) <= final_mean:
        return 0, final_mean
    return linked_mean * (1 - slack), linked_mean * (1 + slack)


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return nodes with more neighbours in another shard than in their own, with the best ``target`` and its ``gain``."""
    neighbours = lookup_join(
        edges, assignments.selectExpr("node AS other", "shard AS target"), ["other"]
    )
    neighbour_counts = aggregate(
        neighbours,
        ["node", "target"],
        votes="count(*)",
        to_leader="any(leads)",
        to_follower="any(NOT leads)",
        group_size="min(group_size)",
    )
    best_targets = aggregate(
        neighbour_counts.join(assignments, "node"),
        assignments.columns,
        at_home="max(if(target = shard, votes, 0))",
        best="max(struct(votes, xxhash64(draw, target), target, to_leader, to_follower, group_size))",
    )
    return best_targets.selectExpr(
        *assignments.columns, "best.*", "best.votes - at_home AS gain"
    ).filter("gain > 0")


def compute_move_quotas(
    requested_bytes: np.ndarray, loads: np.ndarray, min_load: float, max_load: float
) -> np.ndarray:
    """Scale down the requested bytes per (source, target) pair until no shard is pushed outside the load limits.

    Outgoing bytes free capacity for incoming bytes, so even full shards can exchange documents.
    """
    quotas = requested_bytes.copy()
    headroom = np.maximum(max_load - loads, 0)
    surplus = np.maximum(loads - min_load, 0)
    for _ in range(QUOTA_PASSES):
        quotas *= np.minimum(
            1, (quotas.sum(axis=0) + surplus) / np.maximum(quotas.sum(axis=1), 1e-9)
        )[:, None]
        quotas *= np.minimum(
            1, (quotas.sum(axis=1) + headroom) / np.maximum(quotas.sum(axis=0), 1e-9)
        )
    return quotas


def _apply_quotas(proposals: DataFrame, quotas: np.ndarray) -> DataFrame:
    """Keep the moves within each shard pair's quota, prioritizing high gains, then small groups that can stay intact."""
    quota_rows = [
        (int(source), int(target), float(quotas[source, target]))
        for source, target in np.argwhere(quotas)
    ]
    quota_lookup = F.broadcast(
        create_literal_df(
            proposals.sparkSession, quota_rows, "shard int, target int, quota double"
        )
    )
    rehashed = proposals.withColumn("draw", F.xxhash64("draw", "target"))
    priority_expr = "int(log2(group_size)) - 64 * int(log2(gain))"
    with_offsets = with_exclusive_prefix_sum(
        rehashed, ["shard", "target"], "size", "before", priority_expr
    )
    return with_offsets.join(quota_lookup, ["shard", "target"]).filter(
        "before + size <= quota"
    )
