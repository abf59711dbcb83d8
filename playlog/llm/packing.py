"""Packs documents into training sequences by solving a cutting-stock problem.

Documents are split only where they exceed the sequence capacity. Spark counts the pieces by length, a linear program
over that histogram chooses patterns of lengths, and the n-th piece of a length is assigned to the n-th slot for that
length. Only the histogram, which has at most one row per possible length, is collected to the driver.
"""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.cutting_stock import Pattern, choose_patterns, length_classes
from playlog.llm.ranks import with_exclusive_prefix_sum
from playlog.llm.tokenizing import ID_BYTES, tokenize
from playlog.operators.grouping import aggregate
from playlog.session import create_literal_df
from playlog.storage.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """``capacity`` is in tokens. If the padding ratio exceeds ``max_padding``, poorly packed pieces are split again."""

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    length_classes: int = 200
    max_padding: float = 0.02


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    content: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, content, doc_tokens, sequence_id and offset.

    ``content`` maps a piece's binary token ids to the value to store, by default the ids themselves. Each token is in
    exactly one piece. Sequence ids, and the offsets in a sequence, start at 0 and leave no gaps. A null or empty text
    yields only the end token, duplicate rows are each packed, and pieces of equal length fill slots in hash order.
    """
    tokenized = tokenize(docs, tokenizer_path, config.end_id)

    def split_and_plan(
        resplit_lengths: Collection[int],
    ) -> tuple[DataFrame, dict[int, int], Counter[Pattern]]:
        pieces = materialize(
            _split_into_pieces(tokenized, config.capacity, resplit_lengths, content)
        )
        histogram = dict(pieces.groupBy("length").count().collect())
        return (
            pieces,
            histogram,
            choose_patterns(
                *length_classes(histogram, config.length_classes), config.capacity
            ),
        )

    pieces, histogram, plan = split_and_plan(())
    if resplit_lengths := _find_poorly_packed_lengths(histogram, plan, config):
        pieces, _, plan = split_and_plan(resplit_lengths)
    return _place(pieces, plan)


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, n_tokens, offsets, ids), padded unless n_tokens is a power of two."""
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, content)))",
    )
    target_bytes = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {config.capacity}) * {ID_BYTES})"
    )
    concatenated_ids = "aggregate(parts.content, X'', (ids, part) -> concat(ids, part))"
    pad_hex = config.pad_id.to_bytes(ID_BYTES, "little").hex()
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.offset AS offsets",
        f"rpad({concatenated_ids}, {target_bytes}, X'{pad_hex}') AS ids",
    )


def _split_into_pieces(
    tokenized: DataFrame,
    capacity: int,
    resplit_lengths: Collection[int],
    content: Callable[[Column], Column],
) -> DataFrame:
    """Split every ``capacity`` tokens. A remainder in ``resplit_lengths`` is split again at a point that varies by row."""
    remainder = F.col("doc_tokens") % capacity
    extra_split = (
        F.col("doc_tokens")
        - 1
        - F.pmod(F.xxhash64(F.monotonically_increasing_id()), remainder - 1)
    )
    split_points = F.concat(
        F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity)),
        F.array_compact(
            F.array(
                F.when(remainder.isin(list(resplit_lengths)), extra_split), "doc_tokens"
            )
        ),
    )
    ids = F.expr(
        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return (
        tokenized.selectExpr("*", f"octet_length(ids) DIV {ID_BYTES} AS doc_tokens")
        .withColumn("cuts", split_points)
        .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (piece, start)")
        .selectExpr(
            "*",
            "cuts[piece + 1] - start AS length",
            "xxhash64(doc_id, text_hash, start, length) AS draw",
        )
        .select(
            "doc_id",
            "start",
            "length",
            content(ids).alias("content"),
            "doc_tokens",
            "draw",
        )
    )


def _size_classes_by_length(plan: Counter[Pattern]) -> list[int]:
    """Return a lookup table of slot sizes indexed by piece length, starting at 0."""
    sizes = np.array(sorted({0, *(size for pattern in plan for size in pattern)}))
    return sizes[np.searchsorted(sizes, np.arange(sizes[-1] + 1))].tolist()


def _find_poorly_packed_lengths(
    histogram: dict[int, int], plan: Counter[Pattern], config: PackingConfig
) -> list[int]:
    """Return the lengths in underfilled patterns if padding exceeds the limit, allowing for one partial sequence."""
    min_fill = config.capacity * (1 - config.max_padding)
    if (
        sum(length * count for length, count in histogram.items())
        >= (plan.total() - 1) * min_fill
    ):
        return []
    poorly_packed_sizes = {
        size for pattern in plan if sum(pattern) < min_fill for size in pattern
    }
    sizes = _size_classes_by_length(plan)
    return [
        length
        for length in histogram
        if length > 1 and sizes[length] in poorly_packed_sizes
    ]


def _place(pieces: DataFrame, plan: Counter[Pattern]) -> DataFrame:
    slot_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            slot_ranges.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * count,
                    per_sequence,
                    first_sequence,
                )
            )
            next_rank[size] += per_sequence * count
        first_sequence += count
    # Safe to broadcast: there are only a few patterns per length class, regardless of corpus size.
    slots = create_literal_df(
        pieces.sparkSession,
        slot_ranges,
        "size int, first_rank long, end_rank long, per_sequence int, first_sequence long",
    )
    sized_pieces = pieces.selectExpr(
        "*",
        f"array({', '.join(map(str, _size_classes_by_length(plan)))})[int(length)] AS size",
    )
    return (
        with_exclusive_prefix_sum(sized_pieces, ["size"], "1L", "rank")
        .join(F.broadcast(slots), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "*", "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"
        )
        .selectExpr(
            "*",
            "sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank) - length AS offset",
        )
        .select(
            "doc_id",
            "start",
            "length",
            "content",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )
