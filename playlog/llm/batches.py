"""Helpers for applying vectorised functions to a text column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlog.llm.corpus import text_or_empty

MAX_BATCH_BYTES = 2_000_000


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``MAX_BATCH_BYTES`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // MAX_BATCH_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns in ``schema``, computed per batch by ``func``."""
    passthrough = df.drop("text").schema
    added = StructType.fromDDL(schema)
    passthrough_names = passthrough.names
    names = passthrough.names + added.names
    types = to_arrow_schema(added).types

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(batch["text"]), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch[name] for name in passthrough_names] + results, names
            )

    return df.mapInArrow(map_partition, StructType([*passthrough, *added]))


def count_hash_buckets(
    df: DataFrame, bucket_func: Callable[[pa.Array], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_func`` returns each bucket index below ``num_buckets`` across all texts.

    Each task pre-aggregates its partition and emits one batch of partial counts.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(bucket_func(batch["text"]), minlength=num_buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    sums = (
        df.select(text_or_empty())
        .mapInArrow(count, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals
