"""Corpus table readers, row keys, and helpers for joining results back to documents."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.storage.scratch import materialize_measured

MAX_BROADCAST_ROWS = 500_000
MAX_LABELS = 500
ROW_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def fingerprint_files(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's data files. Return None if it has no rows."""
    metadata = df.metadataColumn("_metadata")
    files = df.select(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    ).distinct()
    return files.select(F.bit_xor(F.xxhash64("*"))).first()[0]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Return a 64-bit hash that distinguishes texts with the same ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def text_key() -> Column:
    """Return a 128-bit hash that identifies a text across the whole corpus."""
    return F.unhex(F.md5(text_or_empty())).alias("text_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


class CountedTable(NamedTuple):
    """A narrow, materialized DataFrame and its row count."""

    rows: DataFrame
    size: int

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough, to avoid shuffling the other side of a join."""
        return F.broadcast(self.rows) if self.size <= MAX_BROADCAST_ROWS else self.rows


def materialize_with_count(rows: DataFrame) -> CountedTable:
    materialized, metrics = materialize_measured(rows, size="count(*)")
    return CountedTable(materialized, metrics["size"])


def wrap_rows_in_struct(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Nest each document in a ``row`` struct alongside its ``keys`` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *keys)


def anti_join_null_safe(
    docs: DataFrame, excluded: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return documents whose ``keys`` have no null-safe match in the same-named columns of ``excluded``."""
    keyed = wrap_rows_in_struct(docs, *keys)
    join_keys = keyed.columns[1:]
    return lookup_join(
        keyed,
        materialize_with_count(excluded.select(join_keys).distinct()).join_side,
        join_keys,
        "left_anti",
    ).select("row.*")


def sample_per_label(
    rows: DataFrame, max_per_label: int, kept: Column | None = None
) -> list[Row]:
    """Sample up to ``max_per_label`` distinct (label, text) rows per label, selected and ordered by text hash.

    ``kept`` selects the part of each text to return. Raises ValueError if there are more than ``MAX_LABELS`` labels.
    """
    # Oversample by 50%, since a third of a label's rows may be duplicates.
    rates = materialize_with_count(
        aggregate(rows, ["label"], rate=f"{1.5 * max_per_label}D / count(*)")
    )
    if rates.size > MAX_LABELS:
        raise ValueError(
            f"Found {rates.size} labels, but a classifier takes at most {MAX_LABELS}"
        )
    sampled = (
        lookup_join(rows, rates.join_side, ["label"])
        .withColumn("draw", F.xxhash64("text"))
        .filter("shiftrightunsigned(draw, 11) < rate * pow(2, 53)")
        .select("label", "draw", "text" if kept is None else kept.alias("text"))
        .distinct()
    )
    by_label = defaultdict(list)
    for row in sorted(sampled.take((2 * max_per_label + 50) * rates.size)):
        by_label[row.label].append(row)
    return sorted(
        (row for label_rows in by_label.values() for row in label_rows[:max_per_label]),
        key=lambda row: row.draw,
    )
