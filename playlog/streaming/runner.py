"""Read landed files as a stream and commit each micro-batch to the warehouse exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playlog import settings
from playlog.schemas import TABLE_SCHEMAS
from playlog.session import clone_session, create_literal_df
from playlog.sources.tables import read_table
from playlog.storage.scratch import scratch_path, short_lived_scratch
from playlog.storage.warehouse import Transaction, Warehouse

REPLAY_BATCHES = 3
READER_GRACE_SECONDS = 3600


def read_landing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    # By default Spark skips files whose modification time is a week behind the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as several micro-batches in arbitrary order, to backfill a streaming job."""
    landing_dir = scratch_path(spark, "landing")
    df = read_table(spark, data_dir, table)
    batched_df = df.selectExpr(
        "*", f"pmod(hash(monotonically_increasing_id()), {num_batches}) AS delivery"
    )
    batched_df.write.partitionBy("delivery").parquet(landing_dir)
    num_files = (
        spark.read.schema(df.schema)
        .parquet(landing_dir)
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    # Cap the shuffle partitions: each has a state store that commits in every batch, and they are never coalesced.
    num_partitions = min(
        settings.get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, num_files),
    )
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return read_landing_stream(
        session, landing_dir, table, math.ceil(num_files / num_batches)
    )


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``apply_batch``. Aggregations emit only the updated groups.

    The batch ID is committed atomically with the batch's changes. If the job stops between that commit and
    Spark's own, the redelivered batch is detected and skipped. Versions superseded by this run are deleted
    after a grace period that lets their readers finish.
    """
    progress_key = f"stream:{job_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(
            warehouse.spark
        ), warehouse.transaction() as transaction:
            if batch_id > warehouse.state(progress_key, -1):
                apply_batch(transaction, batch)
                transaction.set_state(progress_key, batch_id)
            else:
                # Spark's state stores only advance when the batch is computed.
                batch.write.format("noop").mode("append").save()
        warehouse.reclaim(READER_GRACE_SECONDS)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/_streams/{job_name}")


def build_upsert_writer(
    stream: DataFrame, warehouse: Warehouse, table: str, keys: list[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into ``table`` on ``keys``."""
    ensure_table_exists(warehouse, table, stream.schema)
    return build_warehouse_writer(
        stream,
        warehouse,
        table,
        lambda transaction, batch: transaction.merge(table, batch, keys),
    )


def ensure_table_exists(
    warehouse: Warehouse, table: str, schema: StructType | str
) -> None:
    """Create an empty table if it is missing, so that it can be read before the job's first batch."""
    if table not in warehouse.tables():
        warehouse.replace(table, create_literal_df(warehouse.spark, [], schema))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
