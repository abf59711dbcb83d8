"""Export a table as JSON documents in size-limited Parquet files."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.storage.publication import Publication

TARGET_FILE_BYTES = 100_000_000
SIZE_TOLERANCE = 1.1
# Adjacent documents usually share a prefix. Parquet v2 delta encoding stores only the suffixes, and Zstandard
# compresses the remaining repetition within each page.
PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.page.size": 8 * 2**20,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
}
INITIAL_ROW_BYTES_ESTIMATE = 10


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in a single ``json_data`` column, preserving column order and nulls."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json_data")
    )


def export_json(
    df: DataFrame, target: Publication, name: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Replace the export ``name`` with ``df`` as JSON documents, and return the published table.

    Spark caps files by row count, and the compressed row size is only known after writing. The files are therefore
    measured, and the row size is saved for the next export. If a file is too large, the documents are immediately
    rewritten into smaller files. Only the final files are published to ``target.path(name)``.
    """
    row_bytes = target.notes(name).get("row_bytes", INITIAL_ROW_BYTES_ESTIMATE)
    documents = to_json_documents(df)
    with target.drafts() as staging_dir:
        for attempt in count():
            staging_path = f"{staging_dir}/{attempt}"
            rows_per_file = max(1, int(file_bytes / row_bytes))
            documents.write.options(
                maxRecordsPerFile=rows_per_file, **PARQUET_OPTIONS
            ).parquet(staging_path)
            documents = target.spark.read.schema(documents.schema).parquet(staging_path)
            measured_row_bytes, is_oversized = _measure_files(
                documents, file_bytes, rows_per_file
            )
            row_bytes = measured_row_bytes or row_bytes
            if not is_oversized:
                break
        target.promote(staging_path, name, row_bytes=row_bytes)
    return target.read(name)


def _measure_files(
    documents: DataFrame, file_bytes: int, rows_per_file: int
) -> tuple[float | None, bool | None]:
    """Return the largest per-file mean row size and whether any file is oversized.

    Small remainder files and single-row files are ignored.
    """
    file_stats = documents.groupBy("_metadata.file_path", "_metadata.file_size").count()
    files = file_stats.filter(
        f"count > 1 AND (file_size > {file_bytes // 10} OR count = {rows_per_file})"
    )
    return tuple(
        files.selectExpr(
            "max(file_size / count)", f"max(file_size) > {file_bytes * SIZE_TOLERANCE}"
        ).first()
    )
