"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All stages except the
last preserve their input columns, including extra columns of any name. Every stage accepts an empty DataFrame and
processes texts of any length without truncation.

``run`` returns only the packing plan. ``build_sequences``, which backs this module's CLI, writes the token
sequences and is resumable.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from playlog.llm.corpus import fingerprint_files, read_corpus_table
from playlog.llm.decontamination import drop_contaminated
from playlog.llm.host_rules import drop_rejected
from playlog.llm.near_duplicates import drop_near_duplicates
from playlog.llm.packing import assemble_sequences, pack_documents
from playlog.llm.queries import TOKENIZER, packing_plan
from playlog.llm.secret_scan import redact_secrets
from playlog.llm.tokenizing import resolve_tokenizer_path
from playlog.session import build_session
from playlog.storage.publication import Publication
from playlog.storage.scratch import scratch_path, short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail quality or host-level rules, including null and empty texts. Null sources have no host."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark word 10-gram or an entire shorter item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders. Keeps all rows; null texts and texts without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a position in a sequence. A null or empty text yields only its end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in shared storage.

    A stage's intermediate tables are deleted once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def build_sequences(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, int]:
    """Write each stage's output to ``<name>.parquet`` in ``output_dir`` and return the row count per table.

    Packing produces two tables: ``pieces``, with each piece's document and token ids, and the training
    ``sequences``. Each table is published atomically. Tables already built from the same input files are skipped,
    so an interrupted build resumes at the unfinished stage.
    """
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    stages = [
        *STAGES[:-1],
        ("pieces", lambda spark, docs, data_dir: pack_documents(docs, tokenizer_path)),
        ("sequences", lambda spark, pieces, data_dir: assemble_sequences(pieces)),
    ]
    df = read_corpus_table(spark, data_dir, "documents")
    fingerprints = [
        fingerprint_files(df),
        fingerprint_files(read_corpus_table(spark, data_dir, "benchmark")),
    ]
    output = Publication(spark, output_dir)
    row_counts = {}
    for name, stage in stages:
        if output.notes(name).get("inputs") != fingerprints:
            with short_lived_scratch(spark):
                output.replace({name: stage(spark, df, data_dir)}, inputs=fingerprints)
        df = output.read(name)
        row_counts[name] = df.count()
    return row_counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where each stage's table goes; name it again to resume",
    )
    args = parser.parse_args(argv)
    for name, row_count in build_sequences(
        build_session(), args.data, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
