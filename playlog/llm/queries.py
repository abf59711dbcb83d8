"""Queries that run the corpus operators with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import (
    decontamination,
    host_rules,
    language,
    near_duplicates,
    packing,
    personal_data,
    resampling,
    secret_scan,
    sharding,
    toxicity,
)
from playlog.llm.corpus import (
    materialize_with_count,
    in_fold,
    read_corpus_table,
    text_or_empty,
)
from playlog.llm.spans import digest
from playlog.llm.tokenizing import resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir)).drop(
        "text_key"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document-level and host-level filter results."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        "base_failed",
        "kept",
        "style_failed",
        "host",
        "host_failure_rate",
        "host_verdict",
    )
    return host_rules.evaluate_documents(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, with a summary of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token IDs."""
    chunks = packing.pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), content=F.crc32
    )
    return chunks.withColumnRenamed("content", "ids_crc32")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents as chunks packed into 2,048-token training sequences."""
    return packing_plan(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credential spans detected in each document."""
    return digest(
        secret_scan.find_secrets(_read_documents(spark, data_dir)),
        list(secret_scan.BASE_KINDS),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, co-locating duplicate texts where capacity allows."""
    return sharding.shard_documents(
        _read_documents(spark, data_dir), content=F.crc32(text_or_empty())
    ).selectExpr(
        "doc_id",
        "size",
        "content AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans detected in each document."""
    return digest(
        personal_data.find_personal_data(_read_documents(spark, data_dir)),
        list(personal_data.BASE_KINDS),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the documents labelled high quality, and whether it is sampled.

    The sampling fraction is the proportion of labels that are high quality, or 1 if there are no labels.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    high_quality_ids = materialize_with_count(
        labels.filter("quality = 1").select("doc_id").distinct()
    )
    log_ratios = resampling.fit_log_ratios(
        docs.join(high_quality_ids.join_side, "doc_id", "left_semi"), docs
    )
    return resampling.resample(
        docs,
        log_ratios,
        labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()[0],
    )
