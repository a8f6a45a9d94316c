"""Ready-to-run corpus jobs over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (alignment, byte_bpe, decontamination, language_id, line_dedup, quality, repeats, sharding,
                           simhash, token_counts)
from clickmart.sources.tables import read_table

SHARDS = 24
CONTEXT_TOKENS = 4096


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by id, is kept out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = language_id.sample_labelled(docs.where(~held_out), "text", "lang")
    return (language_id.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), language_id.train(samples))
            .select("doc_id", "held_out", "lang_pred", "score"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")])


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in a uniform random order with equal shard sizes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), keep_ids=False)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), CONTEXT_TOKENS)


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that occurred before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_passages(docs, removed="removed_lines")


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return alignment.align_documents(read_table(spark, tables_dir, "documents"), keep_groups=False)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is long strings that occur elsewhere too, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
