"""Runnable jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.llm import (contamination, fill_in_middle, hard_negatives, mixing, near_duplicates,
                           quality, repeated_strings, secret_scan, sharding, token_files, toxicity,
                           url_rules, warc)
from trailstar.session import configure

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return repeated_strings.remove_repeated_strings(_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of each document."""
    return token_files.tokenize_documents(_table(spark, folder, "documents"), tokenizer_file())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes with equal texts together."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """WARC archives of all pages, read back."""
    return warc.archive_pages(_table(spark, folder, "pages")).drop("url")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the default rules allow or block each page's URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"),
                                url_rules.rules_table(spark, url_rules.DEFAULT_RULES))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of a document when sources are mixed to flatter weights."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "source", "mix_weight", "mix_pass", "mix_block", "mix_order")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.find_contamination(_table(spark, folder, "documents"),
                                            _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_measures(_table(spark, folder, "documents"))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut for filling in its middle, and digests of the result.

    ``restored_sha256`` is that of the text rebuilt from the result alone.
    """
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    form, output = F.col("fim_form"), F.col("fim_text")
    return cut.select(
        "doc_id", F.col("fim_units").alias("n"), form.alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"), F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(form, output).cast("binary"), 256)
        .alias("restored_sha256"))


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    configure(vectors.sparkSession)
    return hard_negatives.mine_hard_negatives(vectors)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
