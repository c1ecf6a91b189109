"""From raw documents to token files: clean, deduplicate, decontaminate, mix, tokenize.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of documents, and
further columns of the input stay as they are.  Null and empty texts have no words, so the first
stage drops them.  Rows repeated whole are one document: all of them stay or go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.llm import contamination, mixing, near_duplicates, quality, token_files
from trailstar.llm.queries import tokenizer_file
from trailstar.session import configure, scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with benchmark passages cut out of their texts."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    clean = contamination.remove_contamination(docs, benchmark)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to 1.5 times as often as those of large ones."""
    return mixing.draw_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the corpus, read back: one row per document with its place in them."""
    return token_files.tokenize_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = configure(spark).read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
