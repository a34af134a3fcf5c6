"""A training corpus from raw documents: filter, deduplicate, and pack.

Each stage is a function of (spark, docs, source_dir) and works on all rows that the
stage before it kept. ``run`` writes each result as Parquet to the folder that the
cluster shares and reads it back as the next stage's input. All stages but the last
return the columns of their input. Rows with a null doc_id are judged by their text and
never count as duplicates; rows that repeat an id and its text stay or go together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from factorpanel.llm import jaccard, packing, quality, queries, repeats, toxicity
from factorpanel.llm.storage import rows_with, stored
from factorpanel.sources.tables import read_table


def _passing(docs: DataFrame, passed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` whose text is among those that ``passed`` returns.

    ``passed`` judges each text by itself, so a 64-bit hash of the text stands for it: ids can
    be null or repeated, and numbering the rows would take a stored copy of them all.
    """
    kept = passed(docs.select(F.xxhash64("text").alias("doc_id"), "text"))
    rows = docs.withColumn("text_hash", F.xxhash64("text"))
    return rows_with(rows, kept.select(F.col("doc_id").alias("text_hash")), "text_hash").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return _passing(docs, lambda texts: quality.quality(texts).where("kept"))


def toxic_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops toxic documents."""
    machine = queries.toxicity_machine(spark, source_dir)
    return _passing(docs, lambda texts: toxicity.toxicity(texts, machine).where(F.col("score") < queries.TOXIC_FROM))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate component."""
    first = rows_with(docs, jaccard.near_duplicates(docs).where("doc_id = component_id"))
    return first.union(docs.where("doc_id IS NULL"))


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that also stand in an earlier document; one of which nothing is left goes."""
    cut = repeats.remove_repeats(docs, with_row=True).where("kept_text != ''").select(
        "row.*", F.col("kept_text").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, as pieces placed in sequences of 2048 tokens."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxic documents", toxic_documents),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
