"""The corpus operations over a folder of tables, each as a function of (spark, source_dir).

``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding) are Parquet tables. Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from factorpanel.llm import (
    bytepairs, codebooks, html_text, infill, jaccard, licenses, packing, pieces, quality, repeats, topk, toxicity, warc,
)
from factorpanel.llm.storage import stored
from factorpanel.sources.tables import read_table

#: Rows whose hash leaves this remainder are never learned from, and measure the accuracy.
HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 = 2"
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.license_notices(read_table(spark, source_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes that each document keeps once 100-byte strings that start earlier are cut."""
    docs = read_table(spark, source_dir, "documents")
    return repeats.remove_repeats(docs, with_text=False).drop("kept_text")


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens."""
    docs = read_table(spark, source_dir, "documents")
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False).drop("ids")


def sentencepiece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return pieces.encode(read_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def ngram_jaccard_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of each document, by 5-word shingles and a similarity of 0.8."""
    return jaccard.near_duplicates(read_table(spark, source_dir, "documents"))


def html_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extract_text(read_table(spark, source_dir, "pages"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether the quality rules keep it."""
    return quality.quality(read_table(spark, source_dir, "documents"))


def warc_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages as WARC records, as read back from the archives written."""
    return warc.archived(read_table(spark, source_dir, "pages")).drop("url")


def toxicity_machine(spark: SparkSession, source_dir: str) -> toxicity.Machine:
    """The machine learned from the labels that aren't held out."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    return toxicity.train(*toxicity.labelled_sample(docs, labels, f"NOT ({HELD_OUT})"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, and whether its label was held out."""
    scored = toxicity.toxicity(read_table(spark, source_dir, "documents"), toxicity_machine(spark, source_dir))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return topk.top_k(read_table(spark, source_dir, "embeddings"), "vec_id % 50 = 0")


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document rewritten for filling in the middle, and of the text restored from that."""
    filled = infill.fill_in_middle(read_table(spark, source_dir, "documents"))
    return infill.restore(filled).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 16-byte code of each vector, its error and that of all vectors with its label."""
    coded, books = codebooks.compress(read_table(spark, source_dir, "embeddings"), ["vec_id", "label"])
    coded = stored(coded, "codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def bytepair_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bytepairs.decode(bytepairs.encode(read_table(spark, source_dir, "documents"), ranks), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(written, 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))
