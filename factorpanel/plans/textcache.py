"""The cleaned-text cache and filing scoring, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.text import clean_text, strip_ws
from factorpanel.sources.filings import dedup_text_cache, latest_documents
from factorpanel.sources.tables import TableStore

APPENDED = "text_cache_appended"
#: Documents that are cleaned before their texts are committed.
TEXTS_PER_PART = 100_000


def cache_rows(store: TableStore, landed_cache: DataFrame) -> DataFrame:
    """Every cache row: the landed cache plus the rows appended by earlier runs.

    ``sources`` lists the documents (path and fetched_at) that an appended text was cleaned
    from; it is null for landed texts.
    """
    appended = store.read_or_none(APPENDED)
    rows = landed_cache.select("accession", "text", "seq")
    return rows.withColumn("sources", F.lit(None).cast("array<struct<path:string,fetched_at:timestamp>>")) \
        if appended is None else rows.unionByName(appended, allowMissingColumns=True)


def outdated_texts(rows: DataFrame, resolved: DataFrame, documents: DataFrame) -> DataFrame:
    """(accession, sources, known) of filings whose text must be cleaned.

    These are filings with a document that have no cached text yet (``known`` is false), or
    one cleaned from other documents than the newest fetches of those that count now.
    Landed cache texts are never replaced.  Only paths and fetch times are read.
    """
    held = (rows.groupBy(strip_ws(F.col("accession")).alias("accession"))
            .agg(F.max_by(F.struct("sources"), "seq").alias("held")))
    wanted = resolved.where(F.col("path").isNotNull()).select("accession", "path").distinct()
    newest = documents.groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
    # A filing made under several companies has a document under each.
    current = (wanted.join(newest, "path").groupBy("accession")
               .agg(F.array_sort(F.collect_set(F.struct("path", "fetched_at"))).alias("sources")))
    stale = F.col("held.sources").isNotNull() & (F.col("held.sources") != F.col("sources"))
    return (current.join(held, "accession", "left").where(F.col("held").isNull() | stale)
            .select("accession", "sources", F.col("held").isNotNull().alias("known")))


def refresh_cache(store: TableStore, landed_cache: DataFrame, resolved: DataFrame,
                  documents: DataFrame, max_chars: int = 6000,
                  texts_per_part: int = TEXTS_PER_PART) -> DataFrame:
    """Brings the cleaned-text cache up to date for the resolved kept filings.

    Cached accessions (trimmed) reuse their text, even an empty one; every other filing
    with a landed document is cleaned, and non-empty texts are appended with sequence
    numbers above all existing ones.  A text cleaned by an earlier run is followed by a new
    one when its document was fetched again or a better document has landed; cached rows
    are never rewritten.  Returns (accession, text), deduplicated.

    The documents to clean are set aside once, split into parts, and each part's texts are
    committed before the next part begins.  A run that was stopped leaves whole parts, and
    the next one cleans only what is missing.
    """
    todo = outdated_texts(cache_rows(store, landed_cache), resolved, documents)
    todo = store.write(todo, "text_cache_todo")
    count = todo.count()
    if not count:
        return dedup_text_cache(cache_rows(store, landed_cache)).select("accession", "text")
    parts = -(-count // texts_per_part)
    each = todo.select("accession", "known", "sources", F.explode("sources.path").alias("path"))
    html = latest_documents(documents.join(each.select("path").distinct(), "path", "left_semi"))
    waiting = store.write(each.join(html, "path").withColumn(
        "part", F.pmod(F.xxhash64("accession"), F.lit(parts))), "text_cache_waiting", partition_by=["part"])
    for part in range(parts):
        # Any values above the current maximum will do; they need not be dense.
        max_seq = cache_rows(store, landed_cache).agg(F.max("seq")).first()[0] or 0
        fresh = (waiting.where(F.col("part") == part)
                 .select("accession", "known", "sources", clean_text(F.col("html"), max_chars).alias("text"))
                 .groupBy("accession", "known", "sources").agg(F.min("text").alias("text"))
                 # An empty text is only kept to replace an earlier one.
                 .where((F.length("text") > 0) | F.col("known")))
        store.write(fresh.select("accession", "text", (
            F.lit(max_seq + 1) + F.monotonically_increasing_id()).alias("seq"), "sources"), APPENDED, mode="append")
    return dedup_text_cache(cache_rows(store, landed_cache)).select("accession", "text")


def score_kept_filings(kept: DataFrame, cache: DataFrame, item_codes: DataFrame,
                       lexicon: DataFrame) -> DataFrame:
    """One scored row per kept filing: its cached text when non-empty (source
    'text'), else its item-code words (source 'items'); the scored text is kept
    for the topic model."""
    from factorpanel.operators.text import items_text_table, score_with_lexicon, sentiment_label
    items = items_text_table(kept, item_codes)
    joined = (kept.select("ticker", "accession", "date", "items")
              .join(cache.withColumnRenamed("text", "__cached"), "accession", "left")
              .join(items.withColumnRenamed("text", "__items"), "items", "left"))
    real = F.coalesce(F.length("__cached"), F.lit(0)) > 0
    staged = joined.select(
        "ticker", "date", "items", "accession",
        F.when(real, F.col("__cached")).otherwise(F.col("__items")).alias("scored_text"),
        F.when(real, "text").otherwise("items").alias("score_source"))
    scored = score_with_lexicon(staged, "scored_text", lexicon, "sentiment_score")
    return scored.select("ticker", "date", "items", "accession",
                         sentiment_label(F.col("sentiment_score")).alias("sentiment_label"),
                         "sentiment_score", "score_source", "scored_text")
