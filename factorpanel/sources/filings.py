"""Filing lists, their main documents and the cleaned-text cache.

Filing lists are the largest landed table, and one structured-note issuer can
own a large share of it.  Filters run first (they reach the Parquet scan),
exact copies are removed by a partial hash aggregate, and the
per-ticker numbering uses bucketed positions (by filing month) so the hot
issuer is spread over many tasks.  Capping uses a row-number limit, which
Spark evaluates as a partial top-n before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.text import clean_text, strip_ws
from factorpanel.operators.ordering import bucketed_position

KEPT_COLUMNS = ["ticker", "cik", "accession", "date", "items", "primary_document",
                "accepted_at"]


def qualifying_8k(filings: DataFrame, universe: DataFrame, min_year: int = 2010) -> DataFrame:
    """Each universe ticker's 8-K filings (form exactly '8-K') from ``min_year`` on, without numbers."""
    year = F.expr("try_cast(substring(filing_date, 1, 4) as int)")
    # Rows equal in (cik, accession) are copies, so a distinct over the kept columns
    # removes them with a hash aggregate that combines partially before the shuffle.
    picked = (filings
              .select("accession", "cik", "form", "filing_date", "accepted_at", "items",
                      "primary_document")
              .where((F.col("form") == "8-K") & (year >= min_year))
              .drop("form").distinct())
    tickers = universe.select("ticker", F.col("cik").cast("long").alias("cik"))
    return picked.join(tickers, "cik").select(
        "ticker", "cik", F.coalesce("accession", F.lit("")).alias("accession"),
        F.try_to_date("filing_date").alias("date"),
        F.coalesce("items", F.lit("")).alias("items"),
        F.coalesce("primary_document", F.lit("")).alias("primary_document"),
        "accepted_at")


def recent_8k_filings(filings: DataFrame, universe: DataFrame, min_year: int = 2010) -> DataFrame:
    """Each universe ticker's 8-K filings (form exactly '8-K') from ``min_year`` on,
    numbered from 1 by accepted_at then accession, newest first.  Tickers that
    share a CIK share its filings."""
    kept = qualifying_8k(filings, universe, min_year)
    order = [F.col("accepted_at").desc(), F.col("accession").desc()]
    return bucketed_position(kept, ["ticker"], order,
                             F.date_trunc("month", "accepted_at"), "pos",
                             descending=True).withColumn("pos", F.col("pos").cast("int"))


def cap_filings(filings: DataFrame, universe: DataFrame, n: int = 60,
                min_year: int = 2010) -> DataFrame:
    """The ``n`` newest qualifying 8-K filings of each ticker, numbered as in
    ``recent_8k_filings``.  The filter on a row number becomes a per-partition
    top-n ahead of the shuffle, so the hot filer ships only n rows per task."""
    kept = qualifying_8k(filings, universe, min_year)
    w = Window.partitionBy("ticker").orderBy(F.col("accepted_at").desc(),
                                             F.col("accession").desc())
    return (kept.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
            .withColumn("pos", F.col("pos").cast("int")))


def document_path(cik, accession, name):
    return F.concat_ws("/", cik.cast("long").cast("string"),
                       F.regexp_replace(accession, "-", ""), name)


def resolve_documents(kept: DataFrame, filing_index: DataFrame,
                      documents: DataFrame) -> DataFrame:
    """The landed main document of each kept filing: the primary document if landed,
    else the first index entry of type 8-K or 8-K/A or with sequence '1', if
    landed; else null.  Empty accession or primary document gives null.

    Only the document paths are read (the HTML column is pruned), and each
    index row is reduced to its first matching entry before the join.
    """
    landed = documents.select("path").distinct()
    first_entry = filing_index.select(
        F.col("accession").alias("__acc"),
        F.get(F.filter("documents", lambda d: d["type"].isin("8-K", "8-K/A") |
                       (d["sequence"] == "1")), 0)["name"].alias("__index_name"))
    usable = (F.col("accession") != "") & (F.col("primary_document") != "")
    staged = (kept.select("ticker", "cik", "accession", "primary_document")
              .withColumn("__primary", F.when(usable, document_path(
                  F.col("cik"), F.col("accession"), F.col("primary_document"))))
              .join(first_entry, F.col("accession") == F.col("__acc"), "left")
              .withColumn("__index", F.when(usable & F.col("__index_name").isNotNull(),
                                            document_path(F.col("cik"), F.col("accession"),
                                                          F.col("__index_name")))))
    p = landed.select(F.col("path").alias("__p1"))
    i = landed.select(F.col("path").alias("__p2"))
    joined = (staged.join(p, F.col("__primary") == F.col("__p1"), "left")
              .join(i, F.col("__index") == F.col("__p2"), "left"))
    return joined.select(
        "ticker", "accession",
        F.coalesce("__p1", "__p2").alias("path"),
        F.when(F.col("__p1").isNotNull(), "primary")
         .when(F.col("__p2").isNotNull(), "index").alias("source"))


def latest_documents(documents: DataFrame) -> DataFrame:
    """One row per path with the HTML of its latest fetch."""
    return documents.groupBy("path").agg(F.max_by("html", "fetched_at").alias("html"))


def clean_documents(documents: DataFrame, max_chars: int = 6000) -> DataFrame:
    """(path, text): the latest fetch of each path, cleaned."""
    return latest_documents(documents).select("path", clean_text(F.col("html"), max_chars)
                                              .alias("text"))


def dedup_text_cache(cache: DataFrame) -> DataFrame:
    """One row per accession trimmed of white space, the text of the largest seq
    winning; empty texts kept.  A partial aggregate, so repeated accessions
    never meet in one task whole."""
    return (cache.select(strip_ws(F.col("accession")).alias("accession"), "text", "seq")
            .groupBy("accession").agg(F.max_by("text", "seq").alias("text"),
                                      F.max("seq").alias("seq")))
