"""Company directory and index universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cik_directory(issuers: DataFrame) -> DataFrame:
    """One row per ticker (compared as stored): the CIK of its last directory entry,
    zero-padded to ten digits.  A CIK may serve several tickers."""
    return (issuers.groupBy("ticker")
            .agg(F.max_by("cik", "entry_no").alias("cik"))
            .select("ticker", F.lpad(F.col("cik").cast("string"), 10, "0").alias("cik")))


def member_tickers(index_members: DataFrame) -> DataFrame:
    """The distinct index symbols, rewritten to directory tickers ('.' -> '-')."""
    return (index_members.where(F.col("symbol").isNotNull())
            .select(F.regexp_replace("symbol", r"\.", "-").alias("ticker")).distinct())


def ticker_universe(index_members: DataFrame, directory: DataFrame) -> DataFrame:
    """Index members that have a CIK.

    The directory grows with the number of listed companies, not with the
    data, so Spark's size-checked broadcast normally applies to this join.
    """
    return member_tickers(index_members).join(directory, "ticker", "inner").select("ticker", "cik")
