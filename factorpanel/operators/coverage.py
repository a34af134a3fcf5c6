"""Which index members the newest month can rank, and what the others lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_coverage(members: DataFrame, universe: DataFrame, monthly: DataFrame, reports: DataFrame,
                     sectors: DataFrame, floor: float = 300_000_000.0) -> DataFrame:
    """The first requirement that each member fails on the latest month end.

    ``members`` and ``universe`` have ticker, ``monthly`` ticker, date and close, ``reports``
    ticker, report_date and shares_outstanding, ``sectors`` ticker and sector.  status is the
    first that applies: no_cik (not in the universe), no_price (no close on the date),
    no_report (none ended by then), no_shares (the latest one has no share count), small_cap
    (market cap not above ``floor``), no_sector, else ranked.  market_cap is null for no_cik
    and where the close or the shares are missing.

    Every input is reduced to one row per ticker before it is joined.
    """
    date = F.lit(monthly.agg(F.max("date")).first()[0]).cast("date")
    known = universe.select("ticker", F.lit(True).alias("__known")).distinct()
    priced = monthly.where(F.col("date") == date).groupBy("ticker").agg(F.max("close").alias("__close"))
    latest = reports.where(F.col("report_date") <= date).groupBy("ticker").agg(
        F.max("report_date").alias("__report"), F.max_by("shares_outstanding", "report_date").alias("__shares"))
    placed = sectors.where(F.col("sector").isNotNull()).select("ticker", F.lit(True).alias("__placed")).distinct()
    joined = members.select("ticker").distinct()
    for found in (known, priced, latest, placed):
        joined = joined.join(found, "ticker", "left")
    cap = F.when(F.col("__known"), F.col("__close") * F.col("__shares"))
    status = (F.when(F.col("__known").isNull(), "no_cik").when(F.col("__close").isNull(), "no_price")
              .when(F.col("__report").isNull(), "no_report").when(F.col("__shares").isNull(), "no_shares")
              .when(~(cap > floor), "small_cap").when(F.col("__placed").isNull(), "no_sector").otherwise("ranked"))
    return joined.select("ticker", date.alias("date"), status.alias("status"), cap.alias("market_cap"))
