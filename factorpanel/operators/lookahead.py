"""How much of a monthly panel rests on data that wasn't public on its date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.joins import asof_join


def lookahead_audit(panel: DataFrame, points: DataFrame, filings: DataFrame, members: DataFrame) -> DataFrame:
    """Per date of ``panel`` (ticker, date, report_date): its rows, and those that look ahead.

    early_reports: no revenue point of the row's report was filed by the date, by
    ``points`` (ticker, field, end, val, filed).  early_sentiment: the quarter that the
    row's sentiment comes from holds a later filing, by ``filings`` (ticker, date).
    early_members: the ticker joined the index later, by ``members`` (ticker,
    date_added).  clean counts the rows without any of these.
    """
    filed = points.where((F.col("field") == "revenue") & F.col("val").isNotNull()).groupBy(
        "ticker", F.try_to_date("end").alias("report_date")).agg(F.min(F.try_to_date("filed")).alias("__filed"))
    joined = members.groupBy("ticker").agg(F.min("date_added").alias("__joined"))
    quarters = filings.where(F.col("date").isNotNull()).groupBy(
        "ticker", F.trunc("date", "quarter").alias("__quarter")).agg(F.max("date").alias("__last"))
    rows = asof_join(panel.select("ticker", "date", "report_date"), quarters, "ticker", "date", "__quarter", ["__last"])
    rows = rows.join(filed, ["ticker", "report_date"], "left").join(joined, "ticker", "left")
    early = {"early_reports": F.coalesce(F.col("__filed") > F.col("date"), F.lit(True)),
             "early_sentiment": F.coalesce(F.col("__last") > F.col("date"), F.lit(False)),
             "early_members": F.coalesce(F.col("__joined") > F.col("date"), F.lit(False))}
    rows = rows.select("date", *[c.alias(name) for name, c in early.items()])
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(c) for c in early],
        F.count_if(~F.greatest(*early)).alias("clean"))
