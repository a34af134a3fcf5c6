"""Company reports as they were known at each month end.

A fact has two dates: the end of the period it describes and the day it was filed. Joining
reports on the period end alone shows them weeks before anyone could read them, and shows
restated figures instead of the first ones. Here each period end has a version per month in
which something about it was filed, and a version holds until the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_versions(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each state of each period end: (ticker, end, since, until) and a struct per field.

    ``points`` has ticker, field, end, filed, pos and val.  A version is known from the
    month ``since`` to the one before ``until`` (null for the last version), both given
    by their first day.  A field holds (filed, pos, val) of the point filed last by then,
    the highest pos among equals, or null.  Points without a readable end or filing day
    never count.
    """
    dated = points.select("ticker", "field", F.try_to_date(F.col("end")).alias("end"),
                          F.try_to_date(F.col("filed")).alias("filed"), "pos",
                          F.col("val").cast("double").alias("val"))
    since = F.trunc(F.greatest("end", "filed"), "month")
    point = F.struct("filed", "pos", "val")
    # All steps are per ticker, whose reports are few, so one shuffle serves them.
    filed = (dated.where(F.col("end").isNotNull() & F.col("filed").isNotNull())
             .repartition("ticker").groupBy("ticker", "end", since.alias("since"))
             .agg(*[F.max(F.when(F.col("field") == f, point)).alias(f) for f in fields]))
    series = Window.partitionBy("ticker", "end").orderBy("since")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    return filed.select("ticker", "end", "since", F.lead("since").over(series).alias("until"),
                        *[F.max(f).over(so_far).alias(f) for f in fields])


def financials_as_known(months: DataFrame, points: DataFrame, fields: Sequence[str],
                        required: str = "revenue") -> DataFrame:
    """Each row of ``months`` (ticker, date; month ends) with the latest report known by then.

    The latest report is the latest period end with a value of ``required``.  Its date
    becomes report_date, the filing day of that value filed_date, and the fields take
    their values as known at the month end, null where none was.  Without such a report
    all are null.  Points filed after a month end never change its row.
    """
    first, last = months.agg(F.trunc(F.min("date"), "month"), F.trunc(F.max("date"), "month")).first()
    # Each version is listed for the months in which it held; the table grows with the
    # number of tickers, not with the length of their price series.
    start = F.greatest("since", F.lit(first).cast("date"))
    stop = F.least(F.add_months("until", -1), F.lit(last).cast("date"))
    held = F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 month")))
    known = (report_versions(points, fields).where(F.col(f"{required}.val").isNotNull())
             .select("ticker", F.explode(held).alias("month"), F.struct("end", *fields).alias("report"))
             .groupBy("ticker", F.last_day("month").alias("date"))
             .agg(F.max_by("report", "report.end").alias("report")))
    return months.select("ticker", "date").join(known, ["ticker", "date"], "left").select(
        "ticker", "date", F.col("report.end").alias("report_date"),
        F.col(f"report.{required}.filed").alias("filed_date"),
        *[F.col(f"report.{f}.val").alias(f) for f in fields])
