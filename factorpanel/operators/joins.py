"""Panel joins: the backward as-of join, sectors, thin-date pruning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.config import SENTIMENT_COLUMNS, TOPIC_COLUMNS
from factorpanel.operators.panel import fill_defaults


def asof_join(left: DataFrame, right: DataFrame, by: str | Sequence[str], left_on: str,
              right_on: str, right_cols: Sequence[str] | None = None,
              forward: bool = False) -> DataFrame:
    """Backward as-of join: each left row gets the whole right row of the same key
    with the largest ``right_on`` not after ``left_on``; no tolerance.  With
    ``forward`` it is the one with the smallest ``right_on`` not before ``left_on``.

    Both sides are unioned and scanned once in time order per key; the latest
    right row so far is carried forward with ``last(..., ignorenulls)`` over a
    struct, so nulls inside the row are kept and never filled from older rows.
    One shuffle by key, no range join, no row explosion.  At equal times the
    right row sorts first, making the match inclusive.

    The report date used by default is the period end, which precedes the day
    a report was actually filed; pass an availability date as ``right_on`` to
    avoid looking ahead.
    """
    by = [by] if isinstance(by, str) else list(by)
    right_cols = list(right_cols) if right_cols is not None else [
        c for c in right.columns if c not in by]
    left_cols = [c for c in left.columns if c not in by]
    payload = F.struct(*[F.col(c) for c in right_cols])
    lhs = left.select(*by, F.col(left_on).alias("__t"), F.lit(1).alias("__side"),
                      F.struct(*[F.col(c) for c in left_cols]).alias("__l"),
                      F.lit(None).cast(right.select(payload.alias("p")).schema["p"].dataType)
                      .alias("__r"))
    rhs = right.select(*by, F.col(right_on).alias("__t"), F.lit(0).alias("__side"),
                       F.lit(None).cast(left.select(F.struct(*[F.col(c) for c in left_cols])
                                                    .alias("p")).schema["p"].dataType)
                       .alias("__l"),
                       payload.alias("__r"))
    w = (Window.partitionBy(*by).orderBy(F.desc("__t") if forward else F.asc("__t"), "__side")
         .rowsBetween(Window.unboundedPreceding, 0))
    scanned = (lhs.unionByName(rhs)
               .withColumn("__m", F.last("__r", ignorenulls=True).over(w))
               .where(F.col("__side") == 1))
    return scanned.select(*by, *[F.col(f"__l.{c}").alias(c) for c in left_cols],
                          *[F.col(f"__m.{c}").alias(c) for c in right_cols])


SENTIMENT_DEFAULTS: dict[str, float] = {
    **{c: 0.0 for c in SENTIMENT_COLUMNS}, "sentiment_bullish": 0.5, "sentiment_bearish": 0.5,
    **{c: 0.0 for c in TOPIC_COLUMNS}}


def attach_sentiment(panel: DataFrame, quarterly: DataFrame | None,
                     defaults: Mapping[str, float] = SENTIMENT_DEFAULTS,
                     by: str = "ticker", time: str = "date") -> DataFrame:
    """As-of join of the quarterly sentiment and topic columns, dated at quarter start
    (so a month sees its whole quarter).  Unmatched values take neutral
    defaults; without a sentiment table every column is 0."""
    cols = list(defaults)
    if quarterly is None:
        return panel.withColumns({c: F.lit(0.0) for c in cols})
    right = quarterly.select(by, F.col(time).alias("__qdate"), *cols)
    joined = asof_join(panel, right, by, time, "__qdate", cols)
    return fill_defaults(joined, dict(defaults))


def attach_sector(panel: DataFrame, sectors: DataFrame, sector: str = "sector") -> DataFrame:
    """Inner join on the exact ticker; rows of tickers without a (non-null) sector drop.

    The sector table has one row per ticker, so the optimizer broadcasts it
    when it is under the broadcast threshold and shuffles otherwise.
    """
    if sector not in sectors.columns and "Sector" in sectors.columns:
        sectors = sectors.withColumnRenamed("Sector", sector)
    known = sectors.select("ticker", sector).where(F.col(sector).isNotNull())
    return panel.join(known, "ticker", "inner")


def drop_thin_dates(df: DataFrame, min_count: int = 80, time: str = "date") -> DataFrame:
    """Keeps the rows of dates that have at least ``min_count`` rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy(time))
    return df.withColumn("__n", n).where(F.col("__n") >= min_count).drop("__n")
