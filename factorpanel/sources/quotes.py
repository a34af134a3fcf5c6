"""Daily quote deliveries: merging deliveries into prices, and wide quote frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ["ticker", "date", "close", "volume"]


def latest_deliveries(quotes: DataFrame) -> DataFrame:
    """Per (ticker, trade_date) the winning delivery, usable or not.

    The latest ``loaded_at`` wins; among equal ``loaded_at`` a usable close
    (non-null, non-NaN) beats an unusable one, then the larger close.  The
    winner is a ``max`` over a struct, which Spark aggregates partially on the
    map side, so a ticker with a flood of re-deliveries never lands in one
    task whole.  Columns: ticker, date, loaded_at, usable, close, volume.
    """
    usable = F.col("close").isNotNull() & ~F.isnan("close")
    best = F.max(F.struct(
        F.col("loaded_at"), usable.alias("usable"),
        F.when(usable, F.col("close")).alias("close"), F.col("volume")))
    return (quotes.groupBy("ticker", F.col("trade_date").alias("date"))
            .agg(best.alias("w"))
            .select("ticker", "date", "w.loaded_at", "w.usable", "w.close", "w.volume"))


def merge_deliveries(state: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merges winners of new deliveries into a stored winner table.

    The state keeps unusable winners too, so a later delivery without a
    usable close removes a price instead of letting an older one stand in.
    Merging is a max, hence idempotent and independent of arrival order.
    """
    fresh = latest_deliveries(deliveries)
    if state is None:
        return fresh
    both = state.select(*fresh.columns).unionByName(fresh)
    best = F.max(F.struct("loaded_at", "usable", "close", "volume"))
    return (both.groupBy("ticker", "date").agg(best.alias("w"))
            .select("ticker", "date", "w.loaded_at", "w.usable", "w.close", "w.volume"))


def usable_prices(state: DataFrame) -> DataFrame:
    """The price rows of a winner table: pairs whose winning close is usable."""
    return state.where("usable").select(*PRICE_COLUMNS)


def unpivot_prices(wide: DataFrame, tickers: Sequence[str], ts: str = "ts",
                   zone: str = "America/New_York") -> DataFrame:
    """Wide quotes -> (ticker, date, close, volume).

    Tickers without columns are skipped; rows with a null close drop; the date
    is the timestamp's calendar day in the exchange's zone.
    """
    present = [t for t in tickers if f"{t}_close" in wide.columns]
    if not present:
        return wide.sparkSession.createDataFrame(
            [], "ticker string, date date, close double, volume bigint")
    vol = {t: (F.col(f"{t}_volume") if f"{t}_volume" in wide.columns
               else F.lit(None)).cast("bigint") for t in present}
    stacked = wide.select(ts, F.explode(F.array(*[
        F.struct(F.lit(t).alias("ticker"), F.col(f"{t}_close").cast("double").alias("close"),
                 vol[t].alias("volume")) for t in present])).alias("q"))
    return (stacked.where(F.col("q.close").isNotNull())
            .select("q.ticker", F.to_date(F.from_utc_timestamp(ts, zone)).alias("date"),
                    "q.close", "q.volume"))
