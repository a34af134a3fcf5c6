"""Per-ticker time-series operators.

All of them run over ``Window.partitionBy(by).orderBy(time)``: one shuffle by
ticker, after which every window of a stage reuses the same partitioning.  A
ticker's history is bounded by its trading days, so no window group grows
with the number of tickers.  Offsets count rows, not calendar days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.config import MOMENTUM_LAGS
from factorpanel.functions.arith import safe_div


def _series(by: str | Sequence[str], time: str):
    by = [by] if isinstance(by, str) else list(by)
    return Window.partitionBy(*by).orderBy(time)


def momentum(prices: DataFrame, lags: Mapping[str, int] = MOMENTUM_LAGS,
             by: str = "ticker", time: str = "date", value: str = "close") -> DataFrame:
    """``name = value / value n rows earlier - 1`` for each (name, n); null without such a row."""
    w = _series(by, time)
    return prices.withColumns({
        name: safe_div(F.col(value), F.lag(value, n).over(w)) - 1
        for name, n in lags.items()})


def rolling_volatility(df: DataFrame, value: str = "return", out: str = "vol",
                       window: int = 126, min_periods: int = 20,
                       by: str = "ticker", time: str = "date") -> DataFrame:
    """Trailing sample standard deviation over the current and ``window - 1`` earlier
    rows; null under ``min_periods`` non-null values.  Not annualised."""
    w = _series(by, time).rowsBetween(-(window - 1), 0)
    return df.withColumn(out, F.when(F.count(value).over(w) >= min_periods,
                                     F.stddev_samp(value).over(w)))


def forward_fill(df: DataFrame, cols: Sequence[str], by: str = "ticker",
                 time: str = "date") -> DataFrame:
    """Each null takes the latest earlier non-null value of the same series."""
    w = _series(by, time).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def yoy_growth(fin: DataFrame, columns: Mapping[str, str] | None = None, periods: int = 4,
               ffill: bool = True, by: str = "ticker", time: str = "report_date") -> DataFrame:
    """``out = x / x periods rows earlier - 1`` on forward-filled values.

    Filings are quarterly reports, usually three a year, so ``periods`` rows
    back is not always a calendar year; negative bases are not special-cased.
    """
    columns = columns or {"revenue_yoy": "revenue", "income_yoy": "net_income",
                          "asset_growth": "total_assets"}
    w = _series(by, time)
    fill_w = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = {src: (F.last(src, ignorenulls=True).over(fill_w) if ffill else F.col(src))
              for src in set(columns.values())}
    staged = fin.withColumns({f"__ff_{s}": e for s, e in filled.items()})
    out = staged.withColumns({
        name: safe_div(F.col(f"__ff_{src}"), F.lag(f"__ff_{src}", periods).over(w)) - 1
        for name, src in columns.items()})
    return out.drop(*[f"__ff_{s}" for s in filled])


def month_end_resample(df: DataFrame, cols: Sequence[str], by: str = "ticker",
                       time: str = "date") -> DataFrame:
    """One row per ticker and calendar month, from its first to its last month.

    Each column takes the value of the latest date in the month where that
    column is non-null; a month without rows is kept with nulls, so later row
    offsets equal calendar months.  Labelled with the month's last day.
    """
    month = F.last_day(time).alias(time)
    monthly = df.groupBy(by, month).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time))).alias(c) for c in cols])
    spine = (df.groupBy(by).agg(F.min(time).alias("__lo"), F.max(time).alias("__hi"))
             .select(by, F.explode(F.sequence(F.trunc("__lo", "month"), F.trunc("__hi", "month"),
                                              F.expr("interval 1 month"))).alias("__m"))
             .select(by, F.last_day("__m").alias(time)))
    return spine.join(monthly, [by, time], "left")


def forward_return(monthly: DataFrame, horizon: int = 6, value: str = "close",
                   out: str = "fwd_6m_return", by: str = "ticker", time: str = "date") -> DataFrame:
    """``value horizon rows later / value - 1``; null at the tail of each series."""
    w = _series(by, time)
    return monthly.withColumn(out, safe_div(F.lead(value, horizon).over(w), F.col(value)) - 1)
