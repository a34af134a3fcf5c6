"""Price factors: momentum, volatility and their per-ticker cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.config import MOMENTUM_LAGS, PRICE_FACTORS
from factorpanel.functions.arith import log_floor
from factorpanel.operators.crosssection import median_fill, winsorize
from factorpanel.operators.timeseries import momentum, rolling_volatility


def price_factors(prices: DataFrame, window: int = 126, min_periods: int = 20,
                  lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Daily return and 3/6/12-month momentum, six-month volatility, cleaned per ticker.

    Order matters: volatility is taken on the unfilled return; then returns
    and momenta fill with 0, volatility with the ticker's median; all five are
    clipped to the ticker's 1%/99% quantiles; volatility is finally stored as
    ln(max(vol, 1e-8)).  Every window is partitioned by ticker, so the stage
    costs one shuffle.
    """
    df = momentum(prices, MOMENTUM_LAGS)
    df = rolling_volatility(df, "return", "vol_6m", window, min_periods)
    df = df.fillna(0.0, subset=list(MOMENTUM_LAGS))
    df = median_fill(df, ["vol_6m"], by="ticker")
    df = winsorize(df, PRICE_FACTORS, by="ticker", lo=lo, hi=hi)
    return df.withColumn("vol_6m", log_floor("vol_6m", 1e-8)).select(
        "ticker", "date", "close", "volume", *PRICE_FACTORS)
