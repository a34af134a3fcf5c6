"""A portfolio that holds the best-scored stocks and is rebalanced at every date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def simulate_portfolio(panel: DataFrame, score: str, returns: str, part: int = 5) -> DataFrame:
    """Return, turnover, growth and drawdown of holding the top ``1 / part`` of each date.

    ``panel`` has ticker, date, ``score`` and ``returns``, the return until the next date (a
    missing one counts as 0).  Of n rows of a date the ceil(n / part) with the highest score
    are held in equal weights, ties by ticker.  One row per date: holdings; turnover (the
    sum of the weights gained since the previous date, 1 on the first); portfolio_return and
    panel_return (the mean over the held and over all rows); growth and panel_growth (the
    product of 1 + return so far); drawdown (growth over its highest value so far, at least
    1, less 1).

    The rows of a date are ranked together, and weights are compared by a join of each date's
    holdings with those of the date before.  Only the table of dates is read in order.
    """
    day = Window.partitionBy("date")
    held = F.ceil(F.count(F.lit(1)).over(day) / part)
    ranked = panel.select(
        "ticker", "date", F.coalesce(returns, F.lit(0.0)).alias("__r"), held.alias("__held"),
        F.row_number().over(day.orderBy(F.col(score).desc_nulls_last(), "ticker")).alias("__rank"))
    is_held = F.col("__rank") <= F.col("__held")
    daily = ranked.groupBy("date").agg(
        F.count_if(is_held).alias("holdings"), F.avg(F.when(is_held, F.col("__r"))).alias("portfolio_return"),
        F.avg("__r").alias("panel_return"))

    order = Window.orderBy("date")
    following = daily.select("date", F.lead("date").over(order).alias("__next"))
    weights = ranked.where(is_held).select("ticker", "date", (1 / F.col("__held")).alias("__weight"))
    before = weights.join(following, "date").select(
        "ticker", F.col("__next").alias("date"), F.col("__weight").alias("__before"))
    gained = F.greatest(F.col("__weight") - F.coalesce("__before", F.lit(0.0)), F.lit(0.0))
    turnover = weights.join(before, ["ticker", "date"], "left").groupBy("date").agg(F.sum(gained).alias("turnover"))

    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    grown = daily.join(turnover, "date").withColumns({
        "growth": F.product(1 + F.col("portfolio_return")).over(so_far),
        "panel_growth": F.product(1 + F.col("panel_return")).over(so_far)})
    highest = F.greatest(F.max("growth").over(so_far), F.lit(1.0))
    return grown.select("date", "holdings", "turnover", "portfolio_return", "panel_return", "growth",
                        "panel_growth", (F.col("growth") / highest - 1).alias("drawdown"))
