"""The mix of stocks that fluctuates least, without short sales."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stocks that one task handles in each pass.
TASK_STOCKS = 16384
MOST_STEPS = 200


def _vectors(column: pa.Array) -> np.ndarray:
    """Centred series as rows, scaled so that their inner products are sample covariances."""
    series = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return (series - series.mean(axis=1, keepdims=True)) / np.sqrt(series.shape[1] - 1)


def _weights(x: np.ndarray, point: np.ndarray, shrink: float) -> np.ndarray:
    return np.maximum(point[-1] - x @ point[:-1], 0) / (shrink * (x * x).sum(axis=1))


def _sums(point: np.ndarray, shrink: float) -> Callable:
    """Each task's part of the objective at ``point``, of its slope and of its curvature."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, slope, curve = 0.0, np.zeros(len(point)), np.zeros((len(point), len(point)))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch.column("series"))
            own, w = shrink * (x * x).sum(axis=1), _weights(x, point, shrink)
            a = np.hstack([-x, np.ones((len(x), 1))])
            value += (w * w * own).sum() / 2
            slope += w @ a
            held = w > 0
            curve += (a[held] / own[held, None]).T @ a[held]
        yield pa.RecordBatch.from_arrays(
            [pa.array([value]), pa.array([slope]), pa.array([curve.ravel()])], ["value", "slope", "curve"])
    return sums


def _best_point(stocks: DataFrame, days: int, shrink: float, scale: float) -> np.ndarray:
    """Minimum of the dual problem, by Newton's method with one pass over the stocks in each step.

    The dual has a variable per day and one for the sum of weights, however many stocks there
    are.  It is quadratic in pieces, so the steps end once the set of held stocks is right.
    """
    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = stocks.mapInArrow(_sums(point, shrink), "value double, slope array<double>, curve array<double>").toPandas()
        u = point[:-1]
        value = parts["value"].sum() + u @ u / (2 * (1 - shrink)) - point[-1]
        slope = np.sum(parts["slope"].tolist(), axis=0) + np.append(u / (1 - shrink), -1.0)
        curve = np.sum(parts["curve"].tolist(), axis=0).reshape(len(point), -1)
        return value, slope, curve + np.diag(np.append(np.full(days, 1 / (1 - shrink)), 0.0))

    point = np.zeros(days + 1)
    point[-1] = shrink * scale
    value, slope, curve = at(point)
    for _ in range(MOST_STEPS):
        # The small ridge matters only where no stock is held, which leaves the curvature singular.
        step = -np.linalg.solve(curve + np.eye(len(point)) * 1e-14 * np.trace(curve), slope)
        gain = -slope @ step  # twice what the quadratic model promises
        if gain <= 1e-10 * abs(value):
            return point + step
        length = 1.0
        while (new := at(point + length * step))[0] > value - 1e-4 * length * gain and length > 1e-6:
            length /= 2
        point, (value, slope, curve) = point + length * step, new
    return point


def least_variance_mix(stocks: DataFrame, shrink: float = 0.1) -> DataFrame:
    """(ticker, weight, volatility): non-negative weights with sum 1 and the least variance.

    ``stocks`` has ticker and series, its returns on the same days for all.  Stocks whose
    series never varies are left out.  Covariances between different stocks are multiplied
    by 1 - ``shrink``, above 0 and below 1, which makes the weights unique.  volatility is the
    mix's standard deviation per day, the same on every row.

    No matrix of stocks by stocks is built: the work grows with their number, and the Spark
    driver holds a matrix of days by days.
    """
    varied = stocks.select("ticker", "series").where(F.array_min("series") < F.array_max("series"))
    found = varied.agg(F.count(F.lit(1)), F.first(F.size("series"))).first()
    out = "ticker string, weight double, volatility double"
    if not found[0]:
        return stocks.sparkSession.createDataFrame([], out)
    varied = varied.repartition(-(-found[0] // TASK_STOCKS), "ticker").persist()
    try:
        inverse = varied.mapInArrow(lambda batches: (
            pa.RecordBatch.from_arrays([pa.array(1 / (_vectors(b.column("series")) ** 2).sum(axis=1))], ["inverse"])
            for b in batches if b.num_rows), "inverse double").agg(F.sum("inverse")).first()[0]
        point = _best_point(varied, found[1], shrink, 1 / inverse)
    finally:
        varied.unpersist()

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ticker"), pa.array(_weights(_vectors(batch.column("series")), point, shrink))],
                    ["ticker", "weight"])
    # At the optimum the variance equals the multiplier of the sum of weights.
    return varied.mapInArrow(weighed, "ticker string, weight double").withColumn(
        "volatility", F.lit(float(np.sqrt(point[-1]))))


def return_series(returns: DataFrame, days: int = 252) -> DataFrame:
    """(ticker, series): returns on the latest ``days`` dates of ``returns`` (ticker, date, return).

    Covers the tickers that have a row before these dates and one in the month of the last.
    A date without a row and a missing or infinite return count as 0.
    """
    dates = [r[0] for r in returns.select("date").distinct().orderBy(F.desc("date")).limit(days).collect()]
    if not dates:
        return returns.select("ticker", F.array(F.lit(0.0)).alias("series"))
    first, last = F.lit(dates[-1]), F.lit(dates[0])
    recent = F.col("date") >= first
    value = F.when(~F.isnan("return") & (F.abs("return") != F.lit(float("inf"))), F.col("return"))
    kept = returns.groupBy("ticker").agg(
        F.min("date").alias("__first"), F.max("date").alias("__last"),
        F.map_from_entries(F.collect_list(F.when(recent & value.isNotNull(), F.struct("date", value)))).alias("__by_date"))
    kept = kept.where((F.col("__first") < first) & (F.col("__last") >= F.trunc(last, "month")))
    listed = F.array(*[F.lit(d) for d in reversed(dates)])
    return kept.select("ticker", F.transform(listed, lambda d: F.coalesce(
        F.try_element_at("__by_date", d), F.lit(0.0))).alias("series"))
