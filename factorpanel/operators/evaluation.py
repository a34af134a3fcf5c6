"""Ranking evaluation over a table of scores.

Every metric takes any score column (model probability or a stand-in) and is
an aggregate, never a driver loop over groups.  Pooled quantiles come from one
exact ``percentile`` aggregate, collected as a handful of numbers; per-group
quantiles are grouped aggregates joined back on the group key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.operators.ordering import bucketed_position
from factorpanel.operators.quantiles import order_statistics

#: Scores no further above a quantile edge count as equal to it, so rounding moves no row.
EDGE_TOLERANCE = 1e-9
VERDICTS = [(0.60, "Strong signal"), (0.55, "Decent signal"), (0.52, "Weak signal")]


def classify_predictions(df: DataFrame, prob: str = "prob", actual: str = "actual",
                         high: float = 0.60, medium: float = 0.45) -> DataFrame:
    """pred_class = prob >= 0.5; correct = pred_class equals the actual class;
    band HIGH from ``high``, MED from ``medium``, else LOW."""
    pred = (F.col(prob) >= 0.5).cast("int")
    return df.withColumns({
        "pred_class": pred,
        "correct": pred == F.col(actual),
        "band": F.when(F.col(prob) >= high, "HIGH").when(F.col(prob) >= medium, "MED")
                 .otherwise("LOW"),
    })


def roc_auc(df: DataFrame, score: str = "prob", label: str = "actual",
            by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group (one row when ``by`` is empty), ties counting half.

    AUC = sum over distinct scores of pos x (negatives below + neg / 2) / (P x N),
    null when a class is absent.  Rows are first collapsed to one row per
    distinct score; cumulative negatives come from score bands plus band
    offsets, so no single task sorts all scores.  -0.0 and 0.0 are one score.
    """
    by = list(by)
    s = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *by, (F.col(score) + F.lit(0.0)).alias("__s"), F.col(label).alias("__y"))
    per_score = s.groupBy(*by, "__s").agg(
        F.sum((F.col("__y") == 1).cast("long")).alias("__pos"),
        F.sum((F.col("__y") == 0).cast("long")).alias("__neg"))
    # Score bands: a monotone coarsening of probabilities in [0, 1]; scores outside
    # fall into the two end bands.
    band = F.least(F.greatest(F.floor(F.col("__s") * 4096), F.lit(-1)), F.lit(4097)).cast("long")
    band_tot = per_score.groupBy(*by, band.alias("__b")).agg(F.sum("__neg").alias("__bn"))
    band_w = (Window.partitionBy(*by) if by else Window).orderBy("__b")
    band_off = band_tot.withColumn("__off", F.coalesce(F.sum("__bn").over(
        band_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(*by, "__b").orderBy("__s").rowsBetween(
        Window.unboundedPreceding, -1)
    cum = (per_score.withColumn("__b", band)
           .withColumn("__below_in", F.coalesce(F.sum("__neg").over(within), F.lit(0)))
           .join(band_off.select(*by, "__b", "__off"), [*by, "__b"]))
    contrib = F.col("__pos") * (F.col("__off") + F.col("__below_in") + F.col("__neg") / 2.0)
    agg = cum.groupBy(*by).agg(F.sum("__pos").alias("n_pos"), F.sum("__neg").alias("n_neg"),
                               F.sum(contrib).alias("__u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__u") / (F.col("n_pos") * F.col("n_neg")))
    out = agg.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                     auc.alias("auc"))
    if not by:
        # an empty input still yields the one summary row
        empty = df.sparkSession.createDataFrame([(0, 0, None)], "n_pos bigint, n_neg bigint, auc double")
        out = out.unionByName(empty).agg(F.sum("n_pos").cast("long").alias("n_pos"),
                                         F.sum("n_neg").cast("long").alias("n_neg"),
                                         F.max("auc").alias("auc"))
    return out


def verdict(auc_col) -> F.Column:
    expr = F.when(auc_col.isNull(), "Near-random")
    for threshold, text in VERDICTS:
        expr = expr.when(auc_col >= threshold, text)
    return expr.otherwise("Near-random")


def backtest_summary(scored: DataFrame) -> DataFrame:
    """Periods, rows, AUC, hit rate and the verdict scale, one row."""
    counts = scored.agg(F.countDistinct("date").alias("periods"), F.count(F.lit(1)).alias("n"),
                        F.avg(F.col("correct").cast("double")).alias("hit_rate"))
    auc = roc_auc(scored).select("auc")
    return _one_row_join(counts, auc).select(
        F.col("periods").cast("long"), F.col("n").cast("long"), "auc", "hit_rate",
        verdict(F.col("auc")).alias("verdict"))


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Joins two one-row aggregates side by side with an equi-join on a constant key."""
    return a.withColumn("__k", F.lit(1)).join(b.withColumn("__k", F.lit(1)), "__k").drop("__k")


def lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation evaluated as numpy does (from the nearer end), so edges
    that land between two order statistics round the same way."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def pooled_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """Linearly interpolated quantiles over all rows, position q (n - 1).

    The two order statistics around each position are found in bounded memory; the
    interpolation itself runs on the driver over those few numbers.
    """
    n = df.where(F.col(col).isNotNull() & ~F.isnan(col)).count()
    if n == 0:
        return [None] * len(qs)
    # Quantile levels go through percent and back, as pandas computes them, so an
    # edge lands on the same side of a tied score as a pandas quantile does.
    qs = [float(np.true_divide(np.float64(q) * 100, 100)) for q in qs]
    ranks = sorted({k for q in qs for k in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))})
    at = order_statistics(df, {col: ranks}, {col: n})
    out = []
    for q in qs:
        pos = q * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(at[col, lo] if lo == hi else lerp(at[col, lo], at[col, hi], pos - lo))
    return out


def long_short_spread(scored: DataFrame, prob: str = "prob",
                      ret: str = "fwd_6m_return") -> DataFrame:
    """Mean return of rows at or above the pooled 80% score quantile, at or below the
    20% quantile, and overall; spread = top - bottom.  One row."""
    q20, q80 = pooled_quantiles(scored, prob, [0.2, 0.8])
    p = F.col(prob)
    out = scored.agg(
        F.avg(F.when(p >= F.lit(q80), F.col(ret))).alias("top_return"),
        F.avg(F.when(p <= F.lit(q20), F.col(ret))).alias("bottom_return"),
        F.avg(ret).alias("all_return"))
    return out.select(F.lit(q20).cast("double").alias("q20"), F.lit(q80).cast("double").alias("q80"),
                      "top_return", "bottom_return", "all_return",
                      (F.col("top_return") - F.col("bottom_return")).alias("spread"))


def metrics_by_group(scored: DataFrame, group, min_rows: int, prob: str = "prob",
                     actual: str = "actual", ret: str = "fwd_6m_return",
                     out_name: str | None = None) -> DataFrame:
    """Per group: n, AUC and the mean return above the group's own 80% quantile;
    groups under ``min_rows`` rows or with one class are left out."""
    name = out_name or (group if isinstance(group, str) else "group")
    g = scored.withColumn(name, F.col(group) if isinstance(group, str) else group)
    stats = g.groupBy(name).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(actual).alias("__classes"),
        F.percentile(prob, F.lit(0.8)).alias("__q80"))
    kept = stats.where((F.col("n") >= min_rows) & (F.col("__classes") > 1))
    top = (g.join(kept.select(name, "__q80"), name)
           .groupBy(name).agg(F.avg(F.when(F.col(prob) >= F.col("__q80"), F.col(ret)))
                              .alias("top_return")))
    auc = roc_auc(g.join(kept.select(name), name, "left_semi"), prob, actual, [name])
    return (kept.select(name, F.col("n").cast("long"))
            .join(auc.select(name, "auc"), name)
            .join(top, name))


def snapshot_date(df: DataFrame, min_rows: int, time: str = "date"):
    """Latest date with at least ``min_rows`` rows, or None."""
    row = (df.groupBy(time).count().where(F.col("count") >= min_rows)
           .agg(F.max(time).alias("d")).first())
    return row["d"]


def top_k_per_group(df: DataFrame, score: str, by: str = "sector", k: int = 5,
                    tie: str = "ticker") -> DataFrame:
    """Rank 1 is the largest score per group, ties by ``tie`` ascending, nulls last."""
    w = Window.partitionBy(by).orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def snapshot_accuracy(scored: DataFrame, min_rows: int = 20, k: int = 5,
                      high: float = 0.60, prob: str = "prob") -> DataFrame:
    """Accuracy of the top-k picks per sector on the latest date with enough rows,
    and of the picks at or above the high-confidence threshold."""
    d = snapshot_date(scored, min_rows)
    schema = "date date, n_picks bigint, picks_accuracy double, n_high bigint, high_accuracy double"
    if d is None:
        return scored.sparkSession.createDataFrame([], schema)
    picks = top_k_per_group(scored.where(F.col("date") == F.lit(d)), prob, "sector", k)
    hi = F.col(prob) >= high
    return picks.agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.avg(F.col("correct").cast("double")).alias("picks_accuracy"),
        F.count_if(hi).alias("n_high"),
        F.avg(F.when(hi, F.col("correct").cast("double"))).alias("high_accuracy"),
    ).select(F.lit(d).cast("date").alias("date"), F.col("n_picks").cast("long"),
             "picks_accuracy", F.col("n_high").cast("long"), "high_accuracy")


def score_histogram(scored: DataFrame, bins: int = 30, prob: str = "prob",
                    actual: str = "actual") -> DataFrame:
    """Equal-width bins per class over that class's own range; the maximum falls in the
    last bin; empty bins are listed with a count of 0."""
    rng = scored.groupBy(actual).agg(F.min(prob).alias("__lo0"), F.max(prob).alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    rng = rng.select(actual,
                     F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
                     F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"))
    rng = rng.withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    binned = (scored.select(actual, prob).join(rng, actual)
              .withColumn("bin", F.least(F.floor((F.col(prob) - F.col("__lo")) / F.col("__w")),
                                         F.lit(bins - 1)).cast("int"))
              .groupBy(actual, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(actual, "__lo", "__w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                      .alias("bin"))
    return (grid.join(binned, [actual, "bin"], "left")
            .select(F.col(actual).cast("int").alias("actual"), "bin",
                    (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lower"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def quintile_returns(scored: DataFrame, q: int = 5, prob: str = "prob",
                     ret: str = "fwd_6m_return") -> DataFrame:
    """Right-closed bins between the pooled inner quantiles of the score; equal scores
    share a bin and bins emptied by equal edges give no row.  A score within
    ``EDGE_TOLERANCE`` of an edge equals it."""
    edges = pooled_quantiles(scored, prob, [float(x) for x in np.linspace(0, 1, q + 1)[1:-1]])
    binned = scored.withColumn("quintile", F.lit(1) + sum(
        (F.col(prob) > F.lit(e + EDGE_TOLERANCE)).cast("int") for e in edges if e is not None))
    return (binned.groupBy("quintile")
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 (F.avg(ret) * 100.0).alias("mean_return_pct"))
            .select(F.col("quintile").cast("int"), "n", "mean_return_pct"))


def cumulative_curves(scored: DataFrame, prob: str = "prob",
                      ret: str = "fwd_6m_return") -> DataFrame:
    """Per date: mean return of the top and bottom score quintiles (per-date quantiles)
    and of all rows, 0 when empty; then the running product of 1 + return.

    The per-date table has one row per date; its running product is a window
    over that small table, not over rows.  Overlapping six-month returns are
    compounded monthly, so the curves are not tradable returns.
    """
    q = scored.groupBy("date").agg(
        F.percentile(prob, F.array(F.lit(0.2), F.lit(0.8))).alias("__q"))
    per_date = (scored.join(q, "date")
                .groupBy("date").agg(
                    F.coalesce(F.avg(F.when(F.col(prob) >= F.col("__q")[1], F.col(ret))),
                               F.lit(0.0)).alias("top_return"),
                    F.coalesce(F.avg(F.when(F.col(prob) <= F.col("__q")[0], F.col(ret))),
                               F.lit(0.0)).alias("bottom_return"),
                    F.coalesce(F.avg(ret), F.lit(0.0)).alias("all_return")))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.withColumns({
        "cum_top": F.product(1 + F.col("top_return")).over(w),
        "cum_bottom": F.product(1 + F.col("bottom_return")).over(w),
        "cum_all": F.product(1 + F.col("all_return")).over(w)})


def approx_score_quantiles(scored: DataFrame, prob: str = "prob",
                           ps: Sequence[float] = (0.2, 0.4, 0.6, 0.8),
                           accuracy: int = 10000) -> DataFrame:
    """Quintile edges from a mergeable quantile sketch: rank error about n/accuracy,
    memory bounded whatever the number of scores."""
    row = scored.agg(F.percentile_approx(prob, F.array(*[F.lit(p) for p in ps]), accuracy)
                     .alias("e")).first()
    edges = row["e"] or []
    return scored.sparkSession.createDataFrame(
        [(float(p), float(e)) for p, e in zip(ps, edges)], "p double, edge double")


def time_decay_weights(df: DataFrame, half_life: float = 36.0, time: str = "date",
                       out: str = "weight") -> DataFrame:
    """weight = 0.1 x 2^(days since the earliest date / 30.44 / half_life): the oldest
    rows weigh 0.1 and weight grows with date."""
    min_date = df.agg(F.min(time).alias("m")).first()["m"]
    if min_date is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    days = F.datediff(F.col(time), F.lit(min_date))
    return df.withColumn(out, F.lit(0.1) * F.pow(F.lit(2.0), days / 30.44 / half_life))


def time_series_folds(df: DataFrame, k: int, time: str = "date", tie: str = "ticker",
                      gap: int = 0) -> DataFrame:
    """Expanding walk-forward folds by row position in (date, ticker) order.

    With n rows and t = n div (k + 1), fold i tests positions
    [n - (k - i) t, n - (k - i - 1) t) and trains on every earlier position;
    ``test_fold`` is null for the first n - k t rows.  Positions come from
    per-date counts plus a row number inside each date.  Row positions can
    split a date between training and test rows and six-month labels overlap
    the test range; ``gap`` adds ``train_end``, the first test position minus
    ``gap``, for training sets that leave a gap before the test rows.
    """
    n = df.count()
    t = n // (k + 1)
    pos = bucketed_position(df, [], [F.col(tie)], F.col(time), "position", zero_based=True)
    start = n - k * t
    fold = F.when((F.col("position") >= start) & F.lit(t > 0),
                  F.floor((F.col("position") - F.lit(start)) / F.lit(max(t, 1))).cast("int"))
    out = pos.withColumn("test_fold", fold)
    if gap:
        # Training rows of a fold are the positions below train_end.
        out = out.withColumn("train_end", F.when(F.col("test_fold").isNotNull(),
                                                 F.lit(start) + F.col("test_fold") * t - gap))
    return out
