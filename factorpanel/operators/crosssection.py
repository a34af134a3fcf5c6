"""Cross-sectional cleaning and scaling: winsorizing, median fills, ranks, z-scores.

Group statistics are window aggregates over ``partitionBy(group)``, so they
reuse the shuffle the stage already did by ticker or by date.  Whole-table
statistics are a single aggregate whose one-row result is collected (it is a
handful of numbers) and applied as literals: no cartesian product, no
single-partition window over rows.

Whole-table quantiles are exact in bounded memory (``operators/quantiles.py``).  Those of
a group come from ``percentile``, which holds the group's distinct values in one
aggregation buffer; for very large groups the ``approx_*`` variants give bounded rank
error instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.arith import clip
from factorpanel.operators.quantiles import exact_quantiles


def _by(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def quantile_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.01,
                    hi: float = 0.99) -> dict[str, tuple[float | None, float | None]]:
    """Whole-table linearly interpolated lo/hi quantiles of each column (nulls ignored)."""
    return {c: tuple(bounds) for c, bounds in exact_quantiles(df, cols, [lo, hi]).items()}


def winsorize(df: DataFrame, cols: Sequence[str], by=None, lo: float = 0.01,
              hi: float = 0.99) -> DataFrame:
    """Clips each column to its lo/hi quantiles over the whole table (``by=None``)
    or within each group.  Infinities count as values; nulls pass unchanged."""
    group = _by(by)
    if not group:
        bounds = quantile_bounds(df, cols, lo, hi)
        return df.withColumns({
            c: clip(c, F.lit(bounds[c][0]).cast("double"), F.lit(bounds[c][1]).cast("double"))
            for c in cols})
    w = Window.partitionBy(*group)
    staged = df.withColumns({
        f"__q_{c}": F.percentile(c, F.array(F.lit(lo), F.lit(hi))).over(w) for c in cols})
    return staged.withColumns({
        c: clip(c, F.col(f"__q_{c}")[0], F.col(f"__q_{c}")[1]) for c in cols}
    ).drop(*[f"__q_{c}" for c in cols])


def median_fill(df: DataFrame, cols: Sequence[str], by=None) -> DataFrame:
    """Each null takes the median of its column, within the group or over the whole
    table; a group without values stays null."""
    group = _by(by)
    if not group:
        medians = exact_quantiles(df, cols, [0.5])
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c][0]).cast("double"))
                               for c in cols}) if cols else df
    w = Window.partitionBy(*group)
    return df.withColumns({c: F.coalesce(F.col(c), F.median(c).over(w)) for c in cols})


def sector_median_fill(df: DataFrame, cols: Sequence[str], sector: str = "sector") -> DataFrame:
    """Median fill within the (non-null) sector, falling back to the whole table for
    rows without a sector or whose sector has no value."""
    if not cols:
        return df
    overall = exact_quantiles(df, cols, [0.5])
    # The few sector rows are joined back, so that no sector's rows gather in one task.
    medians = df.where(F.col(sector).isNotNull()).groupBy(sector).agg(
        *[F.median(c).alias(f"__m_{c}") for c in cols])
    return df.join(medians, sector, "left").withColumns({
        c: F.coalesce(F.col(c), F.col(f"__m_{c}"), F.lit(overall[c][0]).cast("double"))
        for c in cols}).select(*df.columns)


def pct_rank(df: DataFrame, col: str, by, out: str, ascending: bool = True) -> DataFrame:
    """Average rank of ties divided by the number of non-null values in the group;
    null stays null.  Descending order gives rank 1 to the largest value."""
    group = _by(by)
    order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    w = Window.partitionBy(*group).orderBy(order)
    ties = Window.partitionBy(*group, col)
    n = F.count(col).over(Window.partitionBy(*group))
    avg_rank = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return df.withColumn(out, F.when(F.col(col).isNotNull(), avg_rank / n))


def group_zscore(df: DataFrame, cols: Sequence[str], by, suffix: str = "_rel",
                 eps: float = 1e-8) -> DataFrame:
    """``(x - mean) / (sample sd + eps)`` within the group; null when x is null or
    the group has fewer than two non-null values."""
    w = Window.partitionBy(*_by(by))
    return df.withColumns({
        f"{c}{suffix}": (F.col(c) - F.avg(c).over(w)) / (F.stddev_samp(c).over(w) + F.lit(eps))
        for c in cols})


def approx_bounds(df: DataFrame, cols: Sequence[str], by, lo: float = 0.01, hi: float = 0.99,
                  accuracy: int = 10000) -> DataFrame:
    """Per group and column: n and approximate lo/hi quantiles (rank error about
    1/accuracy of n), from mergeable sketches instead of exact value buffers.

    Long form: one row per group and factor with at least one value.
    """
    group = _by(by)
    stacked = df.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("factor"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("__s")).select(*group, "__s.factor", "__s.v").where(F.col("v").isNotNull())
    agg = stacked.groupBy(*group, "factor").agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", F.array(F.lit(lo), F.lit(hi)), accuracy).alias("__b"))
    return agg.select(*group, "factor", "n", F.col("__b")[0].alias("lo"),
                      F.col("__b")[1].alias("hi"))
