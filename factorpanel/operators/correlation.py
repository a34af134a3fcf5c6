"""Rank correlation of factors with a later outcome, date by date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.crosssection import pct_rank


def rank_correlations(panel: DataFrame, factors: Sequence[str], outcome: str, by: str = "date",
                      places: int = 9) -> DataFrame:
    """(factor, ``by``, ic): the correlation of the ranks of each factor and of ``outcome``.

    Each factor is ranked over the rows that have both it and the outcome.  Values are
    compared after rounding to ``places`` decimals, and equal ones share their average rank.
    Where either has fewer than two different values there is no row.

    The factors are stacked into rows first, so all of them are ranked after one shuffle by
    factor and date.
    """
    def value(name):
        return F.round(F.col(name).cast("double"), places) + F.lit(0.0)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), value(f).alias("value")) for f in factors]))
    rows = (panel.where(F.col(outcome).isNotNull()).select(by, value(outcome).alias("outcome"), stacked.alias("f"))
            .select(by, "f.factor", "f.value", "outcome").where(F.col("value").isNotNull()))
    group = ["factor", by]
    ranked = pct_rank(pct_rank(rows, "value", group, "__x"), "outcome", group, "__y")
    varied = (F.min("__x") < F.max("__x")) & (F.min("__y") < F.max("__y"))
    # Not corr(), which divides by zero where a column has one value.
    ic = F.when(varied, F.covar_pop("__x", "__y") / (F.stddev_pop("__x") * F.stddev_pop("__y")))
    return ranked.groupBy(*group).agg(ic.alias("ic")).where(F.col("ic").isNotNull())


def summarise_correlations(correlations: DataFrame) -> DataFrame:
    """Per factor: months with a correlation, their mean and sample standard deviation."""
    return correlations.groupBy("factor").agg(
        F.count(F.lit(1)).alias("months"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("sd_ic"))
