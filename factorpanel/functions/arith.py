"""Null-, NaN- and infinity-aware arithmetic.

Spark's ANSI division raises on a zero divisor and ``try_divide`` yields null,
which would later be imputed like a missing value.  Financial ratios instead
need the floating-point convention: a nonzero amount over zero is a signed
infinity (clipped later), zero over zero is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """num / den: null in, null out; x/0 = sign(x)*inf; 0/0 = null."""
    a, b = _col(num), _col(den)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b != 0, a.cast("double") / b.cast("double"))
            .when(a != 0, F.signum(a) * F.lit(INF))
            .otherwise(F.lit(None).cast("double")))


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


def finite_or_null(c) -> Column:
    """Keeps finite values; NaN and +-infinity become null."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def clip(c, lo, hi) -> Column:
    """Clips into [lo, hi]; a null value stays null and a null or NaN bound clips nothing."""
    x, lo, hi = _col(c), _col(lo), _col(hi)
    lo_ok = lo.isNotNull() & ~F.isnan(lo)
    hi_ok = hi.isNotNull() & ~F.isnan(hi)
    return (F.when(x.isNull(), x)
            .when(lo_ok & (x < lo), lo)
            .when(hi_ok & (x > hi), hi)
            .otherwise(x))


def log_floor(c, floor: float) -> Column:
    """ln(max(x, floor)), null staying null."""
    x = _col(c)
    return F.when(x.isNotNull(), F.log(F.greatest(x, F.lit(floor))))
