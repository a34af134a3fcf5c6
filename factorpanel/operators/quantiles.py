"""Exact quantiles of whole columns, with memory that doesn't grow with the column.

``percentile`` keeps every distinct value of a column in one buffer.  For long columns the
wanted order statistics are narrowed down instead: a sketch gives two values between which
each of them lies, one pass counts the values around these two, and what remains between
them is treated in the same way until it fits a buffer.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that one aggregation buffer may hold.
BUFFER_VALUES = 1_000_000
#: The sketch's rank error is at most one part in so many.
SKETCH_ACCURACY = 10_000


def _number(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c).cast("double"))


def _within(c: str, lo: float | None, hi: float | None) -> Column:
    inside = (F.lit(True) if lo is None else _number(c) > lo) & (F.lit(True) if hi is None else _number(c) < hi)
    return F.when(inside, _number(c))


def order_statistics(df: DataFrame, ranks: Mapping[str, Sequence[int]], counts: Mapping[str, int],
                     buffer: int | None = None) -> dict[tuple[str, int], float]:
    """The value at each rank (from 0) of each sorted column, keyed by (column, rank).

    ``counts`` holds the columns' numbers of values.  Nulls and NaN aren't values.
    """
    buffer = buffer or BUFFER_VALUES
    found = {}
    # Per rank: the values it lies strictly between, how many come before these, how many lie there.
    sought = {(c, k): (None, None, 0, counts[c]) for c, ks in ranks.items() for k in ks}
    while sought:
        keys, steps = list(sought), []
        for (c, k), (lo, hi, before, inside) in sought.items():
            share, off = (k - before + 0.5) / inside, 2 / SKETCH_ACCURACY
            if inside <= buffer:
                step = F.percentile(_within(c, lo, hi), F.array(F.lit((k - before) / max(inside - 1, 1))))
            else:
                step = F.percentile_approx(_within(c, lo, hi), F.array(
                    F.lit(max(share - off, 0.0)), F.lit(min(share + off, 1.0))), SKETCH_ACCURACY)
            steps.append(step.alias(f"s{len(steps)}"))
        near = {key: (step[0], step[-1]) for key, step in zip(keys, df.agg(*steps).first())}
        # The buffered ones are found up to rounding in the interpolation, which the counts settle.
        counted = df.agg(*[count.alias(f"n{i}_{j}") for i, (c, k) in enumerate(keys) for j, count in enumerate((
            F.count_if(_number(c) < near[c, k][0]), F.count_if(_number(c) == near[c, k][0]),
            F.count_if((_number(c) > near[c, k][0]) & (_number(c) < near[c, k][1])),
            F.count_if(_number(c) == near[c, k][1])))]).first()
        for i, (c, k) in enumerate(keys):
            (a, b), (below, at_a, between, at_b) = near[c, k], counted[4 * i:4 * i + 4]
            lo, hi, before, inside = sought.pop((c, k))
            if k < below:
                sought[c, k] = (lo, a, before, below - before)
            elif k < below + at_a:
                found[c, k] = a
            elif k < below + at_a + between:
                sought[c, k] = (a, b, below + at_a, between)
            elif a != b and k < below + at_a + between + at_b:
                found[c, k] = b
            else:
                passed = below + at_a + between + (at_b if a != b else 0)
                sought[c, k] = (b, hi, passed, before + inside - passed)
    return found


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float],
                    buffer: int | None = None) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column, equal to those of ``percentile``.

    A column without values has null quantiles.  NaN doesn't count as a value.
    """
    if not cols:
        return {}
    counts = df.agg(*[F.count(_number(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    counts = dict(zip(cols, counts))
    short = [c for c in cols if 0 < counts[c] <= (buffer or BUFFER_VALUES)]
    out: dict[str, list[float | None]] = {c: [None] * len(qs) for c in cols}
    if short:
        row = df.agg(*[F.percentile(_number(c), F.array(*map(F.lit, qs))).alias(f"q{i}") for i, c in enumerate(short)]).first()
        out |= {c: list(values) for c, values in zip(short, row)}
    long = [c for c in cols if counts[c] and c not in short]
    places = {(c, q): q * (counts[c] - 1) for c in long for q in qs}
    ranks = {c: sorted({r for q in qs for r in (math.floor(places[c, q]), math.ceil(places[c, q]))}) for c in long}
    at = order_statistics(df, ranks, counts, buffer)
    for c in long:
        for i, q in enumerate(qs):
            place, lo, hi = places[c, q], math.floor(places[c, q]), math.ceil(places[c, q])
            low, high = at[c, lo], at[c, hi]
            out[c][i] = low if low == high else (hi - place) * low + (place - lo) * high
    return out
