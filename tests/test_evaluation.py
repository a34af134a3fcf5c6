"""Test metrics, sentiment joins and derived factors against plain pandas over small rows."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorpanel.operators import evaluation as ev
from factorpanel.operators.joins import SENTIMENT_DEFAULTS, attach_sentiment
from factorpanel.operators.panel import derived_factors


@pytest.fixture(scope="module")
def scores():
    """Invented scores with ties over two years; the second year has too few rows to count."""
    rng = random.Random(3)
    dates = [dt.date(2023, m, 28) for m in range(1, 7)] + [dt.date(2024, 1, 28)]
    return pd.DataFrame([(f"T{i}", d, "Tech" if i % 3 else "Energy", round(rng.random(), 1), int(rng.random() > 0.5),
                          rng.uniform(-0.3, 0.4)) for d in dates for i in range(12)],
                        columns=["ticker", "date", "sector", "prob", "actual", "fwd_6m_return"])


def auc(rows):
    good, bad = (rows.prob[rows.actual == k].to_numpy() for k in (1, 0))
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_metrics_of_each_group(spark, scores):
    df = spark.createDataFrame(scores)
    for by, name, least in ((F.year("date"), "year", 50), ("sector", "sector", 30)):
        keys = scores.date.map(lambda d: d.year) if name == "year" else scores.sector
        got = {r[name]: r for r in ev.metrics_by_group(df, by, least, out_name=name).collect()}
        want = {k: rows for k, rows in scores.groupby(keys) if len(rows) >= least}
        assert set(got) == set(want)
        for k, rows in want.items():
            top = rows.fwd_6m_return[rows.prob >= rows.prob.quantile(0.8)].mean()
            assert (got[k].n, got[k].auc, got[k].top_return) == (len(rows), pytest.approx(auc(rows)), pytest.approx(top))


def test_spread_and_curves(spark, scores):
    df = spark.createDataFrame(scores)
    low, high = scores.prob.quantile([0.2, 0.8])
    top, bottom = (scores.fwd_6m_return[m].mean() for m in (scores.prob >= high, scores.prob <= low))
    got = ev.long_short_spread(df).first()
    assert (got.top_return, got.bottom_return, got.spread) == pytest.approx((top, bottom, top - bottom))

    grown = np.ones(3)
    curves = sorted(ev.cumulative_curves(df).collect(), key=lambda r: r.date)
    for r, (date, rows) in zip(curves, scores.groupby("date"), strict=True):
        low, high = rows.prob.quantile([0.2, 0.8])
        grown *= 1 + np.array([rows.fwd_6m_return[m].mean() for m in (rows.prob >= high, rows.prob <= low, rows.prob >= 0)])
        assert r.date == date and (r.cum_top, r.cum_bottom, r.cum_all) == pytest.approx(tuple(grown))


def test_weights_halve_every_three_years(spark):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 1) + dt.timedelta(days=round(36 * 30.44))]
    rows = ev.time_decay_weights(spark.createDataFrame([(d,) for d in days], "date date")).orderBy("date").collect()
    assert [r.weight for r in rows] == pytest.approx([0.1, 0.2], rel=1e-3)


def test_sentiment_of_the_latest_quarter_or_neutral(spark):
    panel = spark.createDataFrame([("A", dt.date(2023, 3, 31)), ("A", dt.date(2023, 4, 30)), ("A", dt.date(2022, 12, 31)),
                                   ("B", dt.date(2023, 4, 30))], "ticker string, date date")
    names = list(SENTIMENT_DEFAULTS)
    quarters = spark.createDataFrame([("A", dt.date(2023, m, 1), float(m)) for m in (1, 4)], "ticker string, date date, v double")
    quarters = quarters.select("ticker", "date", *[F.col("v").alias(n) for n in names])
    got = {(r.ticker, r.date): [r[n] for n in names] for r in attach_sentiment(panel, quarters).collect()}
    neutral = list(SENTIMENT_DEFAULTS.values())
    assert got == {("A", dt.date(2023, 3, 31)): [1.0] * len(names), ("A", dt.date(2023, 4, 30)): [4.0] * len(names),
                   ("A", dt.date(2022, 12, 31)): neutral, ("B", dt.date(2023, 4, 30)): neutral}


def test_derived_factors(spark):
    names = ["mom_3m", "mom_6m", "mom_12m", "roe", "roa", "accrual_ratio", "debt_to_equity", "asset_growth",
             "operating_margin", "debt_to_assets"]
    rows = [("A", dt.date(2023, 1, 31), 0.3, 0.6, 0.9, 0.5, 0.2, 0.1, 2.0, None, 0.4, 0.8),
            ("B", dt.date(2023, 1, 31), 0.1, 0.2, 0.6, 0.4, 0.3, -0.1, 1.0, 0.5, 0.2, 0.3)]
    df = spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{n} double" for n in names))
    a, b = derived_factors(df).orderBy("ticker").collect()
    out = ["mom_reversal", "quality_spread", "earnings_quality", "leverage_growth", "mom_composite", "roic_proxy"]
    # The higher debt ranks first: half of the two rows, then all.
    assert [a[n] for n in out] == pytest.approx([-0.6, 0.3, -0.1, 0.0, 0.6, 0.4 * 0.5])
    assert [b[n] for n in out] == pytest.approx([-0.5, 0.1, 0.1, 0.5, 0.3, 0.2 * 1.0])
