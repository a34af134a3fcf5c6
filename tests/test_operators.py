"""Operators on small rows built here, with nulls, ties, gaps and zero denominators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from factorpanel.functions.arith import safe_div
from factorpanel.operators import crosssection as cs
from factorpanel.operators import evaluation as ev
from factorpanel.operators import joins, panel, timeseries
from factorpanel.operators.ordering import bucketed_position

D = dt.date


def test_safe_div_rule(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(safe_div("a", "b")).collect()]
    assert got == [math.inf, -math.inf, None, None, 1.5]


def test_yoy_growth_forward_fills(spark):
    vals = [1.0, 2.0, None, 4.0, None, 8.0]
    df = spark.createDataFrame([("T", D(2020, 1, i + 1), v) for i, v in enumerate(vals)],
                               "ticker string, report_date date, revenue double")
    out = timeseries.yoy_growth(df, {"g": "revenue"}, periods=2).orderBy("report_date")
    assert [r["g"] for r in out.collect()] == [None, None, 1.0, 1.0, 1.0, 1.0]


def test_pct_rank_descending_average_ties(spark):
    vals = [3.0, 1.0, 3.0, None, 2.0]
    df = spark.createDataFrame([(f"T{i}", D(2020, 1, 31), v) for i, v in enumerate(vals)],
                               "ticker string, date date, x double")
    out = cs.pct_rank(df, "x", "date", "r", ascending=False).orderBy("ticker")
    assert [r["r"] for r in out.collect()] == [0.375, 1.0, 0.375, None, 0.75]


def test_winsorize_global_bounds_and_infinity(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, None, 100.0]], "x double")
    bounds = cs.quantile_bounds(df, ["x"])["x"]
    assert bounds[0] == pytest.approx(1.04) and bounds[1] == pytest.approx(96.32)
    df2 = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, math.inf]], "x double")
    got = sorted(r[0] for r in cs.winsorize(df2, ["x"]).collect())
    assert got[0] == pytest.approx(1.03) and got[1:] == [2.0, 3.0, math.inf]
    assert cs.median_fill(df, ["x"]).where("x = 4.0").count() == 2


def test_month_end_resample_per_column_and_empty_month(spark):
    df = spark.createDataFrame(
        [("T", D(2024, 1, 10), 1.0, 7), ("T", D(2024, 1, 20), 2.0, None),
         ("T", D(2024, 3, 5), 3.0, 9)], "ticker string, date date, close double, volume bigint")
    out = timeseries.month_end_resample(df, ["close", "volume"]).orderBy("date").collect()
    assert [(r["date"], r["close"], r["volume"]) for r in out] == [
        (D(2024, 1, 31), 2.0, 7), (D(2024, 2, 29), None, None), (D(2024, 3, 31), 3.0, 9)]


def test_asof_join_takes_whole_row(spark):
    left = spark.createDataFrame([("T", 2), ("T", 3), ("U", 5)], "ticker string, t int")
    right = spark.createDataFrame([("T", 1, 5.0), ("T", 3, None)], "ticker string, r int, v double")
    out = joins.asof_join(left, right, "ticker", "t", "r", ["v"]).orderBy("ticker", "t").collect()
    assert [(r["ticker"], r["t"], r["v"]) for r in out] == [("T", 2, 5.0), ("T", 3, None),
                                                            ("U", 5, None)]


def test_rolling_volatility_first_value_on_21st_row(spark):
    rows = [("T", D(2020, 1, 1) + dt.timedelta(days=i), 100.0 + (i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = timeseries.rolling_volatility(timeseries.momentum(df), "return", "vol")
    vols = [r["vol"] for r in out.orderBy("date").collect()]
    assert vols[19] is None and vols[20] is not None


def test_outperform_label_median_tie_is_zero(spark):
    df = spark.createDataFrame([("A", 0.1), ("B", 0.2), ("C", 0.3), ("D", None)],
                               "ticker string, fwd_6m_return double").withColumns(
        {"date": F.lit(D(2024, 1, 31)), "sector": F.lit("S")})
    out = {r["ticker"]: r["outperforms"] for r in panel.outperform_label(df).collect()}
    assert out == {"A": 0, "B": 0, "C": 1}


def test_market_cap_floor_is_exclusive(spark):
    df = spark.createDataFrame([(1.0, 3e8), (2.0, 3e8), (1.0, None)],
                               "close double, shares_outstanding double")
    out = panel.market_cap_screen(panel.market_cap(df), 3e8)
    assert [r["close"] for r in out.collect()] == [2.0]


def test_zscore_single_member_group_is_null(spark):
    df = spark.createDataFrame([("A", "S1", 1.0), ("B", "S2", 1.0), ("C", "S2", 3.0)],
                               "ticker string, sector string, x double")
    out = {r["ticker"]: r["x_rel"] for r in cs.group_zscore(df, ["x"], "sector").collect()}
    assert out["A"] is None
    assert out["B"] == pytest.approx(-1 / (math.sqrt(2) + 1e-8))


def test_quintile_bins_right_closed(spark):
    vals = [.1, .2, .2, .2, .5, .6, .7, .8, .9, 1.0]
    df = spark.createDataFrame([(v, 0.0) for v in vals], "prob double, fwd_6m_return double")
    out = ev.quintile_returns(df, q=3).orderBy("quintile").collect()
    assert [r["n"] for r in out] == [4, 3, 3]


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roc_auc_matches_pair_count(spark, seed):
    import random
    rng = random.Random(seed)
    # made-up scores with many ties, negative zero and values outside [0, 1]
    rows = [(rng.choice([0.0, -0.0, 0.25, 0.5, 0.75, 1.0, 1.5, -0.2, rng.random()]),
             rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "prob double, actual int")
    got = ev.roc_auc(df).first()
    assert got["auc"] == pytest.approx(_brute_auc(rows))
    assert got["n_pos"] + got["n_neg"] == 300


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "prob double, actual int")
    assert ev.roc_auc(df).first()["auc"] is None
    empty = spark.createDataFrame([], "prob double, actual int")
    assert ev.roc_auc(empty).first()["n_pos"] == 0


def test_bucketed_position_matches_row_number(spark):
    rows = [("A" if i % 3 else "B", D(2020, 1 + i % 12, 1 + i % 27), f"x{i:03d}")
            for i in range(200)]
    df = spark.createDataFrame(rows, "g string, d date, k string")
    out = bucketed_position(df, ["g"], [F.col("d").desc(), F.col("k").desc()],
                            F.date_trunc("month", "d"), "pos", descending=True)
    got = {(r["g"], r["k"]): r["pos"] for r in out.collect()}
    for g in ("A", "B"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]), reverse=True)
        assert [got[(g, r[2])] for r in ordered] == list(range(1, len(ordered) + 1))


def test_time_series_folds_expanding(spark):
    rows = [(f"T{i % 4}", D(2020, 1, 1) + dt.timedelta(days=i // 4)) for i in range(40)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    out = ev.time_series_folds(df, 3).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(40))
    t = 40 // 4
    folds = [r["test_fold"] for r in out]
    assert folds[: 40 - 3 * t] == [None] * (40 - 3 * t)
    assert folds[40 - 3 * t:] == [0] * t + [1] * t + [2] * t


def test_score_histogram_bins(spark):
    rows = [(0.0, 1), (0.5, 1), (1.0, 1), (0.3, 0)]
    out = ev.score_histogram(spark.createDataFrame(rows, "prob double, actual int"), 30)
    ones = {r["bin"]: r["count"] for r in out.where("actual = 1").collect()}
    assert len(ones) == 30 and ones[0] == 1 and ones[15] == 1 and ones[29] == 1
    zeros = out.where("actual = 0").collect()
    assert sum(r["count"] for r in zeros) == 1 and len(zeros) == 30


def test_drop_thin_dates(spark):
    df = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2)], "ticker string, date int")
    assert joins.drop_thin_dates(df, 2).count() == 2


def test_conform_columns_accepts_legacy_names(spark):
    df = spark.createDataFrame([("A", 0.1, "S")], "ticker string, fwd_3m_return double, Sector string")
    out = panel.conform_columns(df, ["ticker", "fwd_6m_return", "sector", "absent"])
    assert out.columns == ["ticker", "fwd_6m_return", "sector"]


def test_union_batches_fills_missing_columns(spark):
    from factorpanel.sources.tables import union_batches
    a = spark.createDataFrame([("A", 1.0)], "ticker string, close double")
    b = spark.createDataFrame([("B", 7)], "ticker string, volume bigint")
    rows = sorted(union_batches([a, b]).collect())
    assert [tuple(r) for r in rows] == [("A", 1.0, None), ("B", None, 7)]


def test_fill_defaults_and_split(spark):
    df = spark.createDataFrame([("A", D(2022, 12, 31), None), ("B", D(2023, 1, 31), 0.2),
                                ("C", D(2023, 1, 31), None)],
                               "ticker string, date date, fwd_6m_return double")
    filled = panel.fill_defaults(df, {"fwd_6m_return": 0.0, "absent": 1.0})
    assert filled.where("fwd_6m_return is null").count() == 0
    split = {r["ticker"]: r["split"] for r in
             panel.chronological_split(df, D(2022, 12, 31), D(2023, 1, 1)).collect()}
    assert split == {"A": "train", "B": "test"}


def test_sector_median_fill_falls_back_to_the_whole_table(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", None), (None, 10.0), (None, None)],
                               "sector string, x double")
    filled = cs.sector_median_fill(df, ["x"])
    expected = [("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 3.0), (None, 10.0), (None, 3.0)]
    assert sorted(str(tuple(r)) for r in filled.collect()) == sorted(map(str, expected))
    assert filled.columns == df.columns
