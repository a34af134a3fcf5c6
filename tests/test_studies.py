"""Research queries against plain Python over their inputs, and their laws."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from factorpanel.operators.correlation import rank_correlations
from factorpanel.operators.joins import asof_join
from factorpanel.operators.pointintime import financials_as_known
from factorpanel.operators.portfolio import simulate_portfolio
from factorpanel.plans import queries

from panel_checks import data_dir


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def test_a_later_restatement_changes_no_earlier_row(spark):
    months = spark.createDataFrame([("A", dt.date(2020, m, d)) for m, d in ((3, 31), (4, 30), (5, 31), (6, 30), (7, 31))],
                                   "ticker string, date date")
    facts = [("A", "revenue", "2020-03-31", "2020-04-20", 0, 10.0), ("A", "assets", "2020-03-31", "2020-04-20", 0, 5.0),
             ("A", "revenue", "2020-03-31", "2020-06-02", 1, 11.0), ("A", "revenue", "2020-06-30", "2020-07-20", 2, 20.0),
             ("A", "revenue", "soon", "2020-04-20", 3, 1.0), ("A", "revenue", "2020-04-30", None, 4, 1.0)]
    schema = "ticker string, field string, end string, filed string, pos int, val double"

    def replay(rows):
        known = financials_as_known(months, spark.createDataFrame(rows, schema), ["revenue", "assets"])
        return [(r.revenue, r.assets, str(r.filed_date)) for r in known.orderBy("date").collect()]
    first = [(None, None, "None"), (10.0, 5.0, "2020-04-20"), (10.0, 5.0, "2020-04-20"), (11.0, 5.0, "2020-06-02"),
             (20.0, None, "2020-07-20")]
    assert replay(facts) == first
    # A restatement to nothing uncovers the report before it, from its own month on.
    assert replay(facts + [("A", "revenue", "2020-06-30", "2020-07-30", 5, None)]) == first[:4] + [(11.0, 5.0, "2020-06-02")]


def test_forward_join_takes_the_next_row(spark):
    left = spark.createDataFrame([("A", 1), ("A", 3), ("A", 9), ("B", 1)], "k string, t int")
    right = spark.createDataFrame([("A", 3, "x"), ("A", 5, "y")], "k string, u int, v string")
    found = asof_join(left, right, "k", "t", "u", ["v"], forward=True).collect()
    assert sorted((r.k, r.t, r.v) for r in found) == [("A", 1, "x"), ("A", 3, "x"), ("A", 9, None), ("B", 1, None)]


def test_portfolio_ties_turnover_and_drawdown(spark):
    day = [dt.date(2024, m, 28) for m in (1, 2, 3)]
    rows = [("B", day[0], 1.0, -0.5), ("A", day[0], 1.0, 0.5), ("B", day[1], 2.0, -0.5), ("A", day[1], 1.0, None), ("A", day[2], 0.0, 0.1)]
    panel = spark.createDataFrame(rows, "ticker string, date date, s double, r double")
    found = simulate_portfolio(panel, "s", "r").orderBy("date").collect()
    assert [(r.holdings, r.turnover, r.portfolio_return) for r in found] == [(1, 1.0, 0.5), (1, 1.0, -0.5), (1, 1.0, 0.1)]
    assert [r.drawdown for r in found] == pytest.approx([0, -0.5, 0.825 / 1.5 - 1])


def test_reversing_a_factor_reverses_its_correlation(spark):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"date": ["a"] * 40 + ["b"] * 2, "x": rng.integers(0, 9, 42).astype(float), "y": rng.normal(size=42)})
    frame["z"], frame["same"] = -frame["x"], 1.0
    frame.loc[40:, "x"] = frame.loc[40:, "z"] = 3.0
    rows = {r.factor: r.ic for r in rank_correlations(spark.createDataFrame(frame), ["x", "z", "same"], "y").collect()}
    assert set(rows) == {"x", "z"} and rows["x"] == pytest.approx(-rows["z"]) and abs(rows["x"]) <= 1


def test_coverage_names_the_first_failure(spark):
    from factorpanel.operators.coverage import ranking_coverage
    day, old = dt.date(2024, 1, 31), dt.date(2023, 12, 31)
    names = ["cik", "price", "gone", "report", "shares", "cap", "sector", "ok"]
    members = spark.createDataFrame([(n,) for n in names + ["ok"]], "ticker string")
    monthly = spark.createDataFrame([(n, day, 10.0) for n in names if n not in ("price", "gone")] + [("gone", old, 9.0)],
                                    "ticker string, date date, close double")
    reports = spark.createDataFrame([(n, old, {"shares": None, "cap": 3e7}.get(n, 4e7)) for n in names if n != "report"]
                                    + [("report", dt.date(2024, 2, 1), 4e7), ("shares", dt.date(2023, 9, 30), 4e7)],
                                    "ticker string, report_date date, shares_outstanding double")
    sectors = spark.createDataFrame([(n, None if n == "sector" else "s") for n in names], "ticker string, sector string")
    rows = ranking_coverage(members, members.where("ticker != 'cik'"), monthly, reports, sectors).collect()
    assert {r.ticker: r.status for r in rows} == {
        "cik": "no_cik", "price": "no_price", "gone": "no_price", "report": "no_report", "shares": "no_shares",
        "cap": "small_cap", "sector": "no_sector", "ok": "ranked"} and len(rows) == len(names)
    assert {r.ticker: r.market_cap for r in rows}["cap"] == 3e8
