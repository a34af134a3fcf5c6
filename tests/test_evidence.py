"""Audits, filing wording, factor premiums and the steadiest mix, against plain Python."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest

from factorpanel.operators.allocation import least_variance_mix, return_series
from factorpanel.operators.lookahead import lookahead_audit
from factorpanel.operators.novelty import filing_novelty
from factorpanel.plans import queries

from panel_checks import data_dir


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def test_lookahead_by_hand(spark):
    day = dt.date
    panel = spark.createDataFrame(
        [("A", day(2024, 4, 30), day(2024, 3, 31)), ("A", day(2024, 5, 31), day(2024, 3, 31)), ("B", day(2024, 5, 31), day(2024, 3, 31))],
        "ticker string, date date, report_date date")
    points = spark.createDataFrame(
        [("A", "revenue", "2024-03-31", 1.0, "2024-05-10"), ("A", "revenue", "2024-03-31", None, "2024-04-02"),
         ("A", "assets", "2024-03-31", 1.0, "2024-04-02"), ("B", "revenue", "2024-03-31", 1.0, "soon")],
        "ticker string, field string, end string, val double, filed string")
    filed = spark.createDataFrame([("A", day(2024, 4, 2)), ("A", day(2024, 5, 20)), ("B", day(2024, 3, 1))], "ticker string, date date")
    members = spark.createDataFrame([("A", None), ("B", day(2024, 6, 1)), ("B", day(2024, 7, 1))], "ticker string, date_added date")
    rows = lookahead_audit(panel, points, filed, members).orderBy("date").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 1, 0, 0), (2, 1, 0, 1, 1)]


def test_novelty_of_repeated_and_unrelated_texts(spark):
    weights = spark.createDataFrame([("A", "1", "x", 1.0), ("A", "2", "x", 1.0), ("A", "3", "x", 1.0), ("A", "4", "y", 1.0)],
                                    "ticker string, accession string, term string, weight double")
    day = dt.date(2024, 1, 1)
    listed = spark.createDataFrame([("A", a, day, p) for a, p in zip("1234", (1, 2, 3, 4))],
                                   "ticker string, accession string, date date, pos int")
    found = {r.accession: (r.novelty, r.closest_accession) for r in filing_novelty(weights, listed).collect()}
    assert found == {"1": (0.0, "2"), "2": (0.0, "3"), "3": (1.0, None), "4": (None, None)}


def _is_least(series, weights, volatility, shrink=0.1):
    """The conditions that only the best mix meets: no shift between stocks lowers the variance."""
    cov = np.atleast_2d(np.cov(series)) * (1 - shrink)
    cov[np.diag_indices(len(cov))] /= 1 - shrink
    variance, slope = weights @ cov @ weights, cov @ weights
    assert weights.sum() == pytest.approx(1, abs=1e-9) and weights.min() >= 0
    assert volatility == pytest.approx(np.sqrt(variance), rel=1e-6)
    assert slope.min() >= variance * (1 - 1e-6)


@pytest.mark.parametrize("stocks, days", [(1, 30), (60, 20), (25, 60)])
def test_the_mix_has_the_least_variance(spark, stocks, days):
    rng = np.random.default_rng(stocks)
    series = rng.normal(size=(stocks, days)) * rng.uniform(0.005, 0.05, (stocks, 1)) + rng.normal(size=days) * 0.02
    rows = [(f"S{i:02}", s.tolist()) for i, s in enumerate(series)] + [("still", [0.0] * days)]
    mix = least_variance_mix(spark.createDataFrame(rows, "ticker string, series array<double>")).orderBy("ticker").collect()
    assert len(mix) == stocks
    _is_least(series, np.array([r.weight for r in mix]), mix[0].volatility)


def test_series_need_an_earlier_and_a_recent_row(spark):
    rows = [(t, dt.date(2024, m, d), 0.1) for t, days in {
        "old": [(1, 1), (1, 30)], "new": [(1, 30), (2, 2)], "gap": [(1, 1), (2, 1)], "all": [(1, 1), (1, 30), (2, 1), (2, 2)]}.items()
        for m, d in days]
    found = return_series(spark.createDataFrame(rows, "ticker string, date date, return double"), 3).collect()
    assert {r.ticker: r.series for r in found} == {"gap": [0.0, 0.1, 0.0], "all": [0.1, 0.1, 0.1]}
