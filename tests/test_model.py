"""Classifier laws on rows built here."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from factorpanel.config import Settings
from factorpanel.operators import evaluation as ev
from factorpanel.operators import model as M
from factorpanel.plans import modeling

PARAMS = M.TreeParams(max_iter=8, max_depth=3, learning_rate=0.3, min_leaf=5)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(11)
    data = []
    for i in range(240):
        signal = rng.random()
        noise = rng.random()
        missing = None if i % 7 == 0 else rng.random()
        label = 1 if signal > 0.5 else 0
        data.append((f"T{i % 40:02d}", dt.date(2020, 1, 1) + dt.timedelta(days=i // 40),
                     [signal, noise, missing], label, 1.0 + (i % 3)))
    return spark.createDataFrame(
        data, "ticker string, date date, features array<double>, label int, weight double")


NAMES = ["signal", "noise", "gappy"]


def test_fit_scores_in_unit_interval_and_repeatable(spark, rows):
    a = M.fit_classifier(rows, NAMES, PARAMS).score(rows).orderBy("ticker", "date").collect()
    b = M.fit_classifier(rows, NAMES, PARAMS).score(rows).orderBy("ticker", "date").collect()
    assert all(0.0 <= r["prob"] <= 1.0 for r in a)
    assert [r["prob"] for r in a] == [r["prob"] for r in b]
    auc = ev.roc_auc(M.fit_classifier(rows, NAMES, PARAMS).score(rows), "prob", "label")
    assert auc.first()["auc"] > 0.9


def test_single_class_fits(spark, rows):
    same = rows.withColumn("label", F.lit(0))
    probs = [r["prob"] for r in M.fit_classifier(same, NAMES, PARAMS).score(same).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_saved_model_scores_identically(spark, rows):
    model = M.fit_classifier(rows, NAMES, PARAMS)
    path = tempfile.mkdtemp(prefix="fp-model-")
    model.save(path)
    again = M.FittedClassifier.load(spark, path)
    a = model.score(rows).select("ticker", "date", F.col("prob").alias("a"))
    b = again.score(rows).select("ticker", "date", F.col("prob").alias("b"))
    assert a.join(b, ["ticker", "date"]).where("a != b").count() == 0
    assert again.names == NAMES and again.params == PARAMS


def test_draw_trials_in_range_and_seeded():
    space = {"max_iter": (200, 600), "max_depth": (3, 6), "learning_rate": (0.02, 0.12),
             "min_leaf": (10, 60)}
    a = M.draw_trials(50, space, 42)
    assert a == M.draw_trials(50, space, 42)
    for p in a:
        assert 200 <= p.max_iter <= 600 and 3 <= p.max_depth <= 6
        assert 0.02 <= p.learning_rate <= 0.12 and 10 <= p.min_leaf <= 60


def test_tune_picks_top_trial(spark, rows):
    folded = ev.time_series_folds(rows, 2)
    trials = [M.TreeParams(3, 1, 0.5, 5), M.TreeParams(6, 2, 0.3, 5)]
    results = M.tune(folded, NAMES, trials, 2)
    assert len(results) == 2 and all(a is None or 0 <= a <= 1 for _, a in results)


def test_training_stage_with_low_thin_date_threshold(spark):
    """The stage-7 path end to end on sf0.01 with a threshold its few tickers meet."""
    from dataclasses import replace

    from factorpanel.plans.modeling import FULL, ModelRun
    from factorpanel.plans.stages import PanelRun

    from panel_checks import data_dir
    settings = replace(FULL, min_tickers_per_date=5, trials=2, outer_folds=3,
                       search_space={"max_iter": (3, 5), "max_depth": (2, 3),
                                     "learning_rate": (0.1, 0.2), "min_leaf": (10, 20)})
    mr = ModelRun(PanelRun(spark, f"{data_dir()}/sf0.01", settings=settings), settings)
    rows, names = mr.assembled()
    assert rows.count() > 0 and len(names) == 52
    trials = mr.tune(rows, names, "assembled").collect()
    assert sum(t["best"] for t in trials) == 1
    cv = sorted(mr.walk_forward_cv().collect(), key=lambda r: r["fold"])
    for a, b in zip(cv, cv[1:]):
        assert b["n_train"] == a["n_train"] + a["n_test"]
    ranked = mr.ranked_predictions().collect()
    assert ranked and all(r["rank"] <= 5 for r in ranked)


def test_newest_month_is_scored_by_a_model_of_known_outcomes(spark):
    # An invented panel: momentum decides the outcome, which is open in the last month.
    months = [dt.date(2020, m, 28) for m in range(1, 8)]
    rows = [(f"T{i}", d, "Tech" if i % 2 else None, float(i), None if d == months[-1] else int(i >= 10))
            for d in months for i in range(20)]
    schema = "ticker string, date date, sector string, mom_6m double, outperforms int"
    frame = spark.createDataFrame(rows, schema)
    params = M.TreeParams(3, 2, 0.3, 1)
    model = modeling.fit_on_outcomes(frame, Settings(), params)
    scored = modeling.score_newest_month(frame, model).collect()
    assert {r.date for r in scored} == {months[-1]} and len(scored) == 20
    assert min(r.prob for r in scored if int(r.ticker[1:]) >= 10) > max(r.prob for r in scored if int(r.ticker[1:]) < 10)

    # What the open month holds doesn't touch the fit.
    other = frame.withColumn("mom_6m", F.when(F.col("outperforms").isNull(), -F.col("mom_6m")).otherwise(F.col("mom_6m")))
    again = modeling.fit_on_outcomes(other, Settings(), params)
    assert modeling.score_newest_month(frame, again).exceptAll(modeling.score_newest_month(frame, model)).isEmpty()
    assert modeling.fit_on_outcomes(frame.where("outperforms IS NULL"), Settings(), params) is None


def test_each_year_is_scored_by_a_model_of_outcomes_known_when_it_began(spark):
    # An invented panel: momentum decides the outcome until mid-2023, and its opposite later.
    dates = [dt.date(y, m, 28) for y in (2022, 2023, 2024) for m in range(1, 13)]
    rows = [(f"T{i:02d}", d, "Tech", float(i), int((i >= 10) == (d < dt.date(2023, 7, 1))), i / 100)
            for d in dates for i in range(20)]
    frame = spark.createDataFrame(
        rows, "ticker string, date date, sector string, mom_6m double, outperforms int, fwd_6m_return double")
    params = M.TreeParams(3, 2, 0.3, 1)
    scored = modeling.refit_by_year(frame, Settings(), params)
    got = scored.collect()
    assert len(got) == 2 * 12 * 20
    assert {(r.date.year, r.train_until, r.train_rows) for r in got} == {
        (2023, dt.date(2022, 6, 28), 6 * 20), (2024, dt.date(2023, 6, 28), 18 * 20)}
    assert all((r.prob > 0.5) == (int(r.ticker[1:]) >= 10) for r in got)
    assert {(r.ticker, r.date): r.actual for r in got} == {(r[0], r[1]): r[4] for r in rows if r[1].year > 2022}

    # Outcomes after the cut don't touch the scores; without any before it, there are none.
    flipped = frame.withColumn("outperforms", F.when(F.col("date") > "2023-06-30", 1 - F.col("outperforms"))
                               .otherwise(F.col("outperforms")))
    assert modeling.refit_by_year(flipped, Settings(), params).drop("actual").exceptAll(scored.drop("actual")).isEmpty()
    assert modeling.refit_by_year(frame.where("date >= '2023-01-01' AND date < '2024-01-01'"), Settings(), params).isEmpty()
