"""Physical plans of the main stages: shuffles follow the keys, no cartesian products,
no Python outside HTML decoding, filters and projections reach the scans."""

import re

import pytest

from factorpanel.config import DERIVED_FACTORS, PANEL_CLIP_COLUMNS, RELATIVE_BASES
from factorpanel.operators.crosssection import group_zscore, winsorize
from factorpanel.operators.panel import clean_panel, derived_factors, outperform_label
from factorpanel.operators.prices import price_factors
from factorpanel.plans.stages import PanelRun
from factorpanel.sources.filings import cap_filings

from panel_checks import data_dir


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


@pytest.fixture(scope="module")
def run(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield PanelRun(spark, f"{data_dir()}/sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def no_pairs(plan: str):
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_price_factors_shuffle_once_by_ticker(run):
    plan = executed(price_factors(run.prices().repartition("ticker")))
    ex = shuffles(plan)
    assert len(ex) == 1 and ex[0].startswith("ticker")
    no_pairs(plan)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_panel_cleaning_and_training_frame_shuffle_once_by_date(run):
    plan = executed(clean_panel(run.panel_before_clean().repartition("date"), PANEL_CLIP_COLUMNS))
    ex = shuffles(plan)
    assert len(ex) == 1 and ex[0].startswith("date")
    frame = outperform_label(group_zscore(winsorize(
        derived_factors(run.sector_panel().repartition("date")), DERIVED_FACTORS, by="date"),
        RELATIVE_BASES, ["date", "sector"]))
    plan = executed(frame)
    ex = shuffles(plan)
    assert len(ex) == 1 and ex[0].startswith("date")
    no_pairs(plan)


def test_filing_cap_limits_before_shuffle_and_pushes_filters(run):
    plan = executed(cap_filings(run.landed("filings"), run.universe()))
    # one partial top-n below the shuffle by ticker, one final above it
    assert plan.count("WindowGroupLimit") == 2
    below = plan[plan.rindex("Exchange hashpartitioning(ticker"):]
    assert "WindowGroupLimit" in below
    assert "EqualTo(form,8-K)" in plan
    assert "html" not in plan and "size_bytes" not in plan


def test_python_only_in_html_decoding(run):
    from factorpanel.operators.text import lexicon_lookups, score_texts
    from factorpanel.sources.filings import clean_documents
    cleaning = executed(clean_documents(run.landed("filing_documents")))
    assert cleaning.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in cleaning
    cache = run.landed("text_cache")
    scoring = executed(score_texts(cache, "text", lexicon_lookups(run.landed("lexicon"))))
    assert "EvalPython" not in scoring
    no_pairs(scoring)
