"""Queries without reference SQL, checked against brute-force Python over their inputs."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorpanel.config import PANEL_CLIP_COLUMNS
from factorpanel.plans import queries
from factorpanel.plans.stages import PanelRun

from panel_checks import assert_rows_close, data_dir


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def test_resolve_documents_brute_force(spark, folder):
    run = PanelRun(spark, folder)
    kept = run.kept_filings().collect()
    index = {r["accession"]: r["documents"] for r in run.landed("filing_index").collect()}
    landed = {r["path"] for r in run.landed("filing_documents", ["path"]).collect()}
    want = []
    for k in kept:
        path = source = None
        if k["accession"] and k["primary_document"]:
            acc = k["accession"].replace("-", "")
            primary = f"{k['cik']}/{acc}/{k['primary_document']}"
            if primary in landed:
                path, source = primary, "primary"
            else:
                entries = [d for d in (index.get(k["accession"]) or [])
                           if d["type"] in ("8-K", "8-K/A") or d["sequence"] == "1"]
                if entries:
                    alt = f"{k['cik']}/{acc}/{entries[0]['name']}"
                    if alt in landed:
                        path, source = alt, "index"
        want.append((k["ticker"], k["accession"], path, source))
    assert_rows_close(queries.resolve_filing_documents(spark, folder).collect(), want)


def test_vocabulary_brute_force(spark):
    folder = f"{data_dir()}/sf0.001"
    run = PanelRun(spark, folder)
    docs = (run.scored_filings().where("score_source = 'text'")
            .select("scored_text").collect())
    stops = {r["word"] for r in run.landed("stop_words").collect()}
    df, tf = Counter(), Counter()
    for d in docs:
        toks = [t for t in re.findall(r"\w{2,}", d["scored_text"].lower()) if t not in stops]
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        tf.update(terms)
        df.update(set(terms))
    n = len(docs)
    kept = [t for t in df if 3 <= df[t] <= 0.85 * n]
    kept.sort(key=lambda t: (-tf[t], t))
    want = [(t, df[t], tf[t], i + 1) for i, t in enumerate(kept[:8000])]
    assert_rows_close(queries.ngram_vocabulary(spark, folder).collect(), want)


def test_quarterly_sentiment_brute_force(spark, folder):
    run = PanelRun(spark, folder)
    pdf = run.scored_filings().drop("scored_text").toPandas()
    pdf["q"] = pd.to_datetime(pdf["date"]).dt.to_period("Q").dt.start_time.dt.date
    g = pdf.groupby(["ticker", "q"])
    out = pd.DataFrame({
        "avg": g["sentiment_score"].mean(),
        "bull": g["sentiment_label"].apply(lambda s: (s == "positive").mean()),
        "bear": g["sentiment_label"].apply(lambda s: (s == "negative").mean()),
        "vol": g["sentiment_score"].std().fillna(0.0),
        "cnt": np.log1p(g.size()),
        "cov": g["score_source"].apply(lambda s: (s == "text").mean()),
    }).reset_index()
    for c in ["avg", "vol"]:
        lo, hi = out[c].quantile(0.01), out[c].quantile(0.99)
        out[c] = out[c].clip(lo, hi)
    want = [tuple(r) for r in out[["ticker", "q", "avg", "bull", "bear", "vol", "cnt",
                                   "cov"]].itertuples(index=False)]
    assert_rows_close(queries.quarterly_sentiment(spark, folder).collect(), want)


def test_explained_variance_brute_force(spark, folder):
    run = PanelRun(spark, folder)
    m = run.text_model()
    if not m["fitted"]:
        pytest.skip("corpus below the fitting minimum")
    index = {t: i for i, t in enumerate(m["terms"])}
    rows = m["weights"].collect()
    docs = sorted({(r["ticker"], r["accession"]) for r in rows})
    pos = {d: i for i, d in enumerate(docs)}
    x = np.zeros((m["n_docs"], len(index)))
    for r in rows:
        x[pos[(r["ticker"], r["accession"])], index[r["term"]]] = r["weight"]
    proj = x @ m["loadings"]
    want = proj.var(axis=0) / x.var(axis=0).sum()
    got = sorted(queries.topic_explained_variance(spark, folder).collect())
    assert [r["ratio"] for r in got] == pytest.approx(list(want), rel=1e-6, abs=1e-12)
    assert sum(r["ratio"] for r in got) <= 1.0 + 1e-9


def test_approx_bounds_rank_error(spark, folder):
    got = queries.approx_winsor_bounds(spark, folder).collect()
    run = PanelRun(spark, folder)
    from factorpanel.config import RATIO_COLUMNS
    from factorpanel.operators.crosssection import median_fill
    base = run.panel_before_clean().fillna(0.0, subset=["revenue_yoy", "income_yoy",
                                                         "asset_growth"])
    pdf = median_fill(base, RATIO_COLUMNS, by="date").select(
        "date", *PANEL_CLIP_COLUMNS).toPandas()
    by_date = {d: g for d, g in pdf.groupby("date")}
    assert got
    for r in got:
        vals = np.sort(by_date[r["date"]][r["factor"]].dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n
        for bound, p in ((r["lo"], 0.01), (r["hi"], 0.99)):
            ranks = np.nonzero(vals == bound)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - math.ceil(p * n))) <= 0.01 * n + 1e-9


def test_model_dataset_invariants(spark, folder):
    df = queries.build_model_dataset(spark, folder)
    pdf = df.toPandas()
    assert (pdf["market_cap"] > 3e8).all()
    num = pdf.select_dtypes("number")
    assert not np.isinf(num.to_numpy(dtype=float)).any()
    assert pdf[["revenue_yoy", "income_yoy", "asset_growth"]].notna().all().all()
    assert not pdf.duplicated(["ticker", "date"]).any()


def test_profiles_brute_force(spark, folder):
    run = PanelRun(spark, folder)
    fin = run.financials().toPandas()
    prof = {r["stage"]: r for r in queries.table_profile(spark, folder).collect()}
    assert prof["financials"]["rows"] == len(fin)
    assert prof["financials"]["tickers"] == fin["ticker"].nunique()
    assert prof["financials"]["first_date"] == fin["report_date"].min()
    ff = run.fundamental_factors().toPandas()
    rates = {(r["stage"], r["column"]): r["null_rate"]
             for r in queries.null_rates(spark, folder).collect()}
    for c in ff.columns:
        rate = ff[c].isna().mean()
        assert ((("fundamentals", c) in rates) == (rate > 0.05))
        if rate > 0.05:
            assert rates[("fundamentals", c)] == pytest.approx(rate)
    shares = [r for r in queries.value_shares(spark, folder).collect()
              if r["measure"] == "score_source"]
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    gates = {r["gate"]: r for r in queries.quality_gates(spark, folder).collect()}
    assert gates["financials_not_empty"]["value"] == len(fin)
    assert all(r["passed"] for r in gates.values())


def test_refresh_text_cache_is_idempotent(spark, folder):
    first = sorted(queries.refresh_text_cache(spark, folder).collect())
    again = sorted(PanelRun(spark, folder, reuse=False).refresh_text_cache().collect())
    assert first == again
    landed = {r["accession"].strip() for r in
              spark.read.parquet(f"{folder}/text_cache.parquet").collect()}
    assert landed <= {r["accession"] for r in first}
    assert all(r["text"] is not None for r in first)


def test_split_and_snapshot(spark, folder):
    split = queries.chronological_split(spark, folder).collect()
    assert all((r["split"] == "train") == (str(r["date"]) <= "2022-12-31") for r in split)
    frame = queries.build_training_frame(spark, folder).select("ticker", "date").collect()
    assert len(split) <= len(frame)
    snap = queries.latest_snapshot(spark, folder).collect()
    counts = Counter(r["date"] for r in split if r["split"] == "test")
    eligible = [d for d, c in counts.items() if c >= 20]
    assert (len(snap) == counts[max(eligible)]) if eligible else not snap
