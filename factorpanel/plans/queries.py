"""Named queries over a folder of landed tables.

Each function takes ``(spark, source_dir)`` and returns a DataFrame.  They run
the stages they need through a fresh ``PanelRun`` (stage tables are stored and
reused within the call) and then apply one operator, so each query shows one
step of the pipeline on the whole tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.config import (
    DERIVED_FACTORS, FUNDAMENTAL_FACTORS, PANEL_CLIP_COLUMNS, RATIO_COLUMNS, RELATIVE_COLUMNS,
    TOPIC_COLUMNS, Settings,
)
from factorpanel.operators import crosssection as cs
from factorpanel.operators import evaluation as ev
from factorpanel.operators import joins, panel, text, timeseries
from factorpanel.plans.stages import PanelRun
from factorpanel.sources import filings

SETTINGS = Settings()


def _run(spark: SparkSession, source_dir: str) -> PanelRun:
    return PanelRun(spark, source_dir, settings=SETTINGS)


# -- universe and financials --------------------------------------------------------------
def cik_directory(spark, source_dir) -> DataFrame:
    """One padded CIK per directory ticker, the last entry winning."""
    return _run(spark, source_dir).directory()


def ticker_universe(spark, source_dir) -> DataFrame:
    """Index members mapped to directory tickers that have a CIK."""
    return _run(spark, source_dir).universe()


def xbrl_quarterly_facts(spark, source_dir) -> DataFrame:
    """The XBRL points feeding each financial field, after tag, unit and 10-Q filters."""
    return _run(spark, source_dir).fact_points()


def ingest_financials(spark, source_dir) -> DataFrame:
    """Stored quarterly financials, one row per ticker and period end."""
    return _run(spark, source_dir).financials()


def accounting_ratios(spark, source_dir) -> DataFrame:
    """The seven accounting ratios of each financials row, unclipped."""
    fin = _run(spark, source_dir).financials()
    return panel.accounting_ratios(fin).select("ticker", "report_date", *RATIO_COLUMNS)


def yoy_growth(spark, source_dir) -> DataFrame:
    """Revenue, income and asset growth against four reports earlier."""
    fin = _run(spark, source_dir).financials()
    return timeseries.yoy_growth(fin, periods=SETTINGS.yoy_periods).select(
        "ticker", "report_date", "revenue_yoy", "income_yoy", "asset_growth")


def _winsorized_ratios(run: PanelRun) -> DataFrame:
    ratios = panel.accounting_ratios(run.financials()).select(
        "ticker", "report_date", *RATIO_COLUMNS)
    return cs.winsorize(ratios, RATIO_COLUMNS, None, SETTINGS.winsor_lo, SETTINGS.winsor_hi)


def winsorize_global(spark, source_dir) -> DataFrame:
    """Accounting ratios clipped to whole-table 1%/99% quantiles."""
    return _winsorized_ratios(_run(spark, source_dir))


def median_impute(spark, source_dir) -> DataFrame:
    """Clipped ratios with nulls filled by the sector median, else the global median."""
    run = _run(spark, source_dir)
    df = _winsorized_ratios(run).join(run.sectors().select("ticker", "sector"), "ticker", "left")
    return cs.sector_median_fill(df, RATIO_COLUMNS).select(
        "ticker", "report_date", "sector", *RATIO_COLUMNS)


def build_fundamental_factors(spark, source_dir) -> DataFrame:
    """Stored fundamental factors (stage 3)."""
    return _run(spark, source_dir).fundamental_factors()


# -- prices -------------------------------------------------------------------------------
def ingest_prices(spark, source_dir) -> DataFrame:
    """Stored prices, the latest delivery of each ticker and day winning (stage 2)."""
    return _run(spark, source_dir).prices()


def daily_momentum(spark, source_dir) -> DataFrame:
    """Daily return and 3/6/12-month momentum in trading rows."""
    prices = _run(spark, source_dir).prices()
    return timeseries.momentum(prices).select("ticker", "date", "return", "mom_3m", "mom_6m",
                                              "mom_12m")


def rolling_volatility(spark, source_dir) -> DataFrame:
    """Trailing 126-row sample volatility of daily returns (at least 20 returns)."""
    mom = timeseries.momentum(_run(spark, source_dir).prices())
    return timeseries.rolling_volatility(mom, "return", "vol", SETTINGS.vol_window,
                                         SETTINGS.vol_min_periods).select("ticker", "date", "vol")


def group_median_impute(spark, source_dir) -> DataFrame:
    """Volatility with nulls filled by the ticker's median volatility."""
    mom = timeseries.momentum(_run(spark, source_dir).prices())
    vol = timeseries.rolling_volatility(mom, "return", "vol_6m", SETTINGS.vol_window,
                                        SETTINGS.vol_min_periods)
    return cs.median_fill(vol, ["vol_6m"], by="ticker").select("ticker", "date", "vol_6m")


def winsorize_by_group(spark, source_dir) -> DataFrame:
    """Return and momenta (nulls as 0) clipped to each ticker's 1%/99% quantiles."""
    cols = ["return", "mom_3m", "mom_6m", "mom_12m"]
    mom = timeseries.momentum(_run(spark, source_dir).prices()).fillna(0.0, subset=cols)
    return cs.winsorize(mom, cols, by="ticker", lo=SETTINGS.winsor_lo,
                        hi=SETTINGS.winsor_hi).select("ticker", "date", *cols)


def build_price_factors(spark, source_dir) -> DataFrame:
    """Stored price factors (stage 4)."""
    return _run(spark, source_dir).price_factors()


def _monthly_close(run: PanelRun) -> DataFrame:
    return timeseries.month_end_resample(run.prices(), ["close", "volume"])


def month_end_resample(spark, source_dir) -> DataFrame:
    """Month-end close and volume, each the month's last non-null value; empty months kept."""
    return _monthly_close(_run(spark, source_dir))


def forward_return(spark, source_dir) -> DataFrame:
    """Six-month forward return of each ticker-month."""
    m = _monthly_close(_run(spark, source_dir))
    return timeseries.forward_return(m, SETTINGS.horizon_months).select(
        "ticker", "date", "close", "fwd_6m_return")


# -- filings and text ---------------------------------------------------------------------
def recent_8k_filings(spark, source_dir) -> DataFrame:
    """Universe 8-K filings from 2010 on, numbered newest first per ticker."""
    run = _run(spark, source_dir)
    return filings.recent_8k_filings(run.landed("filings"), run.universe(), SETTINGS.min_year)


def cap_filings(spark, source_dir) -> DataFrame:
    """The 60 newest qualifying 8-K filings per ticker."""
    return _run(spark, source_dir).kept_filings()


def resolve_filing_documents(spark, source_dir) -> DataFrame:
    """The landed main document of each kept 8-K, and where it was found."""
    return _run(spark, source_dir).resolved_documents()


def dedup_text_cache(spark, source_dir) -> DataFrame:
    """The text cache with trimmed accessions, the last loaded text of each."""
    run = _run(spark, source_dir)
    return filings.dedup_text_cache(run.landed("text_cache")).select("accession", "text")


def clean_filing_text(spark, source_dir) -> DataFrame:
    """Cleaned plain text of the latest fetch of each landed document."""
    return filings.clean_documents(_run(spark, source_dir).landed("filing_documents"),
                                   SETTINGS.max_chars)


def refresh_text_cache(spark, source_dir) -> DataFrame:
    """The text cache after cleaning and appending the kept filings' missing texts."""
    return _run(spark, source_dir).refresh_text_cache()


def items_to_text(spark, source_dir) -> DataFrame:
    """Descriptive words for each distinct item-code list of the filings."""
    run = _run(spark, source_dir)
    return text.items_text_table(run.landed("filings", ["items"]), run.landed("item_codes"))


def lexicon_sentiment(spark, source_dir) -> DataFrame:
    """Lexicon compound score of each cached filing text."""
    run = _run(spark, source_dir)
    cache = filings.dedup_text_cache(run.landed("text_cache"))
    scored = text.score_with_lexicon(cache, "text", run.landed("lexicon"))
    return scored.select("accession", "score")


def score_filings(spark, source_dir) -> DataFrame:
    """Stored sentiment of each kept filing from its text or item codes."""
    return _run(spark, source_dir).scored_filings().drop("scored_text")


def quarterly_sentiment(spark, source_dir) -> DataFrame:
    """Quarterly sentiment summary per ticker."""
    run = _run(spark, source_dir)
    return text.quarterly_sentiment(run.scored_filings().drop("scored_text"), None,
                                    SETTINGS.winsor_lo, SETTINGS.winsor_hi)


def ngram_vocabulary(spark, source_dir) -> DataFrame:
    """Unigram and bigram vocabulary of the real filing texts."""
    return _run(spark, source_dir).text_model()["vocabulary"]


def tfidf_weights(spark, source_dir) -> DataFrame:
    """Sublinear TF-IDF weight of each kept term in each real filing text."""
    return _run(spark, source_dir).text_model()["weights"]


def lsa_topics(spark, source_dir) -> DataFrame:
    """Unit-length 15-topic vector of each scored filing."""
    return _run(spark, source_dir).filing_topics()


def topic_explained_variance(spark, source_dir) -> DataFrame:
    """Share of TF-IDF variance explained by each topic."""
    run = _run(spark, source_dir)
    m = run.text_model()
    if not m["fitted"]:
        return spark.createDataFrame([], "topic int, ratio double")
    raw = text.project(m["weighted"], m["loadings"], normalise=False)
    return text.explained_variance(m["weights"], raw, m["n_docs"], SETTINGS.n_topics)


def topic_top_terms(spark, source_dir) -> DataFrame:
    """The eight terms with the largest signed loading on each of the first five topics."""
    run = _run(spark, source_dir)
    m = run.text_model()
    if not m["fitted"]:
        return spark.createDataFrame([], "topic int, rank int, term string, loading double")
    return text.topic_top_terms(text.loadings_frame(spark, m["terms"], m["loadings"]))


def quarterly_topics(spark, source_dir) -> DataFrame:
    """Mean topic weights per ticker and quarter, filings without text as zeros."""
    run = _run(spark, source_dir)
    scored = run.scored_filings().select("ticker", "accession", "date")
    topics = run.filing_topics()
    return (scored.join(topics, ["ticker", "accession"], "left")
            .groupBy("ticker", F.trunc("date", "quarter").alias("date"))
            .agg(*[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in TOPIC_COLUMNS]))


def build_sentiment_features(spark, source_dir) -> DataFrame:
    """Stored quarterly sentiment and topic features (stage 5)."""
    return _run(spark, source_dir).sentiment_features()


# -- monthly panel ------------------------------------------------------------------------
def asof_fundamentals(spark, source_dir) -> DataFrame:
    """Each ticker-month with the whole latest fundamental report ended by its month end."""
    run = _run(spark, source_dir)
    left = _monthly_close(run).select("ticker", "date", "close")
    right = run.fundamental_factors().select("ticker", "report_date", "shares_outstanding",
                                             *FUNDAMENTAL_FACTORS)
    return joins.asof_join(left, right, "ticker", "date", "report_date",
                           ["report_date", "shares_outstanding", *FUNDAMENTAL_FACTORS])


def attach_sentiment(spark, source_dir) -> DataFrame:
    """Each ticker-month with its latest quarterly sentiment and topics, neutral by default."""
    run = _run(spark, source_dir)
    left = _monthly_close(run).select("ticker", "date")
    return joins.attach_sentiment(left, run.sentiment_features())


def market_cap_screen(spark, source_dir) -> DataFrame:
    """Month-end market cap from as-of shares, above the 300 million floor."""
    df = panel.market_cap(asof_fundamentals(spark, source_dir))
    return panel.market_cap_screen(df, SETTINGS.market_cap_floor).select(
        "ticker", "date", "close", "shares_outstanding", "market_cap", "log_market_cap")


def build_model_dataset(spark, source_dir) -> DataFrame:
    """Stored monthly panel (stage 6)."""
    return _run(spark, source_dir).model_dataset()


def approx_winsor_bounds(spark, source_dir) -> DataFrame:
    """Per-date approximate 1%/99% clip bounds of the panel factors from mergeable
    quantile sketches, for cross-sections too large for exact quantiles."""
    run = _run(spark, source_dir)
    df = run.panel_before_clean().fillna(0.0, subset=["revenue_yoy", "income_yoy",
                                                       "asset_growth"])
    df = cs.median_fill(df, RATIO_COLUMNS, by="date")
    return cs.approx_bounds(df, PANEL_CLIP_COLUMNS, "date", SETTINGS.winsor_lo,
                            SETTINGS.winsor_hi).select(
        "date", "factor", F.col("n").cast("long"), "lo", "hi")


def attach_sector(spark, source_dir) -> DataFrame:
    """Panel rows with their sector; tickers without one drop."""
    return _run(spark, source_dir).sector_panel().select("ticker", "date", "sector")


def derived_factors(spark, source_dir) -> DataFrame:
    """Reversal, quality spread, earnings quality, leverage growth, composite momentum
    and the return-on-capital proxy of each sector-tagged panel row."""
    df = panel.derived_factors(_run(spark, source_dir).sector_panel())
    return df.select("ticker", "date", *DERIVED_FACTORS)


def pct_rank(spark, source_dir) -> DataFrame:
    """Descending average-tie rank of debt to assets within each date, as a fraction."""
    df = _run(spark, source_dir).sector_panel()
    return cs.pct_rank(df, "debt_to_assets", "date", "debt_rank", ascending=False).select(
        "ticker", "date", "debt_rank")


def sector_zscore(spark, source_dir) -> DataFrame:
    """Momentum, volatility, size and profitability as z-scores within date and sector."""
    cols = ["mom_3m", "mom_6m", "mom_12m", "vol_6m", "log_market_cap", "roa", "roe"]
    df = cs.group_zscore(_run(spark, source_dir).sector_panel(), cols, ["date", "sector"])
    return df.select("ticker", "date", "sector", *[f"{c}_rel" for c in cols])


def outperform_label(spark, source_dir) -> DataFrame:
    """1 when the six-month forward return beats the date-and-sector median."""
    df = panel.outperform_label(_run(spark, source_dir).sector_panel())
    return df.select("ticker", "date", "sector", "fwd_6m_return", "outperforms")


TRAINING_COLUMNS = (["ticker", "date", "sector", "fwd_6m_return"] + DERIVED_FACTORS
                    + RELATIVE_COLUMNS + ["outperforms"])


def build_training_frame(spark, source_dir) -> DataFrame:
    """The labelled training frame: sector, derived and relative features, label."""
    return _run(spark, source_dir).training_frame().select(*TRAINING_COLUMNS)


def _thin_filtered(run: PanelRun) -> DataFrame:
    return joins.drop_thin_dates(run.training_frame(), SETTINGS.min_tickers_per_date)


def drop_thin_dates(spark, source_dir) -> DataFrame:
    """Training rows of dates with at least 80 tickers."""
    return _thin_filtered(_run(spark, source_dir)).select("ticker", "date")


def display_zscores(spark, source_dir) -> DataFrame:
    """Latest-date z-scores within sector of the return-on-capital proxy, earnings
    quality and six-month momentum, for the prediction table."""
    df = _thin_filtered(_run(spark, source_dir))
    latest = df.agg(F.max("date")).first()[0]
    cols = ["roic_proxy", "earnings_quality", "mom_6m"]
    if latest is None:
        return spark.createDataFrame([], "ticker string, date date, sector string, "
                                         "roic_proxy_display double, earnings_quality_display "
                                         "double, mom_6m_display double")
    snap = df.where(F.col("date") == F.lit(latest))
    return cs.group_zscore(snap, cols, "sector", "_display").select(
        "ticker", "date", "sector", *[f"{c}_display" for c in cols])


def time_decay_weights(spark, source_dir) -> DataFrame:
    """Age weights with a 36-month half-life, the oldest rows at 0.1."""
    df = _thin_filtered(_run(spark, source_dir))
    return ev.time_decay_weights(df, SETTINGS.half_life_months).select("ticker", "date", "weight")


def time_series_folds(spark, source_dir) -> DataFrame:
    """Eight expanding walk-forward folds by row position."""
    df = _thin_filtered(_run(spark, source_dir)).select("ticker", "date")
    return ev.time_series_folds(df, SETTINGS.outer_folds).select(
        "ticker", "date", "position", "test_fold")


def _split(run: PanelRun) -> DataFrame:
    return panel.chronological_split(run.training_frame(), SETTINGS.train_end,
                                     SETTINGS.test_start)


def chronological_split(spark, source_dir) -> DataFrame:
    """Training rows up to 2022-12-31 and out-of-sample test rows from 2023-01-01."""
    return _split(_run(spark, source_dir)).select("ticker", "date", "split")


def _snapshot(run: PanelRun) -> DataFrame:
    test = _split(run).where(F.col("split") == "test")
    d = ev.snapshot_date(test, SETTINGS.snapshot_min_rows)
    return test.where(F.lit(d).isNotNull() & (F.col("date") == F.lit(d)))


def latest_snapshot(spark, source_dir) -> DataFrame:
    """All rows of the latest test date with at least 20 labelled rows."""
    return _snapshot(_run(spark, source_dir)).select("ticker", "date")


# -- profiles and gates -------------------------------------------------------------------
def table_profile(spark, source_dir) -> DataFrame:
    """Rows, tickers and date range of the stored stage tables."""
    from factorpanel.operators.profile import table_profile as profile
    run = _run(spark, source_dir)
    return profile([("financials", run.financials(), "report_date"),
                    ("prices", run.prices(), "date"),
                    ("price_factors", run.price_factors(), "date"),
                    ("model_dataset", run.model_dataset(), "date")])


def null_rates(spark, source_dir) -> DataFrame:
    """Missing-value shares of the fundamental factors (above 5%) and of the panel (above 0)."""
    from factorpanel.operators.profile import null_rates as rates
    run = _run(spark, source_dir)
    return rates(run.fundamental_factors(), "fundamentals", 0.05).unionByName(
        rates(run.model_dataset(), "panel", 0.0))


def value_shares(spark, source_dir) -> DataFrame:
    """Sector mix, label balance and scoring-source coverage."""
    from factorpanel.operators.profile import value_shares as shares
    run = _run(spark, source_dir)
    thin = _thin_filtered(run)
    return (shares(thin, "sector", "sector")
            .unionByName(shares(thin, "outperforms", "outperforms"))
            .unionByName(shares(run.scored_filings(), "score_source", "score_source")))


def quality_gates(spark, source_dir) -> DataFrame:
    """The run's stop conditions with their measured values (table ``quality_gates``).
    Once they are stored, a failed gate stops the run with an error."""
    from factorpanel.config import FINANCIAL_FIELDS
    from factorpanel.operators.profile import enforce_gates, quality_gates as gates
    from factorpanel.plans.stages import StageFailed
    from factorpanel.sources.xbrl import pivot_financials
    run = _run(spark, source_dir)
    fin = pivot_financials(run.fact_points(), FINANCIAL_FIELDS)
    kept = filings.cap_filings(run.landed("filings"), run.universe(),
                               SETTINGS.filings_per_ticker, SETTINGS.min_year)
    try:
        dataset = run.model_dataset()
    except StageFailed:
        dataset = spark.createDataFrame([], "ticker string")  # no panel, so no label
    rows = run.store.write(gates(fin, kept, dataset), "quality_gates")
    enforce_gates(rows)
    return rows


# -- flagship -----------------------------------------------------------------------------
def momentum_sector_leaders(spark, source_dir, k: int = 5, min_rows: int = 1) -> DataFrame:
    """On the latest labelled month, the k strongest six-month momentum stocks per sector
    and whether each beat its sector over the next six months.

    Needs no model: prices -> price factors -> month ends -> forward return ->
    sector -> label -> snapshot -> top k.  One shuffle by ticker for the
    series, one by date for the cross-section.
    """
    run = _run(spark, source_dir)
    monthly = run.monthly_prices().select("ticker", "date", "mom_6m", "fwd_6m_return")
    tagged = joins.attach_sector(monthly, run.sectors())
    labelled = panel.outperform_label(tagged)
    d = ev.snapshot_date(labelled, min_rows)
    if d is None:
        return spark.createDataFrame([], "sector string, rank int, ticker string, date date, "
                                         "mom_6m double, fwd_6m_return double, outperforms int")
    snap = labelled.where(F.col("date") == F.lit(d))
    return ev.top_k_per_group(snap, "mom_6m", "sector", k).select(
        "sector", F.col("rank").cast("int"), "ticker", "date", "mom_6m", "fwd_6m_return",
        F.col("outperforms").cast("int"))
