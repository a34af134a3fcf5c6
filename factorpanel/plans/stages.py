"""The stages of a panel run, each reading the previous stages' stored tables.

``PanelRun`` binds a session, a folder of landed tables and a table store.
Each stage method computes its table from upstream stages, stores it
(as a new version) and returns the stored table, memoized for
the rest of the run.  Storing cuts the lineage: downstream plans start from
Parquet scans, so a lost executor recomputes at most one stage, and the
optimizer prunes stored columns and pushes filters into the scans.

Stages: 1 financials, 2 prices, 3 fundamental_factors, 4 price_factors,
5 sentiment_features (with sec_sentiment_raw and the text cache),
6 model_dataset_clean, then the training frame for the model stages in
``factorpanel.plans.modeling``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.config import (
    FINANCIAL_FIELDS, FUNDAMENTAL_FACTORS, PANEL_CLIP_COLUMNS, PRICE_FACTORS,
    RELATIVE_BASES, SENTIMENT_COLUMNS, TOPIC_COLUMNS, Settings, digest, panel_part,
)
from factorpanel.session import warehouse_root
from factorpanel.sources.tables import TableStore, input_state, read_table


#: Filing texts whose terms one task counts.
TEXTS_PER_TASK = 2000


class StageFailed(RuntimeError):
    """A run's stop condition failed (empty input, implausible scale, missing label)."""


PANEL_COLUMNS = (["ticker", "date", "close", "volume"] + PRICE_FACTORS + FUNDAMENTAL_FACTORS
                 + ["market_cap", "log_market_cap", "shares_outstanding"] + SENTIMENT_COLUMNS
                 + TOPIC_COLUMNS + ["fwd_6m_return"])


def monthly_rows(price_factors: DataFrame, settings: Settings) -> DataFrame:
    """Month-end resample of the price factors with the forward return."""
    from factorpanel.operators.timeseries import forward_return, month_end_resample
    cols = [c for c in price_factors.columns if c not in ("ticker", "date")]
    return forward_return(month_end_resample(price_factors, cols), settings.horizon_months)


def screened_rows(monthly: DataFrame, fundamentals: DataFrame, quarterly: DataFrame | None,
                  settings: Settings) -> DataFrame:
    """Monthly rows with as-of fundamentals, market cap and sentiment, above the cap floor."""
    from factorpanel.operators.joins import asof_join, attach_sentiment
    from factorpanel.operators.panel import market_cap, market_cap_screen
    fund = fundamentals.select("ticker", "report_date", "shares_outstanding", *FUNDAMENTAL_FACTORS)
    df = market_cap(asof_join(monthly, fund, "ticker", "date", "report_date"))
    return market_cap_screen(attach_sentiment(df, quarterly), settings.market_cap_floor)


def cleaned_rows(screened: DataFrame, settings: Settings) -> DataFrame:
    """The columns of the panel, cleaned per date."""
    from factorpanel.operators.panel import clean_panel
    return clean_panel(screened.repartition("date"), PANEL_CLIP_COLUMNS, settings.winsor_lo,
                       settings.winsor_hi).select(*PANEL_COLUMNS)


def labelled_rows(panel: DataFrame, settings: Settings, unlabelled: bool = False) -> DataFrame:
    """Derived and sector-relative features and the label of sector-tagged panel rows.

    Every window is partitioned by date or by (date, sector), and the rows are
    hash-partitioned by date once, so the whole step costs one shuffle.
    """
    from factorpanel.config import DERIVED_FACTORS
    from factorpanel.operators.crosssection import group_zscore, winsorize
    from factorpanel.operators.panel import derived_factors, outperform_label
    df = derived_factors(panel.repartition("date"))
    df = winsorize(df, DERIVED_FACTORS, by="date", lo=settings.winsor_lo, hi=settings.winsor_hi)
    df = group_zscore(df, RELATIVE_BASES, ["date", "sector"], "_rel")
    return outperform_label(df, keep_unlabelled=unlabelled)


# Stage results shared by the runs of one application over the same landed files,
# store and settings: a stage stored once is read back instead of being rebuilt.
_SHARED: dict[tuple, dict[str, object]] = {}


# Memo keys of the stages whose result is a stored stage table.
STORED_STAGES = {"financials": "financials", "prices": "prices",
                 "fundamental_factors": "fundamental_factors", "price_factors": "price_factors",
                 "scored_filings": "sec_sentiment_raw", "sentiment_features": "sentiment_features",
                 "model_dataset": "model_dataset_clean"}


class PanelRun:
    """One run of the panel stages over a folder of landed tables.

    With ``reuse`` (the default), runs in the same Spark application over the
    same landed files, store and settings share their stored stages; pass
    ``reuse=False`` to rebuild every stage (the rebuilt stages are then the
    ones later runs share).
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 settings: Settings | None = None, reuse: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings or Settings()
        panel = panel_part(self.settings)
        if store is None:
            root = warehouse_root(spark, source_dir)
            store = TableStore(spark, root if panel == Settings() else f"{root}/p-{digest(panel)}")
        self.store = store
        key = (spark.sparkContext.applicationId, self.store.root, repr(panel), source_dir,
               input_state(spark, source_dir))
        if not reuse:
            _SHARED.pop(key, None)
        self._memo: dict[str, object] = _SHARED.setdefault(key, {})
        # Stage tables to read from the store, when present, instead of rebuilding.
        self.use_stored: set[str] = set()

    # -- plumbing -------------------------------------------------------------------------
    def landed(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.source_dir, name, columns)

    def _once(self, key: str, build: Callable[[], object]):
        if key not in self._memo:
            stored = STORED_STAGES.get(key)
            if stored and stored in self.use_stored and self.store.exists(stored):
                self._memo[key] = self.store.read(stored)
            else:
                self._memo[key] = build()
        return self._memo[key]

    # -- universe -------------------------------------------------------------------------
    def directory(self) -> DataFrame:
        from factorpanel.sources.directory import cik_directory
        return self._once("directory", lambda: cik_directory(
            self.landed("issuers", ["ticker", "cik", "entry_no"])))

    def universe(self) -> DataFrame:
        """Index members with a CIK: (ticker, cik as a padded string)."""
        from factorpanel.sources.directory import ticker_universe
        return self._once("universe", lambda: self.store.write(ticker_universe(
            self.landed("index_members", ["symbol"]), self.directory()), "universe"))

    def sectors(self) -> DataFrame:
        return self.landed("ticker_sectors")

    # -- stage 1: financials --------------------------------------------------------------
    def fact_points(self) -> DataFrame:
        from factorpanel.sources.xbrl import chosen_fact_rows, field_map_frame, xbrl_quarterly_points
        return self._once("fact_points", lambda: xbrl_quarterly_points(
            chosen_fact_rows(self.landed("company_facts"), self.universe(),
                             field_map_frame(self.spark)), self.settings.min_year))

    def financials(self) -> DataFrame:
        """Table ``financials``: one quarterly row per ticker and period end."""
        from factorpanel.sources.xbrl import pivot_financials

        def build():
            fin = self.store.write(pivot_financials(self.fact_points(), FINANCIAL_FIELDS),
                                   "financials")
            if fin.isEmpty():
                raise StageFailed("no financial rows resulted from the company facts")
            return fin
        return self._once("financials", build)

    # -- stage 2: prices ------------------------------------------------------------------
    def price_state(self) -> DataFrame:
        """Winning delivery per (ticker, date), upserted into the stored state."""
        from factorpanel.sources.quotes import merge_deliveries

        def build():
            quotes = self.landed("daily_quotes", ["ticker", "trade_date", "close", "volume",
                                                  "loaded_at"])
            state = self.store.read_or_none("price_state")
            return self.store.write(merge_deliveries(state, quotes), "price_state")
        return self._once("price_state", build)

    def prices(self) -> DataFrame:
        """Table ``prices``: one row per ticker and trading day with a usable close."""
        from factorpanel.sources.quotes import usable_prices

        def build():
            prices = self.store.write(usable_prices(self.price_state()), "prices")
            if prices.isEmpty():
                raise StageFailed("no price rows resulted from the quote deliveries")
            return prices
        return self._once("prices", build)

    # -- stage 3: fundamental factors -----------------------------------------------------
    def fundamental_factors(self) -> DataFrame:
        from factorpanel.operators.panel import fundamental_factors
        s = self.settings

        def build():
            fin = self.financials()
            median_assets = fin.agg(F.median("total_assets")).first()[0]
            if median_assets is None or median_assets <= 1000:
                raise StageFailed(f"median total assets {median_assets} is not above 1,000")
            return self.store.write(
                fundamental_factors(fin, s.yoy_periods, s.winsor_lo, s.winsor_hi),
                "fundamental_factors")
        return self._once("fundamental_factors", build)

    # -- stage 4: price factors -----------------------------------------------------------
    def price_factors(self) -> DataFrame:
        from factorpanel.operators.prices import price_factors
        s = self.settings
        return self._once("price_factors", lambda: self.store.write(
            price_factors(self.prices().repartition("ticker"), s.vol_window, s.vol_min_periods,
                          s.winsor_lo, s.winsor_hi), "price_factors"))

    def monthly_prices(self) -> DataFrame:
        """Month-end resample of the price factors with the forward return (not stored)."""
        return self._once("monthly_prices", lambda: monthly_rows(self.price_factors(), self.settings))

    # -- stage 5: filings, text and sentiment ---------------------------------------------
    def kept_filings(self) -> DataFrame:
        """The newest qualifying 8-K filings per ticker (stored as ``kept_filings``)."""
        from factorpanel.sources.filings import cap_filings
        s = self.settings

        def build():
            filings = self.landed("filings")
            kept = self.store.write(cap_filings(filings, self.universe(),
                                                s.filings_per_ticker, s.min_year),
                                    "kept_filings")
            if kept.isEmpty():
                raise StageFailed("no 8-K filing was kept")
            return kept
        return self._once("kept_filings", build)

    def resolved_documents(self) -> DataFrame:
        from factorpanel.sources.filings import resolve_documents
        return self._once("resolved", lambda: resolve_documents(
            self.kept_filings(), self.landed("filing_index"),
            self.landed("filing_documents", ["path"])))

    def refresh_text_cache(self) -> DataFrame:
        """The cleaned-text cache brought up to date for the kept filings (see
        ``factorpanel.plans.textcache.refresh_cache``)."""
        from factorpanel.plans.textcache import refresh_cache
        return self._once("text_cache", lambda: refresh_cache(
            self.store, self.landed("text_cache", ["accession", "text", "seq"]),
            self.resolved_documents(),
            self.landed("filing_documents", ["path", "html", "fetched_at"]),
            self.settings.max_chars))

    def scored_filings(self) -> DataFrame:
        """Table ``sec_sentiment_raw``: one scored row per kept filing, with the text
        that was scored (cache text if non-empty, else the item-code text)."""
        from factorpanel.plans.textcache import score_kept_filings
        return self._once("scored_filings", lambda: self.store.write(score_kept_filings(
            self.kept_filings(), self.refresh_text_cache(), self.landed("item_codes"),
            self.landed("lexicon")), "sec_sentiment_raw"))

    def text_model(self) -> dict:
        """Vocabulary, TF-IDF weights (by document, and by document and term) and the SVD of the
        real-text filings."""
        from factorpanel.operators.text import (
            DOC_KEY, document_terms, ngram_vocabulary, svd_loadings, term_weights, tfidf,
        )

        def build():
            s = self.settings
            docs = (self.scored_filings().where(F.col("score_source") == "text")
                    .select("ticker", "accession", F.col("scored_text").alias("text")))
            n_docs = docs.count()
            # Texts are spread by their number, as a task's time and memory go with it.
            spread = docs.repartition(max(1, -(-n_docs // TEXTS_PER_TASK)), *DOC_KEY)
            terms = self.store.write(document_terms(spread, self.landed("stop_words")), "document_terms")
            vocab = self.store.write(
                ngram_vocabulary(terms.select(F.inline("terms")), n_docs, s.min_df, s.max_df, s.vocabulary_size),
                "vocabulary")
            weighted = self.store.write(tfidf(terms, vocab, n_docs), "tfidf")
            model = {"n_docs": n_docs, "vocabulary": vocab, "weighted": weighted,
                     "weights": term_weights(weighted, vocab), "fitted": n_docs >= s.min_topic_docs}
            if model["fitted"]:
                terms, loadings, sing = svd_loadings(weighted, vocab, s.n_topics)
                model.update(terms=terms, loadings=loadings, singular_values=sing)
            return model
        return self._once("text_model", build)

    def filing_topics(self) -> DataFrame:
        """Unit-length topic vectors per scored filing; zeros without real text, and
        for every filing when the corpus is under the fitting minimum."""
        from factorpanel.operators.text import project

        def build():
            m = self.text_model()
            base = self.scored_filings().select("ticker", "accession")
            if not m["fitted"]:
                return base.select("ticker", "accession",
                                   *[F.lit(0.0).alias(c) for c in TOPIC_COLUMNS])
            proj = project(m["weighted"], m["loadings"])
            out = base.join(proj, ["ticker", "accession"], "left").fillna(0.0, subset=TOPIC_COLUMNS)
            return self.store.write(out, "filing_topics")
        return self._once("filing_topics", build)

    def sentiment_features(self) -> DataFrame:
        """Table ``sentiment_features``: quarterly sentiment and topic means per ticker."""
        from factorpanel.operators.text import quarterly_sentiment
        s = self.settings
        return self._once("sentiment_features", lambda: self.store.write(
            quarterly_sentiment(self.scored_filings().drop("scored_text"), self.filing_topics(),
                                s.winsor_lo, s.winsor_hi), "sentiment_features"))

    # -- stage 6: monthly panel -----------------------------------------------------------
    def panel_before_clean(self, with_sentiment: bool = True) -> DataFrame:
        """Month-end prices with forward return, as-of fundamentals, market cap,
        sentiment, screened by market cap (before the per-date cleaning)."""
        def build():
            monthly, fund = self.monthly_prices(), self.fundamental_factors()
            quarterly = self.sentiment_features() if with_sentiment else None
            return self.store.write(screened_rows(monthly, fund, quarterly, self.settings),
                                    "panel_screened" if with_sentiment
                                    else "panel_screened_no_sentiment")
        return self._once(f"panel_raw_{with_sentiment}", build)

    def model_dataset(self) -> DataFrame:
        """Table ``model_dataset_clean``: the cleaned monthly panel.  The shares of missing
        values in its columns are reported in table ``model_dataset_null_rates``."""
        from factorpanel.operators.profile import null_rates

        def build():
            panel = self.store.write(cleaned_rows(self.panel_before_clean(), self.settings),
                                     "model_dataset_clean")
            self.store.write(null_rates(panel, "panel", 0.0), "model_dataset_null_rates")
            return panel
        return self._once("model_dataset", build)

    # -- stage 7 input: training frame ----------------------------------------------------
    def sector_panel(self) -> DataFrame:
        from factorpanel.operators.joins import attach_sector
        from factorpanel.operators.panel import conform_columns
        return self._once("sector_panel", lambda: attach_sector(
            conform_columns(self.model_dataset()), self.sectors()))

    def training_frame(self, cutoff=None, unlabelled: bool = False) -> DataFrame:
        """Sector-tagged panel with derived and sector-relative features and the label.

        Rows whose outcome isn't known yet are left out, unless ``unlabelled``.
        """
        def build():
            df = self.sector_panel()
            if cutoff is not None:
                df = df.where(F.col("date") <= F.lit(cutoff).cast("date"))
            return self.store.write(labelled_rows(df, self.settings, unlabelled), name.replace("-", ""))
        name = "training_frame" if cutoff is None else f"training_frame_{cutoff}"
        name += "_unlabelled" if unlabelled else ""
        return self._once(name, build)
