"""Model stages: training and ranking (stage 7) and the out-of-sample backtest (stage 8).

The assembled frames are stored once per run, so every fit of a search reads
Parquet instead of recomputing the panel.  Stage 7 searches its settings (50 trials
of 200-600 trees over three inner folds).  The backtest fits with fixed settings.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.config import Settings, digest
from factorpanel.operators import evaluation as ev
from factorpanel.operators import model as M
from factorpanel.operators.crosssection import group_zscore
from factorpanel.operators.importance import permutation_importance as perm_importance
from factorpanel.operators.joins import drop_thin_dates
from factorpanel.plans.stages import PanelRun

FULL = Settings()
#: Settings of the backtest's model.
BACKTEST_PARAMS = M.TreeParams(max_iter=200, max_depth=3, learning_rate=0.05, min_leaf=20)
FIXED_PARAMS = M.TreeParams(max_iter=40, max_depth=3, learning_rate=0.1, min_leaf=20)

TRIAL_SCHEMA = ("trial int, max_iter int, max_depth int, learning_rate double, min_leaf int, "
                "mean_auc double, best int")


class ModelRun:
    """The model stages over one ``PanelRun``."""

    def __init__(self, run: PanelRun, settings: Settings = FULL):
        self.run, self.s = run, settings
        self.spark: SparkSession = run.spark
        self.tag = digest(settings)

    def _once(self, key, build):
        return self.run._once(f"model:{repr(self.s)}:{key}", build)

    def table(self, name: str) -> str:
        """Stage-table name for this run's model settings, so runs with other model
        settings never replace it."""
        return name if self.s == FULL else f"{name}_{self.tag}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return self.run.store.write(df, self.table(name))

    def path(self, name: str) -> str:
        return self.run.store.path(self.table(name))

    # -- assembled frames -------------------------------------------------------------
    def thin_filtered(self) -> DataFrame:
        return drop_thin_dates(self.run.training_frame(), self.s.min_tickers_per_date)

    def assembled(self) -> tuple[DataFrame, list[str]]:
        """Thin-date-filtered rows with weights, assembled and stored."""
        def build():
            tf = ev.time_decay_weights(self.thin_filtered(), self.s.half_life_months)
            names = M.feature_names(tf.columns)
            return self.write(M.assemble_features(tf, names), "assembled"), names
        return self._once("assembled", build)

    def split(self) -> DataFrame:
        from factorpanel.operators.panel import chronological_split
        return chronological_split(self.run.training_frame(), self.s.train_end,
                                   self.s.test_start)

    def backtest_frames(self) -> tuple[DataFrame, DataFrame, list[str]]:
        """(train, test, names): assembled training rows weighted over themselves and
        assembled test rows with sector and return, both stored."""
        def build():
            sp = self.split()
            train = ev.time_decay_weights(sp.where(F.col("split") == "train"),
                                          self.s.half_life_months)
            names = M.feature_names(train.columns)
            tr = self.write(M.assemble_features(train, names), "backtest_train")
            test = sp.where(F.col("split") == "test")
            te = self.write(
                M.assemble_features(test, names, weight=None).join(
                    test.select("ticker", "date", "sector", "fwd_6m_return"), ["ticker", "date"]),
                "backtest_test")
            return tr, te, names
        return self._once("backtest_frames", build)

    # -- search -------------------------------------------------------------------------
    def tune(self, rows: DataFrame, names: list[str], tag: str) -> DataFrame:
        """Trials table: settings, mean inner-fold AUC, best flag (ties to the lower trial)."""
        def build():
            folded = self.write(
                ev.time_series_folds(rows, self.s.inner_folds), f"folds_{tag}")
            trials = M.draw_trials(self.s.trials, self.s.search_space, self.s.seed)
            if folded.isEmpty():
                results = [(p, None) for p in trials]
            else:
                results = M.tune(folded, names, trials, self.s.inner_folds, self.s.seed)
            scored = [(i, p.max_iter, p.max_depth, p.learning_rate, p.min_leaf, a)
                      for i, (p, a) in enumerate(results)]
            ranked = sorted(scored, key=lambda t: (-(t[5] if t[5] is not None else -1.0), t[0]))
            best = ranked[0][0] if ranked else None
            rows_out = [t + (1 if t[0] == best else 0,) for t in scored]
            return self.spark.createDataFrame(rows_out, TRIAL_SCHEMA)
        return self._once(f"tune_{tag}", build)

    @staticmethod
    def best_params(trials: DataFrame) -> M.TreeParams:
        r = trials.where(F.col("best") == 1).first()
        return M.TreeParams(r["max_iter"], r["max_depth"], r["learning_rate"], r["min_leaf"])

    # -- stage 7 --------------------------------------------------------------------------
    def walk_forward_cv(self) -> DataFrame:
        rows, names = self.assembled()

        def build():
            params = self.best_params(self.tune(rows, names, "assembled"))
            folded = ev.time_series_folds(rows, self.s.outer_folds)
            out = []
            for i in range(self.s.outer_folds):
                n_train, n_test, auc = M.fold_auc(folded, names, params, i, self.s.seed)
                out.append((i, n_train, n_test, auc))
            return self.spark.createDataFrame(out, "fold int, n_train bigint, n_test bigint, "
                                                   "auc double")
        return self._once("cv", build)

    def final_model(self) -> M.FittedClassifier | None:
        rows, names = self.assembled()

        def build():
            if rows.isEmpty():
                return None
            return M.fit_classifier(rows, names, self.best_params(
                self.tune(rows, names, "assembled")), self.s.seed)
        return self._once("final_model", build)

    def ranked_predictions(self) -> DataFrame:
        """Latest-date probabilities with display z-scores; top five per sector."""
        def build():
            model = self.final_model()
            schema = ("ticker string, sector string, date date, outperform_prob double, "
                      "mom_3m double, mom_6m double, roa double, roe double, revenue_yoy double, "
                      "market_cap double, earnings_quality double, mom_composite double, "
                      "roic_proxy double, rank int")
            if model is None:
                return self.spark.createDataFrame([], schema)
            thin = self.thin_filtered()
            latest = thin.agg(F.max("date")).first()[0]
            snap = thin.where(F.col("date") == F.lit(latest))
            names = model.names
            scored = model.score(M.assemble_features(snap, names, weight=None)
                                 .join(snap.drop("weight") if "weight" in snap.columns else snap,
                                       ["ticker", "date"]), "outperform_prob")
            scored = group_zscore(scored, ["roic_proxy", "earnings_quality", "mom_6m"], "sector",
                                  "_display")
            top = ev.top_k_per_group(scored, "outperform_prob", "sector", self.s.top_k)
            out = top.select("ticker", "sector", "date", "outperform_prob", "mom_3m", "mom_6m",
                             "roa", "roe", "revenue_yoy", "market_cap", "earnings_quality",
                             "mom_composite", "roic_proxy", F.col("rank").cast("int"))
            return self.write(out, "ml_predictions")
        return self._once("ranked", build)

    # -- stage 8 --------------------------------------------------------------------------
    def backtest_model(self) -> M.FittedClassifier | None:
        def build():
            train, _, names = self.backtest_frames()
            if train.isEmpty():
                return None
            model = M.fit_classifier(train, names, BACKTEST_PARAMS, self.s.seed)
            model.save(self.path("backtest_model"))
            return model
        return self._once("backtest_model", build)

    def scored_test(self) -> DataFrame:
        """Table ``backtest_results``: test rows with probability and classification."""
        def build():
            _, test, _ = self.backtest_frames()
            model = self.backtest_model()
            if model is None:
                scored = test.withColumn("prob", F.lit(None).cast("double"))
            else:
                scored = model.score(test)
            rows = scored.select("ticker", "date", "sector", "prob",
                                 F.col("label").alias("actual"), "fwd_6m_return")
            classified = ev.classify_predictions(rows, "prob", "actual", self.s.high_confidence,
                                                 self.s.medium_confidence)
            self.write(classified.select(
                "ticker", "sector", "date", F.col("prob").alias("pred_prob"), "pred_class",
                F.col("actual").cast("int").alias("actual_class"), "fwd_6m_return", "correct"),
                "backtest_results")
            return self.write(classified, "backtest_scored")
        return self._once("scored_test", build)

    def backtest_importance(self) -> DataFrame:
        def build():
            model = self.backtest_model()
            _, test, names = self.backtest_frames()
            if model is None:
                return self.spark.createDataFrame([(n, None) for n in names],
                                                  "feature string, importance double")
            return self.write(
                perm_importance(model, test, self.s.importance_repeats, self.s.seed),
                "backtest_importance")
        return self._once("importance", build)


def _model_run(spark, source_dir, settings: Settings = FULL) -> ModelRun:
    return ModelRun(PanelRun(spark, source_dir, settings=settings), settings)


# -- registered queries -------------------------------------------------------------------
def assemble_features(spark, source_dir) -> DataFrame:
    """The ordered feature vector, label and weight of each thin-date-filtered row."""
    rows, _ = _model_run(spark, source_dir).assembled()
    return rows


def fit_classifier(spark, source_dir) -> DataFrame:
    """Training-set probabilities of a weighted GBT fitted with fixed settings; the
    fitted model is stored for scoring."""
    mr = _model_run(spark, source_dir)
    rows, names = mr.assembled()
    if rows.isEmpty():
        return spark.createDataFrame([], "ticker string, date date, prob double")
    model = M.fit_classifier(rows, names, FIXED_PARAMS, mr.s.seed)
    model.save(mr.path("fixed_model"))
    return model.score(rows).select("ticker", "date", "prob")


def tune_classifier(spark, source_dir) -> DataFrame:
    """Fifty seeded trials scored by mean AUC over three expanding inner folds."""
    mr = _model_run(spark, source_dir)
    rows, names = mr.assembled()
    return mr.tune(rows, names, "assembled")


def walk_forward_cv(spark, source_dir) -> DataFrame:
    """Out-of-fold AUC of the tuned settings over eight expanding folds."""
    return _model_run(spark, source_dir).walk_forward_cv()


def score_fixed_model(spark, source_dir) -> DataFrame:
    """Fit with fixed settings on training rows up to the train end and score every test row."""
    scored = _model_run(spark, source_dir).scored_test()
    return scored.select("ticker", "date", "sector", "prob", F.col("actual").cast("int"),
                         "fwd_6m_return")


def fixed_model_importance(spark, source_dir) -> DataFrame:
    """Mean accuracy drop per shuffled feature on the test rows, ten seeded repeats."""
    return _model_run(spark, source_dir).backtest_importance()


def fixed_model_top_features(spark, source_dir, k: int = 15) -> DataFrame:
    """The k most important features of the backtest model."""
    imp = fixed_model_importance(spark, source_dir)
    return ev.top_k_per_group(imp.withColumn("__g", F.lit(1)), "importance", "__g", k,
                              "feature").select(F.col("rank").cast("int"), "feature", "importance")


def fit_on_outcomes(frame: DataFrame, settings: Settings, params: M.TreeParams) -> M.FittedClassifier | None:
    """A classifier fitted on the rows of ``frame`` whose outcome is known, or None without any.

    Dates with too few such rows are left out, unless that leaves none.
    """
    labelled = frame.where(F.col("outperforms").isNotNull())
    train = drop_thin_dates(labelled, settings.min_tickers_per_date)
    if train.isEmpty():
        train = labelled
    if train.isEmpty():
        return None
    train = ev.time_decay_weights(train, settings.half_life_months)
    names = M.feature_names(train.columns)
    rows = M.assemble_features(train, names).persist()
    try:
        return M.fit_classifier(rows, names, params, settings.seed)
    finally:
        rows.unpersist()


REFIT_SCHEMA = ("ticker string, date date, sector string, prob double, actual int, fwd_6m_return double, "
                "train_until date, train_rows bigint")


def refit_by_year(frame: DataFrame, settings: Settings, params: M.TreeParams) -> DataFrame:
    """The test years of ``frame``, each scored by a classifier that was fitted for it.

    A year's classifier learns from the rows whose outcome was known when the year began:
    their date lies at least ``horizon_months`` before it. ``train_until`` and ``train_rows``
    tell what it has seen. A year without such rows is left out.
    """
    spark = frame.sparkSession
    years = [r["y"] for r in frame.where(F.col("date") >= F.lit(settings.test_start))
             .select(F.year("date").alias("y")).distinct().orderBy("y").collect()]

    def score(year: int) -> DataFrame | None:
        train = frame.where(F.col("date") < F.add_months(F.lit(dt.date(year, 1, 1)), -settings.horizon_months))
        seen = train.agg(F.max("date").alias("until"), F.count(F.lit(1)).alias("n")).first()
        if not seen["n"]:
            return None
        train = ev.time_decay_weights(train, settings.half_life_months)
        names = M.feature_names(train.columns)
        rows = M.assemble_features(train, names).persist()
        try:
            model = M.fit_classifier(rows, names, params, settings.seed)
        finally:
            rows.unpersist()
        test = frame.where((F.year("date") == year) & (F.col("date") >= F.lit(settings.test_start)))
        probs = model.score(M.assemble_features(test, names, weight=None)).select("ticker", "date", "prob", "label")
        return test.select("ticker", "date", "sector", "fwd_6m_return").join(probs, ["ticker", "date"]).select(
            "ticker", "date", "sector", "prob", F.col("label").alias("actual"), "fwd_6m_return",
            F.lit(seen["until"]).alias("train_until"), F.lit(seen["n"]).cast("long").alias("train_rows"))

    with ThreadPoolExecutor(max_workers=4) as pool:  # a fit is many small jobs, so several share the cluster well
        scored = [part for part in pool.map(score, years) if part is not None]
    return reduce(DataFrame.unionByName, scored) if scored else spark.createDataFrame([], REFIT_SCHEMA)


def yearly_refit_backtest(spark, source_dir) -> DataFrame:
    """Scores of the test years as they would have been given at the time.

    The classifier is fitted anew for each year, with fixed settings, on outcomes known when
    the year began. AUC and top-quintile return of each year are stored as table
    ``yearly_refit_metrics``.
    """
    mr = _model_run(spark, source_dir)
    scored = mr.write(refit_by_year(mr.run.training_frame(), mr.s, BACKTEST_PARAMS), "yearly_refit_scores")
    mr.write(ev.metrics_by_group(scored, F.year("date"), 50, out_name="year"), "yearly_refit_metrics")
    return scored


def fixed_model_by_year(spark, source_dir) -> DataFrame:
    """AUC and top-quintile return of the backtest's model for each calendar year of the test.

    Years with fewer than 50 rows or with a single outcome are left out.
    """
    scored = _model_run(spark, source_dir).scored_test().where(F.col("prob").isNotNull())
    return ev.metrics_by_group(scored, F.year("date"), 50, out_name="year")


def score_newest_month(frame: DataFrame, model: M.FittedClassifier) -> DataFrame:
    """ticker, sector, date and prob of all rows of the latest date, whose outcome is still open."""
    month = frame.where(F.col("date") == F.lit(frame.agg(F.max("date")).first()[0]))
    rows = M.assemble_features(month, model.names, weight=None)
    scored = model.score(rows.join(month.select("ticker", "date", "sector"), ["ticker", "date"]))
    return scored.select("ticker", "sector", "date", "prob")


def current_month_picks(spark, source_dir) -> DataFrame:
    """The five tickers per sector that are likeliest to beat it over the next six months.

    Scores the newest month of the panel by a model with fixed settings. All its scores
    are stored as table ``current_month_predictions``, and the model beside them.
    """
    mr = _model_run(spark, source_dir)
    frame = mr.run.training_frame(unlabelled=True)
    model = fit_on_outcomes(frame, mr.s, BACKTEST_PARAMS)
    if model is None:
        return spark.createDataFrame([], "sector string, rank int, ticker string, date date, prob double")
    model.save(mr.path("current_month_model"))
    scored = mr.write(score_newest_month(frame, model), "current_month_predictions")
    return ev.top_k_per_group(scored, "prob", "sector", mr.s.top_k).select(
        "sector", F.col("rank").cast("int"), "ticker", "date", "prob")


def save_model(spark, source_dir) -> DataFrame:
    """Stores the tuned model fitted on all assembled rows with its feature order and
    settings, reloads it and checks that it scores identically."""
    mr = _model_run(spark, source_dir)
    rows, names = mr.assembled()
    params = mr.best_params(mr.tune(rows, names, "assembled"))
    model = mr.final_model()
    if model is not None:
        path = mr.path("saved_model")
        model.save(path)
        again = M.FittedClassifier.load(spark, path)
        a = model.score(rows).select("ticker", "date", F.col("prob").alias("a"))
        b = again.score(rows).select("ticker", "date", F.col("prob").alias("b"))
        if a.join(b, ["ticker", "date"]).where(F.col("a") != F.col("b")).limit(1).count():
            raise RuntimeError("reloaded model scores differ")
    return spark.createDataFrame([(len(names), names, json.dumps(asdict(params)))],
                                 "feature_count int, features array<string>, params string")


def training_report(mr: ModelRun) -> DataFrame:
    """One-row cross-validation report: fold AUCs with their mean and population std,
    feature and row counts, latest date, chosen settings and the inner AUC.
    Written as JSON next to the stage tables."""
    rows, names = mr.assembled()
    cv = mr.walk_forward_cv()
    trials = mr.tune(rows, names, "assembled")
    best = trials.where(F.col("best") == 1)
    k = F.lit(1)
    stats = cv.agg(F.collect_list(F.struct("fold", "auc")).alias("fold_aucs"),
                   F.avg("auc").alias("cv_auc_mean"), F.stddev_pop("auc").alias("cv_auc_std"))
    size = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("latest_date"))
    params = best.select(F.to_json(F.struct("max_iter", "max_depth", "learning_rate",
                                            "min_leaf")).alias("params"),
                         F.col("mean_auc").alias("inner_auc"))
    report = (stats.withColumn("__k", k).join(size.withColumn("__k", k), "__k")
              .join(params.withColumn("__k", k), "__k").drop("__k")
              .withColumn("n_features", F.lit(len(names))))
    report.coalesce(1).write.mode("overwrite").json(mr.path("training_report.json"))
    return report


def train_and_rank(spark, source_dir) -> DataFrame:
    """Stage 7: tune, cross-validate and fit on the thin-date-filtered training frame,
    store the model with its feature order, measure importance on the training rows,
    write the training report, then rank the latest date's tickers and keep the top
    five per sector (table ``ml_predictions``)."""
    return run_training(_model_run(spark, source_dir))


def run_training(mr: ModelRun) -> DataFrame:
    """Stage 7 on a given run."""
    training_report(mr)
    model = mr.final_model()
    if model is not None:
        model.save(mr.path("model"))
        rows, _ = mr.assembled()
        mr.write(perm_importance(model, rows, mr.s.importance_repeats, mr.s.seed),
                           "training_importance")
    return mr.ranked_predictions()


def backtest(spark, source_dir) -> DataFrame:
    """Stage 8: fit up to the train end, score the test years and report the
    out-of-sample ranking metrics as one row."""
    return run_backtest(_model_run(spark, source_dir))


def run_backtest(mr: ModelRun) -> DataFrame:
    """Stage 8 on a given run."""
    from factorpanel.plans.reports import backtest_report
    scored = mr.scored_test()
    mr.backtest_importance()
    for name, df in [("backtest_by_year", ev.metrics_by_group(scored, F.year("date"), 50,
                                                              out_name="year")),
                     ("backtest_by_sector", ev.metrics_by_group(scored, "sector", 30)),
                     ("backtest_quintiles", ev.quintile_returns(scored)),
                     ("backtest_curves", ev.cumulative_curves(scored)),
                     ("backtest_histogram", ev.score_histogram(scored))]:
        mr.write(df, name)
    model = mr.backtest_model()
    params = json.dumps(asdict(model.params)) if model is not None else "{}"
    report = backtest_report(mr.run.store, scored.where(F.col("prob").isNotNull()),
                             mr.s.test_start, params)
    summary = ev.backtest_summary(scored.where(F.col("prob").isNotNull()))
    snap = ev.snapshot_accuracy(scored.where(F.col("prob").isNotNull()),
                                mr.s.snapshot_min_rows, mr.s.top_k, mr.s.high_confidence)
    k = F.lit(1)
    return (report.withColumn("__k", k)
            .join(summary.select("periods", "n", "verdict").withColumn("__k", k), "__k")
            .join(snap.withColumnRenamed("date", "snapshot_date").withColumn("__k", k), "__k", "left")
            .drop("__k"))
