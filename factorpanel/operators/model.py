"""Boosted-tree training, tuning and scoring on MLlib.

Feature rows carry an ``array<double>`` with nulls for missing values.  MLlib's
trees do not accept missing values, so each feature's nulls are encoded as a
sentinel below its training minimum (one aggregate over the training rows),
which lets a split isolate them; the sentinels travel with the model.

Tuning runs seeded random trials.  Each trial's fits are ordinary distributed
MLlib jobs; trials are submitted from a small thread pool so independent fits
share the cluster, and only per-fold AUCs return to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.config import FEATURES
from factorpanel.operators.evaluation import roc_auc


@dataclass(frozen=True)
class TreeParams:
    max_iter: int
    max_depth: int
    learning_rate: float
    min_leaf: int


def feature_names(columns: Sequence[str], wanted: Sequence[str] = FEATURES) -> list[str]:
    """The wanted features present in ``columns``, in order, each once."""
    seen: list[str] = []
    for f in wanted:
        if f in columns and f not in seen:
            seen.append(f)
    return seen


def assemble_features(df: DataFrame, names: Sequence[str], label: str = "outperforms",
                      weight: str | None = "weight") -> DataFrame:
    """(ticker, date, features array<double>, label int, weight double); nulls kept."""
    return df.select(
        "ticker", "date",
        F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
        F.col(label).cast("int").alias("label"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"))


def missing_sentinels(train: DataFrame, n_features: int) -> list[float]:
    """Per feature, a value below the training minimum that encodes a missing value."""
    if n_features == 0:
        return []
    row = train.agg(*[F.min(F.col("features")[j]).alias(f"lo{j}") for j in range(n_features)],
                    *[F.max(F.col("features")[j]).alias(f"hi{j}") for j in range(n_features)]
                    ).first()
    out = []
    for j in range(n_features):
        lo, hi = row[f"lo{j}"], row[f"hi{j}"]
        if lo is None:
            out.append(-1.0)
        else:
            out.append(float(lo) - max(1.0, float(hi) - float(lo)))
    return out


def with_vectors(df: DataFrame, sentinels: Sequence[float], out: str = "fv") -> DataFrame:
    filled = F.array(*[F.coalesce(F.col("features")[j], F.lit(float(s)))
                       for j, s in enumerate(sentinels)])
    return df.withColumn(out, array_to_vector(filled))


def _binary_label(df: DataFrame) -> DataFrame:
    # Declares the label as two-valued so a sample with a single class still fits.
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return df.withColumn("label_d", F.col("label").cast("double").alias("label_d", metadata=meta))


class FittedClassifier:
    """A fitted GBT model with its feature order, sentinels and settings."""

    def __init__(self, model: GBTClassificationModel, names: Sequence[str],
                 sentinels: Sequence[float], params: TreeParams):
        self.model, self.names = model, list(names)
        self.sentinels, self.params = list(sentinels), params

    def score(self, rows: DataFrame, out: str = "prob") -> DataFrame:
        """Adds the probability of label 1; drops the helper columns."""
        scored = self.model.transform(with_vectors(rows, self.sentinels))
        return scored.withColumn(out, vector_to_array("probability")[1]).drop(
            "fv", "rawPrediction", "probability", "prediction")

    def metadata(self) -> dict:
        return {"features": self.names, "sentinels": self.sentinels, "params": asdict(self.params)}

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        spark = self.model.sparkSession if hasattr(self.model, "sparkSession") else None
        from pyspark.sql import SparkSession
        spark = spark or SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(self.metadata()),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark, path: str) -> "FittedClassifier":
        model = GBTClassificationModel.load(f"{path}/model")
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        return cls(model, meta["features"], meta["sentinels"], TreeParams(**meta["params"]))


def fit_classifier(train: DataFrame, names: Sequence[str], params: TreeParams, seed: int = 42,
                   max_bins: int = 64) -> FittedClassifier:
    """Weighted gradient-boosted trees on the assembled rows (label, weight)."""
    sentinels = missing_sentinels(train, len(names))
    rows = _binary_label(with_vectors(train, sentinels))
    gbt = GBTClassifier(featuresCol="fv", labelCol="label_d", weightCol="weight",
                        maxIter=params.max_iter, maxDepth=params.max_depth,
                        stepSize=params.learning_rate, minInstancesPerNode=params.min_leaf,
                        maxBins=max_bins, seed=seed)
    return FittedClassifier(gbt.fit(rows), names, sentinels, params)


def draw_trials(trials: int, space: dict, seed: int = 42) -> list[TreeParams]:
    """Seeded random settings: integers inclusive, the learning rate log-uniform."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        it = int(rng.integers(space["max_iter"][0], space["max_iter"][1] + 1))
        depth = int(rng.integers(space["max_depth"][0], space["max_depth"][1] + 1))
        lo, hi = space["learning_rate"]
        lr = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
        leaf = int(rng.integers(space["min_leaf"][0], space["min_leaf"][1] + 1))
        out.append(TreeParams(it, depth, lr, leaf))
    return out


def fold_auc(rows: DataFrame, names: Sequence[str], params: TreeParams, fold: int,
             seed: int = 42) -> tuple[int, int, float | None]:
    """(n_train, n_test, auc) of one walk-forward fold of ``rows`` (position, test_fold)."""
    start = rows.where(F.col("test_fold") == fold).agg(F.min("position")).first()[0]
    test = rows.where(F.col("test_fold") == fold)
    train = rows.where(F.col("position") < F.lit(start)) if start is not None else rows.limit(0)
    n_train, n_test = train.count(), test.count()
    if n_train == 0 or n_test == 0:
        return n_train, n_test, None
    model = fit_classifier(train, names, params, seed)
    auc = roc_auc(model.score(test), "prob", "label").first()["auc"]
    return n_train, n_test, auc


def tune(rows: DataFrame, names: Sequence[str], trials: Sequence[TreeParams], folds: int,
         seed: int = 42, workers: int = 4) -> list[tuple[TreeParams, float | None]]:
    """Mean inner-fold AUC of each trial; ``rows`` carry (position, test_fold) for
    ``folds`` folds.  Trials run concurrently from a small thread pool."""
    def one(p: TreeParams):
        aucs = [fold_auc(rows, names, p, i, seed)[2] for i in range(folds)]
        got = [a for a in aucs if a is not None]
        return p, (float(np.mean(got)) if got else None)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(one, trials))
