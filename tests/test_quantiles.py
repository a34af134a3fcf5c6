"""Order statistics by narrowing equal those of a full sort."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorpanel.operators.quantiles import exact_quantiles, order_statistics

LEVELS = [0.0, 0.01, 0.2, 0.5, 0.99, 1.0]


@pytest.fixture(scope="module")
def columns(spark):
    rng = np.random.default_rng(3)
    values = {"normal": rng.normal(size=4000), "two": (rng.random(4000) < 0.6).astype(float),
              "whole": rng.integers(0, 9, 4000).astype(float), "wide": rng.normal(size=4000) * 10.0 ** rng.integers(-9, 9, 4000)}
    values["wide"][:30], values["wide"][30:60] = np.inf, -np.inf
    rows = [tuple(None if i % 7 == 0 else float(x) for x in row) + (None,) for i, row in enumerate(zip(*values.values()))]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*values, "none"])).cache()


@pytest.mark.parametrize("buffer", [3, 200, 10_000])
def test_quantiles_equal_percentile(columns, buffer):
    want = columns.agg(*[F.percentile(c, F.array(*map(F.lit, LEVELS))).alias(c) for c in columns.columns]).first()
    found = exact_quantiles(columns, columns.columns, LEVELS, buffer)
    assert found == {c: list(want[c]) if want[c] else [None] * len(LEVELS) for c in columns.columns}


def test_every_rank_of_a_short_column(spark):
    values = [3.0, 1.0, 1.0, 2.0, 1.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    found = order_statistics(df, {"x": range(5)}, {"x": 5}, buffer=1)
    assert [found["x", k] for k in range(5)] == [1.0, 1.0, 1.0, 2.0, 3.0]
