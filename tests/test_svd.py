"""The block SVD against numpy, for full and for low rank."""

import numpy as np
import pytest

from factorpanel.operators.svd import truncated_svd


@pytest.mark.parametrize("rank", [3, 40])
def test_singular_vectors_equal_numpy(spark, rank):
    rng = np.random.default_rng(rank)
    x = rng.normal(size=(90, rank)) @ rng.normal(size=(rank, 70))
    rows = [([(j, float(v)) for j, v in enumerate(row)],) for row in x] + [([],)]
    df = spark.createDataFrame(rows, "entries array<struct<i:int,w:double>>")
    s, v = truncated_svd(df, 70, 5, spare=4)
    _, want, vt = np.linalg.svd(x)
    kept = min(rank, 5)
    assert s == pytest.approx(np.where(np.arange(5) < kept, want[:5], 0), abs=1e-6)
    assert np.abs((v[:, :kept] * vt[:kept].T).sum(axis=0)) == pytest.approx(np.ones(kept), abs=1e-6)
    assert not v[:, kept:].any()
