"""Truncated SVD of a tall sparse matrix, with a block of vectors in each pass over the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows multiplied at a time, as a dense matrix.
ROWS_AT_ONCE = 250


def _gram_products(block: np.ndarray) -> Callable:
    """Each task's part of XᵀX times ``block``, as the sum of Xᵀ(X · block) over groups of rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                entries = batch.column(0).slice(start, ROWS_AT_ONCE)
                sizes = entries.value_lengths().to_numpy(zero_copy_only=False)
                column, weight = (entries.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
                # Few columns are filled, yet a dense product takes half the time of sums over the filled ones.
                dense = np.zeros((len(sizes), len(block)))
                dense[np.repeat(np.arange(len(sizes)), sizes), column] = weight
                total += dense.T @ (dense @ block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(block))), *(pa.array(np.ascontiguousarray(c)) for c in total.T)],
            ["column", *(f"v{j}" for j in range(block.shape[1]))])
    return products


def _times_gram(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    names = [f"v{j}" for j in range(block.shape[1])]
    # Every task returns as many numbers as the block has, so their number follows the cores, not the rows.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    parts = rows.coalesce(tasks).mapInArrow(
        _gram_products(block), "column long, " + ", ".join(f"{c} double" for c in names))
    summed = parts.groupBy("column").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    out = np.zeros(block.shape)
    out[summed["column"].to_numpy()] = summed[names].to_numpy()
    return out


def _outside(block: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """What ``block`` adds to the basis; taken out twice, as rounding leaves a part of it."""
    for b in basis * 2:
        block = block - b @ (b.T @ block)
    return block


def truncated_svd(rows: DataFrame, columns: int, k: int, spare: int = 30, tolerance: float = 1e-10,
                  passes: int = 60, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values and their right singular vectors (``columns`` x ``k``).

    ``rows`` has one column, an array of (column, weight) structs per row of the matrix, each
    column once.
    Each pass multiplies XᵀX with a block of ``k + spare`` vectors and adds the block to a
    basis; the best approximations within the basis are read off a small matrix.  Passes
    end when all ``k`` of them satisfy the eigenvalue equation up to ``tolerance`` times the
    largest eigenvalue, or when the basis can't grow.  The driver holds ``columns`` rows of
    the basis, whatever the number of rows.  A matrix of lower rank gets zeros for the rest.
    """
    k = min(k, columns)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((columns, min(k + spare, columns))))[0]
    # Blocks of the basis and their images are kept as they are: joining them would copy them.
    basis, images, small = [], [], np.zeros((0, 0))
    for _ in range(passes):
        image = _times_gram(rows, block)
        basis.append(block)
        images.append(image)
        added = np.vstack([b.T @ image for b in basis])
        small = np.block([[small, added[:len(small)]], [added[:len(small)].T, added[len(small):]]])
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
        weights = np.split(vectors, np.cumsum([b.shape[1] for b in basis])[:-1])
        found = sum(b @ w for b, w in zip(basis, weights))
        if np.linalg.norm(sum(b @ w for b, w in zip(images, weights)) - found * values, axis=0).max() <= tolerance * values[0]:
            break
        block, left = np.linalg.qr(_outside(image, basis))
        block = block[:, np.abs(np.diag(left)) > 1e-12 * values[0]]
        if not block.shape[1]:
            break
        block = np.linalg.qr(_outside(block, basis))[0]
    else:
        raise RuntimeError(f"the singular vectors did not settle in {passes} passes")
    # Smaller eigenvalues can't be told from rounding.
    values = np.where(values > 1e-13 * max(values[0], 0), values, 0)
    return np.sqrt(values), found * (values > 0)
