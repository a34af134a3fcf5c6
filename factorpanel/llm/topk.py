"""Exact top-k search by inner product, with a uniform threshold in three phases.

The components of the vectors are cut into lists, and the score of a vector is the sum
of its partial scores in them. Queries and vectors meet as blocks of rows.

1. Each block takes the best entries of each local list and scores them in full. The
   k-th best of them is a score that k vectors reach for sure.
2. The highest such score of any block is each query's cutoff. It goes back to all blocks.
   A vector that reaches it has, in one list at least, that list's equal share of it, so
   the entries with this much are sufficient.
3. The scores of those entries are resolved exactly, and few remain to be ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from factorpanel.llm.storage import stored

LISTS = 4
QUERY_ROWS, VECTOR_ROWS = 512, 2048


def _blocks(width: int, scale: int, rows: int) -> Callable:
    """Packs the whole-number components of the usable vectors into matrices."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = [], []
            for i, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i is None or not x.is_valid or x.values.null_count:
                    continue
                x = np.floor(scale * x.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(x).all():
                    ids.append(i)
                    vectors.append(np.pad(x, (0, width - len(x))).astype(np.int64))
            for k in range(0, len(ids), rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.array(ids[k:k + rows], np.int64).tobytes()]),
                     pa.array([np.array(vectors[k:k + rows]).tobytes()])], ["ids", "vectors"])
    return pack


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where its whole numbers suffice."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _partial_scores(row: dict, width: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
    queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), width)
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), width)
    cuts = np.array_split(np.arange(width), LISTS)
    return query_ids, ids, [_product(queries[:, c], vectors[:, c]) for c in cuts], query_ids[:, None] == ids[None, :]


def _by_id(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The best score of each distinct id, for each query."""
    order = np.argsort(ids, kind="stable")
    firsts = np.unique(ids[order], return_index=True)[1]
    return scores if len(firsts) == len(ids) else np.maximum.reduceat(scores[:, order], firsts, axis=1)


def _sure_scores(width: int, k: int) -> Callable:
    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            query_ids, ids, lists, own = _partial_scores(row, width)
            rest = len(np.unique(ids)) - k
            if rest <= 0:
                continue
            total, *lists = (_by_id(ids, np.where(own, np.iinfo(np.int64).min, part)) for part in (sum(lists), *lists))
            seen = np.zeros(total.shape, bool)
            for part in lists:
                np.put_along_axis(seen, np.argpartition(part, rest, axis=1)[:, rest:], True, axis=1)
            scores = np.partition(np.where(seen, total, np.iinfo(np.int64).min), rest, axis=1)[:, rest]
            yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(scores)], ["query_id", "sure"])
    return sure


def _sufficient(width: int, k: int) -> Callable:
    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            query_ids, ids, lists, own = _partial_scores(row, width)
            known = dict(row["cutoffs"])
            cutoffs = np.array([known.get(q, np.iinfo(np.int64).min) for q in query_ids.tolist()])[:, None]
            entries = np.zeros(own.shape, bool)
            for part in lists:
                entries |= part >= cutoffs // LISTS
            at, candidate = np.nonzero(entries & ~own)
            scores = sum(part[at, candidate] for part in lists)
            enough = scores >= cutoffs[at, 0]
            at, candidate, scores = at[enough], ids[candidate[enough]], scores[enough]
            order = np.lexsort((-scores, candidate, at))
            best = np.ones(len(order), bool)
            best[1:] = (np.diff(at[order]) != 0) | (np.diff(candidate[order]) != 0)
            order = order[best]
            order = order[np.lexsort((candidate[order], -scores[order], at[order]))]
            at, candidate, scores = at[order], candidate[order], scores[order]
            top = np.arange(len(at)) - np.searchsorted(at, at) < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[at[top]]), pa.array(candidate[top]), pa.array(scores[top])],
                ["query_id", "vec_id", "score"])
    return sufficient


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids = np.frombuffer(row["query_ids"], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), row["block"])), pa.array(ids)], ["block", "query_id"])


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the highest score for each query row.

    ``is_query`` is a SQL condition on vec_id. Component x counts as floor(scale * x), and
    the score is the inner product. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id, and a query with fewer candidates gets all of them. Rows
    without an id or vector, or with a null or non-finite component, take no part. Shorter
    vectors count as padded with zeros. Rows that share an id are never matched with each
    other, and as candidates the best one counts. An empty table gives an empty result.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding")
    width = usable.select(F.max(F.size("embedding"))).first()[0] or 0
    kind = "ids binary, vectors binary"
    rows = stored(usable.mapInArrow(_blocks(width, scale, VECTOR_ROWS), kind), "vectors")
    queries = stored(usable.where(is_query).repartition("vec_id").mapInArrow(_blocks(width, scale, QUERY_ROWS), kind)
                     .select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"),
                             F.col("vectors").alias("queries")), "queries")
    # Blocks of the stated queries against blocks of all rows: each pair is one matrix product.
    sure = (queries.select("query_ids", "queries", "block").crossJoin(rows)
            .mapInArrow(_sure_scores(width, k), "query_id long, sure long")
            .groupBy("query_id").agg(F.max("sure").alias("cutoff")))
    owners = queries.mapInArrow(_owners, "block long, query_id long")
    cutoffs = owners.join(sure, "query_id").groupBy("block").agg(
        F.map_from_entries(F.collect_set(F.struct("query_id", "cutoff"))).alias("cutoffs"))
    informed = stored(queries.join(cutoffs, "block", "left").withColumn(
        "cutoffs", F.coalesce("cutoffs", F.expr("map()").cast("map<bigint,bigint>"))), "informed")
    found = (informed.crossJoin(rows).mapInArrow(_sufficient(width, k), "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
