"""Near-duplicate texts by an exact Jaccard join over word shingles.

All shingles have one global order: those not known to be frequent first, then by
hash. The order is cut into vertical fragments. The leading fragment alone finds the
candidates, as two sets of the required similarity always share a shingle of their
leading parts, and the overlap counted there bounds the overlap of the whole.
For the pairs that remain, each further fragment counts its partial overlap by itself
and the counts are summed per pair.

Groups of copies never become all their pairs. Equal sets are one class from the
start. Other sets are first compared with the most typical set that shares their
shingles, and only sets that this leaves in different components are paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from factorpanel.llm.graph import components
from factorpanel.llm.memory import released
from factorpanel.llm.storage import rows_with, stored
from factorpanel.llm.textcodes import SHINGLE_WORDS, blocks, shingle_sets

#: Frequent shingles that are kept for the global order. They only speed up the search.
FREQUENT_SHINGLES = 1 << 17
#: Fragments in which the overlap of a pair is counted.
FRAGMENTS = 8
#: Columns of 64 bits each that sketch which leading shingles a set has.
BITS = ["bits_0", "bits_1", "bits_2", "bits_3"]


def _profiles(width: int) -> Callable:
    """Set size and fingerprint of each text; a batch's repeated shingles stand in its first row."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [s for _, data, offsets in blocks(batch.column(1)) for s in shingle_sets(data, offsets, width)]
            prints = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64)
            shingles, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= 3
            rest = [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(prints[0::2]), pa.array(prints[1::2]),
                pa.array([shingles[often].view(np.int64), *rest], pa.list_(pa.int64())),
                pa.array([times[often], *rest], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "frequent", "times"])
    return profile


def _leading(n: int, percent: int) -> int:
    """Length of the leading part in which two sets of the required similarity meet."""
    return n - -(-percent * n // 100) + 1


def _leading_parts(width: int, percent: int, frequent: np.ndarray) -> Callable:
    marks = np.zeros(1 << 22, bool)
    marks[frequent >> np.uint64(42)] = True

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in blocks(batch.column(1)):
                parts, owners = [], []
                for i, s in enumerate(shingle_sets(data, offsets, width), first):
                    if not len(s):
                        continue
                    late = marks[s >> np.uint64(42)]
                    if late.any():
                        at = np.flatnonzero(late)
                        found = np.minimum(np.searchsorted(frequent, s[at]), len(frequent) - 1)
                        late[at[frequent[found] != s[at]]] = False
                        s = np.concatenate([s[~late], s[late]])
                    parts.append(s[:_leading(len(s), percent)])
                    owners.append(np.full(len(parts[-1]), ids[i], np.int64))
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.concatenate(owners))],
                        ["shingle", "doc_id"])
    return leading


def _fragments(width: int) -> Callable:
    cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)

    def fragment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                ids, numbers, parts = [], [], []
                for i, s in enumerate(shingle_sets(data, offsets, width), first):
                    ids += [batch.column(0)[i].as_py()] * FRAGMENTS
                    numbers += range(FRAGMENTS)
                    parts += np.split(s.view(np.int64), np.searchsorted(s, cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                    ["doc_id", "fragment", "shingles"])
    return fragment


def _similar(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Of ``pairs`` (a, b, n_a, n_b) those similar enough, their overlap summed over the fragments."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(rows_with(texts, ids).mapInArrow(
        released(_fragments(width)), "doc_id long, fragment int, shingles array<long>"), "sets")
    each = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    left = sets.select(F.col("doc_id").alias("a"), "fragment", F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("doc_id").alias("b"), "fragment", F.col("shingles").alias("shingles_b"))
    partial = each.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return stored(summed.where(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate component of every row of ``docs`` (doc_id, text).

    Two texts link when the Jaccard similarity of their sets of ``width``-word shingles
    is at least ``percent`` percent. Returns doc_id, n_shingles (set size) and
    component_id, the smallest doc_id that links reach. A shorter text is one shingle.
    A null text or one without words has no shingle and stays alone. Rows with the same
    doc_id count as linked; a row with a null doc_id links with nothing. Further columns
    of ``docs`` are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(texts.mapInArrow(
        released(_profiles(width)), "doc_id long, n_shingles long, print_a long, print_b long, "
        "frequent array<long>, times array<long>"), "profiles")
    frequent = (profiles.select(F.explode(F.arrays_zip("frequent", "times")).alias("x"))
                .groupBy("x.frequent").agg(F.sum("x.times").alias("times"))
                .orderBy(F.desc("times"), "frequent").limit(FREQUENT_SHINGLES).select("frequent").toPandas())
    frequent = np.sort(frequent["frequent"].to_numpy(np.int64).view(np.uint64))

    known = profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("class_id"), F.max("doc_id").alias("last_id"), F.max("n_shingles").alias("n"))
    classes = stored(classes, "classes")
    single = classes.groupBy(F.col("class_id").alias("doc_id")).agg(F.max("n").alias("n"))

    bucket = Window.partitionBy("shingle")
    shared = (texts.where("doc_id IS NOT NULL")
              .mapInArrow(released(_leading_parts(width, percent, frequent)), "shingle long, doc_id long")
              .withColumn("holders", F.count("*").over(bucket)).where("holders > 1").drop("holders")
              .join(single, "doc_id")
              .withColumn("holders", F.count("*").over(bucket)).where("holders > 1").drop("holders"))
    shared = stored(shared, "shared")
    # The shingles behind the leading part, and those of the leading part that other sets have there too.
    behind = F.expr(f"CAST(CEIL({percent} * n / 100) AS LONG) - 1")
    leads = shared.groupBy("doc_id").agg(F.count("*").alias("leads"), *[
        F.expr(f"BIT_OR(IF(SHIFTRIGHT(shingle, 6) & {len(BITS) - 1} = {i}, SHIFTLEFT(1L, CAST(shingle & 63 AS INT)), 0L))").alias(bits)
        for i, bits in enumerate(BITS)])
    spots = stored(shared.join(leads, "doc_id").withColumn("behind", behind), "spots")

    def paired(x: str, y: str) -> str:
        """Whether two sets can be similar enough by their sizes and leading parts.

        What they share stands in both leading parts or behind the one that ends first in
        the global order, which can be either. Each bit that only one of them has stands for
        a leading shingle that the other one lacks.
        """
        def common(a: str, b: str) -> str:
            return f"{a}leads - " + " - ".join(f"BIT_COUNT({a}{bits} & ~{b}{bits})" for bits in BITS)
        most = f"(LEAST({common(x, y)}, {common(y, x)}) + GREATEST({x}behind, {y}behind))"
        return (f"100 * LEAST({x}n, {y}n) >= {percent} * GREATEST({x}n, {y}n) "
                f"AND {100 + percent} * {most} >= {percent} * ({x}n + {y}n)")

    typical = spots.groupBy("shingle").agg(
        F.min(F.struct((1 - (F.col("leads") + F.col("behind")) / F.col("n")).alias("odd"), "doc_id", "n", "leads", "behind", *BITS)).alias("hub"))
    first = (spots.join(typical, "shingle").where("doc_id != hub.doc_id").where(paired("", "hub."))
             .groupBy("doc_id", "n", F.col("hub.doc_id").alias("a"), F.col("hub.n").alias("n_a"))
             .agg(F.count("*").alias("count"), F.max(F.greatest("behind", "hub.behind")).alias("rest"))
             .where(f"{100 + percent} * (count + rest) >= {percent} * (n + n_a)")
             .groupBy(F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
             .agg(F.max(F.struct("count", "a", "n_a")).alias("best"))
             .select("best.a", "b", "best.n_a", "n_b"))

    links = _similar(first, texts, percent, width)

    labels = components(links).withColumnRenamed("id", "doc_id")
    placed = spots.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component_id", "doc_id"))
    mixed = placed.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    placed = stored(placed.join(mixed, "shingle").select("shingle", "doc_id", "n", "leads", "behind", *BITS, "component"), "placed")
    x, y = placed.alias("x"), placed.alias("y")
    second = (x.join(y, F.expr(f"x.shingle = y.shingle AND x.doc_id < y.doc_id AND x.component != y.component AND {paired('x.', 'y.')}"))
              .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"))
              .agg((F.count("*") + F.max(F.greatest("x.behind", "y.behind"))).alias("most"))
              .where(f"{100 + percent} * most >= {percent} * (n_a + n_b)").drop("most"))
    links = links.union(_similar(second, texts, percent, width))

    same = known.join(classes, ["print_a", "print_b"]).where("last_id > class_id AND doc_id > class_id")
    found = components(links.union(same.select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))))
    return (profiles.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
