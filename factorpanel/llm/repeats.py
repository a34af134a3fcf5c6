"""Removing repeated passages with a distributed suffix array.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier in
the corpus. Most such strings are settled without sorting any suffix:

1. Of each ``length``-byte window the gram with the smallest hash is its anchor. Equal
   windows have equal anchors at the same place, and consecutive windows share them, so
   a few hundredths of all positions stand for all windows. Only anchors that occur
   twice matter; a stretch whose windows all equal those of an earlier stretch goes.
2. The windows of the other stretches become suffixes. Sampled splitters range-partition
   them by their leading bytes, each bucket is sorted by multikey quicksort, and each
   suffix is compared with the one before it. As equal suffixes are ordered by their
   place in the corpus, a repeat always follows an equal one. The order is total, so a
   very common suffix may spread over many buckets, whose edges are then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DataType, StructType

from factorpanel.llm.memory import released
from factorpanel.llm.storage import stored
from factorpanel.llm.textcodes import blocks, mixed, powers, prefix_hashes, span_hashes

#: Bytes of the grams that serve as anchors.
GRAM_BYTES = 24
#: Suffixes that a bucket holds, which bounds its memory.
BUCKET_SUFFIXES = 400_000

_LOW = np.uint64(0xFFFFFFFF)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cuts the window starts of a block of texts into runs with one anchor.

    Returns the anchor hash, a hash of all bytes that the run's windows cover, the first
    start and the number of starts of each run.
    """
    width = length - GRAM_BYTES + 1
    if len(data) < length:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    sums = prefix_hashes(data)
    grams = mixed((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * powers(len(data) - GRAM_BYTES + 1, down=True))
    # The hash in the upper half and the place in the lower one: the least is the leftmost least gram.
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(change, offsets[1:], -1)
    starts = np.flatnonzero(np.cumsum(change[:len(least)]) == 0)
    if not len(starts):
        return stretches(data[:0], offsets, length)
    anchors = (least[starts] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    counts = np.diff(np.append(new, len(starts)))
    begins = starts[new]
    return grams[anchors[new]], span_hashes(sums, begins, begins + counts + length - 1), begins, counts


def _anchored(length: int) -> Callable:
    """The stretches of all texts; place holds the start and, in its lower 16 bits, the number of windows.

    Of stretches that are equal within a batch all but the first are settled here. They
    get a key of their own and a negative place, so a common passage sends one row per batch.
    """
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for first, data, offsets in blocks(batch.column(1)):
                grams, prints, begins, counts = stretches(data, offsets, length)
                at = np.searchsorted(offsets, begins, "right") - 1
                found.append((grams, prints, ids[first + at].astype(np.int64), (begins - offsets[at]) << 16 | counts))
            if not found:
                continue
            grams, prints, docs, places = map(np.concatenate, zip(*found))
            order = np.lexsort((places, docs, prints, grams))
            # A repeated row has the same stretches at the same places, which count once.
            new = np.ones(len(order), bool)
            new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (grams, prints, docs, places)], axis=0)
            order = order[new]
            grams, prints, docs, places = grams[order], prints[order], docs[order], places[order]
            again = np.zeros(len(grams), bool)
            again[1:] = (grams[1:] == grams[:-1]) & (prints[1:] == prints[:-1])
            grams[again] = mixed(docs[again].astype(np.uint64) ^ mixed(places[again].astype(np.uint64)))
            places[again] *= -1
            places[again] -= 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(prints.view(np.int64)), pa.array(docs), pa.array(places)],
                ["gram", "print", "doc_id", "place"])
    return anchored


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses each text, as texts make up most of what the joins below move."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        packed = [codec.compress(x, asbytes=True) if (x := t.as_py()) else b"" for t in texts]
        sizes = [len(t.as_py() or b"") for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary()), *batch.columns[2:]],
            ["doc_id", "n_bytes", "packed", *batch.schema.names[2:]])


def _bytes(batch: pa.RecordBatch) -> Iterator[bytes]:
    codec = pa.Codec("zstd")
    for packed, size in zip(batch.column("packed"), batch.column("n_bytes")):
        yield codec.decompress(packed.as_py(), size.as_py(), asbytes=True) if size.as_py() else b""


def _suffixes(length: int) -> Callable:
    """A row per window of the given stretches: its eight leading bytes, a hash of all its bytes, and its place."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leads, prints, docs, starts = [], [], [], []
            for text, doc, places in zip(_bytes(batch), batch.column("doc_id"), batch.column("open")):
                data = np.frombuffer(text, np.uint8)
                places = places.values.to_numpy()
                counts = places & 0xFFFF
                at = np.repeat((places >> 16) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                at = at[at + length <= len(data)]
                lead = np.zeros(len(at), np.uint64)
                for k in range(8):
                    lead = lead << np.uint64(8) | data[at + k]
                leads.append(lead ^ np.uint64(1 << 63))
                prints.append(span_hashes(prefix_hashes(data), at, at + length))
                docs.append(np.full(len(at), doc.as_py(), np.int64))
                starts.append(at)
            if leads:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(leads).view(np.int64)), pa.array(np.concatenate(prints).view(np.int64)),
                     pa.array(np.concatenate(docs)), pa.array(np.concatenate(starts))],
                    ["lead", "print", "doc_id", "start"])
    return suffixes


def multikey_order(characters: list[np.ndarray]) -> np.ndarray:
    """The order of strings given as arrays of their first, second, ... characters.

    Multikey quicksort: strings are sorted by one character, and only those that tie go
    on to the next.
    """
    order = np.argsort(characters[0], kind="quicksort")
    group = np.zeros(len(order), np.int64)
    for k, character in enumerate(characters):
        if k:
            tied = np.flatnonzero(same | np.append(same[1:], False))
            if not len(tied):
                break
            order[tied] = order[tied][np.lexsort((character[order[tied]], group[tied]))]
        sorted_now = character[order]
        equal = np.append(False, sorted_now[1:] == sorted_now[:-1]) if len(order) else np.zeros(0, bool)
        same = equal if not k else equal & same
        group = np.cumsum(~same)
    return order


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats of a bucket as runs of starts, and its least and greatest suffix as edges."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    lead, prints, docs, starts = (table.column(c).to_numpy() for c in ("lead", "print", "doc_id", "start"))
    order = multikey_order([lead, prints, docs, starts])
    lead, prints, docs, starts = lead[order], prints[order], docs[order], starts[order]
    after = np.zeros(len(order), bool)
    after[1:] = (lead[1:] == lead[:-1]) & (prints[1:] == prints[:-1]) & ((docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1]))
    d, s = docs[after], starts[after]
    by_place = np.lexsort((s, d))
    d, s = d[by_place], s[by_place]
    new = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)])) if len(d) else np.zeros(0, int)
    ends = np.array([0, -1])
    d, s, n = np.append(d[new], docs[ends]), np.append(s[new], starts[ends]), np.append(np.diff(np.append(new, len(d))), [0, 0])
    edge = [None] * len(new)
    yield pa.RecordBatch.from_arrays(
        [pa.array(d), pa.array(s), pa.array(n), pa.array([*edge, *lead[ends]], pa.int64()), pa.array([*edge, *prints[ends]], pa.int64())],
        ["doc_id", "start", "windows", "lead", "print"])


def _across_edges(runs: DataFrame) -> DataFrame:
    """Repeats whose equal predecessor is the last suffix of an earlier bucket: at most one per bucket."""
    edges = runs.where("windows = 0").select("lead", "print", "doc_id", "start").toPandas()
    edges = edges.drop_duplicates().sort_values(["lead", "print", "doc_id", "start"]).to_numpy(dtype=np.int64)
    again = edges[1:][(edges[1:, :2] == edges[:-1, :2]).all(axis=1)]
    rows = [(int(doc), int(start), 1) for doc, start in again[:, 2:]]
    return runs.sparkSession.createDataFrame(rows, "doc_id long, start long, windows long")


def _cut(length: int, with_text: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, settled, runs in zip(_bytes(batch), batch.column("settled"), batch.column("runs")):
                change = np.zeros(len(text) + 1, np.int32)
                for places in (settled, runs):
                    if places.is_valid and len(places):
                        places = places.values.to_numpy()
                        np.add.at(change, np.minimum(places >> 16, len(text)), 1)
                        np.add.at(change, np.minimum((places >> 16) + (places & 0xFFFF) + length - 1, len(text)), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if with_text else None))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))),
                 *([batch.column("row")] if "row" in batch.schema.names else [])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text",
                 *(["row"] if "row" in batch.schema.names else [])])
    return cut


def remove_repeats(docs: DataFrame, length: int = 100, with_text: bool = True, with_row: bool = False) -> DataFrame:
    """Cuts from each text of ``docs`` (doc_id, text) the bytes of strings that also start earlier.

    Earlier means in a row with a smaller doc_id, or further ahead in the same text.
    Strings have ``length`` UTF-8 bytes and lie within one text. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining bytes) and
    kept_text (null unless ``with_text``), from which bytes of characters cut in half are
    left out. A null text counts as empty. doc_id tells texts apart: rows that repeat an
    id and its text are the same place, so neither loses anything to the other, and rows
    with a null id come back whole. Further columns are ignored, unless ``with_row`` asks
    for row, a struct of all columns but text; an empty table gives an empty result.
    """
    if not GRAM_BYTES < length < 1 << 15:
        raise ValueError(f"length must lie between {GRAM_BYTES} and {1 << 15}")
    row = [F.struct(*docs.drop("text").columns).alias("row")] if with_row else []
    texts = docs.select(F.col("doc_id").cast("long"), "text", *row)
    known = texts.select("doc_id", "text").where("doc_id IS NOT NULL")

    def kind(columns: str) -> StructType:
        return StructType([*DataType.fromDDL(columns).fields, *texts.schema.fields[2:]])

    gram = Window.partitionBy("gram")
    same = Window.partitionBy("gram", "print").orderBy("doc_id", "place")
    anchored = (known.mapInArrow(released(_anchored(length)), "gram long, print long, doc_id long, place long")
                .repartition("gram")
                .withColumn("earliest", F.first(F.struct("doc_id", "place")).over(same))
                .withColumn("mixed", F.min("print").over(gram) != F.max("print").over(gram)))
    repeated = F.expr("place < 0 OR earliest != struct(doc_id, place)")
    marks = stored(
        anchored.where(repeated | F.col("mixed"))
        .select("doc_id", repeated.alias("gone"), F.expr("IF(place < 0, -1 - place, place)").alias("place"))
        .groupBy("doc_id").agg(F.expr("collect_list(place) FILTER (WHERE gone)").alias("settled"),
                               F.expr("collect_list(place) FILTER (WHERE NOT gone)").alias("open")), "marks")

    packed = texts.mapInArrow(released(_packed), kind("doc_id long, n_bytes long, packed binary"))
    unsettled = marks.where("size(open) > 0").select("doc_id", "open")
    count = unsettled.select(F.sum(F.expr("aggregate(open, 0L, (n, x) -> n + (x & 65535))"))).first()[0] or 0
    order = ["lead", "print", "doc_id", "start"]
    runs = stored(
        packed.drop("row").join(unsettled, "doc_id")
        .mapInArrow(released(_suffixes(length)), "lead long, print long, doc_id long, start long")
        .repartitionByRange(count // BUCKET_SUFFIXES + 1, *order)
        .mapInArrow(released(_sorted_buckets), "doc_id long, start long, windows long, lead long, print long"), "runs")
    found = (runs.where("windows > 0").select("doc_id", "start", "windows").union(_across_edges(runs))
             .select("doc_id", F.explode(F.expr(
                 "transform(sequence(0, (windows - 1) DIV 32768), k -> shiftleft(start + 32768 * k, 16) + LEAST(windows - 32768 * k, 32768))"))
                 .alias("run")).groupBy("doc_id").agg(F.collect_list("run").alias("runs")))
    cuts = marks.select("doc_id", "settled").join(found, "doc_id", "full")
    return packed.join(cuts, "doc_id", "left").mapInArrow(
        released(_cut(length, with_text)),
        kind("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"))
