"""Vectors compressed to one byte per part, with codebooks learned by Lloyd's rounds over cover trees.

Each vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of its codebook. Rows are taken in blocks where they lie, and every block gets one
cover tree per part, once for all rounds. A node of a tree has a centre and a radius that
holds all its points; its children are centres more than half that radius apart, with the
points near them. The points are stored in the order of the tree, so a node is a run of them.

To assign points to entries, the trees are walked from their roots. When the nearest entry is
nearer to a node's centre than the next one by more than twice the radius, the triangle
inequality gives it the whole node, whose sum is the difference of two cumulative sums. The
children of the other nodes are looked at in turn, down to single points, which are compared
exactly. All arithmetic is on whole numbers, so the result doesn't depend on the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.storage import stored

#: Vectors for which one set of trees is built, which bounds a task's memory.
BLOCK_ROWS = 8192
#: Nodes of at most so many points have no children.
LEAF_POINTS = 8
#: Whole-number components beyond it count as it, so that sums of squares stay exact.
LARGEST = 1 << 24

_NODE = np.dtype([("first", "i4"), ("last", "i4"), ("part", "i4"), ("child", "i4"), ("children", "i4"), ("radius", "f8")])


def _runs(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers firsts[i] ... firsts[i] + sizes[i] - 1 for all i, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + sizes, sizes)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _changes(keys: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal keys begins."""
    return np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(0, np.int64)


def _near_centres(points: np.ndarray, node: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """A child for each point: in turn, the first point left of each node takes those within its reach.

    ``node`` is ascending, and ``reach`` is the squared reach of each node.
    """
    child = np.empty(len(points), np.int64)
    left, made = np.arange(len(points)), 0
    while len(left):
        firsts = _changes(node[left])
        group = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(left)))
        near = _squares(points[left], points[left[firsts]][group]) <= reach[node[left]]
        child[left[near]] = made + group[near]
        made += len(firsts)
        left = left[~near]
    return child


def cover_trees(points: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """One tree for each of ``parts`` equal runs of ``points``.

    Returns the order of the points in the trees, and the nodes. The first nodes are the
    roots, the children of a node follow each other, and a node's first point is its centre.
    """
    order, levels, made = np.arange(len(points)), [], 0
    level = np.zeros(parts, _NODE)
    level["part"] = np.arange(parts)
    level["first"] = level["part"] * (len(points) // parts)
    level["last"] = level["first"] + len(points) // parts
    while len(level):
        levels.append(level)
        made += len(level)
        sizes = level["last"] - level["first"]
        run = _runs(level["first"], sizes)
        far = _squares(points[order[run]], np.repeat(points[order[level["first"]]], sizes, axis=0))
        farthest = np.maximum.reduceat(far, np.cumsum(sizes) - sizes)
        level["radius"] = np.sqrt(farthest)
        split = np.flatnonzero((farthest > 0) & (sizes > LEAF_POINTS))
        run = _runs(level["first"][split], sizes[split])
        node = np.repeat(np.arange(len(split)), sizes[split])
        child = _near_centres(points[order[run]], node, farthest[split] // 4)
        by_child = np.lexsort((child, node))
        order[run] = order[run][by_child]
        starts = _changes(child[by_child])
        parent = node[by_child][starts]
        following = np.zeros(len(starts), _NODE)
        following["first"] = run[starts]
        following["last"] = following["first"] + np.diff(starts, append=len(run))
        following["part"] = level["part"][split][parent]
        level["child"][split] = made + np.searchsorted(parent, np.arange(len(split)))
        level["children"][split] = np.bincount(parent, minlength=len(split))
        level = following
    return order, np.concatenate(levels)


def _distances(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Squared distances of each point to all entries of its part's codebook."""
    out = np.empty((len(points), books.shape[1]), np.int64)
    for p in range(len(books)):
        own = np.flatnonzero(part == p)
        for some in np.array_split(own, len(own) // 8192 + 1):
            x = points[some]
            out[some] = (x * x).sum(axis=1)[:, None] - 2 * (x @ books[p].T) + (books[p] * books[p]).sum(axis=1)
    return out


def nearest_entries(points: np.ndarray, nodes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of ``points``, which stand in the order of the trees, with the number of the entry nearest to each.

    Returns the runs' first points, their ends, their parts and their entries. Of equally
    near entries it is the first.
    """
    found = []
    now = nodes[:len(books)]
    while len(now):
        distances = _distances(points[now["first"]], now["part"], books)
        entry = distances.argmin(axis=1)
        nearest = np.sqrt(distances[np.arange(len(now)), entry])
        distances[np.arange(len(now)), entry] = np.iinfo(np.int64).max
        # The factor is for rounding; a node that it leaves open is looked at more closely.
        whole = nearest + 2 * now["radius"] < np.sqrt(distances.min(axis=1)) * (1 - 1e-9)
        whole |= now["radius"] == 0
        found.append((now["first"][whole], now["last"][whole], now["part"][whole], entry[whole]))
        leaves = now[~whole & (now["children"] == 0)]
        sizes = leaves["last"] - leaves["first"]
        single, part = _runs(leaves["first"], sizes), np.repeat(leaves["part"], sizes)
        found.append((single, single + 1, part, _distances(points[single], part, books).argmin(axis=1)))
        inner = now[~whole & (now["children"] > 0)]
        now = nodes[_runs(inner["child"], inner["children"])]
    return tuple(np.concatenate(column) for column in zip(*found))


def _whole_numbers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The scaled components of the vectors, rounded down, with zeros behind shorter ones."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(column), width), np.int64)
    scaled = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    values[np.arange(width) < sizes[:, None]] = np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)
    return values


def _planted(width: int, parts: int, scale: int) -> Callable:
    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                values = _whole_numbers(rows.column(1), width, scale)
                points = values.reshape(rows.num_rows, parts, -1).swapaxes(0, 1).reshape(-1, width // parts)
                order, nodes = cover_trees(points, parts)
                kept = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(0))
                yield pa.RecordBatch.from_arrays(
                    [kept, *(pa.array([a.tobytes()], pa.binary()) for a in (points[order].astype("i4"), order.astype("i4"), nodes))],
                    ["rows", "points", "places", "nodes"])
    return planted


def _trees(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            points, places, nodes = (batch.column(name)[i].as_py() for name in ("points", "places", "nodes"))
            points = np.frombuffer(points, "i4").reshape(-1, books.shape[2]).astype(np.int64)
            runs = nearest_entries(points, np.frombuffer(nodes, _NODE), books)
            yield batch.column("rows")[i].values, points, np.frombuffer(places, "i4"), runs


def _sums(books: np.ndarray) -> Callable:
    parts, entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, points, _, (first, last, part, entry) in _trees(batches, books):
            before = np.concatenate([np.zeros((1, size), np.int64), np.cumsum(points, axis=0)])
            totals = np.zeros((parts * entries, size + 1), np.int64)
            np.add.at(totals, part * entries + entry, np.column_stack([last - first, before[last] - before[first]]))
            used = np.flatnonzero(totals[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
                 pa.array(np.repeat(totals[used, 0], size)), pa.array(totals[used, 1:].ravel())],
                ["cell", "position", "points", "total"])
    return sums


def _codes(books: np.ndarray) -> Callable:
    parts = len(books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points, places, (first, last, part, entry) in _trees(batches, books):
            assigned, error = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
            sizes = last - first
            at = _runs(first, sizes)
            assigned[places[at]] = np.repeat(entry, sizes)
            error[places[at]] = _squares(points[at], books[np.repeat(part, sizes), np.repeat(entry, sizes)])
            code = assigned.astype(np.uint8).reshape(parts, -1).T
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array([row.tobytes().hex() for row in code], pa.string()),
                 pa.array(error.reshape(parts, -1).sum(axis=0))], ["row", "code", "error"])
    return codes


def compress(vectors: DataFrame, keep: list[str] | None = None, parts: int = 16, entries: int = 64,
             rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Learns codebooks from all rows of ``vectors`` (vec_id, embedding) and encodes all rows with them.

    Component x counts as floor(scale * x). The codebooks start as the parts of the vectors
    with the smallest ids, and each round replaces every entry by the mean of the parts
    nearest to it, rounded down; an entry without any stays. Returns the rows and the
    codebooks, an array of (part, entry, position). A row has the columns ``keep`` (vec_id if
    not given), code (two hexadecimal digits per part, at most 256 entries) and error (the
    squared distance to what the code stands for).

    Rows whose vector is null, or holds a null or a component that isn't finite, are left
    out. Shorter vectors count as padded with zeros, as do all up to a multiple of ``parts``.
    Components that scale to more than 2**24 count as that. Repeated rows are encoded like
    others, null ids come last in the order of ids, and with fewer than ``entries`` rows the
    codebooks have as many entries as there are rows. An empty table gives an empty result.
    """
    keep = keep or ["vec_id"]
    row = F.struct(*keep)
    usable = vectors.where("embedding IS NOT NULL AND forall(embedding, x -> "
                           "coalesce(abs(CAST(x AS double)) < double('infinity') AND NOT isnan(x), false))")
    width = -(-max(usable.agg(F.max(F.size("embedding"))).first()[0] or 0, 1) // parts) * parts
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    if not start.num_rows:
        empty = vectors.select(*keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).where("false")
        return empty, np.zeros((parts, 0, width // parts), np.int64)
    books = _whole_numbers(start.column(0).combine_chunks(), width, scale).reshape(-1, parts, width // parts).swapaxes(0, 1)

    kind = usable.select(row.alias("row")).schema["row"].dataType.simpleString()
    trees = stored(usable.select(row.alias("row"), "embedding").mapInArrow(
        _planted(width, parts, scale), f"rows array<{kind}>, points binary, places binary, nodes binary"), "trees")
    for _ in range(rounds):
        sums = (trees.mapInArrow(_sums(books), "cell long, position long, points long, total long")
                .groupBy("cell", "position").agg(F.sum("points").alias("points"), F.sum("total").alias("total")).toPandas())
        books = books.copy()
        part, entry = np.divmod(sums["cell"].to_numpy(), books.shape[1])
        books[part, entry, sums["position"].to_numpy()] = sums["total"].to_numpy() // sums["points"].to_numpy()
    coded = trees.mapInArrow(_codes(books), f"row {kind}, code string, error long")
    return coded.select("row.*", "code", "error"), books
