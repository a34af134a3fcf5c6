"""Numpy arithmetic over the bytes of many texts at once.

Texts arrive as Arrow columns inside ``mapInArrow``.  A block is a run of whole
texts laid end to end in one byte array, with the offset at which each begins.
Words are maximal runs of bytes other than space and the five control characters
from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit bijection that spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]


def powers(n: int, down: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    key = "down" if down else "up"
    if len(_powers[key]) < n:
        size = max(n, 1 << 16, min(2 * len(_powers[key]), BLOCK_BYTES + 1))
        steps = np.full(size, _UNBASE if down else _BASE, np.uint64)
        steps[0] = 1
        _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers[key][:n]


def forget_powers() -> None:
    """Drops the powers kept for the next call, which are as long as the longest text so far."""
    _powers.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, bytes, offsets) for runs of about ``limit`` bytes.

    A null counts as an empty text.  A text longer than the limit gets a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _CODE) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), down=True)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and the number of words in each text."""
    inside = ~_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | begins[:-1]))
    ends = np.flatnonzero(inside & (~after | begins[1:])) + 1
    sums = prefix_hashes(data, _FOLDED)
    return span_hashes(sums, starts, ends), np.diff(np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as its one shingle, and a
    text without words has none.
    """
    words, counts = word_hashes(data, offsets)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    scale = np.cumprod(np.full(width, _STEP, np.uint64), dtype=np.uint64)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * scale[k]
    runs = mixed(runs)
    for i, count in enumerate(counts):
        at = firsts[i]
        if count >= width:
            yield np.unique(runs[at:at + count - width + 1])
        elif count:
            whole = (words[at:at + count] * scale[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield mixed(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
