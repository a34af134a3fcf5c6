"""Fill-in-the-middle texts, made and undone by moving the bytes of whole batches at once.

A text is cut into prefix, middle and suffix, and these are written in another order with
marks before them, so that a language model learns to fill in the middle. In a block of
texts laid end to end every byte moves by some distance, which is the same for a whole part
of a text. The distances are noted as differences where the parts begin; their running sum
gives each byte its distance, and one scatter writes all outputs. To restore the texts, the
marks are looked up in the outputs and one gather reads the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.textcodes import blocks

#: Three bytes each. A text that holds one of them stays plain.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: How the parts can be ordered: as they were, prefix-suffix-middle, or suffix-prefix-middle.
FORMS = ["plain", "psm", "spm"]
PLAIN, PSM, SPM = range(3)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARKED = np.zeros(256, bool)
_MARKED[[*b"PSM"]] = True


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the marks in texts laid end to end, and the number of them before each offset."""
    at = np.flatnonzero((data[:-2] == ord("<")) & _MARKED[data[1:-1]] & (data[2:] == ord(">")))
    at = at[at + 3 <= offsets[np.searchsorted(offsets, at, "right")]]
    return at, np.searchsorted(at, offsets)


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of the texts end, after a leading 0, and the number of units before each offset.

    A unit is a word with the white space before it, or the white space at the end of a text.
    """
    space = _SPACE[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.concatenate([[0], np.flatnonzero(ends) + 1])
    return ends, np.searchsorted(ends, offsets, "right") - 1


def _moves(starts: np.ndarray, sizes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts its place in the outputs, the outputs' offsets, and the places of their marks.

    ``sizes`` holds the bytes of each text's prefix, middle and suffix, and ``starts`` where the texts begin.
    """
    prefix, middle, suffix = sizes.T
    moved = forms != PLAIN
    offsets = np.concatenate([[0], np.cumsum(sizes.sum(axis=1) + 9 * moved)])
    begins = np.stack([starts, starts + prefix, starts + prefix + middle], axis=1)
    within = np.stack([
        np.choose(forms, [0 * prefix, 0 * prefix + 3, suffix + 6]),
        np.where(moved, prefix + suffix + 9, prefix),
        np.choose(forms, [prefix + middle, prefix + 6, 0 * prefix + 3])], axis=1)
    distances = (offsets[:-1, None] + within - begins).ravel()
    steps = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(steps, begins.ravel(), np.diff(distances, prepend=0))
    places = np.cumsum(steps[:-1]) + np.arange(len(steps) - 1)
    return places, offsets, (offsets[:-1, None] + within - 3)[moved]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        draws = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]], axis=1)
        for first, data, offsets in blocks(batch.column(1)):
            last = first + len(offsets) - 1
            ends, before = _unit_ends(data, offsets)
            n = np.diff(before)
            cut_a, cut_b, transform, suffix_first = draws[first:last].T
            cuts = np.sort(np.stack([cut_a % (n + 1), cut_b % (n + 1)]), axis=0)
            marked = np.diff(_marks(data, offsets)[1]) > 0
            forms = np.where((n == 0) | marked | (transform == 0), PLAIN, np.where(suffix_first == 1, SPM, PSM))
            bounds = np.stack([offsets[:-1], *(ends[before[:-1] + cuts]), offsets[1:]])
            places, out_offsets, marks = _moves(offsets[:-1], np.diff(bounds, axis=0).T, forms)
            out = np.empty(out_offsets[-1], np.uint8)
            out[places] = data
            for part, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
                out[marks[:, part, None] + np.arange(3)] = np.frombuffer(mark, np.uint8)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
            plain = forms == PLAIN
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:last], pa.array(n), pa.array(FORMS).take(pa.array(forms)),
                 *(pa.array(characters[i + 1] - characters[i], mask=plain) for i in range(2)), _strings(out, out_offsets)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rewrites a share of the texts of ``docs`` (doc_id, text) for filling in the middle.

    Of the texts, ``percent`` percent are rewritten, and ``spm_percent`` percent of these
    begin with the suffix. Returns doc_id, n (units: words with the white space before them,
    and white space at the end), form (plain, psm or spm), prefix_chars and middle_chars (null
    if plain) and output. What happens to a row depends on ``seed``, doc_id and the text alone,
    so a rerun gives the same. A null text counts as empty, and an empty text or one that
    holds a mark stays plain. A null doc_id draws like an id of its own, repeated rows are
    treated alike, further columns are ignored, and an empty table gives an empty result.
    Texts are worked on in blocks of about 2 MB; a longer text needs some 30 times its size.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    drawn = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        draws[0].alias("cut_a"), draws[1].alias("cut_b"),
                        (draws[2] % 100 < percent).cast("long").alias("transform"),
                        (draws[3] % 100 < spm_percent).cast("long").alias("suffix_first"))
    return drawn.mapInArrow(
        _filled, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = pc.index_in(batch.column("form"), value_set=pa.array(FORMS)).fill_null(PLAIN).to_numpy(zero_copy_only=False)
        for first, data, offsets in blocks(batch.column("output")):
            last = first + len(offsets) - 1
            forms = np.where(np.diff(offsets) > 0, numbers[first:last], PLAIN)
            marks, before = _marks(data, offsets)
            moved = forms != PLAIN
            if (np.diff(before)[moved] != 3).any():
                raise ValueError("an output in the form psm or spm must hold each mark once")
            # The sizes of the three parts of an output, in its own order, end to end with their marks.
            found = marks[before[:-1][moved, None] + np.arange(3)]
            one, two, middle = np.diff(np.column_stack([found, offsets[1:][moved]]), axis=1).T - 3
            swapped = forms[moved] == SPM
            sizes = np.zeros((len(forms), 3), np.int64)
            sizes[:, 0] = np.diff(offsets)
            sizes[moved] = np.column_stack([np.where(swapped, two, one), middle, np.where(swapped, one, two)])
            starts = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
            places = _moves(starts[:-1], sizes, forms)[0]
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([*rows.columns, _strings(data[places], starts)], [*batch.schema.names, "text"])


def restore(filled: DataFrame) -> DataFrame:
    """``filled`` with the column text, the original text of each row, from its columns output and form.

    A null output gives an empty text, and a null form counts as plain. All columns of
    ``filled`` stay, and it must have none named text.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in filled.schema)
    return filled.mapInArrow(_restored, f"{columns}, text string")
