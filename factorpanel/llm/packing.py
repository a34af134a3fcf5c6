"""Packing token sequences of equal length, by first-fit decreasing.

Texts are tokenised where they are stored, and whole sequences are cut from the long
ones. What is left of each text is packed in randomised groups of documents, all at the
same time. In a group the longest piece comes first and goes to the first sequence with
room, which a tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.memory import release_memory, released
from factorpanel.llm.storage import stored

#: How byte-level vocabularies split text before merging; possessive, so that it never backtracks.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Documents of which a group is made, which bounds a task's memory.
GROUP_DOCUMENTS = 8192
#: Tokens after which a task hands on what it has.
BATCH_TOKENS = 1 << 20


@lru_cache(maxsize=1)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file, with its merges in the order of ids."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(value[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _batch(docs: list, rows: list[tuple], ids: list) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), *(pa.array(np.ascontiguousarray(c)) for c in columns),
         pa.array(ids, pa.list_(pa.int32()))],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])


def _pieces(file: str, capacity: int, end_id: int, with_ids: bool) -> Callable:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(SparkFiles.get(file))
        for batch in batches:
            docs, rows, ids, held = [], [], [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                tokens = np.array([*encoding.encode_ordinary(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start:start + capacity]
                    docs.append(doc.as_py())
                    rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)))
                    ids.append(piece.view(np.int32) if with_ids else None)
                held += len(tokens)
                if held >= BATCH_TOKENS:
                    yield _batch(docs, rows, ids)
                    docs, rows, ids, held = [], [], [], 0
            yield _batch(docs, rows, ids)
    return pieces


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its offset there. Of equal sizes the earlier goes first."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the most room in any bin below node i
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Packs the texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, which is sent to the
    executors. A document is the ids of its text and ``end_id``; a null text counts as
    empty, and names of special tokens are ordinary text. Returns a row per piece of a
    document: doc_id, start (its document's ids before it), length, ids_crc32 (of the ids
    as little-endian 32-bit numbers), doc_tokens, sequence_id, offset in the sequence, and
    ids (null unless ``with_ids``). Pieces fill a sequence from 0 without gaps. Repeated
    rows and rows with a null doc_id are packed like others, further columns are ignored,
    and an empty table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        released(_pieces(os.path.basename(tokenizer), capacity, end_id, with_ids)),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"), "pieces")
    groups = pieces.where(f"length < {capacity}").count() // GROUP_DOCUMENTS + 1
    # Whole sequences need no packing. Their ids are odd, those of packed ones even.
    whole = pieces.where(f"length = {capacity}").withColumn(
        "sequence_id", 2 * F.monotonically_increasing_id() + 1).withColumn("offset", F.lit(0).cast("long"))

    def packed(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, [("doc_id", "ascending"), ("ids_crc32", "ascending")]).to_numpy()
        bins, offsets = np.empty((2, len(order)), np.int64)
        bins[order], offsets[order] = first_fit_decreasing(group["length"].to_numpy()[order], capacity)
        ids = 2 * ((group["part"].to_numpy() << 32) + bins)
        release_memory()
        return group.drop_columns("part").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    rest = pieces.where(f"length < {capacity}").withColumn(
        "part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return whole.unionByName(rest.groupBy("part").applyInArrow(packed, whole.schema))
