"""Byte-level BPE encoding and decoding through a SentencePiece model made from the vocabulary.

The vocabulary is a list of byte strings with ranks. Each byte is written as a character of
its own, so that every byte string is a piece, and the lower its rank, the higher its score.
SentencePiece merges the pair with the highest score first, which is the pair with the
lowest rank. The model keeps text as it is: no normalisation and no added spaces.

Texts are split into words by the vocabulary's pattern, and each distinct word is encoded
once per task for as long as it is remembered. Ids are decoded by mapping their pieces back
to bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the words that a task remembers. It forgets them all beyond that.
REMEMBERED = 1 << 24
#: Characters of the texts that are split before their words are encoded.
GROUP_CHARACTERS = 1 << 20

#: The characters that stand for the bytes, none of which has a meaning of its own here.
_WRITTEN = {byte: 0x100 + byte for byte in range(256)}
_READ = {character: byte for byte, character in _WRITTEN.items()}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank per line), in the order of their ranks 0, 1, ..."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks of {path} are not 0, 1, 2, ...")
    return [ranks[i] for i in range(len(ranks))]


def serialised_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose ids are the positions in ``tokens``."""
    model = model_format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(_WRITTEN), score=-rank,
                         type=model_format.ModelProto.SentencePiece.NORMAL)
    # The format asks for an unknown piece. With all 256 bytes in the vocabulary it is never used.
    model.pieces.add(piece="<unknown>", score=0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    keep = model.normalizer_spec
    keep.name, keep.add_dummy_prefix, keep.remove_extra_whitespaces, keep.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


class Encoder:
    """Encodes texts, remembering the ids of the words met so far."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(tokens))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. The words that are new in ``texts`` are encoded in one call, as calls are slow."""
        split = [self.split(text or "") for text in texts]
        new = [word for word in set(chain.from_iterable(split)) if word not in self.known]
        written = [word.encode().decode("latin-1").translate(_WRITTEN) for word in new]
        self.known.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in self.pieces.encode(written, num_threads=1))))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        self.held += sum(map(len, new))
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        return ids


def text_groups(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, a few at a time: up to ``GROUP_CHARACTERS``, or one that is longer."""
    group, held = [], 0
    for text in column:
        group.append(text.as_py())
        held += len(group[-1] or "")
        if held >= GROUP_CHARACTERS:
            yield group
            group, held = [], 0
    yield group


def _encoded(file: str, pattern: str) -> Callable:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(SparkFiles.get(file)), pattern)
        for batch in batches:
            ids = [i for texts in text_groups(batch.column(1)) for i in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return encoded


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """The byte-level BPE ids of each row of ``docs`` (doc_id, text), as doc_id and ids.

    ``ranks`` is the path of a rank file that has all 256 single bytes; it is sent to the
    executors. Names of special tokens are ordinary text. A null or empty text has no ids.
    Repeated rows and rows with a null doc_id are encoded like others, further columns are
    ignored, and an empty table gives an empty result. A text is split and encoded as a
    whole, in memory that grows with its length and in nearly linear time.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encoded(os.path.basename(ranks), pattern), "doc_id long, ids array<int>")


def _decoded(file: str, id_column: int) -> Callable:
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(SparkFiles.get(file))
        pieces = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(tokens))
        spelled = pa.array([pieces.id_to_piece(i).translate(_READ).encode("latin-1") for i in range(len(tokens))],
                           pa.large_binary())
        for batch in batches:
            ids = batch.column(id_column).fill_null([])
            joined = spelled.take(ids.flatten())  # the bytes of all ids, one after another
            _, ends, data = joined.buffers()
            ends = np.frombuffer(ends, np.int64)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
            rows = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            content = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(ends[rows].tobytes()), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, content.cast(pa.binary())], [*batch.schema.names, "content"])
    return decoded


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the column content, the bytes that its column ids stands for.

    Null ids give no bytes. The bytes are UTF-8 where the ids come from a whole text. An id
    that the vocabulary lacks is an error. All columns of ``encoded`` stay, and it must have
    none named content.
    """
    encoded.sparkSession.sparkContext.addFile(ranks)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoded(os.path.basename(ranks), encoded.columns.index("ids")), f"{columns}, content binary")
