"""SentencePiece encoding and decoding of tables of texts.

Pieces never join what a space or a line feed parts, so a text is cut there into words.
Each task encodes a distinct word once for as long as it remembers it, and puts the ids of a
text together where the text lies, so no word is moved between machines.

A unigram vocabulary gives a word the ids along its best path. A vocabulary of merges (BPE)
is defined by their order: the pair with the highest score is joined, the leftmost on a tie,
until none is left. Short words are joined side by side in arrays, one pair of each at a
time. Long ones keep their pairs in a heap, so that the work grows nearly in proportion to
their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.bytepairs import REMEMBERED, text_groups
from factorpanel.llm.memory import released

SPACE = "▁"
#: Characters of the longest words that are joined side by side.
SHORT = 40
#: Rank of a pair that no piece joins.
_NEVER = 1 << 30
#: Numbers of characters; symbols are characters, and pieces numbered from here on.
_CHARACTERS = 0x110000


def piece_rows(model: str) -> list[tuple[str, int, float]]:
    """The pieces of a model file that text can match: piece, id and score."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    return [(vocabulary.id_to_piece(i), i, float(vocabulary.get_score(i))) for i in range(vocabulary.get_piece_size())
            if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]


class BestPaths:
    """Encodes words by a unigram vocabulary: Viterbi's best path, the longest last piece on a tie."""

    def __init__(self, pieces: list[tuple[str, int, float]], first_byte: int):
        self.pieces = {piece: (i, score) for piece, i, score in pieces}
        self.longest = max(map(len, self.pieces), default=1)
        self.first_byte = first_byte

    def encode(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(self._path(word), np.int32) for word in words]

    def _path(self, word: str) -> list[int]:
        best = [(0.0, 0, [])]  # of each position: score, start and ids of the last piece
        for until in range(1, len(word) + 1):
            found = None
            for start in range(max(0, until - self.longest), until):
                i, score = self.pieces.get(word[start:until], (None, -1e6))
                if i is None and start < until - 1:
                    continue
                score += best[start][0]
                if found is None or score > found[0]:
                    found = score, start, [i] if i is not None else [self.first_byte + b for b in word[start].encode()]
            best.append(found)
        path, at = [], len(word)
        while at:
            path.append(best[at][2])
            at = best[at][1]
        return list(chain.from_iterable(reversed(path)))


class Merges:
    """Encodes words by a vocabulary of merges."""

    def __init__(self, pieces: list[tuple[str, int, float]], first_byte: int):
        self.ids = np.array([i for _, i, _ in pieces], np.int32)
        self.first_byte = first_byte
        symbols = {piece: ord(piece) if len(piece) == 1 else _CHARACTERS + k for k, (piece, _, _) in enumerate(pieces)}
        #: The id of each character that is a piece, else -1.
        self.characters = np.full(_CHARACTERS, -1, np.int32)
        for piece, i, _ in pieces:
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        ranks = np.unique([-score for _, _, score in pieces], return_inverse=True)[1].tolist()

        def symbol(part: str) -> int | None:
            return ord(part) if len(part) == 1 else symbols.get(part)

        #: Rank and symbol of what two symbols join to.
        self.joined = {(left << 32 | right): (rank, symbols[piece])
                       for (piece, _, _), rank in zip(pieces, ranks) for k in range(1, len(piece))
                       if (left := symbol(piece[:k])) is not None and (right := symbol(piece[k:])) is not None}
        self.keys = np.array(sorted(self.joined), np.int64)
        self.values = np.array([self.joined[key] for key in self.keys.tolist()], np.int64).reshape(-1, 2)

    def encode(self, words: list[str]) -> list[np.ndarray]:
        short = [k for k, word in enumerate(words) if len(word) <= SHORT]
        numbers, symbols = self._side_by_side([words[k] for k in short])
        long = [k for k, word in enumerate(words) if len(word) > SHORT]
        by_heap = [self._by_heap(words[k]) for k in long]
        lengths = np.concatenate([np.bincount(numbers, minlength=len(short)), [len(s) for s in by_heap]]).astype(np.int64)
        ids, sizes = self._spelled(np.concatenate([symbols, *by_heap]).astype(np.int64))
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(lengths))].tolist()
        out = [ids[:0]] * len(words)
        for k, start, until in zip(short + long, ends, ends[1:]):
            out[k] = ids[start:until]
        return out

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and symbol of what each pair joins to."""
        if not len(self.keys):
            return np.full(len(left), _NEVER), left
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at, 0], _NEVER), self.values[at, 1]

    def _side_by_side(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that are left of all words, in order, each with the number of its word."""
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank, joined = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int64)
        renewed = np.flatnonzero(word[1:] == word[:-1])
        done = [(word[:0], symbols[:0])]
        while len(symbols):
            rank[renewed], joined[renewed] = self._pairs(symbols[renewed], symbols[renewed + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            open_ = best >> 32 < _NEVER
            keep = np.repeat(open_, np.diff(np.append(starts, len(word))))
            done.append((word[~keep], symbols[~keep]))
            at = best[open_] & 0xFFFFFFFF
            symbols[at] = joined[at]
            rank[at] = _NEVER
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, word, rank, joined = symbols[keep], word[keep], rank[keep], joined[keep]
            # Only the pairs on both sides of a joined one are new.
            renewed = np.unique(np.concatenate([at[at > 0] - 1, at[at < len(word) - 1]]))
            renewed = renewed[word[renewed] == word[renewed + 1]]
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return word[order], symbols[order]

    def _by_heap(self, word: str) -> np.ndarray:
        """The symbols that are left of one word."""
        symbols: list[int | None] = [*map(ord, word), None]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def pair(at: int) -> tuple[int, int, int, int] | None:
            if at < 0 or symbols[after[at]] is None:
                return None
            key = symbols[at] << 32 | symbols[after[at]]
            return (self.joined[key][0], at, key, self.joined[key][1]) if key in self.joined else None

        heap = [found for at in range(len(word)) if (found := pair(at))]
        heapify(heap)
        while heap:
            _, at, key, joined = heappop(heap)
            gone = after[at]
            if symbols[at] is None or symbols[gone] is None or symbols[at] << 32 | symbols[gone] != key:
                continue  # one of the two has been joined with another
            symbols[at], symbols[gone] = joined, None
            after[at] = after[gone]
            before[after[at]] = at
            for found in (pair(before[at]), pair(at)):
                if found:
                    heappush(heap, found)
        return np.array([s for s in symbols if s is not None], np.int64)

    def _spelled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all symbols, and how many each has; a character that is no piece has those of its UTF-8 bytes."""
        ids = np.empty(len(symbols), np.int32)
        character = symbols < _CHARACTERS
        ids[character] = self.characters[symbols[character]]
        ids[~character] = self.ids[symbols[~character] - _CHARACTERS]
        unknown = ids < 0
        sizes = np.where(unknown, 1 + (symbols > 0x7F) + (symbols > 0x7FF) + (symbols > 0xFFFF), 1)
        ids = np.repeat(ids, sizes)
        spelled = symbols[unknown].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, sizes)] = np.frombuffer(spelled, np.uint8).astype(np.int32) + self.first_byte
        return ids, sizes


def _encoded(pieces: list[tuple[str, int, float]], first_byte: int, merges: bool, split: Callable) -> Callable:
    """Replaces the last column, of texts, by the ids of the words that ``split`` makes of them."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = (Merges if merges else BestPaths)(pieces, first_byte)
        known: dict[str, bytes] = {}
        held = 0
        for batch in batches:
            ids = []
            for texts in text_groups(batch.column(batch.num_columns - 1)):
                words = [split(text) if text else [] for text in texts]
                new = [word for word in set(chain.from_iterable(words)) if word not in known]
                known.update(zip(new, map(np.ndarray.tobytes, vocabulary.encode(new))))
                ids += [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
                held += sum(map(len, new))
                if held > REMEMBERED:
                    known, held = {}, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])
    return released(encoded)


def encode_words(words: DataFrame, pieces: DataFrame, first_byte: int, merges: bool) -> DataFrame:
    """The ids of each distinct non-empty ``word``, in which spaces are written as the space symbol.

    ``pieces`` has the columns piece, id and score. A character that is no piece becomes the
    ids of its UTF-8 bytes, which follow ``first_byte``.
    """
    rows = [tuple(r) for r in pieces.select("piece", "id", "score").collect()]
    return (words.where("word != ''").select("word").distinct().select("word", F.col("word").alias("text"))
            .mapInArrow(_encoded(rows, first_byte, merges, lambda word: [word]), "word string, ids array<int>"))


def _words(text: str) -> list[str]:
    """Cuts a text before its spaces and around its line feeds."""
    return re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", SPACE + text.replace(" ", SPACE))


def encode(docs: DataFrame, model: str) -> DataFrame:
    """The SentencePiece ids of each row of ``docs`` (doc_id, text), as doc_id and ids.

    ``model`` is the path of a model file that keeps text as it is, has byte pieces and
    puts a space before the text. A null or empty text has no ids. Repeated rows and rows
    with a null doc_id are encoded like others, further columns are ignored, and an empty
    table gives an empty result.
    """
    first_byte = sentencepiece.SentencePieceProcessor(model_file=model).piece_to_id("<0x00>")
    pieces = piece_rows(model)
    # Ranks of merges are whole numbers, and logarithms of probabilities aren't.
    merges = all(score == round(score) for _, _, score in pieces)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encoded(pieces, first_byte, merges, _words), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The text of each row of ``encoded`` (doc_id, ids), as doc_id and text; null ids count as none.

    The pieces become their bytes, which are joined and read as UTF-8.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    spelled = [(i, f"{int(vocabulary.id_to_piece(i)[1:-1], 16):02X}" if vocabulary.is_byte(i)
                else vocabulary.id_to_piece(i).replace(SPACE, " ").encode().hex().upper())
               for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i))]
    table = encoded.sparkSession.createDataFrame(spelled, "id int, spelling string")
    rows = encoded.select("doc_id", "ids", F.monotonically_increasing_id().alias("row"))
    each = rows.select("row", "doc_id", F.posexplode_outer("ids").alias("at", "id"))
    joined = each.join(F.broadcast(table), "id", "left").groupBy("row", "doc_id").agg(F.sort_array(
        F.collect_list(F.when(F.col("spelling").isNotNull(), F.struct("at", "spelling")))).alias("parts"))
    text = F.decode(F.unhex(F.array_join(F.col("parts.spelling"), "")), "UTF-8")
    return joined.select("doc_id", F.regexp_replace(text, "^ ", "").alias("text"))
