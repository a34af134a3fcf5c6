"""Toxic texts, by a support vector machine over a subsequence string kernel.

The kernel compares two words by the runs of four letters they share in order. Letters
between those of a run lower its weight but don't break it, and characters that aren't
letters don't count at all, so an insult with inserted characters or endings stays close.

The machine works in the space that a few landmark words span (Nyström). As the kernel is
an inner product, the trained machine folds into one weight per run, and scoring a
word takes a few look-ups. A sentence is as toxic as its worst word, and a text as its
worst sentence. Labels are known for texts only, so in each training round the sentence
that stands for a toxic text is chosen again by the machine so far.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.memory import released

ORDER = 4
#: Other letters that may stand between those of a run, and the factor for each.
MOST_BETWEEN, DECAY = 2, 0.5
#: Places of a run's letters, counted from its first.
PLACES = [(0, *p) for p in combinations(range(1, ORDER + MOST_BETWEEN), ORDER - 1)]
#: Runs are told apart by a hash with so many values.
RUNS = 1 << 17
#: Labelled texts of each kind from which the machine learns at most.
TRAINING_TEXTS = 2000
LANDMARKS = 128
ROUNDS = 5
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point up to Latin Extended-B: 0-25 for a letter without accent, 26-31 others, -1 none, -2 white space."""
    table = np.full(0x250, -1, np.int8)
    for code in range(len(table)):
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if chr(code).isspace():
            table[code] = -2
        elif "a" <= base <= "z":
            table[code] = ord(base) - ord("a")
        elif chr(code).isalpha():
            table[code] = 26 + code % 6
    return table


@dataclass
class Words:
    """The words of a run of texts: letters end to end, and where words and texts begin."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray  # index of each word's text


def words_of(texts: Sequence[str | None]) -> Words:
    """Words of at least ``ORDER`` letters; one may contain other characters, but no white space."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _letters()
    kinds = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 26 + codes % 6).astype(np.int8)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    breaks = kinds == -2
    breaks[1:] |= owner[1:] != owner[:-1]
    word = np.cumsum(breaks)
    at = np.flatnonzero(kinds >= 0)
    starts = np.flatnonzero(np.diff(word[at], prepend=-1)) if len(at) else at
    lengths = np.diff(np.append(starts, len(at)))
    long = lengths >= ORDER
    return Words(kinds[at].astype(np.uint32), starts[long], lengths[long], owner[at][starts[long]])


def _norms(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(_factor(p) ** 2 * np.maximum(lengths - p[-1], 0) for p in PLACES))


def _factor(places: tuple[int, ...]) -> float:
    return DECAY ** (places[-1] - ORDER + 1)


def _keys(letters: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """The run that starts at each letter, at the given places."""
    n, keys = max(len(letters) - places[-1], 0), np.uint32(0)
    for place in places:
        keys = keys << np.uint32(5) | letters[place:place + n]
    return (keys * np.uint32(2654435761)) >> np.uint32(15)


def margins(words: Words, weights: np.ndarray) -> np.ndarray:
    """Inner product of each word's normalised runs with ``weights``."""
    c, ends, sums = words.letters, words.starts + words.lengths, np.zeros(len(words.starts))
    for places in PLACES:
        total = np.concatenate([[0.0], np.cumsum(weights[_keys(c, places)])])
        last = np.maximum(ends - places[-1], words.starts)
        sums += _factor(places) * (total[np.minimum(last, len(total) - 1)] - total[np.minimum(words.starts, len(total) - 1)])
    return sums / _norms(words.lengths)


def _runs(words: Words, chosen: np.ndarray) -> np.ndarray:
    """The normalised runs of the chosen words as dense rows."""
    rows = np.zeros((len(chosen), RUNS), np.float32)
    for row, i in zip(rows, chosen):
        c = words.letters[words.starts[i]:words.starts[i] + words.lengths[i]]
        for places in PLACES:
            np.add.at(row, _keys(c, places), _factor(places))
    rows /= _norms(words.lengths[chosen])[:, None]
    return rows


@dataclass
class Vocabulary:
    """Each distinct word of some texts once, and which texts have it, in the order of the texts."""

    words: Words
    texts: np.ndarray
    members: np.ndarray  # index of a word of the text at the same place of ``texts``

    def worst(self, scores: np.ndarray, texts: int) -> np.ndarray:
        """Place of each text's highest-scoring word in ``members``, -1 for texts without words."""
        worst = np.full(texts, -1)
        order = np.argsort(scores[self.members], kind="stable")
        worst[self.texts[order]] = order
        return worst


def vocabulary_of(texts: Sequence[str]) -> Vocabulary:
    known: dict[str, int] = {}
    members = [np.fromiter((known.setdefault(w, len(known)) for w in dict.fromkeys(t.split())), np.int32) for t in texts]
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), [len(m) for m in members])
    words = words_of(list(known))
    at = np.full(len(known), -1, np.int32)
    at[words.texts] = np.arange(len(words.texts))
    found = at[np.concatenate(members)] if members else at
    return Vocabulary(words, owners[found >= 0], found[found >= 0])


def _first_weights(vocabulary: Vocabulary, y: np.ndarray) -> np.ndarray:
    """A run weighs as much more often as toxic texts have it."""
    words, seen = vocabulary.words, np.zeros((2, RUNS))
    keys = _keys(words.letters, PLACES[0]).astype(np.int64)
    bounds = np.searchsorted(vocabulary.texts, np.arange(0, len(y) + 100, 100))
    for a, b in zip(bounds, bounds[1:]):
        members = vocabulary.members[a:b]
        counts = words.lengths[members] - ORDER + 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = keys[np.repeat(words.starts[members], counts) + within]
        pairs = np.unique(np.repeat(vocabulary.texts[a:b].astype(np.int64), counts) * RUNS + runs)
        np.add.at(seen, (y[pairs // RUNS], pairs % RUNS), 1)
    clean, foul = (seen + 0.5) / (np.array([(y == 0).sum(), (y == 1).sum()])[:, None] + 1)
    return np.log(foul / clean)


def _svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    v = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ v) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(a.T @ x[active] + penalty * np.eye(len(v)), a.T @ y[active])
        if np.allclose(new, v, atol=1e-9):
            break
        v = new
    return v


@dataclass
class Machine:
    """A weight per run, and the line that turns a margin into the logit of the score."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The toxicity of each text, from 0 to 1; lowest for texts without a word."""
        words = words_of(texts)
        worst = np.full(len(texts), -2.0)
        np.maximum.at(worst, words.texts, margins(words, self.weights))
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def train(texts: Sequence[str], toxic: Sequence[int], seed: int = 7) -> Machine:
    """Trains on texts with labels 0 and 1. Without both kinds, every score is the share of toxic texts."""
    y = np.asarray(toxic)
    if len(y) == 0 or y.min() == y.max():
        share = min(max(float(y.mean()) if len(y) else 0.0, 0.01), 0.99)
        return Machine(np.zeros(RUNS), 0.0, float(np.log(share / (1 - share))))
    rng, vocabulary = np.random.default_rng(seed), vocabulary_of(texts)
    words, weights = vocabulary.words, _first_weights(vocabulary, y)
    negatives = rng.choice(len(vocabulary.members), min(2 * LANDMARKS, len(vocabulary.members)), replace=False)
    negatives = negatives[y[vocabulary.texts[negatives]] == 0]
    for _ in range(ROUNDS):
        worst = vocabulary.worst(margins(words, weights), len(texts))
        positives = worst[(y == 1) & (worst >= 0)]
        negatives = np.unique(np.concatenate([negatives, worst[(y == 0) & (worst >= 0)]]))
        half = [rng.choice(c, min(LANDMARKS // 2, len(c)), replace=False) for c in (positives, negatives)]
        landmarks = _runs(words, vocabulary.members[np.concatenate(half)])
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        kept = values > 1e-4 * values.max()
        span = vectors[:, kept] / np.sqrt(values[kept])
        examples = vocabulary.members[np.concatenate([positives, negatives])]
        x = np.concatenate([_runs(words, part) @ landmarks.T for part in np.array_split(examples, len(examples) // 50 + 1)])
        v = _svm(x @ span, np.concatenate([np.ones(len(positives)), -np.ones(len(negatives))]))
        weights = ((span @ v[:-1]).astype(np.float32) @ landmarks).astype(np.float64)
    worst = np.full(len(texts), -2.0)
    np.maximum.at(worst, vocabulary.texts, margins(words, weights)[vocabulary.members])
    # Halfway between the best cut and certainty on either side; the cut itself scores 0.3.
    cuts = np.unique(worst)
    mistakes = [((worst >= c) != (y == 1)).sum() for c in cuts]
    best = int(np.argmin(mistakes))
    cut = (cuts[best] + cuts[max(best - 1, 0)]) / 2
    return Machine(weights, 6.0, float(np.log(0.3 / 0.7) - 6.0 * cut))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: str, most: int = TRAINING_TEXTS) -> tuple[list, list]:
    """At most ``most`` texts of each kind, spread over all labelled ones, that meet ``usable`` on doc_id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(usable).select("doc_id", "toxic")
    ids = None
    for kind in (0, 1):
        part = known.where(f"toxic = {kind}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        ids = part if ids is None else ids.union(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").toPandas()
    return rows["text"].fillna("").tolist(), rows["toxic"].tolist()


def _scores(machine: Machine) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ends = np.cumsum([len(t or "") for t in texts]) // BLOCK
            cuts = np.flatnonzero(np.diff(ends)) + 1
            parts = [machine.score(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(parts) if parts else [], pa.float64())], ["doc_id", "score"])
    return scores


def toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """The score from 0 to 1 of each row of ``docs`` (doc_id, text), as doc_id and score.

    A null text or one without words gets the lowest score. Every row gives one row,
    repeated ones and those with a null id too, and further columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        released(lambda batches: _scores(sent.value)(batches)), "doc_id long, score double")
