"""Filing text jobs: item-code text, lexicon sentiment, n-gram vocabulary, TF-IDF,
latent topics and their quarterly aggregates.

Documents are rows keyed by (ticker, accession).  Per-document work (counting and
weighing terms, projecting on topics) is a narrow transform inside each row; corpus
statistics are grouped aggregates over exploded terms; the lookups (lexicon, stop words,
vocabulary, loadings) are bounded by their own parameters or by a size check
before they are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from factorpanel.config import NEUTRAL_ITEMS_TEXT, TOPIC_COLUMNS
from factorpanel.functions.text import strip_ws
from factorpanel.operators.crosssection import winsorize
from factorpanel.operators.svd import truncated_svd

DOC_KEY = ["ticker", "accession"]


# -- item codes -------------------------------------------------------------------------
def items_text_table(items_values: DataFrame, item_codes: DataFrame,
                     neutral: str = NEUTRAL_ITEMS_TEXT) -> DataFrame:
    """(items, text) for each distinct items value: its comma-separated codes, trimmed,
    looked up in order (repeats kept) and joined by spaces; a neutral phrase when
    no code is known."""
    distinct = items_values.select("items").where(F.col("items").isNotNull()).distinct()
    parts = distinct.select("items", F.posexplode(F.split("items", ",")).alias("pos", "code"))
    parts = parts.withColumn("code", strip_ws(F.col("code")))
    found = (parts.join(item_codes.select("code", "description"), "code", "inner")
             .where(F.length("description") > 0)
             .groupBy("items")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "description"))).alias("__d")))
    return (distinct.join(found, "items", "left")
            .select("items", F.coalesce(
                F.array_join(F.transform("__d", lambda x: x["description"]), " "),
                F.lit(neutral)).alias("text")))


# -- lexicon sentiment ------------------------------------------------------------------
def lexicon_lookups(lexicon: DataFrame) -> dict[str, dict]:
    """A short word list as lookups for ``score_texts``, which scans them for each token."""
    rows = lexicon.select("token", "valence", "kind").collect()
    out: dict[str, dict] = {"finance": {}, "base": {}, "booster": {}, "negator": {}}
    for r in rows:
        if r["kind"] in out:
            out[r["kind"]][r["token"]] = float(r["valence"])
    return out


def _map_literal(d: dict, value_type: str = "double") -> Column:
    if not d:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = sorted(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(d[k]) for k in keys]).cast(f"array<{value_type}>"))


def tokens(text: Column, min_len: int = 2) -> Column:
    """White-space tokens, lower-cased, shorter tokens dropped."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda t: F.length(t) >= min_len)


def score_texts(df: DataFrame, text: str, lookups: dict[str, dict], out: str = "score",
                alpha: float = 15.0) -> DataFrame:
    """Adds ``out``, the compound polarity in [-1, 1] of ``text``.

    Valences (finance over base) are boosted by the three preceding boosters
    (damped 1, 0.95, 0.9, against the valence's sign), multiplied by -0.74 per
    preceding negator, halved before the first 'but' and multiplied by 1.5
    after it; s / sqrt(s^2 + alpha), to four places.  Texts under five
    characters score 0.  Token arrays are materialised as columns first so the
    per-token loop reads them by index: linear in the number of tokens.
    """
    fin, base = _map_literal(lookups["finance"]), _map_literal(lookups["base"])
    boost, neg = _map_literal(lookups["booster"]), _map_literal(lookups["negator"])
    staged = df.withColumn("__tok", tokens(F.col(text)))
    staged = staged.withColumns({
        "__val": F.transform("__tok", lambda t: F.coalesce(F.try_element_at(fin, t),
                                                           F.try_element_at(base, t))),
        "__boost": F.transform("__tok", lambda t: F.coalesce(F.try_element_at(boost, t),
                                                             F.lit(0.0))),
        "__neg": F.transform("__tok", lambda t: F.try_element_at(neg, t).isNotNull().cast("int")),
        "__but": F.array_position("__tok", "but") - 1,
        "__n": F.size("__tok"),
    })
    vals, boosts, negs, but = F.col("__val"), F.col("__boost"), F.col("__neg"), F.col("__but")

    def contribution(i):
        v = F.get(vals, i)
        b = sum(F.coalesce(F.get(boosts, i - d), F.lit(0.0)) * damp
                for d, damp in ((1, 1.0), (2, 0.95), (3, 0.9)))
        n_neg = sum(F.coalesce(F.get(negs, i - d), F.lit(0)) for d in (1, 2, 3))
        v1 = (v + F.when(v < 0, -b).otherwise(b)) * F.pow(F.lit(-0.74), n_neg)
        v2 = (F.when((but >= 0) & (i < but), v1 * 0.5)
              .when((but >= 0) & (i > but), v1 * 1.5).otherwise(v1))
        return F.when(v.isNull(), F.lit(0.0)).otherwise(v2)

    n = F.col("__n")
    s = F.when(n > 0, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0),
                                  lambda acc, i: acc + contribution(i))).otherwise(F.lit(0.0))
    staged = staged.withColumn("__s", s)
    score = F.round(F.col("__s") / F.sqrt(F.col("__s") * F.col("__s") + F.lit(alpha)), 4)
    short = F.coalesce(F.length(strip_ws(F.col(text))), F.lit(0)) < 5
    return (staged.withColumn(out, F.when(short, F.lit(0.0)).otherwise(score))
            .drop("__tok", "__val", "__boost", "__neg", "__but", "__n", "__s"))


def score_texts_joined(df: DataFrame, text: str, lexicon: DataFrame, key: Sequence[str],
                       out: str = "score", alpha: float = 15.0) -> DataFrame:
    """The rules of ``score_texts`` as a join, for a lexicon that is too large for a task.

    Tokens are exploded with their positions and joined to the lexicon (the
    optimizer broadcasts it when small and shuffles otherwise), keeping only
    lexicon hits and 'but'.  Each hit reads the boosters and negators among the
    three preceding positions through a range window over the document's hits,
    so only hits are shuffled, by document.  ``key`` must identify a row.
    """
    key = list(key)
    lex = lexicon.groupBy("token").agg(
        F.max(F.when(F.col("kind") == "finance", F.col("valence"))).alias("__fin"),
        F.max(F.when(F.col("kind") == "base", F.col("valence"))).alias("__base"),
        F.max(F.when(F.col("kind") == "booster", F.col("valence"))).alias("__boost"),
        F.max((F.col("kind") == "negator").cast("int")).alias("__neg"))
    docs = df.select(*key, F.col(text).alias("__text"))
    hits = (docs.select(*key, F.posexplode(tokens(F.col("__text"))).alias("__pos", "token"))
            .join(lex, "token", "left")
            .where(F.col("__fin").isNotNull() | F.col("__base").isNotNull()
                   | F.col("__boost").isNotNull() | (F.col("__neg") == 1)
                   | (F.col("token") == "but")))
    doc_w = Window.partitionBy(*key)
    near = Window.partitionBy(*key).orderBy("__pos").rangeBetween(-3, -1)
    staged = hits.select(
        *key, "__pos", F.coalesce("__fin", "__base").alias("__v"),
        F.min(F.when(F.col("token") == "but", F.col("__pos"))).over(doc_w).alias("__but"),
        F.collect_list(F.struct(F.col("__pos").alias("p"),
                                F.coalesce("__boost", F.lit(0.0)).alias("b"),
                                F.coalesce("__neg", F.lit(0)).alias("n"))).over(near)
        .alias("__near"))
    damp = {1: 1.0, 2: 0.95, 3: 0.9}

    def weight(x):
        d = F.col("__pos") - x["p"]
        return x["b"] * F.when(d == 1, damp[1]).when(d == 2, damp[2]).otherwise(damp[3])
    b = F.aggregate("__near", F.lit(0.0), lambda acc, x: acc + weight(x))
    n_neg = F.aggregate("__near", F.lit(0), lambda acc, x: acc + x["n"])
    v = F.col("__v")
    v1 = (v + F.when(v < 0, -b).otherwise(b)) * F.pow(F.lit(-0.74), n_neg)
    but = F.col("__but")
    v2 = (F.when(but.isNotNull() & (F.col("__pos") < but), v1 * 0.5)
          .when(but.isNotNull() & (F.col("__pos") > but), v1 * 1.5).otherwise(v1))
    sums = staged.where(v.isNotNull()).groupBy(*key).agg(F.sum(v2).alias("__s"))
    short = F.coalesce(F.length(strip_ws(F.col(text))), F.lit(0)) < 5
    s_col = F.coalesce(F.col("__s"), F.lit(0.0))
    score = F.round(s_col / F.sqrt(s_col * s_col + F.lit(alpha)), 4)
    return (df.join(sums, key, "left")
            .withColumn(out, F.when(short, F.lit(0.0)).otherwise(score)).drop("__s"))


def score_with_lexicon(df: DataFrame, text: str, lexicon: DataFrame, out: str = "score",
                       alpha: float = 15.0) -> DataFrame:
    """The rules of ``score_texts``, each text scored where it lies.

    Neither texts nor words are shuffled or sorted, whatever their number.  Each task gets the
    lexicon, which is bounded by the words of a language.
    """
    known = lexicon.where(F.col("token").isNotNull()).groupBy("token").agg(
        F.coalesce(F.max(F.when(F.col("kind") == "finance", F.col("valence"))),
                   F.max(F.when(F.col("kind") == "base", F.col("valence")))).alias("valence"),
        F.max(F.when(F.col("kind") == "booster", F.col("valence"))).alias("boost"),
        F.max((F.col("kind") == "negator").cast("int")).alias("negates")).collect()
    listed = pa.array([r["token"] for r in known], pa.string())
    # The last entry stands for all words that the lexicon lacks.
    valence = np.array([np.nan if r["valence"] is None else r["valence"] for r in known] + [np.nan])
    boost = np.array([r["boost"] or 0.0 for r in known] + [0.0])
    negates = np.array([r["negates"] or 0 for r in known] + [0])
    names = [*df.columns, "__s"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, words, row in _parts(batches):
            entry = pc.fill_null(pc.index_in(words, value_set=listed), len(listed)).to_numpy()
            hits = np.flatnonzero(~np.isnan(valence[entry]))
            boosted, negators = np.zeros(len(hits)), np.zeros(len(hits))
            for distance, damp in ((3, 0.9), (2, 0.95), (1, 1.0)):
                before = np.maximum(hits - distance, 0)
                inside = (hits >= distance) & (row[before] == row[hits])
                near = np.where(inside, entry[before], len(listed))
                boosted += boost[near] * damp
                negators += negates[near]
            value = valence[entry[hits]]
            value = (value + np.where(value < 0, -boosted, boosted)) * np.power(-0.74, negators)
            buts = np.flatnonzero(pc.equal(words, "but").to_numpy(zero_copy_only=False))[::-1]
            first = np.full(len(columns[0]), -1)
            first[row[buts]] = buts
            but = first[row[hits]]
            value *= np.where((but < 0) | (but == hits), 1.0, np.where(hits < but, 0.5, 1.5))
            sums = np.bincount(row[hits], value, minlength=len(columns[0]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.float64())], names)

    summed = df.withColumn("__words", tokens(F.col(text))).mapInArrow(
        add_up, StructType([*df.schema.fields, StructField("__s", DoubleType())]))
    s = F.col("__s")
    short = F.coalesce(F.length(strip_ws(F.col(text))), F.lit(0)) < 5
    return summed.withColumn(out, F.when(short, F.lit(0.0)).otherwise(
        F.round(s / F.sqrt(s * s + F.lit(alpha)), 4))).drop("__s")


def sentiment_label(score: Column, threshold: float = 0.05) -> Column:
    return (F.when(score > threshold, "positive").when(score < -threshold, "negative")
            .otherwise("neutral"))


# -- vocabulary and TF-IDF --------------------------------------------------------------
#: Documents counted at a time within a task, which bounds what it holds.
DOCUMENTS_AT_ONCE = 250


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], pa.Array, np.ndarray]]:
    """The other columns of a few rows, the values of their last one, a list, and each value's row."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(start, DOCUMENTS_AT_ONCE)
            lists = part.column(part.num_columns - 1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            yield part.columns[:-1], lists.flatten(), np.repeat(np.arange(part.num_rows), sizes)


def _with_lists(keys: list[pa.Array], names: Sequence[str], row: np.ndarray, **fields) -> pa.RecordBatch:
    """The keys with a list of structs of the values of their row, which stand in row order; rows without any drop out."""
    sizes = np.bincount(row, minlength=len(keys[0]))
    structs = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), structs)
    return pa.RecordBatch.from_arrays([*keys, lists], names).filter(pa.array(sizes > 0))


def _key_types(df: DataFrame, key: Sequence[str]) -> str:
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in key)


def document_terms(docs: DataFrame, stop_words: DataFrame, key: Sequence[str] = DOC_KEY,
                   text: str = "text") -> DataFrame:
    """(key..., terms): one row per document with its terms and how often it has each (tf).

    Terms are unigrams and bigrams of runs of two or more word characters, lower-cased,
    stop words removed before pairing.  ``key`` must identify a row.  Terms are counted
    where their document lies, so neither words nor terms are shuffled or sorted; each
    task gets the stop words, a few hundred in any language.
    """
    key = list(key)
    stop = pa.array([r["word"] for r in stop_words.select("word").distinct().collect() if r["word"] is not None],
                    pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, words, row in _parts(batches):
            kept = pc.invert(pc.is_in(words, value_set=stop))
            words, row = words.filter(kept), row[kept.to_numpy(zero_copy_only=False)]
            paired = row[1:] == row[:-1]
            pairs = pc.binary_join_element_wise(words[:-1], words[1:], " ").filter(pa.array(paired))
            found = pa.table({"row": np.concatenate([row, row[1:][paired]]), "term": pa.chunked_array([words, pairs])})
            counts = found.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).sort_by("row")
            yield _with_lists(keys, [*key, "terms"], counts["row"].to_numpy(),
                              term=counts["term"].combine_chunks(), tf=counts["count_all"].combine_chunks())

    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)\w{2,}"), 0)
    return docs.select(*key, words.alias("words")).mapInArrow(
        count, f"{_key_types(docs, key)}, terms array<struct<term: string, tf: bigint>>")


def ngram_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 3, max_df: float = 0.85,
                     size: int = 8000) -> DataFrame:
    """Terms with min_df <= df <= max_df x N, the ``size`` largest by corpus count
    (ties by term); rank 1 is the most frequent.  A top-k over the term table,
    not a full sort."""
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                       F.sum("tf").alias("tf_total"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.col("tf_total").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("tf_total").desc(), F.col("term").asc())
    return top.select("term", F.col("df").cast("long"), F.col("tf_total").cast("long"),
                      F.row_number().over(w).cast("int").alias("rank"))


def tfidf(documents: DataFrame, vocabulary: DataFrame, n_docs: int,
          key: Sequence[str] = DOC_KEY) -> DataFrame:
    """(key..., entries): each document's vocabulary terms, as rank - 1, with their weights.

    Sublinear TF-IDF with smoothed IDF, L2-normalised per document:
    (1 + ln tf) x (ln((1 + N) / (1 + df)) + 1) / norm.  ``documents`` is the result of
    ``document_terms``.  The vocabulary is bounded by its size parameter, so each task gets it.
    """
    key = list(key)
    ranked = vocabulary.select("term", "df").orderBy("rank").collect()
    terms = pa.array([r["term"] for r in ranked], pa.string())
    idf = np.log((1.0 + n_docs) / (1 + np.array([r["df"] for r in ranked], float))) + 1

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counted, row in _parts(batches):
            found = pc.index_in(counted.field("term"), value_set=terms)
            kept = found.is_valid().to_numpy(zero_copy_only=False)
            index, row = found.drop_null().to_numpy(), row[kept]
            raw = (1 + np.log(counted.field("tf").to_numpy()[kept])) * idf[index]
            norm = np.sqrt(np.bincount(row, raw * raw, minlength=len(keys[0])))
            yield _with_lists(keys, [*key, "entries"], row, i=index, weight=raw / norm[row])

    return documents.select(*key, "terms").mapInArrow(
        weigh, f"{_key_types(documents, key)}, entries array<struct<i: int, weight: double>>")


def term_weights(weighted: DataFrame, vocabulary: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
    """(key..., term, weight): the result of ``tfidf`` with a row per document and term."""
    terms = F.broadcast(vocabulary.select((F.col("rank") - 1).alias("i"), "term"))
    return weighted.select(*key, F.inline("entries")).join(terms, "i").select(*key, "term", "weight")


# -- latent topics ----------------------------------------------------------------------
def svd_loadings(weighted: DataFrame, vocabulary: DataFrame, k: int):
    """Rank-k SVD of the (uncentred) document-term matrix, the result of ``tfidf``.

    Returns (terms, loadings, singular_values): ``loadings`` is a terms x k
    numpy array whose columns are right singular vectors, each signed so its
    largest-magnitude entry is positive (ties: first term by rank).  The matrix
    stays distributed as sparse rows; only arrays with a row per term, which the
    vocabulary's size bounds, reach the driver.
    """
    terms = [r["term"] for r in vocabulary.select("term", "rank").orderBy("rank").collect()]
    loadings, sing = np.zeros((len(terms), k)), np.zeros(k)
    if not terms:
        return terms, loadings, sing
    # Each pass reads all rows, so they are kept (in memory, spilling to disk) until the end.
    rows = weighted.select("entries").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        s, v = truncated_svd(rows, len(terms), k)
    finally:
        rows.unpersist()
    largest = v[np.argmax(np.abs(v), axis=0), np.arange(v.shape[1])]
    loadings[:, :v.shape[1]] = v * np.where(largest < 0, -1, 1)
    sing[:len(s)] = s
    return terms, loadings, sing


def loadings_frame(spark, terms: Sequence[str], loadings: np.ndarray) -> DataFrame:
    """(term, topic, loading), long form."""
    rows = [(t, int(j), float(loadings[i, j])) for i, t in enumerate(terms)
            for j in range(loadings.shape[1])]
    return spark.createDataFrame(rows, "term string, topic int, loading double")


def project(weighted: DataFrame, loadings: np.ndarray, key: Sequence[str] = DOC_KEY,
            normalise: bool = True) -> DataFrame:
    """Each document's row of the matrix times each loading, optionally L2-normalised; one
    row per document of ``weighted``, the result of ``tfidf``."""
    key, topics = list(key), [f"topic_{j}" for j in range(loadings.shape[1])]

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, entries, row in _parts(batches):
            index, weight = entries.field("i").to_numpy(), entries.field("weight").to_numpy()
            sums = [np.bincount(row, weight * column[index], minlength=len(keys[0])) for column in loadings.T]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, sums)], [*key, *topics])

    sums = weighted.select(*key, "entries").mapInArrow(
        along, f"{_key_types(weighted, key)}, " + ", ".join(f"{t} double" for t in topics))
    if not normalise:
        return sums
    norm = F.sqrt(sum(F.col(t) * F.col(t) for t in topics))
    return sums.select(*key, *[F.when(norm > 0, F.col(t) / norm).otherwise(F.lit(0.0)).alias(t) for t in topics])


def explained_variance(weights: DataFrame, projections: DataFrame, n_docs: int,
                       k: int) -> DataFrame:
    """Population variance of each topic's unnormalised projection over all N documents
    (zeros included) over the summed population variance of the term columns."""
    col_stats = weights.groupBy("term").agg(F.sum("weight").alias("s1"),
                                            F.sum(F.col("weight") ** 2).alias("s2"))
    total = col_stats.agg(F.sum(F.col("s2") / n_docs - (F.col("s1") / n_docs) ** 2)
                          .alias("total")).first()["total"] or 0.0
    sums = projections.agg(*[F.sum(f"topic_{j}").alias(f"a{j}") for j in range(k)],
                           *[F.sum(F.col(f"topic_{j}") ** 2).alias(f"b{j}") for j in range(k)]
                           ).first()
    rows = []
    for j in range(k):
        a, b = sums[f"a{j}"] or 0.0, sums[f"b{j}"] or 0.0
        var = b / n_docs - (a / n_docs) ** 2
        rows.append((j, float(var / total) if total > 0 else None))
    return projections.sparkSession.createDataFrame(rows, "topic int, ratio double")


def topic_top_terms(loadings: DataFrame, topics: int = 5, k: int = 8) -> DataFrame:
    """The k largest signed loadings of each of the first ``topics`` topics, ties by term.

    Terms that always occur together have equal loadings, so what rounding adds is ignored."""
    w = Window.partitionBy("topic").orderBy(F.round("loading", 9).desc(), F.col("term").asc())
    return (loadings.where(F.col("topic") < topics)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int"), "term", "loading"))


# -- quarterly aggregates ---------------------------------------------------------------
def quarterly_sentiment(scored: DataFrame, topics: DataFrame | None = None,
                        lo: float = 0.01, hi: float = 0.99,
                        date_at_quarter_end: bool = False) -> DataFrame:
    """Per ticker and quarter start: mean score, bullish and bearish shares, sample
    std (0 for one filing), ln(1 + filings), real-text share; with ``topics``
    (ticker, accession, topic_*), also the mean topic weights.  Mean and std
    are then clipped to their 1%/99% quantiles over all groups.

    Dating a quarter at its start lets an as-of join show a month the filings
    of its whole quarter, later ones included; ``date_at_quarter_end`` dates it
    at the quarter's last day instead, so only completed quarters are seen."""
    df = scored
    topic_aggs = []
    if topics is not None:
        df = df.join(topics, DOC_KEY, "left")
        topic_aggs = [F.coalesce(F.avg(F.coalesce(F.col(c), F.lit(0.0))), F.lit(0.0)).alias(c)
                      for c in TOPIC_COLUMNS]
    n = F.count(F.lit(1))
    quarter = F.trunc("date", "quarter")
    if date_at_quarter_end:
        quarter = F.date_sub(F.add_months(quarter, 3), 1)
    grouped = df.groupBy("ticker", quarter.alias("date")).agg(
        F.avg("sentiment_score").alias("sentiment_avg"),
        F.avg((F.col("sentiment_label") == "positive").cast("double")).alias("sentiment_bullish"),
        F.avg((F.col("sentiment_label") == "negative").cast("double")).alias("sentiment_bearish"),
        F.when(n > 1, F.stddev_samp("sentiment_score")).otherwise(F.lit(0.0)).alias("sentiment_vol"),
        F.log1p(n.cast("double")).alias("sentiment_count"),
        F.avg((F.col("score_source") == "text").cast("double")).alias("text_coverage"),
        *topic_aggs)
    return winsorize(grouped, ["sentiment_avg", "sentiment_vol"], by=None, lo=lo, hi=hi)
