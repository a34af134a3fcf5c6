"""Text jobs against plain-Python statements of the same rules."""

import html
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorpanel.config import BOILERPLATE_PATTERNS
from factorpanel.functions.text import clean_text
from factorpanel.operators import text
from factorpanel.plans.stages import PanelRun

from panel_checks import data_dir

BOILER = re.compile("|".join(BOILERPLATE_PATTERNS), re.IGNORECASE)


def py_clean(raw, max_chars=6000):
    t = html.unescape(raw)
    t = re.sub(r"<[^>]+>", " ", t)
    t = BOILER.sub(" ", t)
    t = re.sub(r"[^a-zA-Z\s]", " ", t)
    t = t.lower()
    return re.sub(r"\s+", " ", t).strip()[:max_chars]


# made-up filing fragments for the test
SAMPLES = [
    "<html><style>p {color: red}</style><p>Revenue rose&nbsp;12% &amp; margins held.</p></html>",
    "&lt;b&gt;Pursuant to Section 13 of the Securities Exchange Act&lt;/b&gt; the REGISTRANT",
    "Forward-looking statements &#8217;safe harbor&#x2019; Exhibit 99 Form 8-K/A filed",
    "  Signatures  officer's certificate; underwriting agreement, risk factors ",
    "",
    "<!-- comment --> café naïve “quoted” text",
]


def test_clean_text_matches_python_rules(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "html string")
    got = [r[0] for r in df.select(clean_text(F.col("html"))).collect()]
    assert got == [py_clean(s) for s in SAMPLES]


def test_clean_text_on_landed_documents(spark):
    docs = spark.read.parquet(f"{data_dir()}/sf0.001/filing_documents.parquet")
    rows = docs.select("html", clean_text(F.col("html")).alias("t")).collect()
    assert rows
    for r in rows:
        assert r["t"] == py_clean(r["html"])


def py_score(t, lex):
    if t is None or len(t.strip()) < 5:
        return 0.0
    toks = [w for w in t.lower().split() if len(w) >= 2]
    vals = []
    for i, w in enumerate(toks):
        v = lex["finance"].get(w, lex["base"].get(w))
        if v is None:
            vals.append(0.0)
            continue
        for d, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0 and toks[i - d] in lex["booster"]:
                b = lex["booster"][toks[i - d]] * damp
                v += -b if v < 0 else b
        for d in (1, 2, 3):
            if i - d >= 0 and toks[i - d] in lex["negator"]:
                v *= -0.74
        vals.append(v)
    if "but" in toks:
        k = toks.index("but")
        vals = [v * 0.5 if i < k else v * 1.5 if i > k else v for i, v in enumerate(vals)]
    s = sum(vals)
    return round(s / math.sqrt(s * s + 15), 4)


# made-up sentences exercising boosters, negators and the contrast rule
SENTENCES = [
    "record growth and very strong results",
    "not a loss but a very strong gain",
    "weak outlook, not good; extremely weak demand but robust margins",
    "fraud default",
    "hi",
    "no never not strong",
]


def test_lexicon_score_matches_rules(spark):
    lexicon = spark.read.parquet(f"{data_dir()}/sf0.001/lexicon.parquet")
    lookups = text.lexicon_lookups(lexicon)
    df = spark.createDataFrame([(s,) for s in SENTENCES], "t string")
    got = [r["score"] for r in text.score_texts(df, "t", lookups).collect()]
    want = [py_score(s, lookups) for s in SENTENCES]
    assert got == pytest.approx(want, abs=1e-4)
    cache = spark.read.parquet(f"{data_dir()}/sf0.001/text_cache.parquet")
    scored = text.score_texts(cache, "text", lookups).collect()
    for r in scored:
        assert r["score"] == pytest.approx(py_score(r["text"], lookups), abs=1e-4)
        assert (r["score"] > 0) == (py_score(r["text"], lookups) > 0)


def test_items_text(spark):
    codes = spark.createDataFrame([("1.01", "new deal"), ("2.02", "earnings")],
                                  "code string, description string")
    items = spark.createDataFrame([("2.02, 1.01,2.02",), ("",), ("9.01",), (None,)], "items string")
    got = dict(text.items_text_table(items, codes).collect())
    assert got == {"2.02, 1.01,2.02": "earnings new deal earnings", "": NEUTRAL,
                   "9.01": NEUTRAL}


NEUTRAL = "company filing announcement"


@pytest.fixture(scope="module")
def text_model(spark):
    return PanelRun(spark, f"{data_dir()}/sf0.01").text_model()


def test_terms_are_counted_and_weighed_without_moving_them(spark):
    # made-up texts for the test; the last two hold no term
    docs = spark.createDataFrame([("A", "1", "Rising sales and rising SALES"), ("A", "2", "sales a fell"),
                                  ("B", "1", "and a"), ("B", "2", None)], "ticker string, accession string, text string")
    stop = spark.createDataFrame([("and",), ("the",)], "word string")
    terms = text.document_terms(docs, stop)
    assert {(r.ticker, r.accession): dict(r.terms) for r in terms.collect()} == {
        ("A", "1"): {"rising": 2, "sales": 2, "rising sales": 2, "sales rising": 1},
        ("A", "2"): {"sales": 1, "fell": 1, "sales fell": 1}}

    vocabulary = spark.createDataFrame([("sales", 2, 1), ("fell", 1, 2)], "term string, df bigint, rank int")
    weighted = text.tfidf(terms, vocabulary, 4)
    raw = [math.log(5 / 3) + 1, math.log(5 / 2) + 1]
    found = {(r.accession, r.term): r.weight for r in text.term_weights(weighted, vocabulary).collect()}
    assert found == pytest.approx({("1", "sales"): 1.0, ("2", "sales"): raw[0] / math.hypot(*raw),
                                   ("2", "fell"): raw[1] / math.hypot(*raw)})
    topics = text.project(weighted, np.array([[1.0, 0.0], [0.0, -2.0]]), normalise=False)
    assert {r.accession: r.topic_1 for r in topics.collect()} == pytest.approx({"1": 0.0, "2": -2 * raw[1] / math.hypot(*raw)})
    assert "Exchange" not in topics._jdf.queryExecution().executedPlan().toString()


def test_top_terms_with_equal_loadings_stand_in_term_order(spark):
    loadings = spark.createDataFrame([("b", 0, 0.5 + 1e-14), ("a", 0, 0.5), ("c", 0, 0.6)], "term string, topic int, loading double")
    assert {r.rank: r.term for r in text.topic_top_terms(loadings, k=2).collect()} == {1: "c", 2: "a"}


def test_tfidf_rows_have_unit_norm(text_model):
    norms = (text_model["weights"].groupBy("ticker", "accession")
             .agg(F.sum(F.col("weight") ** 2).alias("s")).collect())
    assert norms and all(r["s"] == pytest.approx(1.0) for r in norms)
    vocab = text_model["vocabulary"].collect()
    n = text_model["n_docs"]
    assert all(3 <= r["df"] <= 0.85 * n for r in vocab)
    assert [r["rank"] for r in sorted(vocab, key=lambda r: r["rank"])] == list(
        range(1, len(vocab) + 1))


def test_svd_matches_numpy(spark, text_model):
    if not text_model["fitted"]:
        pytest.skip("corpus below the fitting minimum")
    terms = text_model["terms"]
    index = {t: i for i, t in enumerate(terms)}
    rows = text_model["weights"].collect()
    docs = sorted({(r["ticker"], r["accession"]) for r in rows})
    pos = {d: i for i, d in enumerate(docs)}
    x = np.zeros((len(docs), len(terms)))
    for r in rows:
        x[pos[(r["ticker"], r["accession"])], index[r["term"]]] = r["weight"]
    s = np.linalg.svd(x, compute_uv=False)[:15]
    assert text_model["singular_values"] == pytest.approx(s, rel=1e-6)
    load = text_model["loadings"]
    for j in range(15):
        col = load[:, j]
        assert col[np.argmax(np.abs(col))] > 0
        assert np.linalg.norm(col) == pytest.approx(1.0, rel=1e-6)


def test_topic_vectors_unit_or_zero(spark):
    run = PanelRun(spark, f"{data_dir()}/sf0.01")
    topics = run.filing_topics().collect()
    for r in topics:
        norm = math.sqrt(sum(r[f"topic_{k}"] ** 2 for k in range(15)))
        assert norm == pytest.approx(1.0, abs=1e-6) or norm == 0.0


def test_joined_scoring_equals_inline(spark):
    lexicon = spark.read.parquet(f"{data_dir()}/sf0.001/lexicon.parquet")
    cache = spark.read.parquet(f"{data_dir()}/sf0.001/text_cache.parquet")
    rows = cache.select("accession", "seq", "text").unionByName(
        spark.createDataFrame([(f"s{i}", i, s) for i, s in enumerate(SENTENCES)],
                              "accession string, seq long, text string"))
    inline = text.score_texts(rows, "text", text.lexicon_lookups(lexicon))
    joined = text.score_texts_joined(rows, "text", lexicon, ["accession", "seq"])
    a = {(r["accession"], r["seq"]): r["score"] for r in inline.collect()}
    b = {(r["accession"], r["seq"]): r["score"] for r in joined.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-9), k


def test_scoring_needs_no_shuffle_and_equals_the_joined_rules(spark):
    lexicon = spark.createDataFrame(
        [("strong", 2.0, "base"), ("strong", 2.5, "finance"), ("gain", 1.5, "base"), ("loss", -2.0, "finance"),
         ("weak", -1.2, "base"), ("growth", 1.1, "finance"), ("very", 0.3, "booster"), ("extremely", 0.4, "booster"),
         ("not", 0.0, "negator"), ("never", 0.0, "negator"), ("no", 0.0, "negator")],
        "token string, valence double, kind string")
    # Sentences made up for the test, in few partitions so that texts lie next to each other.
    rows = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate([*SENTENCES, None, "", "but"])],
                                 "accession string, text string").coalesce(1)
    scored = text.score_with_lexicon(rows, "text", lexicon)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    joined = text.score_texts_joined(rows, "text", lexicon, ["accession"])
    got, wanted = ({r["accession"]: r["score"] for r in df.collect()} for df in (scored, joined))
    assert got == pytest.approx(wanted, abs=1e-9) and any(got.values())
