import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from factorpanel.llm.html_text import extract_text, main_text
from factorpanel.llm.licenses import TEMPLATES, license_notices
from factorpanel.llm.packing import first_fit_decreasing, pack
from factorpanel.llm.pieces import decode, encode, encode_words
from factorpanel.llm.quality import quality
from factorpanel.llm.toxicity import train

ODD = [(1, "Hello  world, it's 42!\n\n  ok é漢 "), (2, None), (3, ""), (4, "a"), (4, "a"), (None, "x y"), (5, "long " * 3000)]


def test_license_notices(documents):
    rows = {r.doc_id: r for r in license_notices(documents({
        1: "Some prose.\nReleased under the MIT License.\nMore.", 2: "Licensed under the Apache License, Version 2.0.",
        3: "The license of the driver had expired.", 4: None, 5: ""})).collect()}
    assert [n.license_id for n in rows[1].notices] == ["MIT"] and rows[1].notices[0].similarity == 1
    assert [n.license_id for n in rows[2].notices] == ["Apache-2.0"]
    assert [rows[i].n_notices for i in (3, 4, 5)] == [0, 0, 0]
    assert license_notices(documents([])).collect() == []


def test_each_short_notice_names_its_license(documents):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "proprietary", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    lines |= {text: name for name, texts in TEMPLATES.items() for text in texts}
    rows = license_notices(documents(enumerate(lines))).collect()
    assert {r.doc_id: [n.license_id for n in r.notices] for r in rows} == {i: [x] for i, x in enumerate(lines.values())}


def test_quality_counts_and_verdict(documents):
    prose = "The house of the man is in the town, and it was sold to a friend that came with him for a visit. "
    rows = {r.doc_id: r for r in quality(documents({
        1: prose, 2: "# a\nb c\n \nb c\n$x", 3: "one two three four five six " * 4, 4: None,
        5: "".join(f"W{i}$$$ ### %%{i} " for i in range(90)), 6: prose + "\tI\x0bsaw\x0cit."})).collect()}
    assert rows[1].kept and not rows[1].base_failed and rows[6].n_words == rows[1].n_words + 3
    assert (rows[2].n_words, rows[2].word_chars, rows[2].n_symbols, rows[2].n_dup_lines) == (7, 8, 2, 1)
    assert rows[3].n_repeat_words == 24 and rows[3].base_failed
    assert rows[4].n_words == 0 and not rows[4].kept
    assert not rows[5].base_failed and not rows[5].kept
    assert quality(documents([])).where("kept").collect() == []


def test_packing_keeps_every_id_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(documents(ODD), path, capacity=64).collect()
    for doc_id, text in {(i, t) for i, t in ODD if i != 4}:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == ids
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.doc_tokens == len(ids) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 64
    assert pack(documents([]), path).collect() == []


def test_first_fit_decreasing():
    bins, offsets = first_fit_decreasing(np.array([3, 7, 5, 5, 2]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 2] and offsets.tolist() == [7, 0, 0, 5, 0]


def test_sentencepiece_ids_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode(documents(ODD), path)
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == sorted(
        (str(i), vocabulary.encode(t or "")) for i, t in ODD)
    assert sorted((str(r.doc_id), r.text) for r in decode(encoded, path).collect()) == sorted(
        (str(i), t or "") for i, t in ODD)


def test_sentencepiece_leaves_texts_in_place_and_takes_long_words(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    letters = random.Random(5)
    texts = {n: "".join(letters.choices("abcdeilnorst漢é\u1234", k=n)) for n in (39, 40, 3000)}
    encoded = encode(documents(texts), path)
    assert "Exchange" not in encoded._jdf.queryExecution().toString()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {n: vocabulary.encode(t) for n, t in texts.items()}


def test_best_path_of_a_unigram_vocabulary(spark):
    pieces = spark.createDataFrame([("a", 0, -2.5), ("b", 1, -2.5), ("ab", 2, -4.0), ("abc", 3, -9.0), ("c", 4, -1.5)],
                                   "piece string, id int, score double")
    words = spark.createDataFrame([("abc",), ("ba",), ("d",)], "word string")
    found = {r.word: r.ids for r in encode_words(words, pieces, 10, merges=False).collect()}
    assert found == {"abc": [2, 4], "ba": [1, 0], "d": [10 + ord("d")]}


PAGE = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy this now</div>
<article><h1>The &amp; title</h1><p>First   paragraph<br>goes on.<p>Second <b>one</b>.</p><ul><li>item</li></ul>
<form><input>Search</form><div class="comments"><p>Great post!</p></div></article><footer>&copy; us</footer></body>"""


def test_main_text():
    assert main_text(PAGE) == "The & title\nFirst paragraph goes on.\nSecond one.\nitem"
    plain = "<body><ul>" + "<li><a href=x>go</a></li>" * 9 + "</ul><div><p>" + "long text " * 30 + "</p></div></body>"
    assert main_text(plain) == ("long text " * 30).strip()
    assert main_text("") == main_text("<p>") == main_text("<script>x") == ""


def test_all_parts_of_the_main_text_stay():
    one, two, intro = "first story " * 20, "second story " * 15, "introduction " * 9
    page = f"<body><div><a href=x>go</a></div><article><p>{one}</p></article><article><h2>B</h2><p>{two}</p></article></body>"
    assert main_text(page) == f"{one.strip()}\nB\n{two.strip()}"
    nested = f"<main><h1>Title</h1><p>{intro}</p><article><p>{one}</p></article><nav>go</nav></main><p>end</p>"
    assert main_text(nested) == f"Title\n{intro.strip()}\n{one.strip()}"


def test_extracts_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, "u", "")], "page_id long, url string, html string")
    assert sorted(r.n_chars for r in extract_text(pages).collect()) == [0, 0, len(main_text(PAGE))]


@pytest.mark.parametrize("toxic", [[], [0, 0], [1, 1]])
def test_machine_without_both_labels_gives_one_score(toxic):
    assert len(set(train(["a text"] * len(toxic), toxic).score(["abcd", "", None]))) == 1


def test_machine_tolerates_gaps_and_endings():
    # Made-up texts in which one invented word stands for an insult.
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeioustrnlm"), 6)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(200)]
    toxic = [int(i % 4 == 0) for i in range(200)]
    texts = [t + " zgwark" * y for t, y in zip(texts, toxic)]
    scores = train(texts, toxic).score([words[0] + " zgwarky", words[1] + " z-g-w.a*r*k", " ".join(words[:40]), None])
    assert (scores[:2] >= 0.3).all() and (scores[2:] < 0.3).all()
