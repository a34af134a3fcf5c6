"""Fill-in-the-middle texts, byte-level BPE ids and vector codes against plain versions."""

import base64
import hashlib
import math
import os
import re

import numpy as np
import pytest
import tiktoken

from factorpanel.llm import bytepairs, codebooks, infill

ODD = [(1, "Hello  world, it's 42!\n\n  ok é漢 "), (2, None), (3, ""), (4, "a"), (4, "a"), (None, "x y"), (5, "long " * 3000),
       (6, " \t\n"), (7, "made up to hold a mark <S> inside"), (8, "<P"), (9, ">"), (10, "x" * 5000), (11, " a\xa0b\x0b\x1c c\x85")]


def plain_infill(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text or ""
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_infill_equals_a_plain_version_and_is_undone(documents):
    texts = ODD + [(i, f"é{i} in  the\tmiddle\n" * (i % 7) + "<" * (i % 3)) for i in range(20, 200)]
    rows = infill.restore(infill.fill_in_middle(documents(texts).coalesce(1))).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted((plain_infill(*t) for t in texts), key=str)
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(((i, t or "") for i, t in texts), key=str)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.restore(infill.fill_in_middle(documents([]))).collect() == []


def test_restoring_wants_all_marks(spark):
    broken = spark.createDataFrame([("<P>a<S>b", "psm")], "output string, form string")
    with pytest.raises(Exception, match="each mark once"):
        infill.restore(broken).collect()


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_bytepair_ids_equal_the_library(documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    every_byte = "".join(map(chr, [*range(256), 0x7FF, 0x800, 0xFFFD, 0x10000, 0x10FFFF]))
    texts = ODD + [(12, every_byte), (13, "<|endoftext|> ▁ <unknown>")]
    rows = bytepairs.decode(bytepairs.encode(documents(texts), path), path).collect()
    assert sorted(((r.doc_id, r.ids, bytes(r.content)) for r in rows), key=str) == sorted(
        ((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts), key=str)
    assert bytepairs.decode(bytepairs.encode(documents([]), path), path).collect() == []


def test_words_are_forgotten_beyond_the_limit(monkeypatch):
    monkeypatch.setattr(bytepairs, "REMEMBERED", 10)
    encoder = bytepairs.Encoder([bytes([b]) for b in range(256)] + [b"ab"])
    assert [encoder.encode([t])[0].tolist() for t in ("ab ba", "abab ab", None)] == [[256, 32, 98, 97], [256, 256, 32, 256], []]
    assert not encoder.known


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else e for e, m in zip(book, members)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [0.01, 0.3, 40.0])
def test_codes_equal_plain_lloyd_rounds(spark, spread):
    rng = np.random.default_rng(7)
    rows = [(i, (spread * rng.normal(size=12)).tolist()) for i in range(600)]
    rows += [(i + 600, rows[i % 5][1]) for i in range(300)]  # repeated vectors
    rows += [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("-inf")] + [0.0] * 11)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string")
    coded, books = codebooks.compress(vectors, parts=4, entries=20, rounds=3)
    codes, expected = plain_codes(rows, 4, 20, 3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected


def test_cover_trees_hold_their_points():
    points = np.random.default_rng(1).integers(-99, 99, (3000, 3))
    order, nodes = codebooks.cover_trees(points, 3)
    assert sorted(order) == list(range(3000)) and (nodes["last"] > nodes["first"]).all()
    for node in nodes:
        held = points[order[node["first"]:node["last"]]]
        assert ((held - held[0]) ** 2).sum(axis=1).max() == round(node["radius"] ** 2)
        children = nodes[node["child"]:node["child"] + node["children"]]
        if len(children):
            assert children["first"][0] == node["first"] and children["last"][-1] == node["last"]
            assert (children["first"][1:] == children["last"][:-1]).all()


def test_codes_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert codebooks.compress(spark.createDataFrame([], schema))[0].collect() == []
    rows = [(None, [1.0], 1), (5, [1.0, 2.0], None), (5, [1.0, 2.0], 2), (6, [], 3), (7, [3e38], 4)]
    coded, books = codebooks.compress(spark.createDataFrame(rows, schema), ["vec_id", "label"])
    assert sorted(((r.vec_id, r.label, r.error) for r in coded.collect()), key=str) == sorted(
        ((i, label, 0) for i, _, label in rows), key=str)
    assert books.shape == (16, 5, 1) and books.max() == codebooks.LARGEST
