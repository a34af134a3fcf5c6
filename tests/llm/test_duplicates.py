import hashlib
import random
import re

from factorpanel.llm.graph import components
from factorpanel.llm.jaccard import near_duplicates
from factorpanel.llm.repeats import multikey_order, remove_repeats

WORDS = [f"w{i}" for i in range(400)]


def _texts(seed=3):
    """Made-up texts: unrelated ones, copies with edits, exact copies, and odd ones."""
    rng = random.Random(seed)
    texts = {}
    for family in range(6):
        base = [rng.choice(WORDS) for _ in range(60)]
        for copy in range(5):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(60)] = rng.choice(WORDS)
            texts[10 * family + copy] = " ".join(words)
    passage = " ".join(rng.choice(WORDS) for _ in range(40))
    for i in range(100, 108):
        texts[i] = " ".join(rng.choice(WORDS) for _ in range(30)) + "\n" + passage + " é end" * (i % 2)
    return texts | {200: None, 201: "", 202: "one two", 203: "One  TWO", 204: " \t\n", 205: "ab" * 400, 206: "ab" * 300}


def _components(texts, percent=80):
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    return {(i, len(sets[i]), found[i]) for i in sets}


def test_near_duplicates_match_all_pairs(documents):
    texts = _texts()
    assert {tuple(r) for r in near_duplicates(documents(texts)).collect()} == _components(texts)


def test_near_duplicates_with_appended_text_match_all_pairs(documents):
    rng, texts = random.Random(5), {}
    for family in range(8):
        base = [rng.choice(WORDS) for _ in range(104)]
        texts[10 * family] = " ".join(base)
        for copy in range(1, 4):
            texts[10 * family + copy] = " ".join(base + [f"own{family}x{copy}x{k}" for k in range(17 + copy + family % 3)])
    # In one partition, so that the shared shingles are known to be frequent.
    rows = near_duplicates(documents(texts).coalesce(1)).collect()
    assert {tuple(r) for r in rows} == _components(texts)


def test_near_duplicates_of_nothing_and_of_null_ids(documents):
    assert near_duplicates(documents([])).collect() == []
    rows = near_duplicates(documents([(None, "a b c"), (1, "a b c")])).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 1, 1), (None, 1, None)]


def test_components_follow_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31), (31, 30), (5, 5)], "a long, b long")
    found = {r.id: r.component_id for r in components(links).collect()}
    assert found == {i: 1 for i in range(2, 21)} | {31: 30}


def test_repeated_strings_match_brute_force(documents):
    texts, seen, expected = _texts(), set(), set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected.add((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    result = remove_repeats(documents(texts)).collect()
    assert {tuple(r)[:5] for r in result} == expected
    assert all(r.kept_text == (texts[r.doc_id] or "") for r in result if not r.n_removed)


def test_repeats_of_nothing_and_of_repeated_rows(documents):
    assert remove_repeats(documents([])).collect() == []
    text = " ".join(WORDS[:60])
    rows = remove_repeats(documents([(1, text), (1, text), (None, text)])).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]
    rows = remove_repeats(documents([(1, text), (1, text), (2, text)]).coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, len(text))]


def test_multikey_order_sorts_by_all_characters():
    import numpy as np

    rng = np.random.default_rng(1)
    characters = [rng.integers(0, 3, 200) for _ in range(5)]
    order = multikey_order(characters)
    strings = list(zip(*(c[order].tolist() for c in characters)))
    assert strings == sorted(strings)


def test_ever_remoter_copies_match_all_pairs(documents):
    """Copies with up to six replaced words: some link with the original, some with each other, some with none."""
    rng, texts = random.Random(11), {}
    for i in range(70):
        words = WORDS[:120]
        for _ in range(i % 7):
            words[rng.randrange(120)] = f"x{rng.randrange(3)}"
        texts[i] = " ".join(words)
    expected = _components(texts)
    assert 5 < len({c for _, _, c in expected}) < 60
    assert {tuple(r) for r in near_duplicates(documents(texts)).collect()} == expected
