"""The text cache: stopped runs, later fetches and better documents."""

import datetime as dt

import pytest

from factorpanel.plans import textcache
from factorpanel.sources.tables import TableStore


@pytest.fixture
def landed(spark):
    """Builds (landed cache, resolved filings, documents) of made-up filings; a document is (path, html, day)."""
    def build(resolved, documents, cache=()):
        return (spark.createDataFrame(list(cache), "accession string, text string, seq long"),
                spark.createDataFrame([("T", a, p) for a, p in resolved], "ticker string, accession string, path string"),
                spark.createDataFrame([(p, h, dt.datetime(2024, 1, day)) for p, h, day in documents],
                                      "path string, html string, fetched_at timestamp"))
    return build


def texts(df):
    return {r.accession: r.text for r in df.collect()}


def test_a_stopped_run_leaves_whole_parts_and_the_next_does_the_rest(spark, tmp_path, landed, monkeypatch):
    names = [f"a{i}" for i in range(20)]
    tables = landed([(n, n) for n in names], [(n, f"<p>word {n[1:]} {chr(97 + int(n[1:]))}</p>", 1) for n in names])
    store = TableStore(spark, str(tmp_path))
    write, committed = TableStore.write, []

    def stops(self, df, name, *args, **kwargs):
        if name == textcache.APPENDED:
            if len(committed) == 2:
                raise InterruptedError
            committed.append(name)
        return write(self, df, name, *args, **kwargs)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write", stops)
        with pytest.raises(InterruptedError):
            textcache.refresh_cache(store, *tables, texts_per_part=4)
    done = {r.accession for r in store.read(textcache.APPENDED).collect()}
    assert 0 < len(done) < 20
    found = textcache.refresh_cache(store, *tables, texts_per_part=4)
    assert texts(found) == {n: f"word {chr(97 + int(n[1:]))}" for n in names}
    assert {r.accession for r in store.read("text_cache_waiting").collect()} == set(names) - done
    rows = store.read(textcache.APPENDED).collect()
    assert len(rows) == 20 == len({r.seq for r in rows})
    textcache.refresh_cache(store, *tables, texts_per_part=4)
    assert store.read(textcache.APPENDED).count() == 20


def test_later_fetches_and_better_documents_replace_texts(spark, tmp_path, landed):
    store = TableStore(spark, str(tmp_path))
    cache = [(" b ", "", 5), ("c", "kept", 6)]
    old = [("a1", "old", 1), ("b1", "unused", 1), ("c1", "unused", 1), ("d1", "old", 1), ("e1", "7", 1)]
    first = textcache.refresh_cache(store, *landed([(x, f"{x}1") for x in "abcde"], old, cache))
    assert texts(first) == {"a": "old", "b": "", "c": "kept", "d": "old"}
    new = old + [("a1", "new", 2), ("d2", "primary", 1), ("c1", "new", 3)]
    second = [("a", "a1"), ("b", "b1"), ("c", "c1"), ("d", "d2"), ("e", "e1")]
    assert texts(textcache.refresh_cache(store, *landed(second, new, cache))) == {
        "a": "new", "b": "", "c": "kept", "d": "primary"}
    emptied = new + [("a1", "", 3)]
    assert texts(textcache.refresh_cache(store, *landed(second, emptied, cache)))["a"] == ""
    count = store.read(textcache.APPENDED).count()
    textcache.refresh_cache(store, *landed(second, emptied, cache))
    assert store.read(textcache.APPENDED).count() == count == 5
