"""Versions of stage tables, and stages that notice new deliveries."""

import datetime as dt

import pytest

from factorpanel.plans import queries
from factorpanel.sources.tables import TableStore

QUOTE = "ticker string, trade_date date, close double, volume bigint, loaded_at timestamp"


def deliver(spark, folder, close, loaded_at):
    row = ("AAA", dt.date(2020, 1, 2), close, 100, loaded_at)
    spark.createDataFrame([row], QUOTE).write.mode("append").parquet(f"{folder}/daily_quotes.parquet")


def test_a_correction_is_seen_in_the_same_session(spark, tmp_path):
    deliver(spark, tmp_path, 10.0, dt.datetime(2020, 1, 3))
    first = queries.ingest_prices(spark, str(tmp_path))
    assert [r["close"] for r in first.collect()] == [10.0]
    deliver(spark, tmp_path, 11.0, dt.datetime(2020, 2, 3))
    assert [r["close"] for r in queries.ingest_prices(spark, str(tmp_path)).collect()] == [11.0]
    assert [r["close"] for r in first.collect()] == [10.0]


def test_versions_appends_and_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read_or_none("t") is None and not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")
    old = store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    assert (old.count(), store.read("t").count()) == (3, 5)
    store.write(spark.range(2), "t", mode="append")
    assert store.read("t").count() == 7
    for rows in ([(1, "a"), (2, "b")], [(3, "b")]):
        store.write(spark.createDataFrame(rows, "n int, k string"), "p", mode="partitions", partition_by=["k"])
    assert sorted(tuple(r) for r in store.read("p").select("n", "k").collect()) == [(1, "a"), (3, "b")]


def test_a_write_that_stopped_half_way_is_not_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/t/9-stopped")
    assert store.read("t").count() == 3


def test_stopped_partition_writes_change_nothing(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "n int, k int")

    def held():
        return sorted((r["k"], r["n"]) for r in store.read("p").collect())
    store.write(rows((1, 1), (2, 2), (3, 3)), "p", mode="partitions", partition_by=["k"])
    before = store.read("p")
    write = TableStore.write

    def stops(self, df, name, *args, **kwargs):
        if name == "p.current":
            raise InterruptedError
        return write(self, df, name, *args, **kwargs)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write", stops)
        with pytest.raises(InterruptedError):
            store.write(rows((9, 1), (9, 2)), "p", mode="partitions", partition_by=["k"])
    assert held() == [(1, 1), (2, 2), (3, 3)]
    store.write(rows((7, 2), (8, 2), (4, 4)), "p", mode="partitions", partition_by=["k"])
    assert held() == [(1, 1), (2, 7), (2, 8), (3, 3), (4, 4)]
    assert sorted(r["n"] for r in before.collect()) == [1, 2, 3]
    store.write(rows(), "p", mode="partitions", partition_by=["k"])
    assert store.exists("p") and len(held()) == 5
    assert store.write(rows(), "q", mode="partitions", partition_by=["k"]).collect() == []
