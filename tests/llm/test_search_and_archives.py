import base64
import gzip
import hashlib

import numpy as np

from factorpanel.llm.topk import top_k
from factorpanel.llm.warc import archived, fields_of, indexed, normalise, record


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(4)
    vectors = {i: [float(x) for x in rng.normal(size=6).round(2)] for i in range(300)}
    vectors |= {7: vectors[8], 9: vectors[8], 301: None, 302: [1.0, None, 0.0, 0.0, 0.0, 0.0], 303: [float("nan")] * 6}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, score string")
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors.items() if i < 300}
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k(df, "vec_id % 50 = 0").collect()} == expected
    assert top_k(df.where("vec_id < 3"), "vec_id = 0").count() == 2
    assert top_k(df.limit(0), "vec_id = 0").collect() == []


def test_top_k_counts_repeated_rows_once(spark):
    rows = [(0, [1.0]), (1, [9.0]), (1, [9.0]), (1, [8.5]), (2, [8.0]), (3, [7.0]), (4, [6.0]), (5, [5.0]), (6, [4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    assert [(r["rank"], r.vec_id) for r in top_k(df, "vec_id = 0").orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]


def test_archives_return_what_was_written(spark):
    pages = {1: "<p>a", 2: "<p>é\r\n\r\n", 3: "<p>a", 4: None, 5: "", 6: "x" * 3_000_000}
    df = spark.createDataFrame([(i, f"http://h/{i} b", h, 0) for i, h in pages.items()],
                               "page_id long, url string, html string, digest int")
    rows = {r.page_id: r for r in archived(df).collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {3: 1, 5: 4}
    assert archived(df.limit(0)).collect() == []


def test_normalised_archive_is_readable_at_any_record(tmp_path):
    written = [record(i, "http://h", b"body %d" % i * 100, None, "2020-01-01T00:00:00Z") for i in range(20)]
    whole = tmp_path / "whole.warc.gz"
    whole.write_bytes(gzip.compress(b"".join(written)))
    index = normalise(str(whole), str(tmp_path / "members.warc.gz"))
    assert [fields for fields, _ in indexed(index)] == [fields_of(r)[0] for r in written]
    assert gzip.decompress((tmp_path / "members.warc.gz").read_bytes()) == b"".join(written)
