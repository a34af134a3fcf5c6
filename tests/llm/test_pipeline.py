import os

import corpus_pipeline
from factorpanel.llm import queries
from factorpanel.llm.toxicity import train
from factorpanel.session import checkpoint_root

# Made-up prose that passes the quality rules.
PROSE = "The house of the man is in the town, and it was sold to a friend that came with him for a visit. "
OTHER = "A boat on the river was old, but in the spring it had been painted for the children of the school by a baker. "


def test_stages_keep_rows_with_null_and_repeated_ids(spark, documents, monkeypatch):
    monkeypatch.setattr(queries, "toxicity_machine", lambda spark, source_dir: train([PROSE, OTHER], [0, 0]))
    rows = [(None, PROSE), (None, OTHER), (None, "junk"), (1, PROSE), (1, PROSE), (2, OTHER), (3, OTHER), (4, "junk")]
    docs = documents(rows)
    expected = [(None, PROSE), (None, OTHER), (1, PROSE), (1, PROSE), (2, OTHER), (3, OTHER)]
    for name, stage in corpus_pipeline.STAGES[:4]:
        if name == "near duplicates":
            expected.remove((3, OTHER))
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(expected, key=str), name


def test_filters_store_no_copy_of_the_texts(spark, documents):
    folder = checkpoint_root(spark)
    before = set(os.listdir(folder.removeprefix("file:")))
    kept = corpus_pipeline.quality_rules(spark, documents([(1, PROSE), (2, "junk"), (3, None)]), "")
    assert [r.doc_id for r in kept.collect()] == [1]
    added = set(os.listdir(folder.removeprefix("file:"))) - before
    assert added and all("text" not in spark.read.parquet(f"{folder}/{name}").columns for name in added)
