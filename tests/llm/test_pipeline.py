"""The corpus pipeline, stage by stage, on odd rows and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

LONG = " ".join(f"long{i}" for i in range(30_000))
PASSAGE = " ".join(f"exam{i}" for i in range(20))
# Made-up insults stand for toxic texts.
TOXIC = "you snark grumble snark fool "


@pytest.fixture()
def root(spark, workdir):
    labels = [(100 + i, int(i < 20)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def _rows():
    clean = lambda i: " ".join(f"w{(7 * i + k) % 900}" for k in range(60))
    rows = [(1, None), (2, ""), (3, LONG), (4, LONG + " end"), (5, f"so {PASSAGE} it says"), (6, clean(5000)), (6, clean(5000))]
    return rows + [(100 + i, TOXIC * 5 + clean(i) if i < 20 else clean(i * 90)) for i in range(60)]


def test_stages_keep_clean_documents(spark, root, documents):
    docs = documents(_rows())
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        docs.write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == columns or name == "token ids"
    assert not set(left["toxicity"]) & set(range(100, 120)) and {1, 2, 3, 4, 5, 6} <= set(left["toxicity"])
    assert {3, 4} & set(left["near duplicates"]) == {3} and left["near duplicates"].count(6) == 1
    assert 5 not in left["benchmark leaks"] and {1, 2, 3, 6} <= set(left["benchmark leaks"])
    assert sorted(left["token ids"]) == sorted(left["source mix"])


def test_stages_take_empty_tables(spark, root, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
