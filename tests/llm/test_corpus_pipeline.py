"""The stages keep the documents' columns, and their decisions take effect."""

import corpus_pipeline
from tests.conftest import data_dir
from tminus.llm.staging import staged


def test_stages(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs.repartition(5), root), "test")
        assert docs.columns == columns + ["position"] * name.startswith("mixing")
        counts.append((docs.count(), docs.select("doc_id").distinct().count()))
    distinct = [d for _, d in counts]
    assert 1000 > distinct[0] > 700 and distinct == sorted(distinct, reverse=True) and distinct[-1] > 0
    assert all(n == d for n, d in counts[:3])
    out = corpus_pipeline.STAGES[-1][1](spark, docs.repartition(5), root)
    places = [(r.position, r.doc_id) for r in out.select("position", "doc_id").collect()]
    assert places == sorted(places)
    assert out.count() == docs.count() and out.where("size(ids) = 0").count() == docs.where("coalesce(text, '') = ''").count()


def test_empty_documents(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0
