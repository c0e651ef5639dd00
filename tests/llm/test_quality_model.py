"""The classifier is right on documents it has not seen, and handles odd tables."""

import numpy as np
import pytest

from tests.conftest import data_dir
from tminus.llm import quality_model as qm


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    rows = {r.doc_id: r for r in qm.score_documents(spark, root).collect()}
    labels = spark.read.parquet(f"{root}/labels.parquet").collect()
    unseen = [r for r in labels if rows[r.doc_id].held_out]
    assert len(unseen) > 1000
    good = np.mean([rows[r.doc_id].predicted for r in unseen if r.quality == 1])
    poor = np.mean([rows[r.doc_id].predicted for r in unseen if r.quality == 0])
    print("good kept", good, "poor kept", poor)
    assert good > 0.97 and poor < 0.12
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())


def test_risk_finds_the_positives_without_negative_labels():
    rng = np.random.default_rng(0)
    positive, other = rng.normal(1.5, 1, (3000, 2)), rng.normal(-1.5, 1, (900, 2))
    mixed = np.vstack([rng.normal(1.5, 1, (2100, 2)), other])
    model = qm.fit(positive, mixed, prior=0.7)
    assert (model.scores(positive) >= 0.5).mean() > 0.95 and (model.scores(other) >= 0.5).mean() < 0.1


def test_odd_rows(spark):
    texts = [None, "", "a", "\n", "é" * 70_000, "fine words " * 9, "|| !!"] * 3
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(15)] + [(16, None), (None, 1)], "doc_id long, quality int")
    got = docs.select(qm.scored(docs, qm.learn(docs, labels)).alias("s")).collect()
    assert len(got) == 22 and all(0 <= r.s <= 1 for r in got)
    assert qm.learn(docs, labels.limit(0)) is None
    assert qm.good_documents(docs, labels.limit(0)).count() == 22
    assert qm.good_documents(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("text", ["", "a b a b a b a b"])
def test_features_are_finite(text):
    data = np.frombuffer(text.encode(), np.uint8)
    assert np.isfinite(qm.describe(data, np.array([0, len(data)]))).all()


def test_repeated_rows_leave_the_model_as_it_is(spark):
    docs = spark.createDataFrame([(i, ("fine words " if i % 2 else "|| !! ") * (1 + i % 5)) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    one, two = qm.learn(docs, labels), qm.learn(docs.union(docs), labels)
    assert np.array_equal(one.weights, two.weights) and one.bias == two.bias
