"""The mix meets its targets, repeats documents within the limit and follows the schedules."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tminus.llm import mixing

COLUMNS = "doc_id long, text string, source string, extra string"


def water_fill(sizes: dict, weights: dict, most: float) -> dict:
    """Targets by sharing what full sources leave, one source at a time."""
    full: dict = {}
    while True:
        free = {s for s in sizes if s not in full}
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01"])
def test_targets_are_met(spark, table):
    rows = mixing.mix_documents(spark, data_dir(table)).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{data_dir(table)}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        words = (texts[r.doc_id].text or "").replace("\n", " ").replace("\t", " ").split(" ")
        assert r.size == sum(1 for w in words if w)
        assert r.taken == r.size * r.copies <= 3 * r.size and len(r.positions) == r.copies
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s))
    expected = water_fill(sizes, {s: 1 + k % 3 for k, s in enumerate(names)}, 3)
    for r in rows:
        assert r.source_size == sizes[r.source]
    for s in names:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= max(r.size for r in rows if r.source == s) / 2 + 1
    again = mixing.mix_documents(spark, data_dir(table)).collect()
    assert rows == again


def test_positions_follow_the_schedules(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"),
        F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("source"),
    )
    plans = spark.createDataFrame([("early",), ("late",)], "source string").select(
        "source",
        F.when(F.col("source") == "early", mixing.schedule([(0, 2), (0.5, 2), (1, 0)]))
        .otherwise(mixing.schedule([(0, 0), (0.5, 0), (1, 6)])).alias("plan"),
    )
    rows = mixing.mix(docs, plans).select("source", F.explode("positions").alias("at")).collect()
    early = sum(r.source == "early" and r.at < 0.5 for r in rows) / sum(r.source == "early" for r in rows)
    assert early == pytest.approx(2 / 3, abs=0.01)
    late = [r.at for r in rows if r.source == "late"]
    assert min(late) >= 0.5 and max(late) <= 1
    assert sum(x < 0.75 for x in late) / len(late) == pytest.approx(0.25, abs=0.01)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "", "a", "x"), (3, "one two", "a", "x"), (3, "one two", "a", "x"), (None, "w " * 50, None, None)]
    got = mixing.mix(mixing.sized(spark.createDataFrame(rows, COLUMNS)), mixing.repeating_plans(spark.createDataFrame(rows, COLUMNS)))
    assert got.count() == 5
    ordered = mixing.training_order(spark.createDataFrame(rows, COLUMNS))
    assert ordered.columns == ["doc_id", "text", "source", "extra", "position"] and ordered.count() >= 3
    empty = spark.createDataFrame([], COLUMNS)
    assert mixing.training_order(empty).count() == 0
    silent = spark.createDataFrame([(1, "", "a", "x")], COLUMNS)
    assert mixing.mix(mixing.sized(silent), mixing.repeating_plans(silent)).first().taken == 0
