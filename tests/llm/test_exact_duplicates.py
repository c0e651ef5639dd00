"""Groups of equal texts equal those of a dictionary of texts."""

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.conftest import data_dir
from tminus.llm import exact_duplicates as xd

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return {
        d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for d in ids
    }


def got(df):
    rows = df.collect()
    out = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


@given(st.sets(st.integers(0, 2**48 - 1), min_size=1, max_size=300))
def test_coded_gaps_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert (xd.ungolomb(xd.golomb(values), len(values)) == values).all()


def test_tables(spark):
    root = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert got(xd.exact_duplicates(spark, root)) == expected(rows)


def test_odd_texts_over_many_partitions(spark):
    texts = [None, "", "A", "a", "É", "é", " a", "long " * 50_000, "LONG " * 50_000, "x\x00y", "x\x00Y"] + ["Copy"] * 40
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as digest", "1 as block")
    assert got(xd.group_copies(docs.repartition(7))) == expected(rows)
    left = {r.doc_id for r in xd.without_copies(docs).collect()}
    assert left == {d for d, v in expected(rows).items() if v[2]}


def test_empty_table(spark):
    assert xd.group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_texts_like_the_suspects_are_compared(spark):
    docs = spark.createDataFrame([(i, f"Text {i // 2 if i < 20 else i}") for i in range(2000)], "doc_id long, text string")
    digest = xd.F.unhex(xd.F.sha2(xd.normalised(xd.F.col("text")), 256)).alias("digest")
    suspects = docs.where("doc_id < 20").select(digest)
    left = {r.doc_id for r in xd.texts_like(docs, suspects).collect()}
    assert set(range(20)) <= left and len(left) < 40
    # A bitmap that is too small lets more through, but loses none.
    assert set(range(20)) <= {r.doc_id for r in xd.texts_like(docs, suspects, most_bits=2).collect()}
    assert xd.texts_like(docs, suspects.limit(0)).count() == 0
