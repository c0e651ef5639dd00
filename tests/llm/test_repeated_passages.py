"""Removed bytes equal those under windows counted one by one; suffix arrays equal sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tminus.llm import repeated_passages as rp
from tminus.llm import suffix_array as sa


def brute(rows, window):
    texts = {d: (t or "").encode() for d, t in rows}
    counts = Counter(hash(t[k : k + window]) for t in texts.values() for k in range(len(t) - window + 1))
    out = {}
    for d, t in texts.items():
        covered = np.zeros(len(t) + 1, int)
        for k in range(len(t) - window + 1):
            if counts[hash(t[k : k + window])] > 1:
                covered[k] += 1
                covered[k + window if k + window < len(t) else len(t)] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        rest = bytes(np.frombuffer(t, np.uint8)[~gone])
        out[d] = (len(t), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest())
    return out


def test_tables(spark):
    root = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rp.repeated_passages(spark, root).collect()}
    assert got == brute(rows, rp.WINDOW)
    assert sum(v[1] for v in got.values()) > 0


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(rp, "SHARD_BYTES", 500)
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = word(60)
    texts = [None, "", "a" * 39, "a" * 300, "ab" * 90, word(30), shared, shared, word(20) + shared + word(9), "é" * 25, "\x00" * 50, "xyz" + "a" * 60]
    texts += [word(rng.randrange(50)) + shared[rng.randrange(30) :] + word(rng.randrange(50)) for _ in range(30)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' as start", "1 as mark").repartition(3)
    got = rp.cut_repeats(docs, window=40, gram=8).collect()
    expected = brute(rows, 40)
    for r in got:
        removed = sum(s.end - s.first for s in r.removed)
        found = (len((r.text or "").encode()), removed, len(r.removed), hashlib.sha256(r.rest).hexdigest())
        assert found == expected[r.doc_id], texts[r.doc_id]
    assert len(got) == len(rows) and rp.cut_repeats(docs.limit(0)).count() == 0


def test_a_text_that_repeats_itself_at_any_distance(spark):
    rng = random.Random(5)
    # Random lines of 30 to 43 letters, so that nothing is shared between texts.
    lines = ["".join(chr(33 + rng.randrange(90)) for _ in range(n)) for n in range(30, 44)]
    rows = list(enumerate(3 * line for line in lines))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: sum(s.end - s.first for s in r.removed) for r in rp.cut_repeats(docs, window=40, gram=8).collect()}
    assert got == {d: v[1] for d, v in brute(rows, 40).items()}
    assert all(got[d] == len(t.encode()) for d, t in rows)


@settings(max_examples=300, deadline=None)
@given(st.binary(min_size=1, max_size=80) | st.text("ab", min_size=1, max_size=80).map(str.encode))
def test_suffix_array(text):
    order = sa.suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
    shared, before = sa.common_prefixes(np.frombuffer(text, np.uint8), order)
    for a, b in zip(order, order[1:]):
        x, y = text[a:], text[b:]
        assert before[b] == a and shared[b] == next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))


def test_long_texts_that_nearly_repeat():
    # Blocks of 40 periods that differ in their last bytes: what they share is longer than two windows.
    rng = random.Random(7)
    base = bytes(rng.randrange(97, 100) for _ in range(50)) * 40
    pieces = [base + bytes([100 + k]) + base[: 300 * k] + bytes([110 + k]) for k in range(6)]
    found, offsets = rp.repeated_windows(pieces, np.zeros(6, bool), 400)
    counts = Counter(p[k : k + 400] for p in pieces for k in range(len(p) - 399))
    expected = [len(p) >= k + 400 and counts[p[k : k + 400]] > 1 for p in pieces for k in range(len(p))]
    assert found.tolist() == expected


def test_rows_with_null_or_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(8)
    word = lambda n: "".join(chr(33 + rng.randrange(90)) for _ in range(n))
    a, b, c, shared = word(90), word(90), word(90), word(50)
    rows = [(1, a), (1, b + shared), (1, shared + c), (None, c), (None, a + "-"), (None, None), (2, b[:30]), (2, b[:30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.text or "", r.rest.decode()) for r in rp.cut_repeats(docs, window=40, gram=8).collect())
    expected = brute(list(enumerate(t for _, t in rows)), 40)
    assert [(t, hashlib.sha256(r.encode()).hexdigest()) for t, r in got] == sorted((t or "", expected[k][3]) for k, (_, t) in enumerate(rows))
