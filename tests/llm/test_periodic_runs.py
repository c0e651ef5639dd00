"""Runs equal those found by trying every period; collapsed texts equal a word-by-word copy."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tminus.llm import periodic_runs as pr
from tminus.llm.textbytes import mix


def brute(words):
    """Start, length and period of every run, trying all periods."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            s = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - s + q
            # A stretch with a smaller period has been found as a run of that period already.
            if length >= 4 * q and not any(q % p == 0 and a <= s and s + length <= a + m for a, m, p in found):
                found[s, length, q] = True
    return sorted((r for r in found if r[1] >= 6), key=lambda r: (r[0], r[2]))


def runs(rows):
    codes = mix(np.array([w for r in rows for w in r], np.uint64) + np.uint64(1))
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    owner, found = pr.runs_of(codes, first)
    out = [[] for _ in rows]
    for k, *run in zip(owner.tolist(), *found.tolist()):
        out[k].append(tuple(run))
    return out


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=5))
def test_any_words(rows):
    assert runs(rows) == [brute(r) for r in rows]


def test_planted_and_nested_periods():
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        row = []
        for _ in range(rng.randrange(1, 4)):
            unit = [rng.randrange(3) for _ in range(rng.randrange(1, 40))]
            if rng.random() < 0.4:
                unit = unit[:3] * rng.randrange(4, 9) + unit
            row += (unit * 7)[: int(len(unit) * rng.uniform(3, 7))] + [rng.randrange(50) for _ in range(rng.randrange(5))]
        rows.append(row)
    found = runs(rows)
    assert found == [brute(r) for r in rows] and sum(map(len, found)) > 300


def collapsed(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    gone = {i for s, n, q in brute(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 9, "a b " * 3 + "é\t" * 7 + "end", "x " * 5, "é " * 6, " lead A a " * 4 + "\v"]
    texts += [" ".join(random.Random(k).choices("abc", k=k)) + "\n" * (k % 3) for k in range(40)]
    rows = [(None if k % 9 == 0 else k // 2, t, "own") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = pr.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in r.text or "").split(" ") if w]
        assert [tuple(x) for x in r.runs] == brute(words) and r.collapsed == collapsed(r.text) and r.n_words == len(words), r.text
    assert pr.collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_and_digests(spark):
    import hashlib

    text = "start " + "a b " * 3 + "c " * 8 + "d e " * 4 + "f"
    got = pr.run_digests(spark.createDataFrame([(5, text), (6, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in brute(text.split()))
    assert (got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (7, 8, 1, 8000)
    assert got[0].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:] == (0, None, None, None, None, empty, empty)


def test_an_empty_batch():
    assert len(pr._find(pa.array([], pa.string()))) == 0
