"""Components equal those of all pairs compared in full."""

import random
import re

import numpy as np

from tests.conftest import data_dir
from tminus.llm import components
from tminus.llm import near_duplicates as nd


def shingle_set(text, size):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))) if words else frozenset()


def brute(rows, size, percent):
    sets = {d: shingle_set(t, size) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    having = {}
    for d, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(d)
    for d, s in sets.items():
        shared = {}
        for x in s:
            for e in having[x]:
                if e < d:
                    shared[e] = shared.get(e, 0) + 1
        for e, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[e]) - n):
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


def got(df):
    rows = df.collect()
    out = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(out) == len(rows)
    return out


def test_tables(spark):
    root = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert got(nd.near_duplicates(spark, root)) == brute(rows, 3, 85)


def near_group(n, words=60, seed=1):
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


def test_odd_texts_and_a_large_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 40)
    texts = [None, "", " \n", "one", "ONE", "one two", "Two one", "a b c", "é É", "long " * 60_000, *near_group(150), *near_group(3, seed=2)]
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' as root", "1 as same").repartition(3)
    for size, percent in ((3, 85), (5, 80)):
        assert got(nd.group_near_copies(docs, size, percent)) == brute(rows, size, percent)
    kept = {r.doc_id for r in nd.without_near_copies(docs).collect()}
    assert kept == {d for d, v in brute(rows, 5, 80).items() if v[2]}
    assert nd.group_near_copies(docs.limit(0)).count() == 0


def drifting(n, words=60, seed=5):
    """Texts that each differ a little from the one before, and much from those further back."""
    rng = random.Random(seed)
    text = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for _ in range(n):
        text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


def test_parts_of_a_large_cluster_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 12)
    monkeypatch.setattr(nd, "PIVOTS", 1)
    sent, across = [], nd.links_across
    monkeypatch.setattr(nd, "links_across", lambda *args: sent.append(across(*args)) or sent[-1])
    rows = list(enumerate([*drifting(90), *near_group(60, seed=6)]))
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert got(nd.group_near_copies(docs, 3, 85)) == brute(rows, 3, 85)
    assert sent[0].count() > 0


def test_only_texts_with_a_partner_in_another_part_are_sent():
    texts = near_group(30, seed=3) + near_group(5, seed=4)
    sketch = nd.sketches(nd.pa.array(texts), 3)
    signatures = np.frombuffer(b"".join(sketch.field("signature").to_pylist()), np.uint64).reshape(len(texts), -1)
    sizes, asking = sketch.field("n_shingles").to_numpy(), np.arange(35) >= 29
    joined = np.repeat([0, 1], [30, 5])
    assert not nd.partners(signatures, sizes, joined, asking, 85).any()
    joined[29] = 2
    found = nd.partners(signatures, sizes, joined, asking, 85)
    assert found[29] and found[:29].any() and not found[30:].any()


def test_links_connect_as_all_pairs_do():
    texts = near_group(120, seed=3) + near_group(60, seed=4)
    sets = [np.unique(np.array([hash(x) & (2**63 - 1) for x in shingle_set(t, 3)], np.uint64)) for t in texts]
    sketch = nd.sketches(nd.pa.array(texts), 3)
    signatures = np.frombuffer(b"".join(sketch.field("signature").to_pylist()), np.uint64).reshape(len(texts), -1)
    links = nd.links_within(np.arange(len(texts)), signatures, sets, 85)
    expected = brute(list(enumerate(texts)), 3, 85)
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == [expected[k][1] for k in range(len(texts))]


def test_components_of_a_path(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected(links, "test").collect()}
    assert found == {k: 0 for k in range(1, 60)} | {101: 100}


def test_rows_without_an_id_stay(spark):
    text = near_group(1)[0]
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (4, text), (None, None)], "doc_id long, text string")
    rows = sorted(nd.group_near_copies(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_shingles))
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (None, 0, None, True), (None, 56, None, True), (None, 56, None, True), (3, 56, 3, True), (4, 56, 3, False),
    ]
    assert nd.without_near_copies(docs).count() == 4
