"""Components equal those of all pairs compared one by one, in one block and in many."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tminus.llm import similarity_join as sj


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def components(sets, percent):
    """The smallest id reachable from each, over all pairs."""
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in ids}


SETS = st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=12)


@settings(max_examples=300, deadline=None)
@given(SETS, st.sets(st.integers(0, 35), min_size=1), st.sampled_from([50, 60, 80, 85, 100]))
def test_walk_finds_all_similar_sets(sets, probe, percent):
    tree = sj.PrefixTree([np.array(sorted(s), np.uint64) for s in sets])
    expected = [k for k, s in enumerate(sets) if 100 * len(s & probe) >= percent * len(s | probe)]
    assert sorted(tree.similar(np.array(sorted(probe), np.uint64), percent)) == expected


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 200), min_size=1), st.data())
def test_heads_of_similar_sets_share_enough(a, data):
    percent = data.draw(st.sampled_from([50, 80, 85, 95]))
    b = set(a) - set(data.draw(st.lists(st.sampled_from(sorted(a)), max_size=12))) | data.draw(st.sets(st.integers(0, 400), max_size=12))
    if b and 100 * len(a & b) >= percent * len(a | b):
        (na, la), (nb, lb) = (sj.head_size(len(s), percent) for s in (a, b))
        assert na <= len(a) and la >= 1
        assert len(set(sorted(a)[:na]) & set(sorted(b)[:nb])) >= max(la, lb)


def altered(rng, words, share):
    return [rng.choice("abcdefgh") + str(rng.randrange(99)) if rng.random() < share else w for w in words]


@pytest.mark.parametrize("block", [sj.BLOCK_GRAMS, 400])
def test_components(spark, monkeypatch, block):
    monkeypatch.setattr(sj, "BLOCK_GRAMS", block)
    rng = random.Random(5)
    line = [f"w{k}" for k in range(60)]
    texts = {0: None, 1: " \n", 2: "One word", 3: "one  WORD", 4: "É x", 5: "é x"}
    for k in range(10, 90):
        texts[k] = " ".join(altered(rng, line, rng.choice([0, 0.01, 0.02, 0.04])))
    for k in range(90, 130):
        texts[k] = " ".join([f"own{k}_{j}" for j in range(rng.randrange(8, 40))] + line[: rng.randrange(60)])
    texts[200] = " ".join(f"long{k}" for k in range(5000))
    texts[201] = texts[200] + " end"
    rows = [(k, t, "x") for k, t in texts.items()] + [(None, texts[10], "x"), (11, texts[11], "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, head string").repartition(3)
    got = [tuple(r) for r in sj.join_similar(docs, 3, 85).collect()]
    sets = {k: grams(t, 3) for k, t in texts.items()}
    expected = components(sets, 85)
    assert len(got) == len(rows)
    assert {g for g in got if g[0] is not None} == {(k, len(s), expected[k]) for k, s in sets.items()}
    assert [g for g in got if g[0] is None] == [(None, len(sets[10]), None)]
    assert len({c for k, c in expected.items() if 10 <= k < 90}) > 1
    assert sj.join_similar(docs.limit(0)).count() == 0


def test_texts_with_a_common_part_are_not_compared_with_all_others(spark, monkeypatch):
    """A large cluster that hangs together by a common part is taken apart before texts are compared."""
    monkeypatch.setattr(sj, "BLOCK_GRAMS", 400)
    compared, links = [], sj._links
    monkeypatch.setattr(sj, "_links", lambda docs, members, *rest: compared.append(members) or links(docs, members, *rest))
    common = [f"w{k}" for k in range(80)]
    texts = {k: " ".join(common + [f"own{k}_{j}" for j in range(80)]) for k in range(60)}
    texts[60] = texts[7] + " end"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in sj.join_similar(docs, 3, 85).collect()}
    assert got == {k: 7 if k == 60 else k for k in texts}
    assert {r.doc_id for r in compared[0].collect()} == {7, 60}


def test_sample_table(spark):
    root = data_dir("sf0.01")
    sets = {r.doc_id: grams(r.text, 4) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    expected = components(sets, 85)
    got = {tuple(r) for r in sj.similar_documents(spark, root).collect()}
    assert got == {(k, len(s), expected[k]) for k, s in sets.items()}
    assert any(k != c for k, c in expected.items())
