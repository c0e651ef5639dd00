"""Pattern spans equal the plain regular expressions; the tagger learns, and adds without disturbing."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tminus.llm import personal_data as pd_
from tminus.llm import tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            number = [int(c) for c in m.group() if c.isdigit()]
            luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(number[::-1])) % 10 == 0
            ok = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 16 <= len(number) <= 19 and luhn, "phone": 8 <= len(number) <= 15,
            }[kind]
            out += [(kind, m.start(), m.end())] * ok
    return out


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from("a.b@@1234+- ()0é,")) | st.text(st.sampled_from("12.3 -+"), max_size=40))
def test_patterns_equal_plain_ones(text):
    assert pd_.patterns(text) == brute(text)


def test_gradient_is_the_slope():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in tagger.start_weights(5, 3, 4).items()}
    x, y = rng.integers(0, 5, (6, 3)), rng.integers(0, 3, (6, 3))
    _, g = tagger.gradients(w, x, y)
    for k in w:
        at = tuple(rng.integers(0, n) for n in w[k].shape) if k != "letters" else (int(x[0, 0]), 1)
        moved = []
        for step in (1e-4, -1e-4):
            other = {n: v.copy() for n, v in w.items()}
            other[k][at] += step
            moved.append(tagger.gradients(other, x, y)[0])
        assert abs((moved[0] - moved[1]) / 2e-4 - g[k][at]) < 2e-3, k


def test_documents(spark):
    root = data_dir("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = pd_.find_in_documents(spark, root).collect()
    assert len(rows) == len(texts)
    added = []
    for r in rows:
        base = brute(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in base) for k in pd_.KINDS)
        assert r.base_sha256 == hashlib.sha256(pd_.joined(base).encode()).hexdigest()
        spans = [s for s in r.spans.split(",") if s]
        assert set(pd_.joined(base).split(",")) - {""} <= set(spans)
        added += [texts[r.doc_id][int(b) : int(e)] for k, b, e in (s.split(":") for s in spans) if (k, int(b), int(e)) not in base]
        if not re.search("[0-9@]", texts[r.doc_id]):
            assert r.spans == ""
    print("added", added[:20], len(added))


def test_tagger_finds_what_the_patterns_leave(spark):
    # Numbers made up for the test.
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("aehinorst"), 5))
    texts = [f"{word()} {word()} +1 ({rng.integers(100, 999)}) 555-{rng.integers(1000, 9999)} {word()} {word()}" for _ in range(300)]
    x, y = pd_.training_windows(texts)
    weights = tagger.train(x, y, pd_.SYMBOLS, 9, size=16, rounds=5)
    text = "please call 1 (234) 555-6789 or write"
    (base, every), = pd_.all_spans(weights, [text])
    assert base == [] and [text[b:e] for _, b, e in every] == ["1 (234) 555-6789"]


def test_odd_rows(spark):
    texts = [None, "", "@", "1" * 100_000, "a" * 200_000 + "@", "+" * 1000, "@a.b" * 50, "é a@b.c"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = pd_.find(docs, None).collect()
    assert [r.spans for r in sorted(got, key=lambda r: r.doc_id)][-1] == "email:2:7" and len(got) == len(texts)
    assert pd_.learn(docs.limit(0)) is None


def test_training_reads_a_repeated_id_once(spark):
    # A number made up for the test.
    rows = [(1, "please call +1 234 555 6789 today"), (1, None), (1, "room 5")]
    one, many = (pd_.learn(spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, rows * 40))
    assert all(np.array_equal(one[k], many[k]) for k in one)


def test_training_finds_rare_and_late_spans(spark):
    # Numbers and addresses made up for the test.
    plain = "".join(f"room {k} " + "and so on " * 15 for k in range(20))
    rows = [(k, f"{k} {plain}") for k in range(60)] + [(60, plain + "call +1 234 555 6789 today")]
    assert pd_.learn(spark.createDataFrame(rows, "doc_id long, text string"), sample=5) is not None
    text = "a@b.example " * 50 + plain + "call +1 234 555 6789 today"
    found = [s[0] for p in pd_.parts(text) for s in pd_.patterns(p)]
    assert "phone" in found and "email" in found and len(pd_.parts(text)) <= pd_.PARTS
