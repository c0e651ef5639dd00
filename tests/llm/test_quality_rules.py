"""Counts equal those of plain Python; distances equal the formula; verdicts hold on labelled texts."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tminus.llm import quality_rules as qr


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
    n = len(words)
    return (
        n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
        n < 20 or 100 * len(covered) > 30 * n,
    )


def counts(rows):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}


def test_tables(spark):
    root = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = qr.judge_documents(spark, root).collect()
    assert counts(rows) == {d: brute(t) for d, t in texts.items()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    good = [r for r in rows if quality.get(r.doc_id) == 1 and not r.base_failed]
    poor = [r for r in rows if quality.get(r.doc_id) == 0]
    assert np.mean([r.kept for r in good]) > 0.98
    assert np.mean([r.kept for r in poor]) < 0.25


def test_odd_texts(spark):
    texts = [
        None, "", "\n\n", "one", "a b c d e f g h a b c d e f g h", "a b c d e f g h\n\na b c d e f g h\n a\n a",
        "é日 ñ | & < \r\n é日", "x " * 30_000, "The " * 19, "\x00 \x1f 🎉", "a b c d e f g h i " + "A B C D E F G H I " * 2,
    ]
    rows = [(i, t, None if i % 2 else "en", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    got = qr.judge(docs.repartition(3)).collect()
    assert counts(got) == {i: brute(t) for i, t in enumerate(texts)}
    assert all(r.kept is not None and not (r.kept and r.base_failed) for r in got)
    assert qr.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("p, q", [([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([0.9, 0.1, 0.0], [0.2, 0.3, 0.5])])
def test_distance(spark, p, q):
    row = spark.createDataFrame([(p, q)], "p array<double>, q array<double>").select(qr.distance(qr.F.col("p"), qr.F.col("q")).alias("d"))
    a, b = np.array(p), np.array(q)
    m = (a + b) / 2
    kl = lambda x: sum(v * np.log2(v / w) for v, w in zip(x, m) if v)
    assert row.first().d == pytest.approx(np.sqrt((kl(a) + kl(b)) / 2), abs=1e-12)
