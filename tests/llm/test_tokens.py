"""Token counts equal those of the library on whole texts."""

import os

from tokenizers import Tokenizer

from tests.conftest import data_dir
from tminus.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(spark, docs, rows, limit=2048):
    model = Tokenizer.from_file(FILE)
    expected = {d: len(model.encode(t or "", add_special_tokens=False).ids) for d, t in rows}
    got = tokens.token_counts(docs, FILE, limit).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_tokens == expected[r.doc_id], (r, rows[r.doc_id] if r.doc_id < 50 else None)
        assert r.over_limit == (r.n_tokens > limit)


def test_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    check(spark, docs, [(r.doc_id, r.text) for r in docs.collect()])


def test_odd_texts(spark):
    texts = [
        None, "", " \n\t ", "a", "It's we'll 12 3.4 don't", "Σίσυφος ΌΣΟΣ ΣΑΣ", "é ́a café", "x y z\u0085q",
        "mid<|endoftext|>dle <|startoftext|> of", "<|endof text|>", "\x00\x1c\x1f a\x0bb", "日本語 テキスト 🎉🎉", "a" * 3000, "word " * 40_000,
        "İstanbul ǅ ß ẞ", "ﬁ ①②", "a​b ﻿c",
    ]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' as n_tokens").repartition(3)
    check(spark, docs, rows, limit=10)


def test_a_repeated_word_of_very_many_tokens(spark):
    word = "1234567890" * 7_000
    rows = [(0, f"{word} {word}"), (1, f"a {word}"), (2, "a a")]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), rows, limit=66_000)
    assert tokens.frequent_words(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)) == ["a"]


def test_forgetting_changes_nothing(spark, monkeypatch):
    held = tokens.WordLengths(tokens.np.array([3, 1], "u8"), tokens.np.array([7, 9]))
    assert held.find(tokens.np.array([1, 2, 3], "u8")).tolist() == [9, -1, 7]
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2)
    assert held.with_more(tokens.np.array([5], "u8"), tokens.np.array([2])).find(tokens.np.array([1, 5], "u8")).tolist() == [-1, 2]


def test_empty_table(spark):
    assert tokens.token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
