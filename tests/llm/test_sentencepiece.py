"""Pieces equal the library's for the same unigram model, and decoding gives back every text."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from tests.conftest import data_dir
from tminus.llm import sentencepiece as sp
from tminus.llm import textbytes

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    None, "", " ", "a", "  a  b ", "\n", "\t x\n\n y", "▁ is a marker▁", "日本語🎉", "\x00\x7f", "é é", "word" * 2000,
    " " * 500, "it's  http://a.b/c?d=1", "naïve façade", "x y", "a" * 9 + "\n" + " b" * 9,
]


@pytest.fixture(scope="module")
def model():
    return sp.load_model(FILE)


@pytest.fixture(scope="module")
def peer(model, tmp_path_factory):
    """The library's own unigram encoder over the same pieces and scores."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(FILE, "rb") as held:
        proto.ParseFromString(held.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = float(score)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return library.SentencePieceProcessor(model_file=str(path))


def ids_of(encoder, texts):
    data, offsets = textbytes.flat(pa.array(texts, pa.string()))
    ids, at = encoder(data, offsets)
    back, ends = sp.decode(encoder.model, ids, at)
    decoded = [back[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])]
    assert decoded == [t or "" for t in texts]
    return [ids[a:b].tolist() for a, b in zip(at, at[1:])]


def total(model, ids):
    return sum(model.scores[i] for i in ids)


def test_same_pieces_as_the_library(spark, model, peer):
    texts = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    texts += [t for t in ODD if t is None or "▁" not in t]
    for text, ids in zip(texts, ids_of(sp.Encoder(model), texts)):
        other = peer.encode(text or "")
        # The library adds scores in single precision; where two cuts score alike it may take the other.
        assert ids == other or len(ids) > 0 and total(model, ids) >= total(model, other) - 1e-6
        if len(text or "") < 300:
            assert ids == other, text


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab the\n▁é日 ing")) | st.text(), max_size=6))
def test_every_text_comes_back(model, texts):
    texts = [t for t in texts if not any(0xD800 <= ord(c) < 0xE000 for c in t)]
    encoder = sp.Encoder(model)
    assert ids_of(encoder, texts) == ids_of(encoder, texts)


def test_forgetting_changes_nothing(model, monkeypatch):
    texts = ["one two three", "two three four", "five one two"]
    expected = ids_of(sp.Encoder(model), texts)
    monkeypatch.setattr(sp, "REMEMBERED_WORDS", 3)
    encoder = sp.Encoder(model)
    assert [ids_of(encoder, [t])[0] for t in texts] == expected


def test_trie_finds_all_words():
    words = {w.encode(): i for i, w in enumerate(["a", "ab", "abc", "b", "bé", " the", "  "])}
    base, check, piece = sp.double_array(words)
    for word, number in words.items():
        state = 0
        for byte in word:
            child = base[state] + byte
            assert check[child] == state
            state = child
        assert piece[state] == number


def test_documents_and_odd_rows(spark):
    rows = sp.encode_documents(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 1000 and all(r.round_trip and r.n_pieces == len(r.ids) for r in rows)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    got = {r.doc_id: r.ids for r in sp.encode(docs.repartition(3), FILE).collect()}
    assert got == dict(enumerate(ids_of(sp.Encoder(sp.load_model(FILE)), ODD)))
    assert sp.encode(docs.limit(0), FILE).count() == 0
    assert np.all([isinstance(v, list) for v in got.values()])
