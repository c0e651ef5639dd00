"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores have the largest sum (Viterbi).
Pieces are found in a double-array trie over UTF-8 bytes; a character outside the
vocabulary becomes one piece per byte.  White space is part of the pieces: each
space, and one before the text, is the marker U+2581 in the vocabulary.

No piece goes on after a word into the next space, so words are encoded
one by one, all distinct words of a chunk at once in numpy, and remembered.
Decoding gives back every text exactly, U+2581 included: it is encoded by bytes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.staging import documents

MARKER = "▁"
#: What an unknown character scores below the worst piece, as in the library.
UNKNOWN_PENALTY = 10.0
#: Words that a worker remembers, at most, before it starts anew.
REMEMBERED_WORDS = 1 << 19
#: Trie places looked at together for a node's children.
SPAN = 1024


@dataclass
class Model:
    """Pieces as a double-array trie, with their scores, and the bytes that each id stands for."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id at a trie state, or -1
    scores: np.ndarray
    unknown: float
    byte_ids: np.ndarray
    spelled: np.ndarray  # all ids' bytes, one after the other
    spelled_at: np.ndarray
    alone: np.ndarray  # bytes that stand in no longer piece

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder that all tasks of this process share."""
        return Encoder(self)


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``piece`` arrays: state s has a child for byte b at base[s] + b if check there is s."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for word, number in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = number
    size = 2 * len(children) + 4 * SPAN + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    # Both marks only move on: nodes with several children are placed from ``front``, single ones fill holes from ``hole``.
    place, queue, front, hole = {0: 0}, [0], 0, 256
    for node in queue:
        state = place[node]
        piece[state] = ends.get(node, -1)
        if not children[node]:
            continue
        codes = np.fromiter(children[node], np.int64)
        if len(codes) == 1:
            while not free[hole]:
                hole += 1
            begin = hole - int(codes[0])
        else:
            while True:
                if front + SPAN + 512 > len(free):
                    base, check, piece = (np.append(a, np.full(len(free), v, np.int32)) for a, v in ((base, 0), (check, -1), (piece, -1)))
                    free = np.append(free, np.ones(len(free), bool))
                fits = front + np.flatnonzero(free[front + codes[0] : front + codes[0] + SPAN])
                fits = fits[free[fits[:, None] + codes[None, :]].all(axis=1)]
                if len(fits):
                    begin = int(fits[0])
                    break
                front += SPAN
        base[state] = begin
        for byte, child in children[node].items():
            free[begin + byte], check[begin + byte], place[child] = False, state, begin + byte
            queue.append(child)
    used = int(np.flatnonzero(~free)[-1]) + 257
    return base[:used], check[:used], piece[:used]


def load_model(path: str) -> Model:
    """The unigram model in a SentencePiece file.

    A file with merge ranks instead of log probabilities is read as a unigram model whose pieces follow
    Zipf's law: the piece of rank r is r times as rare as the first.
    """
    import sentencepiece

    held = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(held.get_piece_size())
    plain = [i for i in ids if not (held.is_byte(i) or held.is_control(i) or held.is_unknown(i) or held.is_unused(i))]
    given = np.array([held.get_score(i) for i in ids], np.float64)
    ranks = (given[plain] == np.round(given[plain])).all()  # log probabilities are no whole numbers
    scores = np.zeros(len(ids))
    first = given[plain].max()
    scores[plain] = -np.log(first - given[plain] + 1) if ranks else given[plain]
    spelled = [b""] * len(ids)
    for i in plain:
        spelled[i] = held.id_to_piece(i).replace(MARKER, " ").encode()
    byte_ids = np.zeros(256, np.int32)
    for i in ids:
        if held.is_byte(i):
            byte = int(held.id_to_piece(i)[3:5], 16)
            byte_ids[byte], spelled[i] = i, bytes([byte])
    words = {spelled[i]: i for i in reversed(plain) if spelled[i]}
    if any(b" " in w.lstrip(b" ") for w in words):
        raise ValueError("pieces that go on after a space inside are not supported")
    longer = np.zeros(256, bool)
    for w in words:
        if len(w) > 1:
            longer[list(w)] = True
    alone = ~longer & (np.arange(256) < 0x80)
    sizes = np.array([len(x) for x in spelled])
    return Model(
        *double_array(words), scores, scores[plain].min() - UNKNOWN_PENALTY, byte_ids,
        np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], np.cumsum(sizes)]), alone,
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``sizes`` many."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def best_pieces(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each word: all ids, and where each word's begin."""
    n = len(data)
    length = np.diff(offsets)
    word_end = np.repeat(offsets[1:], length)
    leads = (data & 0xC0) != 0x80
    start = np.flatnonzero(leads)
    width = np.diff(np.append(start, n))
    # Every piece from every character on, one byte further at each step.
    at, state, found = start, np.zeros(len(start), np.int64), []
    whole = np.zeros(n + 1, bool)
    step = 0
    while len(at):
        code = data[at + step]
        child = model.base[state] + code
        there = (model.check[child] == state) & (child > 0)
        at, state = at[there], child[there].astype(np.int64)
        ids = model.piece[state]
        hit = ids >= 0
        found.append((at[hit], np.full(hit.sum(), step + 1), ids[hit]))
        step += 1
        on = at + step < word_end[at]
        at, state = at[on], state[on]
    begin, size, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    width_at = np.zeros(n + 1, np.int64)
    width_at[start] = width
    whole[begin[size == width_at[begin]]] = True
    lost = start[~whole[start]]  # characters that are no piece themselves
    begin = np.concatenate([begin, lost])
    size = np.concatenate([size, width_at[lost]])
    ids = np.concatenate([ids, np.full(len(lost), -1)]).astype(np.int64)
    scores = np.where(ids >= 0, model.scores[ids], model.unknown)

    # Best sums, by position within the words, all words together.
    rank = begin - np.repeat(offsets[:-1], length)[begin] if n else begin
    order = np.argsort(rank, kind="stable")
    begin, size, ids, scores = begin[order], size[order], ids[order], scores[order]
    bounds = np.searchsorted(rank[order], np.arange(int(length.max(initial=0)) + 1))
    # Positions are doubled up by one per word, so that a word's end is not the next one's start.
    shift = np.repeat(np.arange(len(length)), length) if n else begin
    source = begin + shift[begin]
    target = source + size
    best = np.full(n + len(length), -np.inf)
    best[offsets[:-1] + np.arange(len(length))] = 0.0
    via = np.zeros(n + len(length), np.int64)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if a == b:
            continue
        total = best[source[a:b]] + scores[a:b]
        better = total > best[target[a:b]]
        to = target[a:b][better]
        best[to] = total[better]
        via[to] = np.flatnonzero(better) + a

    # Back from every word's end.
    home = offsets[:-1] + np.arange(len(length))
    now, open_, steps = home + length, np.flatnonzero(length > 0), []
    while len(open_):
        edge = via[now[open_]]
        steps.append((open_, edge))
        now[open_] = source[edge]
        open_ = open_[now[open_] > home[open_]]
    if not steps:
        return np.empty(0, np.int32), np.zeros(len(length) + 1, np.int64)
    word = np.concatenate([w for w, _ in steps[::-1]])
    edge = np.concatenate([e for _, e in steps[::-1]])
    order = np.argsort(word, kind="stable")
    word, edge = word[order], edge[order]
    out, times = ids[edge], np.where(ids[edge] >= 0, 1, size[edge])
    at = ranges(begin[edge], times)
    out = np.where(np.repeat(out, times) >= 0, np.repeat(out, times), model.byte_ids[data[at]] if len(at) else 0)
    word = np.repeat(word, times)
    return out.astype(np.int32), np.searchsorted(word, np.arange(len(length) + 1))


class Encoder:
    """Encodes columns of texts, and remembers the pieces of the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.hashes, self.at, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's begin. An empty text has none."""
        sizes = np.diff(offsets)
        marked = offsets + np.concatenate([[0], np.cumsum(sizes > 0)])
        whole = np.full(marked[-1], 0x20, np.uint8)
        whole[np.arange(len(data)) + np.repeat(np.cumsum(sizes > 0), sizes)] = data
        space = whole == 0x20
        cut = np.zeros(len(whole) + 1, bool)
        cut[marked] = True
        cut[1:-1] |= space[1:] & ~space[:-1]
        single = self.model.alone[whole]
        cut[:-1] |= single
        cut[1:] |= single
        edges = np.flatnonzero(cut)
        starts, ends = (edges[:-1], edges[1:]) if len(whole) else (edges[:0], edges[:0])
        hashes = textbytes.span_hashes(whole, starts, ends)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        new = np.flatnonzero(~known)
        if len(new):
            if len(self.hashes) and len(self.hashes) + len(new) > REMEMBERED_WORDS:
                self.forget()
                return self(data, offsets)
            begin, size = starts[first[new]], (ends - starts)[first[new]]
            self._add(distinct[new], *best_pieces(self.model, whole[ranges(begin, size)], np.concatenate([[0], np.cumsum(size)])))
        return self._join(distinct, place, starts, marked)

    def _add(self, hashes: np.ndarray, ids: np.ndarray, where: np.ndarray) -> None:
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.at = np.concatenate([self.at, where[:-1] + len(self.ids)])[order]
        self.sizes = np.concatenate([self.sizes, np.diff(where)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _join(self, distinct, place, starts, marked) -> tuple[np.ndarray, np.ndarray]:
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(marked), np.int64)
        held = np.searchsorted(self.hashes, distinct)[place]
        sizes = self.sizes[held]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.at[held], sizes)], ends[np.searchsorted(starts, marked)]


def decode(model: Model, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and where each text's begin: the inverse of encoding."""
    begin = model.spelled_at[ids]
    sizes = model.spelled_at[ids + 1] - begin
    data = model.spelled[ranges(begin, sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[at]
    marks = ends[:-1][np.diff(ends) > 0]  # the space before each text
    return np.delete(data, marks), ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])


def encoded(docs: DataFrame, model_file: str) -> tuple[Column, Column]:
    """Column functions over ``docs``: piece ids of its ``text``, and the text of its ``ids``.

    The model is read where the job is started and sent to the tasks (about 1 MB).
    Null and empty texts have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_model(model_file))

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        data, offsets = textbytes.flat(texts)
        parts = [shared.value.encoder(some, at) for _, _, some, at in textbytes.chunks(data, offsets)]
        sizes = np.concatenate([np.diff(at) for _, at in parts]) if parts else np.empty(0, np.int64)
        ids = np.concatenate([i for i, _ in parts]) if parts else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids)

    @F.arrow_udf("string")
    def to_text(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([]) if ids.null_count else ids
        at = ids.offsets.to_numpy().astype(np.int64)
        parts = [decode(shared.value, *some) for _, _, *some in textbytes.chunks(ids.values.to_numpy()[at[0] : at[-1]], at - at[0])]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts]) if parts else np.empty(0, np.int64)
        data = np.concatenate([text for text, _ in parts]) if parts else np.empty(0, np.uint8)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(data))

    return to_ids, to_text


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, the pieces of ``text``, in place of any column of that name."""
    to_ids, _ = encoded(docs, model_file)
    return docs.withColumn("ids", to_ids("text"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of all ``documents``, and whether decoding them gives the text back."""
    docs = documents(spark, root).select("doc_id", "text")
    to_ids, to_text = encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = docs.withColumn("ids", to_ids("text"))
    same = to_text("ids") == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", same.alias("round_trip"))
