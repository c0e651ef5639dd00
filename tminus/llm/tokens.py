"""Count the tokens of every document with a two-tier table of word lengths.

Token counts add up over words between white space.  The frequent words of the
corpus and their lengths in tokens are sent to every task as one compact hash
table; the rest are encoded once per worker and remembered.  No word
is shuffled with its document; each task only reports its most frequent words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.staging import documents

#: Words in the shared table; each takes 12 bytes.
FREQUENT_WORDS = 1 << 16
#: Bytes of a word in the shared table, at most; longer ones are left to the workers.
FREQUENT_BYTES = 256
#: Words that a worker remembers, at most, before it starts anew.
REMEMBERED_WORDS = 1 << 20


class WordLengths:
    """Lengths in tokens by word hash: a sorted array to look up, grown in sorted steps."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.lengths = hashes[order], lengths[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The length of each word, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.lengths[at].astype(np.int64), -1)

    def with_more(self, hashes: np.ndarray, lengths: np.ndarray) -> WordLengths:
        if len(self.hashes) + len(hashes) > REMEMBERED_WORDS:
            return WordLengths(hashes, lengths)
        return WordLengths(np.concatenate([self.hashes, hashes]), np.concatenate([self.lengths, lengths]))


_loaded: dict[int, tuple] = {}


def tokenizer(file: bytes):
    """The tokenizer that a .json file describes, loaded once per process."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    held = _loaded.get(hash(file))
    if held is None:
        model = Tokenizer.from_buffer(file)
        model.no_truncation()
        model.no_padding()
        specials = [t.content for t in model.get_added_tokens_decoder().values()]
        held = _loaded[hash(file)] = (model, specials)
    return held


def encoded_lengths(file: bytes, texts: list[str]) -> np.ndarray:
    """Tokens of each text as the library counts them, without begin and end tokens."""
    model, _ = tokenizer(file)
    found = model.encode_batch_fast(texts, add_special_tokens=False) if texts else []
    return np.array([len(x) for x in found], np.int64)


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of up to ``FREQUENT_BYTES`` in all texts, by the most frequent ``limit`` of each task."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, samples = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, object)
        for batch in batches:
            data, offsets = textbytes.flat(batch.column(0))
            for _, _, some, at in textbytes.chunks(data, offsets):
                starts, ends, _ = textbytes.words(some, at)
                short = ends - starts <= FREQUENT_BYTES
                starts, ends = starts[short], ends[short]
                seen, first, n = np.unique(textbytes.span_hashes(some, starts, ends), return_index=True, return_counts=True)
                many = n > 1
                seen, first, n = seen[many], first[many], n[many]
                texts = np.array([some[a:b].tobytes() for a, b in zip(starts[first], ends[first])] + [None], object)[:-1]
                hashes, first, place = np.unique(np.concatenate([hashes, seen]), return_index=True, return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
                samples = np.concatenate([samples, texts])[first]
                if len(hashes) > 4 * limit:
                    top = np.sort(np.argpartition(-counts, 2 * limit)[: 2 * limit])
                    hashes, counts, samples = hashes[top], counts[top], samples[top]
        top = np.argsort(-counts, kind="stable")[:limit]
        yield pa.RecordBatch.from_arrays(
            [pa.array(samples[top].tolist(), pa.binary()), pa.array(counts[top])], names=["word", "times"]
        )

    told = docs.select("text").mapInArrow(tally, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = told.orderBy(F.desc("times"), "word").limit(limit).select("word").collect()
    return [bytes(r.word).decode("utf-8", "replace") for r in top]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    ``docs`` has ``doc_id`` and ``text``; null counts as empty, with no tokens.
    ``tokenizer_file`` is a .json file of the tokenizers library whose tokens never
    span white space.  It is read where the job is started and sent to the tasks.
    Texts that hold a special token's string are encoded whole, by the library's own rules.
    """
    with open(tokenizer_file, "rb") as held:
        file = held.read()
    common = frequent_words(docs)
    data, offsets = textbytes.flat(pa.array(common, pa.large_string()))
    table = WordLengths(textbytes.span_hashes(data, offsets[:-1], offsets[1:]), encoded_lengths(file, common).astype(np.int32))
    shared = docs.sparkSession.sparkContext.broadcast((file, table))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        file, table = shared.value
        _, specials = tokenizer(file)
        data, offsets = textbytes.flat(texts)
        out = np.zeros(len(texts), np.int64)
        own = _remembered.setdefault(hash(file), WordLengths(np.empty(0, np.uint64), np.empty(0, np.int64)))
        for first, end, some, at in textbytes.chunks(data, offsets):
            starts, ends, word = textbytes.words(some, at)
            hashes = textbytes.span_hashes(some, starts, ends)
            lengths = table.find(hashes)
            left = np.flatnonzero(lengths < 0)
            lengths[left] = own.find(hashes[left])
            left = left[lengths[left] < 0]
            new, sample, place = np.unique(hashes[left], return_index=True, return_inverse=True)
            sample = left[sample]
            texts_ = [some[a:b].tobytes().decode() for a, b in zip(starts[sample], ends[sample])]
            found = encoded_lengths(file, texts_)
            lengths[left] = found[place]
            if len(new):
                own = own.with_more(new, found)
            total = np.zeros(len(lengths) + 1, np.int64)
            np.cumsum(lengths, out=total[1:])
            out[first:end] = total[word[1:]] - total[word[:-1]]
            whole = some.tobytes()
            if any(s.encode() in whole for s in specials):
                for k in range(end - first):
                    text = whole[at[k] : at[k + 1]].decode()
                    if any(s in text for s in specials):
                        out[first + k] = encoded_lengths(file, [text])[0]
        _remembered[hash(file)] = own
        return pa.array(out)

    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


_remembered: dict[int, WordLengths] = {}


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all ``documents`` by the word-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return token_counts(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
