"""A quality classifier learnt from trusted good texts and unlabelled ones.

Good texts can be had; a fair sample of bad ones cannot.  So the model is fitted
to positives and unlabelled texts by the non-negative unbiased risk (Kiryo et
al., 2017): what the unlabelled texts lose as negatives, less what the
positives among them account for by the estimated class prior, never below zero.

A text is described by how its bytes follow each other, by class, and by
how much its words repeat.  Fitting takes a bounded sample; every text is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.staging import documents

#: Byte classes: characters of each; then control bytes, first and later bytes of longer characters.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:?'\"-()", "!", "|", "#*$%&<>"]
KINDS = len(CLASSES) + 3

_CLASS = np.full(256, len(CLASSES), np.int64)
for _k, _chars in enumerate(CLASSES):
    _CLASS[np.frombuffer(_chars.encode(), np.uint8)] = _k
_CLASS[0x80:0xC0], _CLASS[0xC0:] = KINDS - 1, KINDS - 2

FEATURES = KINDS * KINDS + 4


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of each text, one row each; an empty text has zeros."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    kind = _CLASS[data]
    inside = row[1:] == row[:-1]
    pairs = ((row[1:] * KINDS + kind[:-1]) * KINDS + kind[1:])[inside]
    out = np.zeros((rows, FEATURES), np.float32)
    out[:, : KINDS * KINDS] = np.bincount(pairs, minlength=rows * KINDS * KINDS).reshape(rows, -1)
    out[:, : KINDS * KINDS] = np.sqrt(out[:, : KINDS * KINDS] / np.maximum(size, 1)[:, None])

    starts, ends, word = textbytes.words(data, offsets)
    hashes = textbytes.span_hashes(data, starts, ends, folded=True)
    row, n = np.repeat(np.arange(rows), np.diff(word)), np.maximum(np.diff(word), 1)
    same = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    out[:, -4] = np.bincount(row[1:][same], minlength=rows) / n
    triples, at = textbytes.shingles(hashes, word, 3)
    of = np.repeat(np.arange(rows), np.diff(at))
    _, first = np.unique(textbytes.mix(triples + of.astype(np.uint64)), return_index=True)
    out[:, -3] = 1 - np.bincount(of[first], minlength=rows) / np.maximum(np.diff(at), 1)
    out[:, -2] = np.log1p(np.bincount(row, ends - starts, minlength=rows) / n)
    out[:, -1] = np.log1p(size) / 10
    return out


class Classifier:
    """Logistic scores of standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, bias: float):
        self.mean, self.scale, self.weights, self.bias = mean, scale, weights, bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        value = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03, decay: float = 1e-3) -> Classifier:
    """Minimise the non-negative risk by gradient steps over the whole sample; the same input gives the same model."""
    mean = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 1e-2)
    p = np.hstack([(positive - mean) / scale, np.ones((len(positive), 1))]).astype(np.float32)
    u = np.hstack([(unlabelled - mean) / scale, np.ones((len(unlabelled), 1))]).astype(np.float32)
    w, first, second = (np.zeros(p.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        # Logistic losses: -log(score) as a positive, -log(1 - score) as a negative.
        as_negative = -np.log(1 - at_u + 1e-9).mean() + prior * np.log(1 - at_p + 1e-9).mean()
        negative = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        gradient = -negative if as_negative < 0 else prior * ((at_p - 1) @ p) / len(p) + negative
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Classifier(mean, scale, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a third, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Classifier | None:
    """Fit to the documents that are not held out; None if none of them is labelled good.

    ``sample`` bounds both the positives and the unlabelled texts used; they are the
    documents whose ids hash lowest.  The class prior is the share of good ones among the labelled.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not prior:
        return None
    order = F.xxhash64("doc_id")
    good = known.where("quality = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(sample)
    some = docs.where(~held_out(F.col("doc_id"))).select("doc_id").distinct().orderBy(order, "doc_id").limit(sample)
    chosen = good.withColumn("good", F.lit(1)).unionByName(some.withColumn("good", F.lit(0)))
    features = F.arrow_udf(_features, "array<float>")
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "doc_id", features("text").alias("x"))
    table = table.groupBy("good", "doc_id").agg(F.max("x").alias("x")).toArrow()  # one row, however often an id is repeated
    table = table.sort_by([("good", "ascending"), ("doc_id", "ascending")])
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    is_good = table["good"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return None
    return fit(x[is_good], x[~is_good], min(float(prior), 0.99))


def _features(texts: pa.Array) -> pa.Array:
    data, offsets = textbytes.flat(texts)
    parts = [describe(some, at).ravel() for _, _, some, at in textbytes.chunks(data, offsets)]
    flat = np.concatenate(parts) if parts else np.empty(0, np.float32)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, FEATURES, dtype=np.int32), flat)


def scored(docs: DataFrame, model: Classifier | None) -> Column:
    """The score of the ``text`` of ``docs``, from 0 to 1; 0.5 for all without a model. Null counts as empty."""
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = textbytes.flat(texts)
        parts = [shared.value.scores(describe(some, at)) for _, _, some, at in textbytes.chunks(data, offsets)]
        return pa.array(np.concatenate(parts).astype(np.float64) if parts else np.empty(0))

    return score("text")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all ``documents``, by a model fitted to two thirds of the ids."""
    docs = documents(spark, root)
    model = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scored(docs, model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more."""
    return docs.where(scored(docs, learn(docs, labels)) >= 0.5)
