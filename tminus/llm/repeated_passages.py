"""Remove passages that occur more than once anywhere in a corpus, by suffix arrays.

A window of ``WINDOW`` bytes is repeated if the same bytes also start elsewhere.  To find
that out without one suffix array over everything:

1. Each window is marked by its rarest-looking part: the smallest hash of any ``GRAM`` bytes in
   it.  Equal windows have equal marks, and neighbours mostly share theirs, so a text becomes a few
   stretches of windows.  Marks that occur once in the corpus are done with.
2. The bytes under the other stretches go to shards by mark, each distinct string once with
   the number of its occurrences.
3. Each shard sorts its suffixes by induced sorting; windows that share their full length with a
   neighbour in that order are repeated.
4. The repeated windows go back to their documents, which are cut and hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.staging import documents, staged
from tminus.llm.suffix_array import common_prefixes, suffix_array

WINDOW = 400
GRAM = 32
#: Bytes of distinct strings that a shard has on average.
SHARD_BYTES = 1 << 20


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes; ``size`` is a power of two."""
    hashes, factor, length = textbytes._VALUES[data], textbytes._BASE, 1
    while length < size:
        hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    return textbytes.mix(hashes)


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of every ``size`` neighbours."""
    length = 1
    while 2 * length <= size:
        values, length = pick(values[:-length], values[length:]), 2 * length
    rest = size - length
    return pick(values[:-rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, mark and weight of each stretch of windows with the same mark.

    The weight is 2 if the mark's bytes stand there more than once, so that windows of one stretch may be equal.
    """
    grams = gram_hashes(data, gram)
    reach = window - gram + 1
    least = sliding(np.minimum, grams, reach)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    marks = least[start]
    # Places that are the smallest of some window: no window with them has a smaller one.
    wide = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
    chosen = np.flatnonzero(sliding(np.maximum, wide, reach) == grams)
    twice = grams[chosen[1:]][(grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= reach)]
    return start, np.diff(np.append(start, len(least))), marks, 1 + np.isin(marks, twice)


def _marks(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textbytes.flat(batch.column("text"))
            long = np.flatnonzero(np.diff(offsets) >= window)
            found = [stretches(data[offsets[k] : offsets[k + 1]], window, gram) for k in long.tolist()]
            if found:
                start, size, marks, weight = (np.concatenate(x) for x in zip(*found))
                owner = np.repeat(long, [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(owner)), pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(marks.view(np.int64)), pa.array(weight, pa.int32())],
                    names=["doc", "start", "size", "mark", "weight"],
                )

    return run


DOC = "doc struct<id: long, text: long>"
STRINGS = f"{DOC}, start int, mark long, string binary, times int, piece binary"


def _cut(window: int):
    """Occurrences of strings, and each distinct string of a batch once with its bytes and number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, list] = {}
            rows, starts, marks, strings = [], [], [], []
            texts = batch.column("text")
            for k, spans in enumerate(batch.column("spans").to_pylist()):
                text = texts[k].as_buffer()
                for span in spans:
                    piece = bytes(text[span["start"] : span["start"] + span["size"] + window - 1])
                    name = hashlib.blake2b(piece, digest_size=16).digest()
                    rows.append(k), starts.append(span["start"]), marks.append(span["mark"]), strings.append(name)
                    if name in seen:
                        seen[name][1] += 1
                    else:
                        seen[name] = [span["mark"], 1, piece]
            n, m = len(rows), len(seen)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(rows + [None] * m, pa.int64())), pa.array(starts + [None] * m, pa.int32()),
                    pa.array(marks + [v[0] for v in seen.values()], pa.int64()), pa.array(strings + list(seen), pa.binary()),
                    pa.array([None] * n + [v[1] for v in seen.values()], pa.int32()),
                    pa.array([None] * n + [v[2] for v in seen.values()], pa.binary()),
                ],
                names=["doc", "start", "mark", "string", "times", "piece"],
            )

    return run


def _repeated(window: int):
    """For each string of a shard, the ranges of windows in it that are repeated."""

    def run(table: pa.Table) -> pa.Table:
        names, first, place = np.unique(np.array(table["string"].to_pylist(), "S16").view("V16"), return_index=True, return_inverse=True)
        times = np.bincount(place, table["times"].to_numpy())
        pieces = table["piece"].take(pa.array(first)).to_pylist()
        repeated = repeated_windows(pieces, times > 1, window)
        begins, ends, row = textbytes.runs(repeated[0], repeated[1])
        keys = [table["string"][int(k)].as_py() for k in first]
        owner = np.repeat(np.arange(len(pieces)), np.diff(row))
        at = repeated[1][owner]
        return pa.table({
            "string": pa.array([keys[k] for k in owner.tolist()], pa.binary()),
            "first": pa.array(begins - at, pa.int32()), "last": pa.array(ends - at - 1, pa.int32()),
        })

    return run


def repeated_windows(pieces: list[bytes], often: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the window at each byte of the pieces is repeated in them, and where each piece begins.

    ``often`` marks pieces that stand for several equal ones: all of their windows are repeated.
    """
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
    # A zero byte ends each piece, and every byte is raised by one, as no text has the byte 255.
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    order = suffix_array(text)
    shared, before = common_prefixes(text, order)
    long = np.flatnonzero(shared >= window)
    found = np.zeros(len(text), bool)
    found[long] = found[before[long]] = True
    size = np.diff(offsets)
    at = np.arange(offsets[-1]) + np.repeat(np.arange(len(pieces)), size)
    inside = np.arange(offsets[-1]) + window <= np.repeat(offsets[1:], size)
    return (found[at] | np.repeat(often, size)) & inside, offsets


def _clean(texts: pa.Array, spans: pa.Array, window: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Each text without its repeated windows, and the spans removed."""
    for text, found in zip(texts, spans):
        held, removed = bytes(text.as_buffer() or b"") if text.is_valid else b"", []
        for first, last in sorted((s["first"], s["last"]) for s in found.as_py() or []):
            if removed and first <= removed[-1][1]:
                removed[-1][1] = max(removed[-1][1], last + window)
            else:
                removed.append([first, last + window])
        edges = [0, *(e for span in removed for e in span), len(held)]
        yield b"".join(held[a:b] for a, b in zip(edges[::2], edges[1::2])), removed


def _identified(docs: DataFrame) -> DataFrame:
    """``text`` and ``doc``, which tells apart rows that share an id, or have none, by their texts."""
    doc = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"))
    return docs.select(doc.alias("doc"), "doc_id", "text")


def repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``doc`` and ``repeated``: ranges of starts of windows in its text that also start elsewhere.

    ``docs`` has ``doc`` and ``text`` as :func:`_identified` gives them.  Only documents that have some are returned.
    """
    docs = docs.where(F.octet_length("text") >= window).select("doc", "text")
    marks = docs.mapInArrow(_marks(window, gram), f"{DOC}, start int, size int, mark long, weight int")
    marks = staged(marks, "repeated-passages")
    common = marks.groupBy("mark").agg(F.sum("weight").alias("n")).where("n > 1").select("mark")
    spans = marks.join(common, "mark").groupBy("doc").agg(F.collect_list(F.struct("start", "size", "mark")).alias("spans"))
    strings = staged(docs.join(spans, "doc").mapInArrow(_cut(window), STRINGS), "repeated-passages")

    pieces = strings.where("piece is not null").select("mark", "string", "times", "piece")
    total = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("mark"), F.lit(1 + total // SHARD_BYTES))
    found = pieces.groupBy(shard.alias("shard")).applyInArrow(_repeated(window), "string binary, first int, last int")
    places = strings.where("piece is null").select("doc", "start", "string").join(found, "string")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return places.groupBy("doc").agg(F.collect_list(span).alias("repeated"))


def cut_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """What is left of every text of ``docs`` (``doc_id``, ``text``) without its repeated windows.

    Texts are UTF-8 bytes and null counts as empty.  Every byte under a repeated window goes, the first
    occurrence included; a cut may fall inside a character, so ``rest`` is binary.  ``removed`` has the
    spans taken out.  Each row is a document of its own, also where ids are null or repeated: a row that is
    there twice has all of its windows repeated.
    """

    @F.arrow_udf("struct<rest: binary, removed: array<struct<first: long, end: long>>>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest, removed = zip(*_clean(texts, spans, window)) if len(texts) else ((), ())
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        removed = [[{"first": a, "end": b} for a, b in spans] for spans in removed]
        return pa.StructArray.from_arrays([pa.array(rest, pa.binary()), pa.array(removed, kind)], names=["rest", "removed"])

    rows = _identified(docs)
    rows = rows.join(repeats(rows, window, gram), "doc", "left")
    return rows.select("doc_id", "text", clean("text", "repeated").alias("c")).select("doc_id", "text", "c.*")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of the ``documents`` is repeated, and the hash of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return cut_repeats(documents(spark, root)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
