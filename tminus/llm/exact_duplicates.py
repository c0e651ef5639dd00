"""Find documents whose texts are the same but for the case of A-Z.

Texts are reduced to 48-bit fingerprints.  A block of documents sends each
owner of a fingerprint range its sorted, distinct fingerprints as Golomb-coded
gaps, and gets back one bit for each: seen in another block or not.  Only the
texts of these suspects are then compared byte by byte, which also clears
chance matches of fingerprints.

The suspects' hashes go to every task as a bitmap of bounded size, so that other
texts are left out where they are read.  A text copied into a third of all rows is sent
once per block, and is compared after each task has reduced its copies to one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.staging import documents, staged

FINGERPRINT_BITS = 48
#: Documents in a block, at most; a block's ids and hashes are held in memory.
BLOCK_ROWS = 1 << 17
#: Bits of the suspects' bitmap for each of them, and its largest size as a power of two (64 MB).
#: With more suspects than fit, more of the other texts are compared too, with the same result.
BITS_EACH, MOST_BITS = 16, 29
#: Bits of the bitmap that one task makes, as a power of two.
STRETCH_BITS = 22

DIGESTS = "doc_id long, digest binary, block long, owner int, rank int, repeated boolean, n int, gaps binary"


def golomb(values: np.ndarray) -> bytes:
    """Ascending distinct integers as Golomb-Rice coded gaps.

    One byte has the number of low bits.  The low bits of all gaps come next, then for each
    gap as many zeros as its high part says, and a one.
    """
    gaps = np.diff(values, prepend=np.int64(-1)) - 1
    low = int(max(np.log2(max(gaps.mean(), 1)), 0))
    ones = np.cumsum((gaps >> low) + 1) - 1
    high = np.zeros(ones[-1] + 1, np.uint8)
    high[ones] = 1
    lows = (gaps[:, None] >> np.arange(low)) & 1
    return bytes([low]) + np.packbits(np.concatenate([lows.astype(np.uint8).ravel(), high])).tobytes()


def ungolomb(coded: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`golomb` coded."""
    low, bits = coded[0], np.unpackbits(np.frombuffer(coded, np.uint8, offset=1))
    high = np.diff(np.flatnonzero(bits[n * low :]), prepend=-1) - 1
    lows = bits[: n * low].reshape(n, low).astype(np.int64) @ (np.int64(1) << np.arange(low))
    return np.cumsum((high << low) + lows + 1) - 1


def digests(texts: pa.Array) -> list[bytes]:
    """SHA-256 of each text with A-Z in lower case; null counts as empty."""
    data, offsets = textbytes.flat(texts)
    out: list[bytes] = []
    for _, _, some, at in textbytes.chunks(data, offsets):
        held = memoryview(textbytes.fold(some))
        out += [hashlib.sha256(held[a:b]).digest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return out


def heads(of: list[bytes], bits: int) -> np.ndarray:
    """The first ``bits`` bits of each digest."""
    return (np.frombuffer(b"".join(d[:8] for d in of), ">u8") >> np.uint64(64 - bits)).astype(np.int64)


def _blocks(owner_bits: int):
    """For each block of a partition: its documents' digests, and the coded fingerprints for each owner."""

    def close(part: int, number: int, ids: list, held: list) -> Iterator[pa.RecordBatch]:
        block = part << 24 | number
        distinct, place, times = np.unique(heads(held, FINGERPRINT_BITS), return_inverse=True, return_counts=True)
        owners = distinct >> (FINGERPRINT_BITS - owner_bits)
        own, first, n = np.unique(owners, return_index=True, return_counts=True)
        rank = np.arange(len(distinct)) - np.repeat(first, n)
        yield _batch(
            doc_id=pa.array(ids, pa.int64()), digest=pa.array(held, pa.binary()),
            block=pa.array(np.full(len(ids), block)), owner=pa.array(owners[place].astype(np.int32)),
            rank=pa.array(rank[place].astype(np.int32)), repeated=pa.array(times[place] > 1),
        )
        gaps = [golomb(distinct[a : a + k]) for a, k in zip(first, n)]
        yield _batch(
            block=pa.array(np.full(len(own), block)), owner=pa.array(own.astype(np.int32)),
            n=pa.array(n.astype(np.int32)), gaps=pa.array(gaps, pa.binary()),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, held = TaskContext.get().partitionId(), 0, [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            held += digests(batch.column("text"))
            if len(ids) >= BLOCK_ROWS:
                yield from close(part, number, ids, held)
                number, ids, held = number + 1, [], []
        if ids:
            yield from close(part, number, ids, held)

    return run


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.binary()), ("block", pa.int64()), ("owner", pa.int32()),
     ("rank", pa.int32()), ("repeated", pa.bool_()), ("n", pa.int32()), ("gaps", pa.binary())]
)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [columns.get(f.name, pa.nulls(rows, f.type)) for f in _SCHEMA], schema=_SCHEMA
    )


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """An owner's reply to each block: a bit for each fingerprint sent, set if another block sent it too."""
    values = [ungolomb(g, n) for g, n in zip(sent["gaps"], sent["n"])]
    _, place, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared, out, at = times[place] > 1, [], 0
    for block, owner, n in zip(sent["block"], sent["owner"], sent["n"]):
        bits = shared[at : at + n]
        at += n
        if bits.any():
            bits = np.pad(bits, (0, -n % 64))
            out.append((block, owner, np.packbits(bits, bitorder="little").view(np.int64)))
    return pd.DataFrame(out, columns=["block", "owner", "bits"])


def bitmap(suspects: DataFrame, most_bits: int = MOST_BITS) -> tuple[int, dict[int, bytes]]:
    """A bit for each value of the first bits of a digest, set if a suspect has it.

    Returned are the number of those first bits, and the bitmap in stretches by number; stretches without a suspect are left out.
    """
    bits = min(max((BITS_EACH * suspects.count()).bit_length(), 16), most_bits)
    head = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    places = suspects.select(F.shiftright(head, 56 - bits).alias("place")).distinct()
    stretch = min(bits, STRETCH_BITS)

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << stretch, np.uint8)
        flags[part["place"].to_numpy() & ((1 << stretch) - 1)] = 1
        return pd.DataFrame({"number": part["number"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})

    filled = places.withColumn("number", F.shiftright("place", stretch)).groupBy("number").applyInPandas(fill, "number long, flags binary")
    return bits, {r.number: bytes(r.flags) for r in filled.collect()}


def texts_like(docs: DataFrame, suspects: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` whose texts may be among the ``suspects`` (``digest``), and few others."""
    bits, stretches = bitmap(suspects, most_bits)
    stretch = min(bits, STRETCH_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(stretches)

    @F.arrow_udf("boolean")
    def listed(texts: pa.Array) -> pa.Array:
        places, out = heads(digests(texts), bits), np.zeros(len(texts), bool)
        for number in np.unique(places >> stretch).tolist():
            if number in shared.value:
                flags = np.frombuffer(shared.value[number], np.uint8)
                own = np.flatnonzero(places >> stretch == number)
                at = places[own] & ((1 << stretch) - 1)
                out[own] = flags[at >> 3] >> (7 - (at & 7)) & 1
        return pa.array(out)

    return docs.where(listed("text"))


def normalised(text: Column) -> Column:
    """The text as compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the group of equal texts it belongs to.

    ``keep_id`` is the largest id of the group, ``group_size`` its rows, ``kept``
    whether the row stays, ``text_sha256`` the hash of the normalised text.  Null
    texts count as empty, and empty texts are equal.  Rows that share an id
    stay or go together; a row without an id stays only if its whole group has none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = min(max((tasks - 1).bit_length(), 4), 12)
    sent = staged(docs.mapInArrow(_blocks(owner_bits), DIGESTS), "exact-duplicates")
    replies = (
        sent.where("gaps is not null").select("block", "owner", "n", "gaps")
        .groupBy("owner").applyInPandas(_answer, "block long, owner int, bits array<long>")
    )
    rows = sent.where("digest is not null").join(replies, ["block", "owner"], "left")
    shared = F.getbit(F.get("bits", F.floor(F.col("rank") / 64).cast("int")), F.col("rank") % 64) == 1
    rows = staged(
        rows.select("doc_id", "digest", (F.col("repeated") | F.coalesce(shared, F.lit(False))).alias("suspect")),
        "exact-duplicates",
    )

    suspects = rows.where("suspect")
    groups = (
        texts_like(docs, suspects)
        .groupBy(normalised(F.col("text")).alias("same"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2("same", 256)).alias("digest"), "keep_id", "group_size")
    )
    single = rows.where("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return (
        suspects.join(groups, "digest").select(*single.columns).unionByName(single)
        .select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every row of ``documents``, and the row that stays."""
    return group_copies(documents(spark, root))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    dropped = group_copies(docs).where("not kept").select(F.col("doc_id").alias("_of"))
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_of")), "left_anti")
