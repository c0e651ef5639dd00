"""Link near duplicates by b-bit MinHash and confirm the links on full shingle sets.

1. Every text becomes its number of word shingles, a hash of the set, MinHash
   minima hashed in bands, and a signature of the low bits of all minima.
   Texts with the same set go on as one.
2. Texts that agree in a band are candidates.  Each is tied to the smallest of its
   band's bucket only, which is enough to bring all candidates together in one cluster.
3. Within a cluster, signatures are compared by counting equal bits; the estimate is
   corrected for chance agreement.  Pairs that may be similar enough are
   confirmed on their full sets.

A large cluster is dealt into blocks, each with some texts of the whole cluster.  That
mostly connects it, with every text moved once.  Where parts stay apart, signatures
alone meet across blocks, and a text goes only where a similar one of another part is.
No task holds more than two blocks.  A pair is only looked at while its ends are not
yet known to be connected, and at most one link per text leaves a task, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.components import connected
from tminus.llm.staging import documents, staged

#: 32 bands of 6 minima: texts with a similarity of 0.85 share none once in four million pairs, of 0.8 once in 15,000.
BANDS, ROWS = 32, 6
#: Low bits of each minimum that a signature keeps.
BITS = 4
#: Estimates this far below the threshold are still confirmed: over five standard deviations.
SLACK = 0.14
#: About how many texts, and shingles in them, a block of a large cluster has.
BLOCK_TEXTS, BLOCK_SHINGLES = 4096, 4_000_000
#: Texts of a large cluster, on average, that all of its blocks are held against.
PIVOTS = 16

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)

SKETCH = "struct<n_shingles: long, same: binary, bands: array<long>, signature: binary>"


def sketches(texts: pa.Array, size: int) -> pa.Array:
    """Number of distinct shingles, hash of the set, bands and signature of each text; nulls if it has no words."""
    data, offsets = textbytes.flat(texts)
    counts, same, bands, signatures = [], [], [], []
    for _, _, some, at in textbytes.chunks(data, offsets):
        hashes, first = _shingles(some, at, size)
        full = np.flatnonzero(np.diff(first))
        n = np.zeros(len(at) - 1, np.int64)
        own = [None] * len(n)
        for k in full.tolist():
            distinct = np.unique(hashes[first[k] : first[k + 1]])
            n[k] = len(distinct)
            own[k] = np.array([distinct.sum(), textbytes.mix(distinct + np.uint64(1)).sum()]).tobytes()
        counts.append(n)
        same += own
        least = np.empty((len(full), BANDS * ROWS), np.uint32)
        short = hashes.astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            least[:, k] = np.minimum.reduceat(short * factor + shift, first[full]) if len(full) else 0
        keys = np.zeros((len(full), BANDS), np.uint64)
        for k in range(ROWS):
            keys = textbytes.mix(keys + least[:, k::ROWS].astype(np.uint64) + np.uint64(k + 1))
        planes = [np.packbits((least >> np.uint32(b)) & np.uint32(1), axis=1) for b in range(BITS)]
        lines = np.hstack(planes)
        rows = {k: j for j, k in enumerate(full.tolist())}
        bands += [keys[rows[k]].astype(np.int64) if k in rows else None for k in range(len(n))]
        signatures += [lines[rows[k]].tobytes() if k in rows else None for k in range(len(n))]
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(same, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
        ],
        names=["n_shingles", "same", "bands", "signature"],
    )


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, word = textbytes.words(data, offsets)
    return textbytes.shingles(textbytes.span_hashes(data, starts, ends, folded=True), word, size)


def estimates(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others, from equal low bits, less what agrees by chance."""
    differ = np.bitwise_or.reduce((others ^ signature).reshape(len(others), BITS, BANDS * ROWS // 64), axis=1)
    agree = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / (BANDS * ROWS)
    chance = 0.5**BITS
    return (agree - chance) / (1 - chance)


def possible(guess: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Which sets may overlap enough with one of ``size`` shingles, by estimate and by size."""
    return (guess >= percent / 100 - SLACK) & (percent * np.maximum(sizes, size) <= 100 * np.minimum(sizes, size))


def partners(signatures: np.ndarray, sizes: np.ndarray, parts: np.ndarray, asking: np.ndarray, percent: int) -> np.ndarray:
    """Whether each text may be linked with one of another part, where one of the two is ``asking``."""
    found = np.zeros(len(sizes), bool)
    for k in np.flatnonzero(asking).tolist():
        near = possible(estimates(signatures[k], signatures), sizes, sizes[k], percent) & (parts != parts[k])
        found |= near
        found[k] |= near.any()
    return found


def links_within(
    ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that connect the same texts as all confirmed pairs do; those of one of ``parts`` are connected already.

    A text is held against all that it is not yet connected with.  That is done for every
    text outside the largest component, so of any two unconnected texts one has met the other.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    group = np.unique(ids if parts is None else parts, return_inverse=True)[1]
    members: dict[int, list[int]] = {}
    for k, g in enumerate(group.tolist()):
        members.setdefault(g, []).append(k)
    largest = max(members, key=lambda g: len(members[g]), default=0)
    done, links = np.zeros(n, bool), []
    while len(todo := np.flatnonzero(~done & (group != largest))):
        for k in todo.tolist():
            if group[k] == largest:
                continue
            done[k] = True
            apart = np.flatnonzero(group != group[k])
            guess = estimates(signatures[k], signatures[apart])
            near = np.flatnonzero(possible(guess, sizes[apart], sizes[k], percent))
            for j in apart[near[np.argsort(-guess[near], kind="stable")]].tolist():
                if group[j] == group[k]:
                    continue
                at = np.minimum(np.searchsorted(sets[k], sets[j]), sizes[k] - 1)
                both = int((sets[k][at] == sets[j]).sum())
                if 100 * both < percent * (sizes[k] + sizes[j] - both):
                    continue
                links.append((int(ids[k]), int(ids[j])))
                into, out = sorted((int(group[k]), int(group[j])), key=lambda g: -len(members[g]))
                moved = members.pop(out)
                group[moved] = into
                members[into] += moved
                if largest == out or len(members[into]) > len(members[largest]):
                    largest = into
    return links


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(table), -1)


def _confirm(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        data, offsets = textbytes.flat(table["text"])
        sets = []
        for _, _, some, at in textbytes.chunks(data, offsets):
            hashes, first = _shingles(some, at, size)
            sets += [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        found = links_within(table["doc_id"].to_numpy(), _signatures(table), sets, percent, table["part"].to_numpy())
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _meet(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sizes, parts, asking = (table[c].to_numpy() for c in ("n_shingles", "part", "asking"))
        found = np.flatnonzero(partners(_signatures(table), sizes, parts, asking, percent))
        once = found[np.unique(table["doc_id"].to_numpy()[found], return_index=True)[1]]
        return table.take(pa.array(once)).select(["root", "i", "j", "doc_id", "part", "signature"])

    return run


def group_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The component of near duplicates of each row of ``docs`` (``doc_id``, ``text``).

    Words are compared with A-Z in lower case.  Two texts are linked if their sets of ``shingle``-word
    shingles overlap by ``percent`` of their union or more.  A text with fewer words has them all as its one
    shingle; one without words, or null, has none and is linked with nothing.  ``component_id`` is the
    smallest id that can be reached over links; ``kept`` marks the row with that id.  Rows with the same id
    should be copies of each other.  A row without an id is linked with nothing: it has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = F.arrow_udf(lambda texts: sketches(texts, shingle), SKETCH)
    every = staged(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "near-duplicates")
    rows, docs = every.where("doc_id is not null"), docs.where("doc_id is not null")
    same = staged(rows.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id")), "near-duplicates")
    firsts = rows.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    firsts = staged(firsts.select("doc_id", "n_shingles", "bands", "signature"), "near-duplicates")

    entries = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = entries.groupBy("band", "key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    ties = entries.join(buckets, ["band", "key"]).select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    clusters = connected(ties, "near-duplicates")
    clusters = staged(clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()), "near-duplicates")

    links = confirmed_links(docs, firsts, clusters, shingle, percent)
    components = connected(links, "near-duplicates")
    found = same.join(components, F.col("first_id") == F.col("node"), "left")
    found = found.select("same", F.coalesce("root", "first_id").alias("component_id"))
    worded = rows.where("same is not null").join(found, "same").select("doc_id", "n_shingles", "component_id")
    bare = every.where("same is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return worded.unionByName(bare).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def blocks() -> Column:
    """Number of blocks for the texts that are counted."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def confirmed_links(docs: DataFrame, firsts: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that hold on full sets and connect the texts of each cluster as all such links do."""
    members = clusters.select(F.col("node").alias("doc_id"), "root").join(firsts.drop("bands"), "doc_id")
    sizes = members.groupBy("root").agg(blocks().alias("blocks"), F.count("*").alias("texts"))
    members = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    members = staged(members, "near-duplicates")

    pivots = members.where((F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), "texts") < PIVOTS))
    pivots = pivots.withColumn("own", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = members.unionByName(pivots.where("block <> own").drop("own")).withColumn("part", F.col("doc_id"))
    texts = dealt.select("doc_id", "root", "block", "part", "signature").join(docs, "doc_id")
    links = texts.groupBy("root", "block").applyInArrow(_confirm(shingle, percent), "a long, b long")
    links = staged(links, "near-duplicates")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    return links.unionByName(links_across(docs, large, links, shingle, percent))


def links_across(docs: DataFrame, large: DataFrame, links: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between parts of large clusters that ``links`` leave apart.

    Of two parts, one is not its cluster's largest.  The texts of such parts are dealt into blocks of
    their own, and each of these meets every block of the cluster.
    """
    parts = connected(links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi"), "near-duplicates")
    large = large.join(parts.select(F.col("node").alias("doc_id"), F.col("root").alias("part")), "doc_id", "left")
    large = large.withColumn("part", F.coalesce("part", "doc_id"))
    main = large.groupBy("root", "part").agg(F.count("*").alias("n"))
    main = main.groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"))
    large = large.join(main.where("parts > 1"), "root").withColumn("asking", F.col("part") != F.col("main"))
    large = staged(large, "near-duplicates")

    askers = large.where("asking").groupBy("root").agg(blocks().alias("own"))
    large = large.join(askers, "root")
    asking = large.where("asking").withColumn("i", F.pmod(F.xxhash64("doc_id", F.lit(2)), "own").cast("int"))
    asking = asking.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = large.withColumn("asking", F.lit(False)).withColumn("j", F.col("block"))
    asked = asked.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    columns = ["root", "i", "j", "doc_id", "part", "n_shingles", "signature", "asking"]
    met = asking.select(columns).unionByName(asked.select(columns)).groupBy("root", "i", "j").applyInArrow(
        _meet(percent), "root long, i int, j int, doc_id long, part long, signature binary"
    )
    texts = staged(met, "near-duplicates").join(docs, "doc_id")
    return texts.groupBy("root", "i", "j").applyInArrow(_confirm(shingle, percent), "a long, b long")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` whose sets of 3-word shingles overlap by 85% or more."""
    return group_near_copies(documents(spark, root), shingle=3, percent=85)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component of near duplicates: five-word shingles, 80% overlap."""
    dropped = group_near_copies(docs).where("not kept").select(F.col("doc_id").alias("_of"))
    return docs.join(dropped, F.col("doc_id") == F.col("_of"), "left_anti")
