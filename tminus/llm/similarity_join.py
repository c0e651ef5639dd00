"""Join texts whose sets of word n-grams overlap, exactly, by walking prefix trees of the sets.

1. Sets that overlap enough share some of their first n-grams, whatever order all n-grams are put in.  The first
   ones by hash are counted over all texts; of these, the rarest tie texts together as candidates.
2. Candidates that hang together are a cluster.  In a task, the sets of a cluster are stored in a prefix tree, most
   frequent n-grams first.  A set walks down the tree and counts what it shares with each beginning once for all sets that
   begin so.  A branch ends where the n-grams left on both sides cannot make up the overlap needed.

A large cluster mostly hangs together by chance, as similar texts need to share only few of their first n-grams.  Its
texts are tied once more by the rarest n-grams of their whole sets, of which similar texts share nearly all.  What stays
large is dealt into blocks that have some texts in common.  What these connect needs no more comparing;
only texts outside the largest group found are then held against all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.components import connected
from tminus.llm.staging import documents, staged

#: N-grams held by a task of a large cluster, about.
BLOCK_GRAMS = 1 << 19
#: One in so many texts of a block stands in all blocks of its cluster.
COMMON = 8
#: Candidates are broadcast to where the texts are up to so many rows (about 50 bytes each); more are shuffled, and the texts with them.
BROADCAST_ROWS = 1 << 19
#: Length of the shortest beginnings in a tree; each further level doubles it.
FIRST_LEVEL = 8

PROFILE = "struct<n_shingles: long, same: binary, head: array<long>, least_shared: int>"

_JOB = "similarity-join"


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-grams of each text, as sorted hashes."""
    data, offsets = textbytes.flat(texts)
    sets = []
    for _, _, some, at in textbytes.chunks(data, offsets):
        starts, ends, word = textbytes.words(some, at)
        hashes, first = textbytes.shingles(textbytes.span_hashes(some, starts, ends, folded=True), word, size)
        sets += [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    return sets


def head_size(n: int, percent: int) -> tuple[int, int]:
    """How many first n-grams of a set of ``n`` are looked at, and how many of them any similar set has among its own."""
    overlap = -(-percent * n // 100)
    return n - overlap + _shared(n, percent), _shared(overlap, percent)


def _shared(n: int, percent: int) -> int:
    overlap = -(-percent * n // 100)
    return min(1 + (n - overlap) // 2, overlap)


def profiles(texts: pa.Array, size: int, percent: int) -> pa.Array:
    """Size and digest of each text's set, its first n-grams by hash, and how many of these a similar set has too."""
    rows = []
    for grams in _sets(texts, size):
        if not len(grams):
            rows.append((0, None, None, None))
            continue
        head, least = head_size(len(grams), percent)
        same = np.array([grams.sum(), textbytes.mix(grams + np.uint64(1)).sum()]).tobytes()
        rows.append((len(grams), same, grams[:head].view(np.int64), least))
    columns = list(zip(*rows)) if rows else [()] * 4
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32()]
    return pa.StructArray.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_shingles", "same", "head", "least_shared"]
    )


class PrefixTree:
    """Sets stored by their beginnings, most frequent members first.

    Sets lie in order, so those with one beginning are neighbours.  The tree has a level for each of some lengths, which
    double; a node is a range of sets that are equal up to that length.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.names, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.rank = np.empty(len(count), np.int64)
        self.rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        edges = np.cumsum([len(s) for s in sets])[:-1]
        ordered = [np.sort(part) for part in np.split(self.rank[number], edges)]
        keys = [part.astype(">u4").tobytes() for part in ordered]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__))
        ordered = [ordered[k] for k in self.order]
        self.sizes = np.array([len(part) for part in ordered])
        self.begin = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.flat = np.concatenate(ordered)
        self.inside = np.zeros(len(count), bool)
        self._grow(ordered)

    def _grow(self, ordered: list[np.ndarray]) -> None:
        common = np.zeros(len(ordered), np.int64)
        for k in range(1, len(ordered)):
            a, b = ordered[k - 1], ordered[k]
            short = min(len(a), len(b))
            differ = a[:short] != b[:short]
            common[k] = differ.argmax() if differ.any() else short
        before = np.concatenate([[0], self.sizes[:-1]])
        self.levels, start, above, end = [], 0, np.zeros(1, np.int64), FIRST_LEVEL
        while True:
            equal = (common >= end) | ((common == self.sizes) & (common == before))
            equal[0] = False
            first = np.flatnonzero(~equal)
            stop = np.minimum(self.sizes[first], end)
            self.levels.append(
                {
                    "first": first, "from": self.begin[first] + np.minimum(self.sizes[first], start), "to": self.begin[first] + stop,
                    "left": np.maximum.reduceat(self.sizes, first) - stop, "least": np.minimum.reduceat(self.sizes, first),
                    # The nodes below each node of the level above.
                    "below": np.searchsorted(first, np.append(above, len(ordered))),
                }
            )
            if end >= self.sizes.max():
                return
            start, above, end = end, first, 2 * end

    def similar(self, grams: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the stored sets that overlap with ``grams`` by ``percent`` of the union or more."""
        at = np.minimum(np.searchsorted(self.names, grams), len(self.names) - 1)
        own, n = np.sort(self.rank[at[self.names[at] == grams]]), len(grams)
        self.inside[own] = True
        nodes, shared = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in self.levels:
            low, high = level["below"][nodes], level["below"][nodes + 1]
            nodes, shared = _ranges(low, high), np.repeat(shared, high - low)
            start, stop = level["from"][nodes], level["to"][nodes]
            hits = np.concatenate([[0], np.cumsum(self.inside[self.flat[_ranges(start, stop)]])])
            edge = np.concatenate([[0], np.cumsum(stop - start)])
            shared = shared + hits[edge[1:]] - hits[edge[:-1]]
            # What may still be shared: no more than is left of either set.
            ahead = len(own) - np.searchsorted(own, self.flat[stop - 1], side="right")
            most = shared + np.minimum(ahead, level["left"][nodes])
            able = (100 + percent) * most >= percent * (n + level["least"][nodes])
            nodes, shared = nodes[able], shared[able]
        self.inside[own] = False
        first = self.levels[-1]["first"]
        return self.order[_ranges(first[nodes], np.append(first, len(self.order))[nodes + 1])]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start to before its end, one range after the other."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


def connecting_links(sets: list[np.ndarray], group: np.ndarray, stored: np.ndarray, probes: np.ndarray, percent: int, main: int | None = None) -> list[tuple[int, int]]:
    """Links between sets that connect the same ``group`` numbers as all links of ``probes`` with ``stored`` sets do.

    Sets in the group ``main`` need not be looked up: whoever they are linked with is, if it is not in that group
    itself.  Without it, the largest group is taken, as it grows; then all sets must be both stored and probes.
    """
    group, held = group.copy(), np.flatnonzero(stored)
    tree, waiting, links = PrefixTree([sets[k] for k in held]), probes.copy(), []
    grows, main = main is None, -1 if main is None else main
    while len(todo := np.flatnonzero(waiting & (group != main))):
        for k in todo.tolist():
            if group[k] == main:
                continue
            waiting[k] = False
            found = held[tree.similar(sets[k], percent)]
            joined, one = np.unique(group[found], return_index=True)
            one = one[joined != group[k]]
            if len(one):
                links += [(k, int(j)) for j in found[one]]
                met = np.append(joined, group[k])
                group[np.isin(group, met)] = main if main in met else group[k]
                if grows:
                    main = int(np.bincount(group).argmax())
    return links


def _join(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets, ids = _sets(table["text"], size), table["doc_id"].to_numpy()
        names, group = np.unique(table["known"].to_numpy(), return_inverse=True)
        stored, probes = (np.array(table[c].to_pylist(), bool) for c in ("stored", "probe"))
        links = []
        if len(names) > 1 and stored.any():
            main = table["main"][0].as_py()
            # Where none of the main group is here, its number stands for nobody.
            at = None if main is None else int(np.searchsorted(names, main)) if main in names else len(names)
            links = connecting_links(sets, group, stored, probes, percent, at)
        a, b = (pa.array([int(ids[link[k]]) for link in links], pa.int64()) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return run


def _ties(profiled: DataFrame) -> DataFrame:
    """Texts tied to the first text with which they have one of their rarest first n-grams in common."""
    entries = profiled.select("doc_id", "least_shared", F.explode("head").alias("gram"))
    held = entries.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    shared = entries.join(held, "gram").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("held", "gram"))).alias("grams"), F.first("least_shared").alias("least_shared")
    )
    # N-grams of one text only come first in this order, and tie nothing.
    rarest = shared.where("size(grams) >= least_shared").select(
        "doc_id", F.explode(F.expr("slice(grams.gram, 1, size(grams) - least_shared + 1)")).alias("gram")
    )
    rarest = staged(rarest, _JOB)
    firsts = rarest.groupBy("gram").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return rarest.join(firsts, "gram").select(F.col("doc_id").alias("a"), "b")


def _clusters(ties: DataFrame, sizes: DataFrame) -> DataFrame:
    """The texts that hang together by ``ties``, with their ``root``, their number of n-grams and the ``blocks`` it takes to compare them."""
    found = connected(ties, _JOB)
    found = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    members = found.withColumnRenamed("node", "doc_id").join(sizes, "doc_id")
    blocks = members.groupBy("root").agg(_blocks("n_shingles").alias("blocks"))
    return staged(members.join(blocks, "root").select("doc_id", "root", "n_shingles", "blocks"), _JOB)


def _candidates(firsts: DataFrame, sizes: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Clusters outside of which no text is similar to one inside; large ones are taken apart by the whole sets of their texts."""
    members = _clusters(_ties(firsts), sizes)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return members
    grams = F.arrow_udf(lambda texts: pa.array([s.view(np.int64) for s in _sets(texts, shingle)], pa.list_(pa.int64())), "array<long>")
    overlap = F.expr(f"int(({percent} * n_shingles + 99) div 100)")
    whole = _with_texts(large.select("doc_id", overlap.alias("least_shared")), docs)
    # Written first: else the sets of all texts would be made, to find out which are empty.
    whole = staged(whole.select("doc_id", "least_shared", grams("text").alias("head")), _JOB)
    parts = _clusters(_ties(whole), sizes)
    return members.where("blocks = 1").unionByName(parts)


def _with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    rows = F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
    return docs.select("doc_id", "text").join(rows, "doc_id")


def _blocks(size: str) -> F.Column:
    return F.greatest(F.ceil(F.sum(size) / BLOCK_GRAMS), F.lit(1)).cast("int")


def _links(docs: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect the texts of each cluster in ``members`` (see ``_clusters``) as all do."""
    link = _join(shingle, percent)
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit("common"), "doc_id"), COMMON * F.col("blocks")) == 0)
    own = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    yes, no = F.lit(True), F.lit(False)
    rows = members.select(
        "root", "doc_id", F.explode(own).alias("i"), F.col("doc_id").alias("known"),
        yes.alias("stored"), yes.alias("probe"), F.lit(None).cast("long").alias("main"),
    )
    links = staged(_with_texts(rows, docs).groupBy("root", "i").applyInArrow(link, "a long, b long"), _JOB)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links

    found = connected(links, _JOB).select(F.col("node").alias("doc_id"), F.col("root").alias("found"))
    large = large.join(found, "doc_id", "left").withColumn("known", F.coalesce("found", "doc_id")).drop("found")
    main = large.groupBy("root", "known").agg(F.sum("n_shingles").alias("n")).groupBy("root").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    large = staged(large.join(main, "root"), _JOB)
    outside = large.where("known <> main")
    large = large.join(outside.groupBy("root").agg(_blocks("n_shingles").alias("others")), "root")
    other = F.pmod(F.xxhash64("doc_id"), "others").cast("int")
    key = ["root", "doc_id", "known", "main"]
    stored = large.select(*key, F.col("block").alias("i"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("j"), yes.alias("stored"), no.alias("probe"))
    probes = large.where("known <> main").select(*key, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), other.alias("j"), no.alias("stored"), yes.alias("probe"))
    rows = _with_texts(stored.unionByName(probes), docs)
    return links.unionByName(rows.groupBy("root", "i", "j").applyInArrow(link, "a long, b long"))


def join_similar(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The size of each text's set of n-grams and the component of similar texts it is in, for ``docs`` (``doc_id``, ``text``).

    N-grams are ``shingle`` words in a row, with A-Z in lower case.  Two texts are linked if their sets overlap by ``percent`` of
    their union or more.  A text with fewer words has them all as its one n-gram; one without words, or null, has
    none and is linked with nothing.  ``component_id`` is the smallest id that can be reached over links.  Rows
    without an id get no ``component_id``, and tie no others together.  Rows with one id should be copies of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = F.arrow_udf(lambda texts: profiles(texts, shingle, percent), PROFILE)
    rows = staged(docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*"), _JOB)
    full = rows.where("same is not null and doc_id is not null")
    # Copies are dropped before the shuffle, as far as one task sees them.
    first = F.min_by(F.struct(F.col("doc_id").alias("first_id"), "least_shared", "head"), "doc_id")
    same = staged(full.groupBy("same").agg(first.alias("first")).select("same", "first.*"), _JOB)
    firsts = same.select(F.col("first_id").alias("doc_id"), "least_shared", "head")

    members = _candidates(firsts, full.select("doc_id", "n_shingles").distinct(), docs, shingle, percent)
    components = connected(_links(docs, members, shingle, percent), _JOB)

    found = same.join(components, F.col("first_id") == F.col("node"), "left").select("same", F.coalesce("root", "first_id").alias("component_id"))
    linked = full.join(found, "same").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("same is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` whose sets of 4-word shingles overlap by 85% or more."""
    return join_similar(documents(spark, root), shingle=4, percent=85)
