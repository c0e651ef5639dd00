"""Find stretches of words that repeat with a fixed period, and collapse them to their first period.

Periods are found by string synchronising sets.  For each scale, a power of two, some
places are selected by the hashes of the windows of words that start near them, so equal surroundings have
the same places selected.  In a run whose period is about as long as the scale, a selected place is selected
again one period later: neighbouring places with equal surroundings propose their distance as a period.
Windows inside runs of far smaller periods all look alike and are left out of the selection; those runs
have been found at a smaller scale.  Proposals are then extended to whole runs.

The texts of a batch are handled together, as one sequence of words with a unique mark after each text.
Texts too short for a scale are left out of it, so the work per word stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tminus.llm import textbytes

#: A run holds its period so many times at least.
TIMES = 4
#: Words in a run, at least.
LEAST_WORDS = 6

_NEVER = np.uint64(2**64 - 1)

RUNS = "array<struct<start: long, length: long, period: long>>"


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    length = 1
    while 2 * length <= size:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Spans:
    """Hashes of any spans of a sequence of word hashes, by their rolling sums."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * textbytes.powers("up", n)[:n], out=self.sums[1:])
        self.down = textbytes.powers("down", n + 1)

    def of(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + size] - self.sums[starts]) * self.down[starts]


def _extent(spans: _Spans, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on agree, forwards, or backwards before them (``a < b``)."""
    most = len(spans.sums) - 1 - b if way > 0 else a
    shared, step = np.zeros(len(a), np.int64), 1 << int(most.max(initial=0)).bit_length()
    while step:
        longer = shared + step
        fits = np.flatnonzero(longer <= most)
        at = 0 if way > 0 else longer[fits]
        same = spans.of(a[fits] - at, longer[fits]) == spans.of(b[fits] - at, longer[fits])
        shared[fits[same]] += step
        step //= 2
    return shared


def _proposals(words: np.ndarray, spans: _Spans, scale: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``scale`` to below its double that equal surroundings propose.

    ``known`` has start, length and period of the runs of smaller periods.
    """
    n = len(words) - scale + 1
    if n <= scale:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ids = textbytes.mix(spans.of(np.arange(n), scale) + np.uint64(scale)) >> np.uint64(1)
    start, length, period = known[:, (known[1] >= scale) & (TIMES * known[2] <= scale)]
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, start, 1)
    np.add.at(inside, start + length - scale + 1, -1)
    ids[np.cumsum(inside[:-1]) > 0] = _NEVER
    least = _least(ids, scale + 1)
    at = np.flatnonzero(((ids[:-scale] == least) | (ids[scale:] == least)) & (least != _NEVER))
    around = spans.of(at, 2 * scale)
    order = np.argsort(around, kind="stable")
    at, around = at[order], around[order]
    apart = np.diff(at)
    near = np.flatnonzero((around[1:] == around[:-1]) & (apart >= scale) & (apart < 2 * scale))
    return at[near], apart[near]


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row, and start, length and period of every run in rows of word hashes, by row, start and period.

    ``first`` has each row's first word, and one entry more.
    """
    counts, found = np.diff(first), []
    rows, scale = np.flatnonzero(counts >= LEAST_WORDS), 1
    known = np.empty((4, 0), np.int64)
    while len(rows := rows[counts[rows] >= TIMES * scale]):
        # One unique mark after each row, so that no run goes on into the next.
        size = counts[rows] + 1
        begin = np.concatenate([[0], np.cumsum(size)])
        text = np.repeat(np.arange(len(rows)), size)
        place = np.arange(begin[-1]) - begin[text]
        held = textbytes.mix(np.arange(1, begin[-1] + 1, dtype=np.uint64))
        word = place < counts[rows][text]
        held[word] = words[(first[rows][text] + place)[word]]
        # What is known so far moves to where its row now stands.
        new = np.searchsorted(rows, known[0])
        here = known[:, (new < len(rows)) & (rows[np.minimum(new, len(rows) - 1)] == known[0])]
        here = np.array([here[1] + begin[np.searchsorted(rows, here[0])], here[2], here[3]]) if here.size else np.empty((3, 0), np.int64)
        spans = _Spans(held)
        at, period = _proposals(held, spans, scale, here)
        if len(at):
            back = _extent(spans, at, at + period, -1)
            length = back + _extent(spans, at, at + period, 1) + period
            whole = np.flatnonzero(length >= TIMES * period)
            start = (at - back)[whole]
            fresh = np.unique(np.array([text[start], start - begin[text[start]], length[whole], period[whole]]), axis=1)
            fresh[0] = rows[fresh[0]]
            known = np.hstack([known, fresh])
        scale *= 2
    known = known[:, known[2] >= LEAST_WORDS]
    known = known[:, np.lexsort((known[3], known[1], known[0]))]
    return known[0], known[1:]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, keep: np.ndarray, n: int) -> list[bytes]:
    """The kept words of each of ``n`` rows, joined by single spaces."""
    starts, ends, row = starts[keep], ends[keep], row[keep]
    last = np.append(row[1:] != row[:-1], True) if len(row) else np.empty(0, bool)
    size = ends - starts + ~last
    to = np.concatenate([[0], np.cumsum(size)])
    out = data[np.minimum(np.arange(to[-1]) + np.repeat(starts - to[:-1], size), max(len(data) - 1, 0))]
    out[to[1:][~last] - 1] = 0x20
    edges = to[np.searchsorted(row, np.arange(n + 1))]
    held = out.tobytes()
    return [held[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]


def _find(texts: pa.Array) -> pa.Array:
    data, offsets = textbytes.flat(texts)
    counts, sizes, parts, rests = [], [], [], []
    for _, _, some, at in textbytes.chunks(data, offsets):
        starts, ends, first = textbytes.words(some, at)
        n, row = len(at) - 1, np.repeat(np.arange(len(at) - 1), np.diff(first))
        owner, runs = runs_of(textbytes.span_hashes(some, starts, ends), first)
        gone = np.zeros(len(starts) + 1, np.int64)
        np.add.at(gone, first[owner] + runs[0] + runs[2], 1)
        np.add.at(gone, first[owner] + runs[0] + runs[1], -1)
        rests += _collapsed(some, starts, ends, row, np.cumsum(gone[:-1]) == 0, n)
        counts.append(np.diff(first)), sizes.append(np.bincount(owner, minlength=n)), parts.append(runs)
    runs = np.hstack(parts) if parts else np.empty((3, 0), np.int64)
    edges = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    each = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.ListArray.from_arrays(pa.array(edges), each),
            pa.array(rests, pa.binary()).cast(pa.string()),
        ],
        names=["n_words", "runs", "collapsed"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the periodic runs of each ``text`` and the text without their repetitions.

    Words are runs of characters other than space, tab and line breaks.  A run is a longest stretch of words in which
    words ``period`` apart are equal, with the smallest such period, ``LEAST_WORDS`` words at least and ``TIMES``
    periods.  ``runs`` lists them by start and period, with starts in words.  ``collapsed`` has the words that
    are not behind the first period of any run, joined by single spaces.  A null or empty text has no
    words, no runs and an empty ``collapsed``.  Rows stand for themselves: repeated rows and ids, and null ids, are kept.
    Columns of ``docs`` named like a new one are replaced.
    """
    find = F.arrow_udf(_find, f"struct<n_words: long, runs: {RUNS}, collapsed: string>")
    found = docs.withColumn("_found", find("text"))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "runs", "collapsed")}).drop("_found")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its longest run, and digests of all runs and of the collapsed text."""
    longest = F.aggregate(
        "runs", F.expr("cast(null as struct<start: long, length: long, period: long>)"),
        lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
