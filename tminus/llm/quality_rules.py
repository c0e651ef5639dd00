"""Quality rules: repetition within a text, and distance from its language's usual make-up.

Two histograms describe a text: its characters by class, and its words by the
common words of several languages.  The texts of a language together give the
reference.  The Jensen-Shannon distance between the two (0: alike, 1: nothing in
common) is judged only for texts long enough for it to mean something.

The texts are read once; the histograms are written and read back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import textbytes
from tminus.llm.staging import documents, staged

#: Common words, by language.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on are as with be at by this from or an have not they which",
    "de": "der die und das in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}

#: Character classes, by the characters in them; the rest are control characters and other symbols.
CLASSES = {
    "small letters": "abcdefghijklmnopqrstuvwxyz",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "white space": " \t\n\v\f\r",
    "stops": ".,;:?'\"-()",
    "marks": "!#*$%&|<>",
}
BEYOND_ASCII = len(CLASSES) + 1

#: Words in a window that counts as repeated if the text has it twice.
WINDOW = 8
SYMBOLS = "#*$%&|<>"

_CLASS = np.full(256, len(CLASSES), np.uint8)
for _k, _chars in enumerate(CLASSES.values()):
    _CLASS[np.frombuffer(_chars.encode(), np.uint8)] = _k
_CLASS[0xC0:] = BEYOND_ASCII  # first bytes of longer characters; their other bytes are not counted
_LEADS = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))


def _word_table() -> np.ndarray:
    distinct = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    data, offsets = textbytes.flat(pa.array(distinct))
    return np.sort(textbytes.span_hashes(data, offsets[:-1], offsets[1:], folded=True))


_WORDS = _word_table()


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of hashes grouped in rows: which occur twice or more in their row, and which are not a first one."""
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    _, begin, place, times = np.unique(
        textbytes.mix(hashes + row * np.uint64(textbytes._BASE)), return_index=True, return_inverse=True, return_counts=True
    )
    later = np.ones(len(hashes), bool)
    later[begin] = False
    return times[place] > 1, later


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts and the two histograms of each text."""
    starts, ends, word = textbytes.words(data, offsets)
    rows = len(offsets) - 1
    out = {"n_words": np.diff(word)}
    leads = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LEADS[data], out=leads[1:])
    out["word_chars"] = _per_row(leads[ends] - leads[starts], word)
    out["n_symbols"] = _per_row(_SYMBOL[data], offsets)

    begins, closes, line = textbytes.runs(data != 0x0A, offsets)
    full = np.searchsorted(starts, closes) > np.searchsorted(starts, begins)
    lines = textbytes.span_hashes(data, begins[full], closes[full])
    kept = np.concatenate([[0], np.cumsum(full)])[line]
    out["n_dup_lines"] = _per_row(_repeated(lines, kept)[1], kept)

    exact = textbytes.span_hashes(data, starts, ends)
    windows, at = textbytes.shingles(exact, word, WINDOW)
    whole = np.repeat(np.diff(word) >= WINDOW, np.diff(at))
    twice = np.flatnonzero(_repeated(windows, at)[0] & whole)
    begin = twice + np.repeat(word[:-1] - at[:-1], np.diff(at))[twice]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, begin, 1)
    np.add.at(covered, begin + WINDOW, -1)
    out["n_repeat_words"] = _per_row(np.cumsum(covered)[:-1] > 0, word)

    row = np.repeat(np.arange(rows), np.diff(offsets))[_LEADS[data]]
    kinds = BEYOND_ASCII + 1
    out["chars"] = np.bincount(row * kinds + _CLASS[data[_LEADS[data]]], minlength=rows * kinds).reshape(rows, kinds)
    folded = textbytes.span_hashes(data, starts, ends, folded=True)
    place = np.minimum(np.searchsorted(_WORDS, folded), len(_WORDS) - 1)
    place = np.where(_WORDS[place] == folded, place, len(_WORDS))
    kinds = len(_WORDS) + 1
    out["common"] = np.bincount(np.repeat(np.arange(rows), np.diff(word)) * kinds + place, minlength=rows * kinds).reshape(rows, kinds)
    return out


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


MEASURES = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ", chars: array<int>, common: array<int>>"


def measured(texts: pa.Array) -> pa.Array:
    """:func:`measure` for a column of texts."""
    data, offsets = textbytes.flat(texts)
    parts = [measure(some, at) for _, _, some, at in textbytes.chunks(data, offsets)]
    joined = [pa.array(np.concatenate([p[c] for p in parts])) if parts else pa.array([], pa.int64()) for c in COUNTS]
    for name, kinds in (("chars", BEYOND_ASCII + 1), ("common", len(_WORDS) + 1)):
        flat = np.concatenate([p[name].ravel() for p in parts]).astype(np.int32) if parts else np.empty(0, np.int32)
        joined.append(pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, kinds, dtype=np.int32), flat))
    return pa.StructArray.from_arrays(joined, names=[*COUNTS, "chars", "common"])


def shares(counts: Column) -> Column:
    """A histogram's parts of its sum; null if it is empty."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two distributions, to base 2: from 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def references(rows: DataFrame) -> DataFrame:
    """For each language, the histograms of all its texts together."""
    sums = lambda c, kinds: F.array(*[F.sum(F.get(c, F.lit(k))).cast("double") for k in range(kinds)])
    return rows.groupBy("lang").agg(
        shares(sums("chars", BEYOND_ASCII + 1)).alias("usual_chars"),
        shares(sums("common", len(_WORDS) + 1)).alias("usual_common"),
    )


def judge(
    docs: DataFrame,
    min_chars: int = 200,
    min_words: int = 150,
    max_char_distance: float = 0.25,
    max_word_distance: float = 0.28,
) -> DataFrame:
    """Counts, distances and verdict for every text of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed``: under 20 words, or over 30% of them in windows of 8 words that the text has
    twice.  ``kept``: not that, and neither histogram further from the language's than allowed.
    The distances count from ``min_chars`` characters in words and ``min_words`` words on.
    Null texts have no words.  Texts with a null language are held against each other.
    """
    rows = docs.select("doc_id", "lang", F.arrow_udf(measured, MEASURES)("text").alias("m")).select("doc_id", "lang", "m.*")
    rows = staged(rows, "quality-rules")
    usual = references(rows).withColumnRenamed("lang", "of")
    rows = rows.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left")
    rows = rows.withColumn("char_distance", distance(shares(F.col("chars")), F.col("usual_chars")))
    rows = rows.withColumn("word_distance", distance(shares(F.col("common")), F.col("usual_common")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    odd = (F.col("word_chars") >= min_chars) & (F.col("char_distance") > max_char_distance)
    odd = odd | (F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)
    return rows.select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & ~F.coalesce(odd, F.lit(False))).alias("kept"),
        "char_distance", "word_distance",
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules over all ``documents``."""
    return judge(documents(spark, root))
