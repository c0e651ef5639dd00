"""Find e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Patterns with checks (card checksum, number of digits) find the regular cases.
A character tagger learnt from those finds the ones that the patterns leave out,
such as phone numbers without their plus sign or cards written side by side;
what it finds has to pass the same checks.

Every kind has a digit or an @, so the tagger reads only what lies near one, in
overlapping windows.  Each character goes by the window that has it in its
middle, and spans are put together over the whole text.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.llm import tagger
from tminus.llm.staging import documents

KINDS = ["email", "ip", "card", "phone"]

# The runs of digits start where no digit stands before: a start inside a run can find nothing more.
MARK = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

WINDOW, STEP, NEAR = 64, 32, 16
#: Parts of a text that the tagger learns from, characters on either side, and the longest span shown to it.
PARTS, AROUND, LONGEST = 8, 60, 256
SYMBOLS = 98  # padding, 32 to 126, line breaks and the like, everything else

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether a number's last digit fits the others."""
    doubled = [int(c) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for k, c in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a match of a kind's pattern passes its check."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    if kind == "card":
        number = digits(text)
        return 16 <= len(number) <= 19 and luhn(number)
    if kind == "phone":
        return 8 <= len(digits(text)) <= 15
    return True


def addresses(text: str) -> list[Span]:
    """E-mail addresses, looked for from each @ on, so that long runs of letters cost nothing."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            out.append(("email", begin, domain.end()))
            free = domain.end()
        else:
            free = max(free, begin if begin == at else free)
        at = text.find("@", max(at + 1, free))
    return out


def patterns(text: str) -> list[Span]:
    """Spans by pattern and check, by kind and start; of each kind they don't overlap."""
    if not MARK.search(text):
        return []
    out = addresses(text)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return out


def letters(text: str) -> np.ndarray:
    """Symbols of a text for the tagger."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((code >= 32) & (code < 127), code - 31, np.where(code < 32, 96, 97)).astype(np.int64)


def windows(text: str) -> list[int]:
    """Starts of the windows whose middle parts cover everything near a digit or an @, each place once."""
    out: list[int] = []
    for mark in MARK.finditer(text):
        near = (mark.start() - 2 * NEAR) // STEP * STEP, mark.start() // STEP * STEP
        out += [begin for begin in range(*near, STEP) if not out or begin > out[-1]]
        if not out or near[1] > out[-1]:
            out.append(near[1])
    return out


def cut(symbols: np.ndarray, begins: list[int]) -> np.ndarray:
    """Windows of symbols side by side (place, window), padded beyond the text's ends."""
    at = np.arange(WINDOW)[:, None] + np.array(begins, np.int64)
    inside = (at >= 0) & (at < len(symbols))
    return np.where(inside, symbols[np.clip(at, 0, len(symbols) - 1)], 0)


def training_windows(texts: list[str], seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags (1 + 2 k: first character of kind k, 2 + 2 k: the others) from the patterns' spans.

    Half of the phone numbers lose their plus sign, so that the tagger learns to do without it.
    """
    rng, xs, ys = np.random.default_rng(seed), [], []
    for text in texts:
        tags, drop = np.zeros(len(text), np.int64), []
        for kind, begin, end in patterns(text):
            tags[begin:end] = 2 + 2 * KINDS.index(kind)
            if kind == "phone" and rng.random() < 0.5:
                drop.append(begin)
                begin += 1
            tags[begin] = 1 + 2 * KINDS.index(kind)
        kept = np.delete(np.arange(len(text)), drop)
        changed = "".join(text[k] for k in kept) if drop else text
        if begins := windows(changed):
            xs.append(cut(letters(changed), begins))
            ys.append(cut(tags[kept], begins))
    return (np.hstack(xs), np.hstack(ys)) if xs else (np.empty((WINDOW, 0), np.int64),) * 2


def tagged(weights: tagger.Weights, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text and that pass the checks."""
    begins = [windows(t) for t in texts]
    out: list[list[Span]] = []
    for text, own in zip(texts, begins):
        spans: list[Span] = []
        symbols, best = letters(text), {}
        for k in range(0, len(own), 256):
            some = own[k : k + 256]
            middle = tagger.best_tags(weights, cut(symbols, some))[NEAR:-NEAR]
            for place, window in zip(*np.nonzero(middle)):
                best[some[window] + NEAR + int(place)] = int(middle[place, window])
        begin = None
        for at in sorted(best):
            kind, first = (best[at] - 1) // 2, best[at] % 2 == 1
            if begin is not None and (first or at != end or kind != own_kind):
                spans.append((KINDS[own_kind], begin, end))
                begin = None
            if begin is None:
                begin, own_kind = at, kind
            end = at + 1
        if begin is not None:
            spans.append((KINDS[own_kind], begin, end))
        out.append([s for s in spans if plausible(s[0], text[s[1] : s[2]], text, s[1], s[2])])
    return out


def plausible(kind: str, found: str, text: str, begin: int, end: int) -> bool:
    """Whether a tagged span is whole and passes its kind's check."""
    if text[begin - 1 : begin].isalnum() or text[end : end + 1].isalnum():
        return False
    shape = {
        "email": r"[^\s@]+@[^\s@]+\.[^\s@]+", "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9][0-9 .-]+[0-9]", "phone": r"[+(]?[0-9][0-9 ().-]+[0-9]",
    }[kind]
    grouped = kind != "phone" or re.search(r"[ ().-]", found) is not None
    return re.fullmatch(shape, found) is not None and grouped and valid(kind, found)


def all_spans(weights: tagger.Weights | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its spans by pattern, and those with what the tagger adds where they leave room."""
    base = [patterns(t) for t in texts]
    marked = [k for k, t in enumerate(texts) if MARK.search(t)] if weights else []
    more: dict[int, list[Span]] = dict(zip(marked, tagged(weights, [texts[k] for k in marked]))) if marked else {}
    out = []
    for k, own in enumerate(base):
        taken = sorted((b, e) for _, b, e in own)
        ends = np.maximum.accumulate([e for _, e in taken]) if taken else np.empty(0)
        begins = np.array([b for b, _ in taken])
        free = lambda s: not taken or (n := int(np.searchsorted(begins, s[2]))) == 0 or ends[n - 1] <= s[1]
        every = own + [s for s in more.get(k, []) if free(s)]
        out.append((own, sorted(every, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for kind, begin, end in spans)


def examples(text: str) -> list[Span]:
    """The spans by pattern that can be shown to the tagger: all but overlong ones."""
    return [s for s in patterns(text) if s[2] - s[1] <= LONGEST]


def parts(text: str) -> list[str]:
    """What the tagger is shown of a text: some of its spans, wherever they stand, and some other digits, with what is near.

    The kinds take turns, so that a rare one is not crowded out.  No part cuts a span.
    """
    spans, turns, free = examples(text), dict.fromkeys(KINDS, 0), np.ones(len(text), bool)
    order = []
    for kind, begin, end in spans:
        order.append((turns[kind], begin, end))
        turns[kind] += 1
        free[begin:end] = False
    chosen = [(begin, end) for _, begin, end in sorted(order)[: PARTS - 2]]
    others = [m.start() for m in MARK.finditer(text) if free[m.start()]]
    chosen += [(at, at + 1) for at in others[:: len(others) // (PARTS - len(chosen)) + 1]]
    out: list[list[int]] = []
    for begin, end in sorted((max(b - AROUND, 0), e + AROUND) for b, e in chosen):
        touched = [s for s in spans if s[1] < end and s[2] > begin]
        begin, end = min([begin, *(s[1] for s in touched)]), max([end, *(s[2] for s in touched)])
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [text[begin:end] for begin, end in out]


def _with_examples(sample: int):
    """The lowest ``sample`` hashes of a task's texts that have examples; others are not searched once it has so many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[int] = []
        for batch in batches:
            hashes, texts = batch.column("of").to_numpy(), batch.column("text")
            for k in np.argsort(hashes).tolist():
                own = int(hashes[k])
                if len(kept) == sample and own >= kept[-1]:
                    break
                at = bisect.bisect_left(kept, own)
                if kept[at : at + 1] != [own] and examples(texts[k].as_py()):
                    kept.insert(at, own)
                    del kept[sample:]
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64())], names=["of"])

    return run


def learn(docs: DataFrame, sample: int = 600) -> tagger.Weights | None:
    """Train the tagger on the patterns' spans in at most ``sample`` texts; None if no text has any.

    Taken are the texts with spans that hash lowest, each once; of a long text, some parts.
    """
    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("of"))
    chosen = texts.mapInArrow(_with_examples(sample), "of long").distinct().orderBy("of").limit(sample)

    @F.arrow_udf("array<string>")
    def shown(texts: pa.Array) -> pa.Array:
        return pa.array([parts(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    rows = texts.join(F.broadcast(chosen), "of").select("of", shown("text").alias("parts")).distinct().collect()
    x, y = training_windows([p for r in sorted(rows) for p in r.parts])
    return tagger.train(x, y, SYMBOLS, 1 + 2 * len(KINDS)) if y.any() else None


RESULT = "struct<" + ", ".join(f"n_{k}: long" for k in KINDS) + ", base_sha256: string, spans: string>"


def find(docs: DataFrame, weights: tagger.Weights | None) -> DataFrame:
    """Personal data in the ``text`` of every row of ``docs``, by ``doc_id``.

    Counted and hashed are the spans by pattern; ``spans`` has the tagger's too, each as
    kind:start:end in code points.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf(RESULT)
    def spans(texts: pa.Array) -> pa.Array:
        rows: dict[str, list] = {f"n_{k}": [] for k in KINDS} | {"base_sha256": [], "spans": []}
        for begin in range(0, len(texts), 512):
            for base, every in all_spans(shared.value, [t or "" for t in texts.slice(begin, 512).to_pylist()]):
                for kind in KINDS:
                    rows[f"n_{kind}"].append(sum(s[0] == kind for s in base))
                rows["base_sha256"].append(hashlib.sha256(joined(base).encode()).hexdigest())
                rows["spans"].append(joined(every))
        kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds)], names=list(rows))

    return docs.select("doc_id", spans("text").alias("found")).select("doc_id", "found.*")


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = documents(spark, root)
    return find(docs, learn(docs))
