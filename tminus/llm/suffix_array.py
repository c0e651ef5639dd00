"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Induced sorting goes through the buckets of first bytes in order.  All suffixes of a
bucket that are known so far hand their left neighbours to the neighbours' buckets in one
step, so the work is linear and in few array operations.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one is larger than the empty suffix."""
    n = len(text)
    turn = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.zeros(n, bool)
    if len(turn):
        at = np.searchsorted(turn, np.arange(turn[-1] + 1))
        smaller[: turn[-1] + 1] = (text[turn] < text[turn + 1])[at]
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, kinds: int) -> np.ndarray:
    """The order of all suffixes, given that of the leftmost-smaller ones (``seeds``)."""
    n = len(text)
    counts = np.bincount(text, minlength=kinds)
    ends = np.cumsum(counts)
    heads = ends - counts
    order = np.empty(n, np.int32)
    seed_chars = text[seeds]
    seed_at = np.searchsorted(seed_chars, np.arange(kinds + 1))

    def hand_over(known: np.ndarray, wanted: bool, marks: np.ndarray, way: int) -> None:
        left = known[known > 0] - 1
        left = left[smaller[left] == wanted]
        if not len(left):
            return
        chars = text[left]
        by_char = np.argsort(chars, kind="stable")
        n_each = np.bincount(chars, minlength=kinds)
        rank = np.arange(len(left)) - np.repeat(np.cumsum(n_each) - n_each, n_each)
        base = np.repeat(marks, n_each)
        order[base + rank if way > 0 else base - 1 - rank] = left[by_char]
        marks += way * n_each

    # Larger suffixes, from the front of each bucket; the empty suffix comes first.
    front = heads.copy()
    hand_over(np.array([n], np.int32), False, front, 1)
    for c in np.flatnonzero(counts).tolist():
        seen = heads[c]
        while seen < front[c]:
            now, seen = order[seen : front[c]].copy(), front[c]
            hand_over(now, False, front, 1)
        hand_over(seeds[seed_at[c] : seed_at[c + 1]], False, front, 1)
    # Smaller suffixes, from the back of each bucket.
    back = ends.copy()
    for c in np.flatnonzero(counts)[::-1].tolist():
        seen = ends[c]
        while seen > back[c]:
            now, seen = order[back[c] : seen][::-1].copy(), back[c]
            hand_over(now, True, back, -1)
        hand_over(order[heads[c] : front[c]][::-1].copy(), True, back, -1)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in sorted order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    text = text.astype(np.uint16)
    smaller = _types(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    seeds = lms[np.argsort(text[lms], kind="stable")]
    order = _induce(text, smaller, seeds, 257)
    if len(lms) > 1:
        # Induction has sorted the substrings between these suffixes; name them by their rank.
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        sorted_lms = order[is_lms[order]]
        place = np.empty(n, np.int32)
        place[lms] = np.arange(len(lms))
        names = np.empty(len(lms), np.int64)
        names[place[sorted_lms]] = np.cumsum(_starts_new(text, sorted_lms, np.append(lms[1:], n)[place[sorted_lms]]))
        order = _induce(text, smaller, lms[_sort_names(names)], 257)
    return order


def _starts_new(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each substring (its end included) differs from the one before."""
    n, new = len(text), np.ones(len(starts), bool)
    size = ends - starts
    same = np.flatnonzero((size[1:] == size[:-1]) & (ends[1:] < n) & (ends[:-1] < n)) + 1
    k = 0
    while len(same):
        same = same[text[starts[same] + k] == text[starts[same - 1] + k]]
        over = size[same] == k
        new[same[over]] = False
        same = same[~over]
        k += 1
    return new


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names: pairs of names get new names, recursively."""
    step, n = 1, len(names)
    while True:
        ranks, counts = np.unique(names, return_inverse=True, return_counts=True)[1:]
        if counts.max() == 1 or step >= n:
            return np.argsort(ranks, kind="stable")
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[step:] + 1
        names = ranks * np.int64(n + 1) + after
        step *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By text position: how much a suffix shares with the one before it in order, and which that is (or -1).

    A suffix shares one byte less than its left neighbour if their left bytes agree too; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (before <= 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    fresh[1:] |= before[:-1] < 0
    start = np.flatnonzero(fresh)
    other, shared = before[start], np.zeros(len(start), np.int64)
    padded = np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (n + 1,), (1,))
    open_ = np.flatnonzero(other >= 0)
    while len(open_):
        a, b = start[open_] + shared[open_], other[open_] + shared[open_]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8
        most = n - np.maximum(a, b)
        shared[open_] += np.minimum(low, most)
        open_ = open_[(differ == 0) & (most > 8)]
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    full = np.zeros(n, np.int64)
    full[start] = shared
    return np.maximum(full[last] - (at - last), 0), before
