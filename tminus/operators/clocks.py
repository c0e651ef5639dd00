"""How far each phone's clock is off, from how long its commands took to arrive.

No command arrives before it is made, so the smallest lags of a phone show its clock's error and drift.  The line sought
lies above no lag and as close to all of them as it can.  It touches the lower convex hull of the phone's
``(changed_at, lag)`` points where their mean time is, so only hulls have to be brought together: one of each phone and
day first, then one of each phone.  A phone that sends a large share of the log is spread over as many tasks as it has days.

Points above a line between two others are dropped for many phones at once.  The few that are left are settled in
whole numbers, as products of microseconds do not fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000

#: Passes over the points of a batch; what they leave is sorted out later.
PASSES = 20

# One column a point.  A phone's number of commands and the sum of their times (split, as it may not fit) stand at its
# first point, so that they survive the removal of others.
_POINTS = ["device_id", "day", "at", "lag", "commands", "high", "low"]
_SCHEMA = ", ".join(f"{c} long" for c in _POINTS)
_LOW_BITS = 20
_COMMAND = ["device_id", "at", "lag", "seq"]


def _lowest(points: np.ndarray, keys: int) -> np.ndarray:
    """The points that may lie on the lower hull of their group, which the first ``keys`` rows name."""
    first = np.ones(points.shape[1], bool)
    first[1:] = (points[:keys, 1:] != points[:keys, :-1]).any(axis=0)
    begin, group = np.flatnonzero(first), np.cumsum(first)
    at, lag = points[2], points[3]
    keep = first.copy()
    keep[1:] |= at[1:] != at[:-1]
    for _ in range(PASSES):
        k = np.flatnonzero(keep)
        x, y, g = at[k], lag[k], group[k]
        up = (y[1:-1] - y[:-2]).astype(float) * (x[2:] - x[:-2])
        chord = (y[2:] - y[:-2]).astype(float) * (x[1:-1] - x[:-2])
        above = (g[:-2] == g[2:]) & (up - chord > 1e-9 * (np.abs(up) + np.abs(chord)))
        if not above.any():
            break
        keep[k[1:-1][above]] = False
    kept = points[:, keep]
    kept[4:] = 0
    kept[4:, np.searchsorted(np.flatnonzero(keep), begin)] = np.add.reduceat(points[4:], begin, axis=1)
    return kept


def _columns(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names])


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """A point for each command of ordered batches; copies follow each other and count once."""
    last = np.empty((len(_COMMAND), 0), np.int64)
    for rows in _columns(batches, _COMMAND):
        both = np.hstack([last, rows])
        new = np.ones(both.shape[1], bool)
        new[1:] = (both[:, 1:] != both[:, :-1]).any(axis=0)
        last = rows[:, -1:]
        device, at, lag, _ = rows[:, new[-rows.shape[1] :]]
        if len(at):
            yield np.stack([device, at // (DAY_MS * 1000), at, lag, np.ones_like(at), at >> _LOW_BITS, at & ((1 << _LOW_BITS) - 1)])


def _whole_groups(batches: Iterator[np.ndarray], keys: int) -> Iterator[np.ndarray]:
    """The lowest points of ordered batches, never with a group cut in two."""
    rest = np.empty((len(_POINTS), 0), np.int64)
    for batch in batches:
        points = _lowest(np.hstack([rest, batch]), keys)
        last = np.flatnonzero((points[:keys] != points[:keys, -1:]).any(axis=0))
        cut = last[-1] + 1 if len(last) else 0
        yield points[:, :cut]
        rest = points[:, cut:]
    yield rest


def _of_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for points in _whole_groups(_points(batches), 2):
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in points], names=_POINTS)


def closest_line(points: list[tuple[int, int]], n: int, total: int) -> tuple[int, int, int, int]:
    """The line under ``points`` (ascending) that is highest at ``total / n``: a point on it, and its rise over a run.

    If several are, the one closest to level.
    """
    hull: list[tuple[int, int]] = []
    for x, y in points:
        while hull and hull[-1][0] == x and hull[-1][1] >= y:
            hull.pop()
        if hull and hull[-1][0] == x:
            continue
        while len(hull) > 1 and (hull[-1][1] - hull[-2][1]) * (x - hull[-2][0]) >= (y - hull[-2][1]) * (hull[-1][0] - hull[-2][0]):
            hull.pop()
        hull.append((x, y))
    k = next(k for k, (x, _) in enumerate(hull) if x * n >= total)
    x, y = hull[k]
    rise, run = (y - hull[k - 1][1], x - hull[k - 1][0]) if k else (0, 1)
    if x * n == total:
        # Any slope between those of the two sides will do.
        after = hull[k + 1][1] - y if k + 1 < len(hull) else 0
        if k and rise > 0:
            return x, y, rise, run
        return (x, y, after, hull[k + 1][0] - x) if after < 0 else (x, y, 0, 1)
    return x, y, rise, run


def _of_phones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for points in _whole_groups(_columns(batches, _POINTS), 1):
        found = []
        edges = np.flatnonzero(np.diff(points[0], prepend=-1, append=-1)) if points.shape[1] else np.empty(0, int)
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            at, lag = points[2, a:b].tolist(), points[3, a:b].tolist()
            n, high, low = (int(v) for v in points[4:, a:b].sum(axis=1))
            x, y, rise, run = closest_line(list(zip(at, lag)), n, (high << _LOW_BITS) + low)
            ahead = -(y * run + rise * (at[-1] - x)) / (run * 1000)
            found.append((int(points[0, a]), n, at[-1], ahead + 0.0, -rise * DAY_MS / run + 0.0))
        columns = list(zip(*found)) if found else [()] * 5
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["device_id", "commands", "last_at", "ahead_ms", "drift_ms_per_day"]
        )


def clock_offsets(submissions: DataFrame) -> DataFrame:
    """How far each phone's clock runs ahead at its last command, and how much more so each day.

    ``submissions`` has ``device_id``, ``seq``, ``changed_at`` (phone's clock) and ``received_at`` (collector's); repeated rows count
    once and rows without a time not at all.  A single command, or several made at one time, show no drift.
    """
    at = F.unix_micros("changed_at")
    rows = submissions.select("device_id", "seq", at.alias("at"), (F.unix_micros("received_at") - at).alias("lag")).dropna()
    # Copies share their day, so they meet where the day's points do.  Only a sort is held there, which can spill.
    rows = rows.repartition("device_id", F.floor(F.col("at") / (DAY_MS * 1000))).sortWithinPartitions(*_COMMAND)
    days = rows.mapInArrow(_of_days, _SCHEMA)
    phones = days.repartition("device_id").sortWithinPartitions("device_id", "at", "lag")
    found = phones.mapInArrow(_of_phones, "device_id long, commands long, last_at long, ahead_ms double, drift_ms_per_day double")
    return found.select("device_id", "commands", F.timestamp_micros("last_at").alias("last_changed_at"), "ahead_ms", "drift_ms_per_day")
