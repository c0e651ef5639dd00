"""Jobs on use, clocks and backups equal their reference SQL, and plain versions over made-up logs."""

import math
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same, rows
from tests.conftest import data_dir
from tests.test_reference_sql import duck
from tminus.operators import clocks, usage
from tminus.plans import jobs
from tminus.plans import usage as usage_jobs
from tminus.plans import usage_sql as SQL

CASES = [
    ("phone_clock_offsets", SQL.PHONE_CLOCK_OFFSETS, ["device_id"]),
    ("peak_countdowns", SQL.PEAK_COUNTDOWNS, ["device_id"]),
    ("countdown_survival", SQL.COUNTDOWN_SURVIVAL, ["hour"]),
    ("edit_sessions", SQL.EDIT_SESSIONS, ["device_id", "started_at"]),
    ("backup_patch", SQL.BACKUP_PATCH, ["device_id", "pref_key"]),
]


def rounded(found):
    """Fractions to seven digits, as the order of summing differs."""
    return [{k: float(f"{v:.7g}") + 0.0 if isinstance(v, float) else v for k, v in r.items()} for r in found]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, folder, name, sql, key):
    root = data_dir(folder)
    got = rounded(rows(getattr(usage_jobs, name)(spark, root)))
    assert got
    assert_same(got, rounded(duck(root, sql)), key)


def brute_line(points):
    """Value at the last point and slope of the line under all points that is highest at their mean time."""
    mean = Fraction(sum(x for x, _ in points), len(points))
    left, right = ([p for p in points if side * p[0] >= side * mean] for side in (-1, 1))
    height = min(
        Fraction(a[1]) if a[0] == b[0] else a[1] + Fraction(b[1] - a[1], b[0] - a[0]) * (mean - a[0])
        for a in left for b in right if a[0] != b[0] or a[0] == mean
    )
    slopes = [(Fraction(y - height) / (x - mean), x < mean) for x, y in points if x != mean]
    slope = min([s for s, before in slopes if not before] + [max([s for s, before in slopes if before] + [Fraction(0)])])
    return height + slope * (max(x for x, _ in points) - mean), slope


POINTS = st.lists(st.tuples(st.integers(0, 12), st.integers(-6, 6)), min_size=1, max_size=9)


@settings(max_examples=500, deadline=None)
@given(POINTS)
def test_closest_line(points):
    x, y, rise, run = clocks.closest_line(sorted(points), len(points), sum(x for x, _ in points))
    last = max(x for x, _ in points)
    assert (y + Fraction(rise, run) * (last - x), Fraction(rise, run)) == brute_line(points)


def test_clocks_of_many_commands(spark):
    """A steady drift is found, however the commands are spread; later clocks are ahead by as much."""
    rng, start = random.Random(2), datetime(2026, 3, 1, tzinfo=timezone.utc)
    log = []
    for k in range(30_000):
        sent = start + timedelta(seconds=rng.randrange(40 * 86_400))
        # This phone's clock starts 5 s ahead and gains 2 s a day.
        shown = sent + timedelta(seconds=5 + 2 * (sent - start).total_seconds() / 86_400)
        log.append((7, k, shown, sent + timedelta(seconds=rng.expovariate(1 / 30))))
    log += log[:50] + [(8, 1, None, start), (9, 1, start, start + timedelta(seconds=3))]
    frame = spark.createDataFrame(log, "device_id long, seq long, changed_at timestamp, received_at timestamp")
    found = {r.device_id: r for r in clocks.clock_offsets(frame).collect()}
    assert set(found) == {7, 9} and found[7].commands == 30_000
    assert abs(found[7].ahead_ms - 85_000) < 50 and abs(found[7].drift_ms_per_day - 2000) < 2
    assert (found[9].ahead_ms, found[9].drift_ms_per_day) == (-3000, 0)
    later = frame.withColumn("changed_at", frame.changed_at + timedelta(seconds=1))
    moved = {r.device_id: r for r in clocks.clock_offsets(later).collect()}
    assert math.isclose(moved[7].ahead_ms, found[7].ahead_ms + 1000) and math.isclose(moved[7].drift_ms_per_day, found[7].drift_ms_per_day)


@pytest.mark.parametrize("width", [60, 3600, 10**7])
def test_peaks_and_sessions_for_any_slice(spark, width):
    """Where the time axis is cut makes no difference."""
    root = data_dir("sf0.001")
    commands = jobs.validated_commands(spark, root)
    sessions = usage.edit_sessions(commands, slice_seconds=width)
    assert_same(rows(sessions), duck(root, SQL.EDIT_SESSIONS), ["device_id", "started_at"])
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    at = lambda m: start + timedelta(minutes=m)
    # Two phones; the second countdown of the first phone starts as its first one ends.
    runs = [(1, at(0), at(90)), (1, at(90), at(200)), (2, at(30), at(90)), (2, at(80), at(300))]
    steps = usage.count_steps(spark.createDataFrame(runs, "device_id long, start_at timestamp, end_at timestamp"))
    found = {r.device_id: tuple(r)[1:] for r in usage.peaks(steps, width).collect()}
    naive = lambda m: at(m).astimezone().replace(tzinfo=None)
    assert found == {1: (1, naive(0), naive(200)), 2: (2, naive(80), naive(90)), None: (3, naive(80), naive(90))}


def test_survival_where_all_were_changed(spark):
    """The longest life may end in a change: nothing stands from then on."""
    hour = usage.HOUR_US
    lives = spark.createDataFrame([(0, 1, 1), (hour, 2, 1), (2 * hour + 1, 1, 1)], "life long, saves long, changed long")
    found = [(r.hour, r.at_risk, r.changed, round(r.surviving, 9)) for r in usage.survival_by_hour(lives, 4).orderBy("hour").collect()]
    assert found == [(0, 4, 1, 0.75), (1, 3, 2, 0.5), (2, 1, 2, 0.5), (3, 0, 3, 0.0), (4, 0, 3, 0.0)]
