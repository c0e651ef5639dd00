"""Properties over random small command logs: order, partitioning and bucket width do not matter."""

import functools
from datetime import date, datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same, rows
from tminus.operators import refresh as R
from tminus.operators import state as S
from tminus.operators import timeline as TL

BASE_US = 1_767_225_600_000_000  # 2026-01-01 00:00:00 UTC
SCHEMA = "seq long, deadline_id long, device_id long, op string, changed_at timestamp, target_ts timestamp, label string"


def _ts(micros):
    return datetime.fromtimestamp(micros / 1e6, tz=timezone.utc) if micros is not None else None


command = st.tuples(
    st.integers(1, 3),  # key
    st.integers(0, 40),  # changed_at, in seconds after BASE (small range: ties happen)
    st.sampled_from(["save", "save", "delete"]),
    st.integers(1, 30),  # target offset in seconds
    st.sampled_from(["", "A", "B"]),
)


def _log(draw_cmds):
    cmds = []
    for seq, (key, t, op, ahead, label) in enumerate(draw_cmds, start=1):
        at = BASE_US + t * 1_000_000
        cmds.append(dict(seq=seq, deadline_id=key, device_id=7, op=op, changed_at=at,
                         target_ts=at + ahead * 1_000_000 if op == "save" else None,
                         label=label if op == "save" else ""))
    return cmds


def _frame(spark, cmds, parts):
    data = [(c["seq"], c["deadline_id"], c["device_id"], c["op"], _ts(c["changed_at"]), _ts(c["target_ts"]), c["label"])
            for c in reversed(cmds)]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(cmds=st.lists(command, min_size=1, max_size=25), parts=st.integers(1, 5), width=st.sampled_from([1, 3, 3600]))
def test_last_command_wins_and_outcomes(spark, cmds, parts, width):
    log = _log(cmds)
    df = _frame(spark, log, parts)
    got = rows(S.current_deadlines(df))
    exp = [{k: r[k] for k in ["deadline_id", "device_id", "seq", "changed_at", "target_ts", "label"]}
           for r in brute.current(log).values()]
    assert_same(got, exp, ["deadline_id"])

    until = BASE_US + 50 * 1_000_000
    out = TL.save_outcomes(TL.with_successor(df, bucket_seconds=width), _ts(until))
    got = rows(out.select("seq", "deadline_id", "target_ts", "fire_at", "outcome", "ended_at", "ended_by_seq"))
    exp = [{k: r[k] for k in ["seq", "deadline_id", "target_ts", "fire_at", "outcome", "ended_at", "ended_by_seq"]}
           for r in brute.outcomes(log, until)]
    assert_same(got, exp, ["seq"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(cmds=st.lists(command, min_size=1, max_size=20), probes=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 45)), min_size=1, max_size=10), width=st.sampled_from([1, 7]))
def test_as_of_lookup_matches_brute(spark, cmds, probes, width):
    log = _log(cmds)
    acc = _frame(spark, log, 3)
    pdata = [(i, key, _ts(BASE_US + t * 1_000_000)) for i, (key, t) in enumerate(probes)]
    pdf = spark.createDataFrame(pdata, "probe long, deadline_id long, at timestamp")
    got = rows(R.evaluate_at(pdf, "at", acc, "probe", bucket_seconds=width).drop("at"))
    keyed = brute.by_key(log)
    exp = []
    for i, key, _ in pdata:
        at = BASE_US + probes[i][1] * 1_000_000
        exp.append(dict(probe=i, deadline_id=key, **brute.board_row(brute.record_at(keyed.get(key, []), at), at)))
    assert_same(got, exp, ["probe"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(cmds=st.lists(command, min_size=1, max_size=25), parts=st.integers(1, 4), width=st.sampled_from([1, 4, 3600]))
def test_status_timeline_tiles_the_window(spark, cmds, parts, width):
    # The window starts after some commands and ends before others, so stretches are clipped at both ends.
    log = _log(cmds)
    w0, w1 = BASE_US + 5 * 1_000_000, BASE_US + 45 * 1_000_000
    df = _frame(spark, log, parts)
    got = rows(TL.status_timeline(df, _ts(w0), _ts(w1), bucket_seconds=width))
    assert_same(got, brute.timeline(log, w0, w1), ["deadline_id", "start_at"])

    per_key = {}
    for r in got:
        per_key.setdefault(r["deadline_id"], []).append(r)
    assert set(per_key) == {c["deadline_id"] for c in log}
    for intervals in per_key.values():
        intervals.sort(key=lambda r: r["start_at"])
        assert intervals[0]["start_at"] == w0 and intervals[-1]["end_at"] == w1
        for a, b in zip(intervals, intervals[1:]):
            assert a["end_at"] == b["start_at"]
            assert (a["status"], a["seq"]) != (b["status"], b["seq"])


def _cleaned_label(text):
    if text is None:
        return ""
    units = text.encode("utf-16-be")[:48]
    if len(units) == 48 and 0xD8 <= units[46] <= 0xDB:
        units = units[:46]
    from tminus.functions.labels import WHITESPACE

    return units.decode("utf-16-be").strip(WHITESPACE)


label_text = st.one_of(
    st.none(),
    st.text(st.characters(exclude_categories=["Cs"]), max_size=40),
    st.text(st.sampled_from(["a", " ", "　", "\t", "\U0001F600", "é", " "]), max_size=30),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(labels=st.lists(label_text, min_size=1, max_size=40))
def test_label_cleaning_matches_plain_python(spark, labels):
    from pyspark.sql import functions as F

    from tminus.functions.labels import clean_label

    df = spark.createDataFrame([(i, t) for i, t in enumerate(labels)], "i long, label string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_label(F.col("label")).alias("c")).collect()}
    assert [got[i] for i in range(len(labels))] == [_cleaned_label(t) for t in labels]


def _texts(ms):
    secs = ms // 1000
    full = f"{secs // 3600}:{secs // 60 % 60:02d}:{secs % 60:02d}"
    return full, (f"{secs // 60 % 60:02d}:{secs % 60:02d}" if ms < 3_600_000 else full)


millis_left = st.one_of(
    st.integers(1, 10**13),
    st.integers(3_600_000 - 2_000, 3_600_000 + 2_000),
    st.integers(0, 5).map(lambda k: k * 1000 + 999),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(millis_left, min_size=1, max_size=40))
def test_duration_texts_match_plain_python(spark, values):
    from pyspark.sql import functions as F

    from tminus.functions.durations import compact_text, hms_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, ms long")
    got = {r["i"]: (r["a"], r["b"]) for r in
           df.select("i", hms_text(F.col("ms")).alias("a"), compact_text(F.col("ms")).alias("b")).collect()}
    assert [got[i] for i in range(len(values))] == [_texts(v) for v in values]


# Zones with daylight saving of one hour, half an hour (Lord Howe) and odd offsets (St John's, Chatham).
DST_ZONES = ["America/New_York", "Europe/Berlin", "Europe/London", "Australia/Lord_Howe",
             "Australia/Adelaide", "America/St_Johns", "Pacific/Chatham", "Asia/Kolkata"]


def _wall_instant(year, month, day, hour, minute, zone):
    """A repeated wall time takes the later instant and a skipped one moves forward: both are the later fold."""
    from zoneinfo import ZoneInfo

    try:
        folds = [datetime(year, month, day, hour, minute, tzinfo=ZoneInfo(zone), fold=f).timestamp()
                 for f in (0, 1)]
    except ValueError:
        return None, None
    kind = "unique" if folds[0] == folds[1] else ("repeat" if folds[0] < folds[1] else "gap")
    return int(max(folds)) * 1000, kind


@functools.lru_cache(maxsize=None)
def _transition_days(zone, year):
    """Local dates on which the zone's UTC offset changes (judged at local noon)."""
    from zoneinfo import ZoneInfo

    tz, out = ZoneInfo(zone), []
    day = date(year, 1, 1)
    prev = datetime(year - 1, 12, 31, 12, tzinfo=tz).utcoffset()
    while day.year == year:
        cur = datetime(day.year, day.month, day.day, 12, tzinfo=tz).utcoffset()
        if cur != prev:
            out.append((day.month, day.day))
        prev, day = cur, day + timedelta(days=1)
    return tuple(out)


@st.composite
def near_transition(draw):
    zone = draw(st.sampled_from([z for z in DST_ZONES if z != "Asia/Kolkata"]))
    year = draw(st.integers(2015, 2030))
    month, day = draw(st.sampled_from(_transition_days(zone, year)))
    return year, month, day, draw(st.integers(0, 4)), draw(st.integers(0, 59)), zone


plain_wall_time = st.tuples(
    st.integers(2015, 2030),
    st.sampled_from([3, 4, 9, 10, 11, 1, 2, 6]),
    st.integers(1, 31),
    st.one_of(st.integers(0, 3), st.integers(0, 23)),
    st.one_of(st.sampled_from([0, 15, 30, 45, 59]), st.integers(0, 59)),
    st.sampled_from(DST_ZONES),
)
wall_time = st.one_of(plain_wall_time, near_transition())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(walls=st.lists(wall_time, min_size=1, max_size=60))
def test_wall_time_resolution_matches_zoneinfo(spark, walls):
    from pyspark.sql import functions as F

    from tminus.functions.localtime import known_zone_ids, resolve_wall_time

    df = spark.createDataFrame([(i, *w) for i, w in enumerate(walls)],
                               "i long, year int, month int, day int, hour int, minute int, zone string")
    out = resolve_wall_time(df, known_zone_ids(spark)).select("i", F.unix_millis("target_ts").alias("ms"), "wall_kind")
    got = {r["i"]: (r["ms"], r["wall_kind"]) for r in out.collect()}
    assert [got[i] for i in range(len(walls))] == [_wall_instant(*w) for w in walls]


def _proposal(target_us, label, as_of_us, zone, days=7):
    from zoneinfo import ZoneInfo

    tz = ZoneInfo(zone)
    if target_us is not None and target_us // 1000 > 0:
        t = datetime.fromtimestamp(target_us / 1e6, tz=UTC_TZ).astimezone(tz)
        return dict(year=t.year, month=t.month, day=t.day, hour=t.hour, minute=t.minute,
                    label=label or "", is_default=False)
    now = datetime.fromtimestamp(as_of_us / 1e6, tz=UTC_TZ).astimezone(tz)
    d = now.date() + timedelta(days=days)
    return dict(year=d.year, month=d.month, day=d.day, hour=now.hour, minute=now.minute,
                label="", is_default=True)


UTC_TZ = timezone.utc
EPOCH_2015_US, EPOCH_2031_US = 1_420_070_400_000_000, 1_924_992_000_000_000
stored_target = st.one_of(st.none(), st.sampled_from([0, -1_000, 999]),
                          st.integers(EPOCH_2015_US, EPOCH_2031_US))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(targets=st.lists(st.tuples(stored_target, st.sampled_from([None, "", "Trip"])), min_size=1, max_size=30),
       as_of=st.one_of(st.integers(EPOCH_2015_US, EPOCH_2031_US),
                       near_transition().map(lambda w: _wall_instant(*w)[0] or 1_500_000_000_000).map(lambda ms: ms * 1000)),
       zone=st.sampled_from(DST_ZONES))
def test_form_prefill_matches_zoneinfo(spark, targets, as_of, zone):
    from tminus.operators.board import propose_targets

    data = [(i, _ts(t), label) for i, (t, label) in enumerate(targets)]
    attached = spark.createDataFrame(data, "deadline_id long, target_ts timestamp, label string")
    got = {r["deadline_id"]: {k: v for k, v in r.asDict().items() if k != "deadline_id"}
           for r in propose_targets(attached, _ts(as_of), zone).collect()}
    assert [got[i] for i in range(len(targets))] == [_proposal(t, label, as_of, zone) for t, label in targets]


store_record = st.tuples(
    st.integers(1, 10**6),  # device
    st.integers(1, 999),  # widget number on the device
    st.integers(1, 4_102_444_800_000),  # target, epoch ms
    st.text(st.characters(exclude_categories=["Cs"]), max_size=24),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(records=st.lists(store_record, min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1])))
def test_store_export_then_decode_round_trips(spark, records):
    from pyspark.sql import functions as F

    from tminus.operators.store import decode_store_dump, export_store_entries

    data = [(dev * 1000 + n, dev, _ts(ms * 1000), label) for dev, n, ms, label in records]
    deadlines = spark.createDataFrame(data, "deadline_id long, device_id long, target_ts timestamp, label string")
    dump = export_store_entries(deadlines).withColumn("dumped_at", F.lit(_ts(BASE_US)))
    got = rows(decode_store_dump(dump).drop("dumped_at"))
    exp = [dict(deadline_id=d, device_id=dev, target_ts=ms * 1000, label=label)
           for (d, dev, _, label), (_, _, ms, _) in zip(data, records)]
    assert_same(got, exp, ["deadline_id"])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(cmds=st.lists(command, min_size=1, max_size=25), parts=st.integers(1, 4), cut=st.integers(-1, 41))
def test_last_command_wins_as_of(spark, cmds, parts, cut):
    log = _log(cmds)
    as_of = BASE_US + cut * 1_000_000
    got = rows(S.current_deadlines(_frame(spark, log, parts), F.lit(_ts(as_of))))
    seen = [c for c in log if c["changed_at"] <= as_of]
    exp = [{k: r[k] for k in ["deadline_id", "device_id", "seq", "changed_at", "target_ts", "label"]}
           for r in brute.current(seen).values()]
    assert_same(got, exp, ["deadline_id"])
