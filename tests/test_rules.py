"""Hand-built cases for each rule, on tiny frames the tests create."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tminus.functions.durations import compact_text, hms_text
from tminus.functions.instants import instant
from tminus.functions.labels import clean_label
from tminus.functions.localtime import known_zone_ids, resolve_wall_time
from tminus.operators import board as B
from tminus.operators import ingest as I
from tminus.operators import refresh as R
from tminus.operators import state as S
from tminus.operators import timeline as TL
from tminus.sources.schemas import INSTANCES, REFRESHES, SUBMISSIONS

UTC = timezone.utc

# Wall time, zone, expected epoch ms (NULL when it cannot resolve), kind.
WALL_CASES = [
    ((2024, 6, 1, 9, 0), "Asia/Kolkata", 1717212600000, "unique"),
    ((2024, 3, 10, 2, 30), "America/New_York", 1710055800000, "gap"),
    ((2024, 11, 2, 12, 0), "America/New_York", 1730563200000, "unique"),
    ((2024, 11, 3, 1, 30), "America/New_York", 1730615400000, "repeat"),
    ((2024, 11, 3, 2, 0), "America/New_York", 1730617200000, "unique"),
    ((2024, 4, 7, 1, 45), "Australia/Lord_Howe", 1712416500000, "repeat"),
    ((2024, 10, 6, 2, 15), "Australia/Lord_Howe", 1728143100000, "gap"),
    ((2024, 2, 30, 0, 0), "UTC", None, None),
    ((2024, 4, 31, 0, 0), "UTC", None, None),
    ((2024, 1, 1, 24, 0), "UTC", None, None),
    ((2024, 1, 1, 0, 60), "UTC", None, None),
    ((2024, 2, 3, 0, 0), "Nope/X", None, None),
    ((2024, 2, 3, 0, 0), "europe/berlin", None, None),
    ((2024, 2, 3, 0, 0), "Europe/Berlin ", None, None),
    ((2024, 2, 3, 0, 0), "", None, None),
    ((2024, 2, 3, 0, 0), None, None, None),
    ((None, 2, 3, 0, 0), "UTC", None, None),
]


def test_wall_time_resolution(spark):
    data = [(*w, z) for w, z, _, _ in WALL_CASES]
    df = spark.createDataFrame(data, "year int, month int, day int, hour int, minute int, zone string")
    got = rows(resolve_wall_time(df, known_zone_ids(spark)).select(
        F.unix_millis("target_ts").alias("ms"), "wall_kind"))
    assert [(r["ms"], r["wall_kind"]) for r in got] == [(ms, kind) for _, _, ms, kind in WALL_CASES]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_resolution_ignores_session_zone(spark, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        test_wall_time_resolution(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


LABEL_CASES = [
    ("  Trip ", "Trip"),
    ("", ""),
    (None, ""),
    ("\t 　", ""),
    ("A  B", "A  B"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWX"),
    ("  ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUV"),
    ("lower case kept", "lower case kept"),
    ("\U0001F600" * 13, "\U0001F600" * 12),
    ("a" + "\U0001F600" * 12, "a" + "\U0001F600" * 11),
    ("卒業式" * 9, ("卒業式" * 9)[:24]),
    ("x ", "x"),
]


def test_label_cleaning(spark):
    df = spark.createDataFrame([(a,) for a, _ in LABEL_CASES], "label string")
    got = [r["c"] for r in df.select(clean_label(F.col("label")).alias("c")).collect()]
    assert got == [b for _, b in LABEL_CASES]


DURATIONS = [
    (3493272000, "970:21:12", "970:21:12"),
    (360000000, "100:00:00", "100:00:00"),
    (3600000, "1:00:00", "1:00:00"),
    (3599999, "0:59:59", "59:59"),
    (1, "0:00:00", "00:00"),
]


def test_duration_texts(spark):
    df = spark.createDataFrame([(ms,) for ms, _, _ in DURATIONS], "ms long")
    got = df.select(hms_text(F.col("ms")).alias("a"), compact_text(F.col("ms")).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(a, b) for _, a, b in DURATIONS]


def ts(h, m, s=0, ms=0):
    return datetime(2024, 1, 1, h, m, s, ms * 1000, tzinfo=UTC)


# A small command history, all on 2024-01-01 (UTC fields), widgets 1 to 7.
# (seq, id, op, changed_at, (hour, minute) of target or None, label)
HISTORY = [
    (1, 1, "save", ts(9, 0), (10, 0), "TRIP"),
    (2, 2, "save", ts(9, 0), (10, 0), "EXAM"),
    (3, 2, "save", ts(9, 30), (11, 0), ""),
    (4, 3, "save", ts(9, 0), (10, 0), "LAUNCH"),
    (5, 3, "delete", ts(9, 45), None, None),
    (6, 4, "save", ts(9, 0), (9, 0), "NOW"),
    (7, 1, "save", ts(9, 10), (8, 0), "OLD"),
    (8, 0, "save", ts(9, 0), (10, 0), "ZERO"),
    (9, 5, "save", ts(9, 0), (10, 0), "A"),
    (10, 5, "save", ts(10, 0, 0, 200), (12, 0), "B"),
    (11, 6, "save", ts(9, 0), (10, 0), "C"),
    (12, 6, "save", ts(9, 20), (10, 0), "D"),
    (13, 7, "save", ts(9, 0), (10, 0), "X"),
    (14, 7, "save", ts(9, 0), (11, 0), "Y"),
    (15, 1, "save", ts(10, 30), (11, 30), "RETURN"),
    # Odd rows: a repeated delivery, an unknown op and a missing id.
    (15, 1, "save", ts(10, 30), (11, 30), "RETURN"),
    (16, 2, "SAVE", ts(9, 50), (12, 0), "CAPS"),
    (17, None, "save", ts(9, 50), (12, 0), "NOID"),
]


@pytest.fixture(scope="module")
def history(spark):
    data = []
    for seq, did, op, at, tgt, label in HISTORY:
        fields = (2024, 1, 1, tgt[0], tgt[1], "UTC") if tgt else (None,) * 6
        data.append((did, 9, seq, op, at, at, *fields, label))
    subs = spark.createDataFrame(data, SUBMISSIONS)
    cmds = I.ingest_submissions(subs, known_zone_ids(spark))
    inst = spark.createDataFrame([(i, 9, None, ts(8, 0)) for i in range(1, 8)] + [(1, 9, None, ts(8, 0))], INSTANCES)
    return cmds, inst


def test_history_reasons(history):
    cmds, _ = history
    got = {r["seq"]: r["reject_reason"] for r in cmds.collect()}
    assert len(got) == 17
    assert got[6] == "not_future" and got[7] == "not_future"
    assert got[8] == "invalid_id" and got[17] == "invalid_id"
    assert got[16] == "invalid_command"
    assert all(got[s] is None for s in (1, 2, 3, 4, 5, 9, 10, 11, 12, 13, 14, 15))


def test_history_board_at_ten(history):
    cmds, inst = history
    as_of = "2024-01-01 10:00:00"
    attached = S.attach_deadlines(S.live_instances(inst), S.current_deadlines(I.accepted(cmds), instant(as_of)))
    got = {r["deadline_id"]: (r["status"], r["display_label"], r["display_text"])
           for r in B.countdown_board(attached, as_of).collect()}
    assert got == {
        1: ("REACHED", "TRIP", "EVENT REACHED"),
        2: ("COUNTING", "COUNTDOWN", "1:00:00"),
        3: ("UNSET", "TAP TO SET", None),
        4: ("UNSET", "TAP TO SET", None),
        5: ("REACHED", "A", "EVENT REACHED"),
        6: ("REACHED", "D", "EVENT REACHED"),
        7: ("COUNTING", "Y", "1:00:00"),
    }


def test_history_completions(history):
    cmds, _ = history
    out = TL.save_outcomes(TL.with_successor(I.accepted(cmds)), "2024-01-01 13:00:00")
    done = {r["seq"]: r["fire_ms"] for r in TL.completion_events(out).select("seq", F.unix_millis("fire_at").alias("fire_ms")).collect()}
    assert sorted(done) == [1, 3, 10, 12, 14, 15]
    assert done[1] == int(ts(10, 0, 0, 500).timestamp() * 1000)
    outcomes = {r["seq"]: r["outcome"] for r in out.collect()}
    assert outcomes[2] == "replaced" and outcomes[4] == "deleted" and outcomes[9] == "replaced"
    assert outcomes[11] == "replaced" and outcomes[13] == "replaced"


def test_history_refreshes(spark, history):
    cmds, inst = history
    reqs = spark.createDataFrame(
        [
            (1, 9, None, "refresh", ts(10, 0), ts(10, 0)),
            (2, 9, 3, "update", ts(9, 44), ts(9, 44)),
            (3, 9, 3, "update", ts(9, 45), ts(9, 45)),
            (4, 9, 99, "update", ts(10, 0), ts(10, 0)),
            (4, 9, 99, "update", ts(10, 0), ts(10, 0)),  # repeated delivery
            (5, 9, 0, "resize", ts(10, 0), ts(10, 0)),  # unknown action
            (6, 9, None, "boot", ts(9, 50), ts(9, 50)),
        ],
        REFRESHES,
    )
    snaps = R.refresh_snapshots(reqs, S.live_instances(inst), I.accepted(cmds))
    got = {(r["request_id"], r["deadline_id"]): (r["status"], r["display_text"]) for r in snaps.collect()}
    assert len([k for k in got if k[0] == 1]) == 7
    assert got[(1, 2)] == ("COUNTING", "1:00:00")
    assert got[(2, 3)] == ("COUNTING", "0:16:00")
    assert got[(3, 3)] == ("UNSET", None)
    assert got[(4, 99)] == ("UNSET", None)
    assert not [k for k in got if k[0] == 5]
    rearm = {r["deadline_id"] for r in R.boot_rearm(snaps.withColumn("device_id", F.lit(9))).collect()}
    assert rearm == {1, 2, 5, 6, 7}


def test_history_periodic(history):
    cmds, inst = history
    snaps = R.periodic_snapshots(S.live_instances(inst), I.accepted(cmds), "2024-01-01 09:00:00", "2024-01-01 11:00:00")
    assert snaps.count() == 28
    ticks = {r["ms"] for r in snaps.select(F.unix_millis("tick_at").alias("ms")).collect()}
    assert ticks == {int(t.timestamp() * 1000) for t in (ts(9, 0), ts(9, 30), ts(10, 0), ts(10, 30))}


def test_labels_zones_keys_and_old_targets(spark):
    """Only deletes lose their label; zone ids are the database's; store keys match to the end; old targets are reached."""
    from tminus.operators import board, store

    form = "seq long, deadline_id long, device_id long, op string, changed_at timestamp, received_at timestamp, year int, month int, day int, hour int, minute int, zone string, label string"
    at = datetime(2026, 3, 1)
    ops = [("edit", "UTC"), (None, "UTC"), ("delete", "UTC"), ("save", "EST"), ("save", "ROC"), ("save", "SystemV/EST5")]
    subs = spark.createDataFrame([(i, 1001, 1, op, at, at, 2026, 7, 1, 12, 0, zone, " text ") for i, (op, zone) in enumerate(ops)], form)
    got = rows(I.ingest_submissions(subs, known_zone_ids(spark)).orderBy("seq"))
    assert [r["label"] for r in got] == ["text", "text", "", "text", "text", "text"]
    assert [r["reject_reason"] for r in got[3:]] == [None, None, "invalid_datetime"]
    assert (got[3]["target_ts"] - got[4]["target_ts"]) // 3_600_000_000 == 13

    keys = spark.createDataFrame([("label_7",), ("label_7\n",)], "k string")
    assert keys.where(F.col("k").rlike(store.ENTRY_KEY)).count() == 1
    old = spark.sql("select timestamp'1969-01-01' as t, 'x' as l, timestamp'2026-01-01' as n")
    assert old.select(*board.board_columns(F.col("t"), F.col("l"), F.col("n"))).first().status == "REACHED"
