"""Every batch job against the brute-force version on the small tables.

The ``odd`` folder holds nulls, repeated rows and repeated keys on purpose.
"""

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same, rows
from tests.conftest import data_dir
from tminus.functions.localtime import known_zone_ids
from tminus.plans import jobs

AS_OF = brute.param_us(jobs.AS_OF)
UNTIL = brute.param_us(jobs.UNTIL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    sub = pd.read_parquet(f"{root}/submissions.parquet")
    cmds = brute.ingest(sub, set(known_zone_ids(spark)))
    return dict(
        root=root,
        cmds=cmds,
        acc=brute.accepted(cmds),
        inst=pd.read_parquet(f"{root}/instances.parquet"),
        ref=pd.read_parquet(f"{root}/refreshes.parquet"),
        dump=pd.read_parquet(f"{root}/pref_dump.parquet"),
    )


def test_ingest_submissions(spark, case):
    got = rows(jobs.ingest_submissions(spark, case["root"]))
    assert_same(got, case["cmds"], ["seq"], [c for c in got[0] if c != "received_at"])


def test_ingest_summary(spark, case):
    got = rows(jobs.ingest_summary(spark, case["root"]))
    counts = {}
    for c in case["cmds"]:
        name = c["reject_reason"] or f"accepted_{c['op']}"
        counts[name] = counts.get(name, 0) + 1
    names = ["accepted_save", "accepted_delete", "invalid_id", "invalid_command", "invalid_datetime", "not_future"]
    assert_same(got, [dict(outcome=n, commands=counts.get(n, 0)) for n in names], ["outcome"])


def test_current_deadlines(spark, case):
    got = rows(jobs.current_deadlines(spark, case["root"]))
    exp = [
        {k: r[k] for k in ["deadline_id", "device_id", "seq", "changed_at", "target_ts", "label"]}
        for r in brute.current(case["acc"], AS_OF).values()
    ]
    assert_same(got, exp, ["deadline_id"])


@pytest.mark.parametrize("compact", [False, True])
def test_countdown_board(spark, case, compact):
    fn = jobs.countdown_board_compact if compact else jobs.countdown_board
    got = rows(fn(spark, case["root"]))
    assert_same(got, brute.board(case["acc"], case["inst"], AS_OF, compact), ["deadline_id"])


def test_board_status_counts(spark, case):
    got = rows(jobs.board_status_counts(spark, case["root"]))
    b = brute.board(case["acc"], case["inst"], AS_OF)
    exp = [dict(status=s, widgets=sum(r["status"] == s for r in b)) for s in ("UNSET", "COUNTING", "REACHED")]
    assert_same(got, exp, ["status"])


def test_save_confirmations(spark, case):
    got = rows(jobs.save_confirmations(spark, case["root"]))
    exp = []
    for c in case["acc"]:
        if c["op"] == "save":
            exp.append(dict(seq=c["seq"], deadline_id=c["deadline_id"], changed_at=c["changed_at"],
                            fire_at=c["target_ts"] + brute.GRACE_US, **brute.board_row(c, c["changed_at"])))
    assert_same(got, exp, ["seq"])


def test_pending_alarms(spark, case):
    got = rows(jobs.pending_alarms(spark, case["root"]))
    exp = [dict(deadline_id=k, seq=r["seq"], target_ts=r["target_ts"], fire_at=r["target_ts"] + brute.GRACE_US)
           for k, r in brute.current(case["acc"], AS_OF).items() if r["target_ts"] + brute.GRACE_US > AS_OF]
    assert_same(got, exp, ["deadline_id"])


def test_orphan_records(spark, case):
    got = rows(jobs.orphan_records(spark, case["root"]))
    live = set(brute.widgets(case["inst"]))
    exp = [{k: r[k] for k in ["deadline_id", "device_id", "seq", "changed_at", "target_ts", "label"]}
           for k, r in brute.current(case["acc"], UNTIL).items() if k not in live]
    assert_same(got, exp, ["deadline_id"])


def test_propose_targets(spark, case):
    got = rows(jobs.propose_targets(spark, case["root"]))
    assert_same(got, brute.propose(case["acc"], case["inst"], AS_OF, jobs.PROPOSE_ZONE), ["deadline_id"])


def test_ambiguous_local_times(spark, case):
    got = rows(jobs.ambiguous_local_times(spark, case["root"]))
    exp = [dict(seq=c["seq"], deadline_id=c["deadline_id"], zone=c["zone"], wall_time=str(c["wall"]),
                kind=c["kind"], target_ts=c["target_ts"], earlier_ts=c["earlier_ts"])
           for c in case["acc"] if c["op"] == "save" and c["kind"] in ("gap", "repeat")]
    assert_same(got, exp, ["seq"])


def test_save_outcomes(spark, case):
    got = rows(jobs.save_outcomes(spark, case["root"]))
    exp = brute.outcomes(case["acc"], UNTIL)
    assert_same(got, exp, ["seq"], list(got[0].keys()))


def test_completion_events(spark, case):
    got = rows(jobs.completion_events(spark, case["root"]))
    assert_same(got, brute.completions(case["acc"], UNTIL), ["seq"])


def test_status_timeline(spark, case):
    got = rows(jobs.status_timeline(spark, case["root"]))
    exp = brute.timeline(case["acc"], brute.param_us(jobs.LOG_START), UNTIL)
    assert_same(got, exp, ["deadline_id", "start_at"])


def test_alarm_delivery_delays(spark, case):
    got = rows(jobs.alarm_delivery_delays(spark, case["root"]))
    assert_same(got, brute.delays(case["acc"], case["ref"], UNTIL), ["seq"])


def test_refresh_snapshots(spark, case):
    got = rows(jobs.refresh_snapshots(spark, case["root"]))
    exp = brute.snapshots(case["acc"], case["inst"], case["ref"])
    assert_same(got, exp, ["request_id", "deadline_id"], list(got[0].keys()))


def test_boot_rearm(spark, case):
    got = rows(jobs.boot_rearm(spark, case["root"]))
    exp = [dict(request_id=r["request_id"], device_id=r["device_id"], deadline_id=r["deadline_id"],
                requested_at=r["requested_at"], target_ts=r["target_ts"], fire_at=r["target_ts"] + brute.GRACE_US)
           for r in brute.snapshots(case["acc"], case["inst"], case["ref"])
           if r["action"] == "boot" and r["status"] == "COUNTING"]
    assert_same(got, exp, ["request_id", "deadline_id"])


def test_periodic_snapshots(spark, case):
    got = rows(jobs.periodic_snapshots(spark, case["root"]))
    start = brute.param_us(jobs.GRID_START)
    keyed = brute.by_key(case["acc"])
    exp = []
    for n in range(48):
        t = start + n * jobs.GRID_EVERY_MS * 1000
        for k in brute.widgets(case["inst"]):
            exp.append(dict(tick_at=t, deadline_id=k, **brute.board_row(brute.record_at(keyed.get(k, []), t), t)))
    assert_same(got, exp, ["tick_at", "deadline_id"])


def test_decode_store_dump(spark, case):
    got = rows(jobs.decode_store_dump(spark, case["root"]))
    assert_same(got, brute.decode_dump(case["dump"]), ["deadline_id"])


def test_restore_and_apply(spark, case):
    got = rows(jobs.restore_and_apply(spark, case["root"]))
    assert_same(got, brute.restore(brute.decode_dump(case["dump"]), case["acc"]), ["deadline_id"])


def test_export_store_entries(spark, case):
    got = rows(jobs.export_store_entries(spark, case["root"]))
    recs = list(brute.current(case["acc"], UNTIL).values())
    assert_same(got, brute.export(recs), ["device_id", "pref_key"])


def test_quarantine_by_device(spark, case):
    from datetime import date, timedelta

    got = rows(jobs.quarantine_by_device(spark, case["root"]))
    counts = {}
    for c in case["cmds"]:
        if c["reject_reason"] is not None:
            day = date(1970, 1, 1) + timedelta(days=c["received_at"] // 86_400_000_000)
            k = (c["device_id"], day, c["reject_reason"])
            counts[k] = counts.get(k, 0) + 1
    exp = [dict(device_id=k[0], day=k[1], reject_reason=k[2], commands=n) for k, n in counts.items()]
    assert_same(got, exp, ["device_id", "day", "reject_reason"])


def test_label_truncations(spark, case):
    got = rows(jobs.label_truncations(spark, case["root"]))
    sub = pd.read_parquet(f"{case['root']}/submissions.parquet").drop_duplicates("seq")
    exp = []
    for r in sub.to_dict("records"):
        if brute.none(r["op"]) != "save":
            continue
        typed = brute.none(r["label"]) or ""
        capped, units = "", 0
        for ch in typed:
            u = 2 if ord(ch) > 0xFFFF else 1
            if units + u > 24:
                break
            capped += ch
            units += u
        stored = brute.clean_label(typed)
        if capped != typed or stored != capped:
            did = brute.none(r["deadline_id"])
            exp.append(dict(seq=int(r["seq"]), deadline_id=None if did is None else int(did), typed_label=typed,
                            stored_label=stored, cut=capped != typed, stripped=stored != capped,
                            lost=typed[len(capped):]))
    assert_same(got, exp, ["seq"])
