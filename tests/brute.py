"""Plain-Python versions of the jobs, written independently, for comparisons.

Everything works on epoch microseconds (ints) and per-key loops over sorted
lists, the slow obvious way.  Used only by the tests, on small tables.
"""

from __future__ import annotations

import re
import unicodedata
import zoneinfo
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
GRACE_US = 500_000


def us(dt) -> int | None:
    if dt is None or (isinstance(dt, float) and dt != dt) or dt is pd.NaT:
        return None
    if isinstance(dt, pd.Timestamp):
        dt = dt.to_pydatetime()
    delta = dt - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def param_us(text: str) -> int:
    return us(datetime.fromisoformat(text).replace(tzinfo=UTC))


def none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


_WS = set(chr(c) for c in range(0x09, 0x0E)) | set(chr(c) for c in range(0x1C, 0x20))


def _is_ws(ch: str) -> bool:
    return ch in _WS or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def clean_label(s):
    s = "" if s is None else s
    out, units = [], 0
    for ch in s:
        u = 2 if ord(ch) > 0xFFFF else 1
        if units + u > 24:
            break
        out.append(ch)
        units += u
    s = "".join(out)
    i, j = 0, len(s)
    while i < j and _is_ws(s[i]):
        i += 1
    while j > i and _is_ws(s[j - 1]):
        j -= 1
    return s[i:j]


def shown(label):
    label = "" if label is None else label
    return "COUNTDOWN" if all(_is_ws(c) for c in label) else label


def resolve(y, m, d, h, mi, zone, zones):
    """(target_us, kind, earlier_us, wall) for a typed wall time."""
    vals = [none(v) for v in (y, m, d, h, mi)]
    if any(v is None for v in vals) or zone is None or zone not in zones:
        return None, None, None, None
    try:
        wall = datetime(*[int(v) for v in vals])
    except ValueError:
        return None, None, None, None
    tz = zoneinfo.ZoneInfo(zone)
    a = us(wall.replace(tzinfo=tz, fold=0).astimezone(UTC))
    b = us(wall.replace(tzinfo=tz, fold=1).astimezone(UTC))

    def back(x):
        return (EPOCH + timedelta(microseconds=x)).astimezone(tz).replace(tzinfo=None)

    if a != b and back(a) == wall and back(b) == wall:
        return max(a, b), "repeat", min(a, b), wall
    if back(a) != wall:
        return a, "gap", None, wall
    return a, "unique", None, wall


def ingest(sub: pd.DataFrame, zones) -> list[dict]:
    seen, rows = set(), []
    for r in sub.to_dict("records"):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        op = none(r["op"])
        ca = us(none(r["changed_at"]))
        did = none(r["deadline_id"])
        did = None if did is None else int(did)
        if op == "save":
            tgt, kind, earlier, wall = resolve(
                r["year"], r["month"], r["day"], r["hour"], r["minute"], none(r["zone"]), zones
            )
        else:
            tgt = kind = earlier = wall = None
        label = "" if op == "delete" else clean_label(none(r["label"]))
        if did is None or did == 0:
            reason = "invalid_id"
        elif op not in ("save", "delete") or ca is None:
            reason = "invalid_command"
        elif op == "save" and tgt is None:
            reason = "invalid_datetime"
        elif op == "save" and tgt // 1000 <= ca // 1000:
            reason = "not_future"
        else:
            reason = None
        rows.append(
            dict(
                seq=int(r["seq"]), deadline_id=did, device_id=int(r["device_id"]), op=op,
                changed_at=ca, received_at=us(r["received_at"]), target_ts=tgt, label=label,
                reject_reason=reason, kind=kind, earlier_ts=earlier, wall=wall, zone=none(r["zone"]),
            )
        )
    return rows


def accepted(cmds):
    return [c for c in cmds if c["reject_reason"] is None]


def by_key(cmds):
    keyed = defaultdict(list)
    for c in cmds:
        keyed[c["deadline_id"]].append(c)
    for v in keyed.values():
        v.sort(key=lambda c: (c["changed_at"], c["seq"]))
    return keyed


def record_at(cmds_sorted, t):
    """Record in force at t (a save dict) or None."""
    last = None
    for c in cmds_sorted:
        if c["changed_at"] <= t:
            last = c
        else:
            break
    return last if last is not None and last["op"] == "save" else None


def current(acc, as_of=None):
    out = {}
    for k, cs in by_key(acc).items():
        rec = record_at(cs, as_of if as_of is not None else 1 << 62)
        if rec is not None:
            out[k] = rec
    return out


def hms(ms):
    s = ms // 1000
    return f"{s // 3600}:{(s // 60) % 60:02d}:{s % 60:02d}"


def compact(ms):
    s = ms // 1000
    return f"{(s // 60) % 60:02d}:{s % 60:02d}" if ms < 3_600_000 else hms(ms)


def board_row(rec, at_us, short=False):
    if rec is None or rec["target_ts"] is None:
        return dict(status="UNSET", display_label="TAP TO SET", target_ts=None, remaining_ms=None, display_text=None)
    t_ms, n_ms = rec["target_ts"] // 1000, at_us // 1000
    lab = shown(rec["label"])
    if t_ms <= n_ms:
        return dict(status="REACHED", display_label=lab, target_ts=rec["target_ts"], remaining_ms=0, display_text="EVENT REACHED")
    left = t_ms - n_ms
    return dict(status="COUNTING", display_label=lab, target_ts=rec["target_ts"], remaining_ms=left,
                display_text=compact(left) if short else hms(left))


def widgets(inst: pd.DataFrame):
    out = {}
    for r in inst.to_dict("records"):
        out.setdefault(int(r["deadline_id"]), int(r["device_id"]))
    return out


def board(acc, inst, as_of_us, short=False):
    keyed = by_key(acc)
    rows = []
    for k, dev in widgets(inst).items():
        rec = record_at(keyed.get(k, []), as_of_us)
        rows.append(dict(deadline_id=k, device_id=dev, as_of=as_of_us, **board_row(rec, as_of_us, short)))
    return rows


def outcomes(acc, until_us):
    rows = []
    for k, cs in by_key(acc).items():
        for i, c in enumerate(cs):
            if c["op"] != "save":
                continue
            fire = c["target_ts"] + GRACE_US
            nxt = cs[i + 1] if i + 1 < len(cs) else None
            if nxt is not None and nxt["changed_at"] <= fire:
                outcome = "replaced" if nxt["op"] == "save" else "deleted"
                ended, by = nxt["changed_at"], nxt["seq"]
            elif fire <= until_us:
                outcome, ended, by = "completed", fire, None
            else:
                outcome, ended, by = "pending", None, None
            rows.append(dict(seq=c["seq"], deadline_id=k, target_ts=c["target_ts"], fire_at=fire,
                             outcome=outcome, ended_at=ended, ended_by_seq=by, label=c["label"],
                             next_changed_at=None if nxt is None else nxt["changed_at"]))
    return rows


def completions(acc, until_us):
    return [dict(seq=o["seq"], deadline_id=o["deadline_id"], target_ts=o["target_ts"], fire_at=o["fire_at"],
                 display_label=shown(o["label"])) for o in outcomes(acc, until_us) if o["outcome"] == "completed"]


def timeline(acc, w0, w1):
    """Evaluate the status at every breakpoint and merge equal neighbours."""
    rows = []
    for k, cs in by_key(acc).items():
        points = {w0}
        for c in cs:
            for t in (c["changed_at"], c["target_ts"]):
                if t is not None and w0 < t < w1:
                    points.add(t)
        points = sorted(points)
        segs = []
        for p in points:
            rec = record_at(cs, p)
            if rec is None:
                st = ("UNSET", None)
            elif rec["target_ts"] <= p:
                st = ("REACHED", rec["seq"])
            else:
                st = ("COUNTING", rec["seq"])
            if segs and segs[-1][1] == st:
                continue
            segs.append((p, st))
        for i, (p, st) in enumerate(segs):
            end = segs[i + 1][0] if i + 1 < len(segs) else w1
            rows.append(dict(deadline_id=k, start_at=p, end_at=end, status=st[0], seq=st[1]))
    return rows


ACTIONS = ("update", "target_reached", "refresh", "boot")


def distinct_requests(ref: pd.DataFrame):
    seen, out = set(), []
    for r in ref.to_dict("records"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        out.append(r)
    return out


def snapshots(acc, inst, ref):
    keyed = by_key(acc)
    per_dev = defaultdict(list)
    for k, dev in widgets(inst).items():
        per_dev[dev].append(k)
    rows = []
    for r in distinct_requests(ref):
        action = none(r["action"])
        if action not in ACTIONS:
            continue
        did = none(r["deadline_id"])
        if action == "boot" or did is None or int(did) == 0:
            ids = per_dev.get(int(r["device_id"]), [])
        else:
            ids = [int(did)]
        at = us(r["requested_at"])
        for k in ids:
            rec = record_at(keyed.get(k, []), at)
            rows.append(dict(request_id=int(r["request_id"]), action=action, deadline_id=k, requested_at=at,
                             device_id=int(r["device_id"]), **board_row(rec, at)))
    return rows


def delays(acc, ref, until_us):
    reqs = defaultdict(list)
    for r in distinct_requests(ref):
        if none(r["action"]) == "target_reached" and none(r["deadline_id"]) is not None:
            reqs[int(r["deadline_id"])].append((us(r["requested_at"]), int(r["request_id"])))
    rows = []
    for o in outcomes(acc, until_us):
        if o["outcome"] != "completed":
            continue
        cands = [q for q in reqs.get(o["deadline_id"], [])
                 if q[0] >= o["fire_at"] and (o["next_changed_at"] is None or q[0] < o["next_changed_at"])]
        best = min(cands) if cands else None
        rows.append(dict(seq=o["seq"], deadline_id=o["deadline_id"], fire_at=o["fire_at"],
                         request_id=None if best is None else best[1],
                         requested_at=None if best is None else best[0],
                         delay_ms=None if best is None else best[0] // 1000 - o["fire_at"] // 1000))
    return rows


KEY = re.compile(r"(target_millis|label)_([1-9][0-9]{0,2})")


def decode_dump(dump: pd.DataFrame):
    latest = {}
    for r in dump.to_dict("records"):
        t = us(r["dumped_at"])
        latest[r["device_id"]] = max(latest.get(r["device_id"], t), t)
    recs = {}
    for r in dump.to_dict("records"):
        if us(r["dumped_at"]) != latest[r["device_id"]]:
            continue
        m = KEY.fullmatch(r["pref_key"])
        if not m:
            continue
        k = int(r["device_id"]) * 1000 + int(m.group(2))
        rec = recs.setdefault(k, dict(deadline_id=k, device_id=int(r["device_id"]), dumped_at=us(r["dumped_at"]),
                                      target_ts=None, label=""))
        if m.group(1) == "target_millis":
            v = none(r["long_value"])
            rec["target_ts"] = int(v) * 1000 if v is not None and int(v) > 0 else None
        else:
            v = none(r["string_value"])
            rec["label"] = "" if v is None else v
    return list(recs.values())


def restore(dump_recs, acc):
    out = {}
    for d in dump_recs:
        if d["target_ts"] is not None:
            out[d["deadline_id"]] = dict(deadline_id=d["deadline_id"], device_id=d["device_id"], source="dump",
                                         seq=None, changed_at=None, target_ts=d["target_ts"], label=d["label"])
    for k, cs in by_key(acc).items():
        last = cs[-1]
        if last["op"] == "save":
            out[k] = dict(deadline_id=k, device_id=last["device_id"], source="log", seq=last["seq"],
                          changed_at=last["changed_at"], target_ts=last["target_ts"], label=last["label"])
        else:
            out.pop(k, None)
    return list(out.values())


def export(recs):
    rows = []
    for r in recs:
        n = r["deadline_id"] - r["device_id"] * 1000
        rows.append(dict(device_id=r["device_id"], pref_key=f"target_millis_{n}", long_value=r["target_ts"] // 1000,
                         string_value=None))
        rows.append(dict(device_id=r["device_id"], pref_key=f"label_{n}", long_value=None, string_value=r["label"]))
    return rows


def propose(acc, inst, as_of_us, zone, days=7):
    tz = zoneinfo.ZoneInfo(zone)
    keyed = by_key(acc)
    rows = []
    for k in widgets(inst):
        rec = record_at(keyed.get(k, []), as_of_us)
        if rec is not None and rec["target_ts"] // 1000 > 0:
            loc = (EPOCH + timedelta(microseconds=rec["target_ts"])).astimezone(tz)
            rows.append(dict(deadline_id=k, year=loc.year, month=loc.month, day=loc.day, hour=loc.hour,
                             minute=loc.minute, label=rec["label"], is_default=False))
        else:
            now = (EPOCH + timedelta(microseconds=as_of_us)).astimezone(tz)
            d = now.date() + timedelta(days=days)
            rows.append(dict(deadline_id=k, year=d.year, month=d.month, day=d.day, hour=now.hour,
                             minute=now.minute, label="", is_default=True))
    return rows
