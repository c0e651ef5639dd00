"""Each batch job equals its reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from tests import brute
from tests.compare import assert_same, rows
from tests.conftest import data_dir
from tminus.plans import jobs
from tminus.plans import reference_sql as SQL

CASES = [
    ("ingest_submissions", SQL.VALIDATED_COMMANDS, ["seq"]),
    ("ingest_summary", SQL.INGEST_SUMMARY, ["outcome"]),
    ("current_deadlines", SQL.CURRENT_DEADLINES, ["deadline_id"]),
    ("orphan_records", SQL.ORPHAN_RECORDS, ["deadline_id"]),
    ("pending_alarms", SQL.PENDING_ALARMS, ["deadline_id"]),
    ("countdown_board", SQL.COUNTDOWN_BOARD, ["deadline_id"]),
    ("countdown_board_compact", SQL.COUNTDOWN_BOARD_COMPACT, ["deadline_id"]),
    ("board_status_counts", SQL.BOARD_STATUS_COUNTS, ["status"]),
    ("save_confirmations", SQL.SAVE_CONFIRMATIONS, ["seq"]),
    ("save_outcomes", SQL.SAVE_OUTCOMES, ["seq"]),
    ("completion_events", SQL.COMPLETION_EVENTS, ["seq"]),
    ("decode_store_dump", SQL.DECODE_STORE_DUMP, ["deadline_id"]),
    ("restore_and_apply", SQL.RESTORE_AND_APPLY, ["deadline_id"]),
    ("export_store_entries", SQL.EXPORT_STORE_ENTRIES, ["device_id", "pref_key"]),
    ("refresh_snapshots", SQL.REFRESH_SNAPSHOTS, ["request_id", "deadline_id"]),
    ("boot_rearm", SQL.BOOT_REARM, ["request_id", "deadline_id"]),
    ("periodic_snapshots", SQL.PERIODIC_SNAPSHOTS, ["tick_at", "deadline_id"]),
    ("alarm_delivery_delays", SQL.ALARM_DELIVERY_DELAYS, ["seq"]),
    ("status_timeline", SQL.STATUS_TIMELINE, ["deadline_id", "start_at"]),
    ("propose_targets", SQL.PROPOSE_TARGETS, ["deadline_id"]),
    ("ambiguous_local_times", SQL.AMBIGUOUS_LOCAL_TIMES, ["seq"]),
    ("quarantine_by_device", SQL.QUARANTINE_BY_DEVICE, ["device_id", "day", "reject_reason"]),
    ("label_truncations", SQL.LABEL_TRUNCATIONS, ["seq"]),
    ("deadline_slippage", SQL.DEADLINE_SLIPPAGE, ["first_seq"]),
    ("screen_audit", SQL.SCREEN_AUDIT, ["deadline_id"]),
]


def _value(v):
    """Instants as epoch micros; wall times (naive) as text, the way the Spark rows show them."""
    if hasattr(v, "hour") and hasattr(v, "tzinfo"):
        return str(v) if v.tzinfo is None else brute.us(v)
    return v


def duck(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("submissions", "instances", "refreshes", "pref_dump"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for row in cur.fetchall():
        out.append({n: _value(v) for n, v in zip(names, row)})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, folder, name, sql, key):
    root = data_dir(folder)
    got = rows(getattr(jobs, name)(spark, root))
    assert_same(got, duck(root, sql), key)
