"""Streaming jobs equal their batch definitions, whatever the split or restarts.

The logs are dealt out over several deliveries in no order of time; each micro-batch
reads one file.  Half the deliveries are streamed, the job is stopped, the rest
arrive, and the job is started again on the same checkpoint.
"""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same, rows
from tests.conftest import data_dir
from tminus.functions.localtime import known_zone_ids
from tminus.plans import jobs, streams

PARTS = 4
LATE_US = 3_600_000_000


def _split(src_root: str, dst: str, name: str, parts: int, upto: int | None = None, start: int = 0) -> None:
    """Copy table ``name`` into ``dst`` as deliveries ``start..upto-1``, dealt out without regard to time."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    turn = pa.array([i * 7919 % 1009 % parts for i in range(len(table))])
    for i in range(start, upto if upto is not None else parts):
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.filter(pc.equal(turn, i)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _on_time(df: pd.DataFrame, event: str) -> pd.DataFrame:
    lag = (df["received_at"] - df[event]).dt.total_seconds() * 1e6
    return df[df[event].notna() & (lag <= LATE_US)]


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


NOTHING_YET = {"complete_to": "2026-01-01 00:00:00"}  # before the first row of the logs


def _run_twice(spark, fn, small, tables, first=None, **kw):
    """Stream the first half of the files, stop, add the rest, resume on the same checkpoint."""
    src = tempfile.mkdtemp(prefix="tminus-src-")
    out = tempfile.mkdtemp(prefix="tminus-out-")
    shutil.copy(f"{small}/instances.parquet", f"{src}/instances.parquet")
    for t in tables:
        _split(small, src, t, PARTS, upto=PARTS // 2)
    fn(spark, src, out_dir=out, max_files_per_trigger=1, **kw, **(first or {})).count()
    for t in tables:
        _split(small, src, t, PARTS, start=PARTS // 2)
    return fn(spark, src, out_dir=out, max_files_per_trigger=1, **kw)


def test_stream_ingest_equals_batch(spark, small):
    got = rows(_run_twice(spark, streams.stream_ingest_submissions, small, ["submissions"]))
    exp = rows(jobs.validated_commands(spark, small))
    assert_same(got, exp, ["seq"])


def test_maintain_deadlines_equals_last_command_wins(spark, small):
    got = rows(_run_twice(spark, streams.maintain_deadlines, small, ["submissions"]))
    sub = pd.read_parquet(f"{small}/submissions.parquet")
    acc = brute.accepted(brute.ingest(sub, set(known_zone_ids(spark))))
    exp = [{k: r[k] for k in ["deadline_id", "device_id", "seq", "changed_at", "target_ts", "label"]}
           for r in brute.current(acc).values()]
    assert_same(got, exp, ["deadline_id"])


def test_stream_completions_equal_batch_over_timely_rows(spark, small):
    got = rows(_run_twice(spark, streams.stream_completions, small, ["submissions"], NOTHING_YET))
    sub = _on_time(pd.read_parquet(f"{small}/submissions.parquet"), "changed_at")
    acc = brute.accepted(brute.ingest(sub, set(known_zone_ids(spark))))
    assert_same(got, brute.completions(acc, brute.param_us(jobs.UNTIL)), ["seq"])


def test_stream_refresh_snapshots_equal_batch_over_timely_rows(spark, small):
    got = rows(_run_twice(spark, streams.stream_refresh_snapshots, small, ["submissions", "refreshes"], NOTHING_YET))
    sub = _on_time(pd.read_parquet(f"{small}/submissions.parquet"), "changed_at")
    ref = _on_time(pd.read_parquet(f"{small}/refreshes.parquet"), "requested_at")
    inst = pd.read_parquet(f"{small}/instances.parquet")
    acc = brute.accepted(brute.ingest(sub, set(known_zone_ids(spark))))
    exp = brute.snapshots(acc, inst, ref)
    for r in exp:
        r.pop("device_id")
    assert_same(got, exp, ["request_id", "deadline_id"])


def _timely_accepted(spark, root):
    sub = _on_time(pd.read_parquet(f"{root}/submissions.parquet"), "changed_at")
    return brute.accepted(brute.ingest(sub, set(known_zone_ids(spark))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_marks_release_every_result_once(spark, folder):
    """However the mark moves forward, the results are those of one pass, each appended once."""
    root = data_dir(folder)
    acc = _timely_accepted(spark, root)
    ref = _on_time(pd.read_parquet(f"{root}/refreshes.parquet"), "requested_at")
    inst = pd.read_parquet(f"{root}/instances.parquet")
    start, keyed = brute.param_us(jobs.GRID_START), brute.by_key(acc)
    ticks = [start + n * jobs.GRID_EVERY_MS * 1000 for n in range(48)]
    grid = [dict(tick_at=t, deadline_id=k, **brute.board_row(brute.record_at(keyed.get(k, []), t), t))
            for t in ticks for k in brute.widgets(inst)]
    answers = [{c: v for c, v in r.items() if c != "device_id"} for r in brute.snapshots(acc, inst, ref)]
    for job, expected, key in (
        (streams.stream_completions, brute.completions(acc, brute.param_us(jobs.UNTIL)), ["seq"]),
        (streams.stream_refresh_snapshots, answers, ["request_id", "deadline_id"]),
        (streams.stream_periodic_snapshots, grid, ["tick_at", "deadline_id"]),
    ):
        out = tempfile.mkdtemp(prefix="tminus-out-")
        job(spark, root, out_dir=out, complete_to="2026-04-01 10:00:00")
        job(spark, root, out_dir=out, complete_to="2026-04-01 10:15:00")
        job(spark, root, out_dir=out)
        assert_same(rows(job(spark, root, out_dir=out)), expected, key)


def test_completions_of_a_log_that_ends_early(spark, small):
    """The clock is the caller's mark, not the newest row."""
    src = tempfile.mkdtemp(prefix="tminus-src-")
    sub = pq.read_table(f"{small}/submissions.parquet")
    cut = pa.scalar(pd.Timestamp("2026-04-10"), pa.timestamp("us")).cast(sub.schema.field("received_at").type)
    pq.write_table(sub.filter(pc.less(sub["received_at"], cut)), f"{src}/submissions.parquet")
    got = rows(streams.stream_completions(spark, src))
    assert_same(got, brute.completions(_timely_accepted(spark, src), brute.param_us(jobs.UNTIL)), ["seq"])


def test_rows_behind_the_mark_are_kept_aside(spark, small):
    src, out = tempfile.mkdtemp(prefix="tminus-src-"), tempfile.mkdtemp(prefix="tminus-out-")
    _split(small, src, "submissions", 2, upto=1)
    before = rows(streams.stream_completions(spark, src, out_dir=out))
    _split(small, src, "submissions", 2, start=1)
    after = rows(streams.stream_completions(spark, src, out_dir=out))
    assert_same(after, before, ["seq"])
    late = {r["seq"] for r in streams.late_commands(spark, out).collect()}
    first = set(pq.read_table(f"{src}/submissions-000.parquet")["seq"].to_pylist())
    until = brute.param_us(jobs.UNTIL)
    assert late == {c["seq"] for c in _timely_accepted(spark, small) if c["changed_at"] <= until} - first


def test_a_release_that_stopped_half_way_is_repeated(spark, small):
    """Results without their carried commands do not count; a finished release is left as it is."""
    out = tempfile.mkdtemp(prefix="tminus-out-")
    expected = rows(streams.stream_completions(spark, small, out_dir=out))
    [whole] = os.listdir(f"{out}/released")
    assert_same(rows(streams.stream_completions(spark, small, out_dir=out)), expected, ["seq"])
    assert os.listdir(f"{out}/released") == [whole]
    other = tempfile.mkdtemp(prefix="tminus-out-")
    shutil.copytree(f"{out}/released/{whole}/results", f"{other}/released/{whole}/results")
    assert_same(rows(streams.stream_completions(spark, small, out_dir=other)), expected, ["seq"])
    assert len(os.listdir(f"{other}/released")) == 2


def test_commands_appended_twice_change_nothing(spark, small):
    """A micro-batch that is run again after a failure appends its rows a second time."""
    out = tempfile.mkdtemp(prefix="tminus-out-")
    expected = rows(streams.maintain_deadlines(spark, small, out_dir=out))
    spark.read.parquet(f"{out}/output").limit(500).write.mode("append").parquet(f"{out}/output")
    assert_same(rows(streams.maintain_deadlines(spark, small, out_dir=out)), expected, ["deadline_id"])


def test_streams_read_tables_stored_as_folders(spark, small):
    """A table may be one file or a folder of part files, as any large table is."""
    src = tempfile.mkdtemp(prefix="tminus-src-")
    for name in ("submissions", "refreshes", "instances"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(2).write.parquet(f"{src}/{name}.parquet")
    for job in (streams.stream_ingest_submissions, streams.maintain_deadlines, streams.stream_completions, streams.stream_refresh_snapshots):
        found, expected = (sorted(map(str, job(spark, root, out_dir=tempfile.mkdtemp(prefix="tminus-out-")).collect())) for root in (src, small))
        assert found and found == expected, job.__name__
