"""Plan checks: batch jobs stay in the JVM, and ordered work never groups a whole key in one task."""

import re

import pytest

from tests.conftest import data_dir
from tminus.plans import jobs, usage
from tminus.sources import tables

BATCH_JOBS = [
    "ingest_summary", "current_deadlines", "countdown_board", "board_status_counts",
    "save_confirmations", "pending_alarms", "propose_targets", "orphan_records",
    "ambiguous_local_times", "completion_events", "save_outcomes", "status_timeline",
    "alarm_delivery_delays", "boot_rearm", "periodic_snapshots", "decode_store_dump",
    "quarantine_by_device", "label_truncations", "deadline_slippage", "screen_audit",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_runs_no_python(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]


@pytest.mark.parametrize("name", ["completion_events", "status_timeline", "deadline_slippage", "boot_rearm"])
def test_ordered_work_is_split_by_time_bucket(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    windows = re.findall(r"Window \[.*?windowspecdefinition\(([^,]+), ([^,)]+)", text)
    assert windows
    # Every window is either partitioned by the key and its time bucket, or is
    # a carry window over the per-bucket summary, ordered by the bucket: in
    # both cases the bucket follows the key in the window specification.
    for key, second in windows:
        assert "deadline_id" in key and "_scan_bucket" in second, (key, second)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert any("_scan_bucket" in e for e in exchanges)


def exchanged(spark, df) -> list[tuple[str, str]]:
    """(keys, operator that feeds it) of every hash exchange in the plan."""
    lines = plan(df).splitlines()
    found = []
    for line, below in zip(lines, lines[1:]):
        if m := re.search(r"Exchange hashpartitioning\(([^)]*)\)", line):
            found.append((m.group(1), below))
    return found


@pytest.mark.parametrize("name,whole", [("completion_events", 1), ("boot_rearm", 1), ("periodic_snapshots", 0)])
def test_an_ordered_scan_shuffles_its_whole_input_once(spark, name, whole):
    # Every other exchange on the buckets moves rows that were combined before it, or the
    # values carried over bucket borders (named _c_...), one row per bucket.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = exchanged(spark, getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    buckets = [below for keys, below in found if "_scan_bucket" in keys or "_tick" in keys]
    assert buckets and sum(not re.search("Aggregate|_c_", below) for below in buckets) == whole, buckets


def test_runs_of_saves_carry_only_what_they_need(spark):
    """Labels, phones and arrival times are neither written nor shuffled on the way to the runs."""
    written, write = [], tables.write_table
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "write_table", lambda df, *rest: written.append(df.columns) or write(df, *rest))
        jobs.deadline_slippage(spark, data_dir("sf0.001"))
    assert written and not {"label", "device_id", "received_at"} & {c for columns in written for c in columns}


def test_sessions_shuffle_their_commands_once_to_put_them_in_order(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = exchanged(spark, usage.edit_sessions(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One for the rows, one for the times of each slice, one for what is carried over.
    assert 0 < len([keys for keys, _ in found if re.search("_slice|_scan_bucket", keys)]) <= 3


def test_clocks_hold_no_table_of_commands(spark):
    """Copies are dropped from sorted rows: a hash table of a task's commands would take several times the memory."""
    assert "HashAggregate" not in plan(usage.phone_clock_offsets(spark, data_dir("sf0.001")))


def scans(text: str) -> list[str]:
    return re.findall(r"FileScan parquet [^\n]*", text)


def test_request_filter_and_columns_reach_the_scan(spark):
    # The completion-delay job needs only target_reached requests and four of
    # the log's columns: both the predicate and the projection belong in the scan.
    text = plan(jobs.alarm_delivery_delays(spark, data_dir("sf0.001")))
    request_scans = [s for s in scans(text) if "action" in s]
    assert request_scans
    for s in request_scans:
        assert "EqualTo(action,target_reached)" in s
        assert "device_id" not in s and "received_at" not in s


def test_orphan_check_reads_only_the_instance_key(spark):
    text = plan(jobs.orphan_records(spark, data_dir("sf0.001")))
    assert any("ReadSchema: struct<deadline_id:bigint>" in s for s in scans(text))


def test_spread_leaves_split_inputs_alone(spark):
    from tminus.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 4)
    assert spread(many).rdd.getNumPartitions() == cores * 4
    assert "Exchange" not in plan(spread(many))
    assert spread(spark.range(0, 10, numPartitions=1)).rdd.getNumPartitions() == cores
    assert spread(many, least=cores * 5).rdd.getNumPartitions() == cores * 5
    assert "Exchange" not in plan(spread(spark.range(0, 10, numPartitions=1), least=0))


@pytest.mark.parametrize("job", ["board_status_counts", "pending_alarms", "propose_targets", "orphan_records"])
def test_only_commands_that_can_count_are_read(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(getattr(jobs, job)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    log = [s for s in scans(text) if "changed_at" in s]
    assert log
    for s in log:
        assert "LessThanOrEqual(changed_at," in s and "In(op, [delete,save])" in s and "EqualTo(deadline_id,0)" in s


def test_confirmations_read_saves_only(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(jobs.save_confirmations(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert any("EqualTo(op,save)" in s for s in scans(text))
