"""Results do not depend on the session time zone."""

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same, rows
from tests.conftest import data_dir
from tminus.functions.localtime import known_zone_ids
from tminus.plans import jobs


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_jobs_under_another_session_zone(spark, other_zone):
    root = data_dir("sf0.001")
    sub = pd.read_parquet(f"{root}/submissions.parquet")
    inst = pd.read_parquet(f"{root}/instances.parquet")
    acc = brute.accepted(brute.ingest(sub, set(known_zone_ids(spark))))
    as_of = brute.param_us(jobs.AS_OF)
    assert_same(rows(jobs.countdown_board(spark, root)), brute.board(acc, inst, as_of), ["deadline_id"])
    assert_same(rows(jobs.propose_targets(spark, root)),
                brute.propose(acc, inst, as_of, jobs.PROPOSE_ZONE), ["deadline_id"])
    assert_same(rows(jobs.status_timeline(spark, root)),
                brute.timeline(acc, brute.param_us(jobs.LOG_START), brute.param_us(jobs.UNTIL)),
                ["deadline_id", "start_at"])
