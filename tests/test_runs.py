"""Stored-state runs: incremental moderation, window backfill, archives."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hushwire.plans.moderation import moderate_replay
from hushwire.plans.runs import moderate_incremental, moderate_run, moderate_window, read_delivered, run_ids
from hushwire.sources.records import archive_records, read_archive, read_topics, union_topics

WEEK_NS = 7 * 86_400_000_000_000


def test_incremental_runs_equal_one_replay(spark, data_root, scratch):
    dumps = read_topics(spark, os.path.join(data_root, "sf0.001"))
    full = sorted(tuple(r) for r in moderate_replay(dumps)[0].collect())
    out = os.path.join(scratch, "inc")
    got = sorted(tuple(r) for r in moderate_incremental(spark, dumps, out, period=WEEK_NS).collect())
    assert got == full
    # Rerunning one run replaces its own output and leaves no duplicates.
    runs = run_ids(dumps, WEEK_NS)
    moderate_run(spark, dumps, out, runs[2], runs[1], WEEK_NS)
    assert sorted(tuple(r) for r in read_delivered(spark, out).collect()) == full


def test_window_backfill_equals_replay_rows_of_that_day(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    dumps = read_topics(spark, path)
    start = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 10, 16, tzinfo=dt.timezone.utc)
    day_seqs = {r["seq"] for r in dumps["messages"].where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))).select("seq").collect()}
    full = [tuple(r) for r in moderate_replay(dumps)[0].collect() if r["seq"] in day_seqs]
    out = os.path.join(scratch, "window")
    for _ in range(2):
        got = [tuple(r) for r in moderate_window(spark, dumps, start, end, out).collect()]
        assert sorted(got) == sorted(full)


def test_archive_round_trip_and_rerun(spark, data_root, scratch):
    records = union_topics(read_topics(spark, os.path.join(data_root, "odd")))
    path = os.path.join(scratch, "archive")
    archive_records(records, path)
    archive_records(records, path)
    back = read_archive(spark, path)
    assert back.count() == records.count()
    key = ["topic", "seq", "ts", "key", "value"]
    assert back.select(*key).exceptAll(records.select(*key)).count() == 0
    assert records.select(*key).exceptAll(back.select(*key)).count() == 0
