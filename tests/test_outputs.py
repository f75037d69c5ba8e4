"""Stored outputs of repeated runs, and dates in any session time zone."""

import datetime as dt

from conftest import empty_records, records
from hushwire import jobs
from hushwire.plans import runs
from hushwire.sources.records import archive_records, read_archive
from pyspark.sql import functions as F


def tagged(frame):
    return frame.withColumn("topic", F.lit("messages"))


def test_archive_holds_only_the_last_input(spark, scratch):
    day = 86_400
    archive_records(tagged(records(spark, [(0, "k", "a"), (3 * day, "k", "b")])), scratch)
    archive_records(tagged(records(spark, [(day, "k", "c")])), scratch)
    assert [(r.value, r.day) for r in read_archive(spark, scratch).collect()] == [("c", dt.date(2026, 10, 2))]


def test_backfill_of_a_day_that_became_empty(spark, scratch):
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    none = empty_records(spark)
    dumps = {"messages": records(spark, [(5, "b", "m1|a|b|hi")]), "blocked_users": none, "banned_words": none}
    run = lambda: runs.moderate_window(spark, dumps, start, start + dt.timedelta(days=1), scratch).count()
    assert run() == 1
    dumps["blocked_users"] = records(spark, [(1, "b", "b|a|BLOCK")])
    assert run() == 0


def test_first_result_survives_a_second_run(spark, data_root):
    first = jobs.publish_messages_job(spark, f"{data_root}/sf0.001")
    before = first.count()
    jobs.publish_messages_job(spark, f"{data_root}/sf0.01").count()
    assert first.count() == before > 0


def test_daily_reports_are_in_utc(spark, data_root):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = {}
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found[name] = [
                sorted(tuple(r) for r in job(spark, f"{data_root}/sf0.001").collect())
                for job in (jobs.daily_rule_activity_job, jobs.daily_verdict_counts_job, jobs.daily_word_hits_job)
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["UTC"] == found["Asia/Tokyo"]
