"""Reports on made-up messages whose answers are written out."""

import pytest
from pyspark.sql import functions as F

from conftest import records
from hushwire.operators.decode import decode_block_events
from hushwire.operators.rules import active_blocks
from hushwire.plans import reports
from hushwire.plans.moderation import block_decisions, moderation_verdicts
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES

# Bob blocks Ann, lifts it, blocks her again.  Cat blocks herself for a while.
BLOCKS = [(10, "bob", "bob|ann|BLOCK"), (20, "bob", "bob|ann|UNBLOCK"), (30, "bob", "bob|ann|BLOCK"),
          (11, "cat", "cat|cat|BLOCK"), (40, "cat", "cat|cat|UNBLOCK"), (12, "dan", "dan|dan|BLOCK"),
          (13, "bob", "bob|eve|BLOCK"), (14, "Bob", "Bob|bob|BLOCK")]
WORDS = [(1, "spam", "spam|ADD")]
CHAT = [(5, "bob", "m1|ann|bob|early spam"), (25, "bob", "m2|ann|bob|between"), (31, "bob", "m3|ann|bob|stopped"),
        (35, "bob", "m4|ann|bob|stopped spam"), (35, "bob", "m4|ann|bob|stopped spam"),
        (15, "cat", "m5|cat|cat|note"), (45, "cat", "m6|cat|cat|spam note"), (86405, "bob", "m2|cat|bob|again"),
        (50, "", "m7|ann||to nobody"), (51, "", "m8|||from nobody")]


@pytest.fixture(scope="module")
def dumps(spark):
    return {MESSAGES: records(spark, CHAT), BLOCKED_USERS: records(spark, BLOCKS), BANNED_WORDS: records(spark, WORDS)}


@pytest.fixture(scope="module")
def decisions(dumps):
    return block_decisions(dumps)


@pytest.fixture(scope="module")
def events(dumps):
    return decode_block_events(dumps[BLOCKED_USERS])


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_blocked_messages_and_unused_blocks(decisions, events):
    assert rows(reports.blocked_messages_by_pair(decisions)) == [("bob", "ann", 3, 31, 35), ("cat", "cat", 1, 15, 15)]
    unused = reports.unused_blocks(active_blocks(events), decisions).select("user", "blocked_user")
    assert rows(unused) == [("Bob", "bob"), ("bob", "eve"), ("dan", "dan")]


def test_block_latency_runs_from_first_message_to_last_stopped_one(decisions, events):
    found = rows(reports.block_latency(events, decisions))
    assert found == [("bob", "ann", 25, 35, 10_000_000), ("cat", "cat", 15, 15, 0)]


def test_receiver_exposure_counts_messages_before_the_last_block(decisions, events):
    assert rows(reports.receiver_exposure(events, decisions)) == [("bob", 2)]


def test_self_blocks_list_dropped_messages(decisions, events):
    found = rows(reports.self_blocks(events, active_blocks(events), decisions))
    assert found == [("cat", False, 15, "m5", "note"), ("dan", True, None, None, None)]


def test_delivery_reports(decisions):
    delivered = decisions.where("not blocked")
    assert rows(reports.duplicate_deliveries(delivered)) == [("m2", 2, 25, 86405)]
    assert rows(reports.approx_distinct_senders(delivered)) == [("", 2.0), ("bob", 2.0), ("cat", 1.0)]


def test_verdict_reports(dumps):
    verdicts = moderation_verdicts(dumps, words_out="words").cache()
    assert rows(reports.verdict_counts_by_sender(verdicts)) == [("", 1, 0, 0, 1), ("ann", 6, 3, 1, 2), ("cat", 3, 1, 1, 1)]
    assert rows(reports.verdict_counts_by_receiver(verdicts)) == [("", 2, 0, 0, 2), ("bob", 6, 3, 1, 2), ("cat", 2, 1, 1, 0)]
    days = reports.daily_verdict_counts(verdicts).withColumn("day", F.col("day").cast("string"))
    assert rows(days) == [("2026-10-01", 9, 4, 2, 3), ("2026-10-02", 1, 0, 0, 1)]
    assert rows(reports.masked_words_per_message(verdicts)) == [(45, "m6", ["spam"]), (5, "m1", ["spam"])]


def test_review_sample_is_a_stable_part_of_all_censored_messages(dumps):
    everything = moderation_verdicts(dumps, reports.in_sample(1.0))
    assert [r[0] for r in rows(reports.review_sample(everything))] == [45, 5]
    assert reports.review_sample(moderation_verdicts(dumps, reports.in_sample(0.0))).count() == 0
