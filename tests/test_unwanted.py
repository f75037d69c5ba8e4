"""Erasure, campaigns and scores of unwanted messages.  All rows are made up,
but for the stored tables that the jobs are run on."""

import collections
import os

import brute
import duckdb
import pytest
from conftest import records

from hushwire import jobs
from hushwire.functions.buckets import SeqBuckets
from hushwire.operators.decode import decode_block_events, decode_messages
from hushwire.plans import erasure, unwanted
from hushwire.plans.moderation import moderate_replay
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES, union_topics

TABLES = {MESSAGES: "chat_records", BLOCKED_USERS: "block_records", BANNED_WORDS: "word_records"}


def stored_rows(folder, topic, columns="seq, key, value"):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{TABLES[topic]}.parquet'").fetchall()


def remaining(topic, row, user):
    """The record (seq, key, value) after erasure, or None."""
    seq, key, value = row
    if topic == BANNED_WORDS:
        return row
    if not brute.is_blank(value):
        f = brute.fields(value, 4 if topic == MESSAGES else 3)
        if user in value if f is None else user in (f[1:3] if topic == MESSAGES else f[:2]):
            return None
    return seq, None if key == user else key, value


def as_rows(frame):
    return collections.Counter((r.topic, r.seq, r.key, r.value) for r in frame.collect())


CHAT = [(1, "bob", "m1|ann|bob|hello eve"), (2, "eve", "m2|ann|eve|hi"), (3, "bob", "m3|eve|bob|hi"),
        (4, "eve", "m4|ann|bob|console send"), (5, None, "m5|eve"), (6, "eve", None), (7, "eve", " \t"),
        (8, "bob", "m6|Eve|bob|hi"), (8, "bob", "m6|Eve|bob|hi"), (9, "bob", "m7|ann|bob|spam|eve|x"), (10, "x", "short")]
BLOCKS = [(0, "bob", "bob|eve|BLOCK"), (0, "eve", "eve|bob|BLOCK"), (1, "bob", "bob|Eve|BLOCK"), (2, "bob", "bob|eve")]
WORDS = [(0, "eve", "eve|ADD"), (0, "spam", "spam|ADD")]


def test_erasure_keeps_what_others_get(spark):
    given = {MESSAGES: CHAT, BLOCKED_USERS: BLOCKS, BANNED_WORDS: WORDS}
    dumps = {t: records(spark, r) for t, r in given.items()}
    left = erasure.without_user(dumps, "eve")
    want = [(t, *kept) for t, r in given.items() for row in r if (kept := remaining(t, row, "eve"))]
    assert as_rows(union_topics(left)) == collections.Counter(want)
    assert as_rows(union_topics(erasure.without_user(left, "eve"))) == collections.Counter(want)
    delivered = lambda d: sorted((r.seq, r.value) for r in moderate_replay(d)[0].collect())
    others = [r for r in delivered(dumps) if "eve" not in r[1].split("|")[1:3]]
    assert others and delivered(left) == others


def campaigns(chat, blocks):
    found = collections.defaultdict(dict)
    for m in brute.replay(chat, blocks, []):
        words = "".join(c if brute.is_word_char(c) else " " for c in m["text"]).split()
        if words:
            found[" ".join(w.lower() for w in words)][m["seq"]] = m
    for wording, by_seq in found.items():
        receivers = {m["receiver"] for m in by_seq.values()}
        if len(receivers) > 1:
            blocked = sum(m["verdict"] == "blocked" for m in by_seq.values())
            senders = {m["sender"] for m in by_seq.values()}
            yield wording, len(senders), len(receivers), len(by_seq), blocked, min(by_seq), max(by_seq)


def test_campaigns_ignore_case_and_punctuation(spark):
    chat = [(1, "a", "m|x|a|Buy  NOW!"), (2, "b", "m|y|b|buy, now"), (2, "b", "m|y|b|buy, now"), (3, "b", "m|y|b|buy now 😀"),
            (4, "a", "m|x|a|now buy"), (5, "a", "m|x|a|!!"), (6, "b", "m|x|b|!!"), (7, "a", "m|x|a|"), (8, "B", "m|x|B|СПАМ_1"),
            (9, "b", "m|x|b|спам_1"), (10, "a", "m|x|a|buynow"), (11, "a", "m|x|a|one"), (12, "a", "m|y|a|one")]
    blocks = [(2, "b", "b|y|BLOCK"), (3, "b", "b|y|UNBLOCK")]
    args = decode_messages(records(spark, chat)), decode_block_events(records(spark, blocks))
    got = sorted(map(tuple, unwanted.spam_campaigns(*args, SeqBuckets(1, 5, 3)).collect()))
    assert got == sorted(campaigns(chat, blocks)) == [("buy now", 2, 2, 3, 1, 1, 3), ("спам_1", 1, 2, 2, 0, 8, 9)]
    none = decode_messages(records(spark, []))
    assert unwanted.spam_campaigns(none, args[1], SeqBuckets.single()).isEmpty()


def test_scores_put_unseen_unwanted_messages_first(spark):
    offers, talk = ["win cash prize", "cash prize today", "win prize now"], ["see you later", "lunch later today", "see the plan"]
    rows = [(i, f"m{i}", f"s{i % 7}", f"r{i}", offers[i % 3], True) for i in range(30)]
    rows += [(100 + i, f"m{i}", f"t{i % 7}", f"r{i}", talk[i % 3], False) for i in range(60)]
    # Never blocked: a new mix of the words, a known sender, and texts without words.
    rows += [(200, "m", "new", "r", "Prize: CASH, win!", False), (201, "m", "s1", "r", "", False), (202, "m", "new", "r", "", False)]
    frame = spark.createDataFrame(rows + rows[-1:], "seq long, message_id string, sender string, receiver string, text string, blocked boolean")
    got = {r.seq: r.score for r in unwanted.score_messages(frame).collect()}
    assert len(got) == 63 and sorted(got, key=got.get)[-1] == 200
    assert got[200] > 0 > max(v for k, v in got.items() if k < 200) and got[201] > got[202]
    unblocked = unwanted.score_messages(frame.where("not blocked")).collect()
    assert len(unblocked) == 63 and all(r.score is None for r in unblocked)
    assert unwanted.score_messages(frame.where("blocked")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_jobs_on_stored_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    chat, blocks = stored_rows(path, MESSAGES), stored_rows(path, BLOCKED_USERS)
    want = [(t, *kept) for t in TABLES for row in stored_rows(path, t) if (kept := remaining(t, row, jobs.ERASED_USER))]
    assert as_rows(jobs.erase_user_job(spark, path)) == collections.Counter(want)
    got = sorted(map(tuple, jobs.spam_campaigns_job(spark, path).collect()))
    assert got == sorted(campaigns(chat, blocks))
    scored = jobs.score_unwanted_messages_job(spark, path)
    delivered = {m["seq"] for m in brute.replay(chat, blocks, []) if m["verdict"] != "blocked"}
    assert {r.seq for r in scored.select("seq").collect()} == delivered
