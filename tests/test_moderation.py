"""Whole moderation: golden scenarios and a sequential model on real tables."""

import collections
import os
import re

import duckdb
import pytest

import brute
from conftest import records
from hushwire.plans.moderation import asof_vs_snapshot, moderate_replay, moderate_snapshot, moderation_verdicts
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES, read_topics


def _dumps(spark, chat, blocks, words):
    return {MESSAGES: records(spark, chat), BLOCKED_USERS: records(spark, blocks), BANNED_WORDS: records(spark, words)}


# The base scenario, then an unblock and a word removal that must not
# change earlier outcomes.
WORDS = [(1, "spam", "spam|ADD"), (2, "badword", "badword|ADD"), (11, None, "badword|REMOVE")]
BLOCKS = [(3, "bob", "bob|alice|BLOCK"), (4, "alice", "alice|david|UNBLOCK"), (9, None, "bob|alice|UNBLOCK")]
CHAT = [
    (5, "bob", "msg-1|alice|bob|hello bob"),
    (6, "bob", "msg-2|alice|bob|this is spam text"),
    (7, "bob", "msg-3|charlie|bob|badword should be hidden"),
    (8, "alice", "msg-4|david|alice|normal message for alice"),
    (10, None, "msg-100|alice|bob|hello after unblock"),
    (12, None, "msg-200|charlie|bob|badword is visible again"),
]


def test_base_and_rule_change_scenarios(spark):
    delivered, rejects = moderate_replay(_dumps(spark, CHAT, BLOCKS, WORDS))
    got = sorted((r["seq"], r["key"], r["value"]) for r in delivered.collect())
    assert got == [
        (7, "bob", "msg-3|charlie|bob|******* should be hidden"),
        (8, "alice", "msg-4|david|alice|normal message for alice"),
        (10, None, "msg-100|alice|bob|hello after unblock"),
        (12, None, "msg-200|charlie|bob|badword is visible again"),
    ]
    assert rejects.count() == 0


def test_state_and_order_cases(spark):
    chat = [(10, "alice", "m1|bob|alice|hi"), (11, "bob", "m2|Alice|bob|hi"), (12, "bob", "m3|bob|bob|hi"),
            (20, "x", "m4|y|x|a"), (22, "x", "m5|y|x|b"), (24, "x", "m6|y|x|c"),
            (30, "q", "m7|spam|q|spam"), (31, "q", "m7|spam|q|spam"), (31, "q", "m7|spam|q|spam")]
    blocks = [(1, "bob", "bob|alice|BLOCK"), (2, "bob", "bob|bob|BLOCK"), (21, "x", "x|y|BLOCK"),
              (23, "x", "x|y|UNBLOCK")]
    words = [(3, "Spam", "Spam|ADD"), (4, "SPAM", "SPAM|REMOVE"), (29, "spam", "spam|ADD")]
    v = {(r["seq"], r["message_id"]): (r["verdict"], r["delivered_text"])
         for r in moderation_verdicts(_dumps(spark, chat, blocks, words)).collect()}
    assert v[(10, "m1")] == ("clean", "hi")
    assert v[(11, "m2")] == ("clean", "hi")
    assert v[(12, "m3")] == ("blocked", None)
    assert [v[(s, m)][0] for s, m in [(20, "m4"), (22, "m5"), (24, "m6")]] == ["clean", "blocked", "clean"]
    assert v[(30, "m7")] == ("censored", "****")
    rows = moderation_verdicts(_dumps(spark, chat, blocks, words)).where("seq = 31").count()
    assert rows == 2


def test_blocked_message_is_never_censored(spark):
    v = moderation_verdicts(_dumps(spark, [(3, "b", "m|a|b|spam")], [(2, "b", "b|a|BLOCK")], [(1, "s", "spam|ADD")]))
    assert [r["verdict"] for r in v.collect()] == ["blocked"]


def _table_rows(folder, table):
    return duckdb.sql(f"select seq, key, value from '{folder}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_sequential_model(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    exp = brute.replay(_table_rows(path, "chat_records"), _table_rows(path, "block_records"),
                       _table_rows(path, "word_records"))
    got = moderation_verdicts(read_topics(spark, path), words_out="words").collect()
    e = collections.Counter((d["seq"], d["verdict"], d["delivered_text"], tuple(d["words"] or ())) for d in exp)
    g = collections.Counter((r["seq"], r["verdict"], r["delivered_text"], tuple(r["words"] or ())) for r in got)
    assert e == g


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_matches_sequential_model(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    exp = brute.snapshot(_table_rows(path, "chat_records"), _table_rows(path, "block_records"),
                         _table_rows(path, "word_records"))
    delivered, _ = moderate_snapshot(read_topics(spark, path))
    e = collections.Counter((d["seq"], d["key"], d["value"]) for d in exp if d["verdict"] != "blocked")
    g = collections.Counter((r["seq"], r["key"], r["value"]) for r in delivered.collect())
    assert e == g


def test_partition_count_does_not_change_result(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    dumps = read_topics(spark, path)
    base = sorted(tuple(r) for r in moderate_replay(dumps)[0].collect())
    spread = {t: df.repartition(5) for t, df in dumps.items()}
    assert sorted(tuple(r) for r in moderate_replay(spread)[0].collect()) == base


def test_daily_word_hits_count_each_message_once_per_day(spark):
    from hushwire.plans.reports import daily_word_hits

    # Invented rows; ts follows seq in seconds, so seq 90000 falls on the next day.
    chat = [(5, "b", "m1|a|b|spam and ham"), (5, "b", "m1|a|b|spam and ham"),
            (7, "b", "m2|c|b|SPAM"), (9, "b", "m3|d|b|spam blocked"), (90000, "b", "m4|a|b|ham")]
    blocks = [(8, "b", "b|d|BLOCK")]
    words = [(1, "s", "spam|ADD"), (2, "h", "Ham|ADD")]
    v = moderation_verdicts(_dumps(spark, chat, blocks, words), words_out="words")
    got = sorted((str(r["day"]), r["word"], r["messages"]) for r in daily_word_hits(v).collect())
    assert got == [("2026-10-01", "ham", 1), ("2026-10-01", "spam", 2), ("2026-10-02", "ham", 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_word_hits_match_sequential_model(spark, data_root, folder):
    from hushwire.plans.reports import daily_word_hits

    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    exp = brute.replay(_table_rows(path, "chat_records"), _table_rows(path, "block_records"),
                       _table_rows(path, "word_records"))
    days = dict(duckdb.sql(
        f"select seq, cast(timezone('UTC', ts) as date)::varchar from '{path}/chat_records.parquet'").fetchall())
    want = collections.defaultdict(set)
    for d in exp:
        if d["verdict"] == "censored":
            for w in d["words"]:
                want[(days[d["seq"]], w)].add(d["seq"])
    v = moderation_verdicts(read_topics(spark, path), words_out="words")
    got = {(str(r["day"]), r["word"]): r["messages"] for r in daily_word_hits(v).collect()}
    assert got == {k: len(s) for k, s in want.items()}


def test_messages_with_the_same_outcome_are_left_out_before_masking(spark):
    diff = asof_vs_snapshot(_dumps(spark, CHAT, BLOCKS, WORDS))
    got = sorted((r.seq, r.asof_verdict, r.snapshot_verdict) for r in diff.collect())
    assert got == [(5, "blocked", "clean"), (6, "blocked", "censored"), (7, "censored", "clean")]
    plan = diff._jdf.queryExecution().optimizedPlan().toString()
    masking = plan.index("asof_text", plan.index("Generate"))
    assert re.search(r"NOT \(words_0#\d+ <=> words_1#\d+\)", plan[masking:])
