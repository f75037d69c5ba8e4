"""Streaming jobs equal their batch forms across restarts and retries."""

import os

from conftest import records
from hushwire.plans.moderation import moderate_replay, moderation_verdicts
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES
from hushwire.streaming import queries as sq

# Invented rows: rules change between messages, a word is removed, a pair is
# unblocked, and one message record is malformed.
CHAT = [(10, "bob", "m1|alice|bob|hello spam"), (20, "bob", "m2|alice|bob|blocked now"),
        (30, "bob", "m3|carl|bob|spam again"), (40, "bob", "m4|alice|bob|after unblock"),
        (50, "ann", "m5|bob|ann|Spam x"), (55, "ann", "m6|bob|ann"), (60, "ann", "m7|bob|ann|spam")]
BLOCKS = [(15, "bob", "bob|alice|BLOCK"), (35, "bob", "bob|alice|UNBLOCK"), (45, "ann", "ann|bob|block ")]
WORDS = [(5, "Spam", "Spam|ADD"), (52, "spam", "spam|REMOVE"), (58, None, "  ")]
CUTS = [0, 25, 47, 100]


def _feed(spark, root, topics, start):
    rows = {MESSAGES: CHAT, BLOCKED_USERS: BLOCKS, BANNED_WORDS: WORDS}
    sources = {t: os.path.join(root, "src", t, "*") for t in topics}
    for i in range(len(CUTS) - 1):
        for t in topics:
            part = [r for r in rows[t] if CUTS[i] <= r[0] < CUTS[i + 1]]
            records(spark, part).write.mode("overwrite").parquet(os.path.join(root, "src", t, f"c{i}"))
        sq.run_to_completion(lambda: start(sources))


def _dumps(spark):
    return {MESSAGES: records(spark, CHAT), BLOCKED_USERS: records(spark, BLOCKS), BANNED_WORDS: records(spark, WORDS)}


def test_stream_moderate_equals_replay_across_restarts(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _feed(spark, scratch, (MESSAGES, BLOCKED_USERS, BANNED_WORDS),
          lambda s: sq.start_moderation(spark, s, out, ck, trigger={"availableNow": True}))
    got = sorted(tuple(r) for r in sq.read_runs(spark, out, sq.DELIVERED, "seq bigint, key string, value string").collect())
    expected = sorted(tuple(r) for r in moderate_replay(_dumps(spark))[0].collect())
    assert got == expected
    rejects = sq.read_runs(spark, out, sq.REJECTS, "topic string, seq bigint, key string, value string, fields int")
    assert [r["seq"] for r in rejects.collect()] == [55]


def test_retried_batch_rewrites_its_output(spark, scratch):
    out = os.path.join(scratch, "out")
    handler = sq.ModerationBatch(out, (sq.VERDICTS,))
    tagged = [records(spark, rows).selectExpr(f"'{t}' as topic", "*")
              for t, rows in ((MESSAGES, CHAT), (BLOCKED_USERS, BLOCKS), (BANNED_WORDS, WORDS))]
    batch = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    for _ in range(2):
        handler(batch, 0)
    got = sq.read_runs(spark, out, sq.VERDICTS, "seq bigint, message_id string, sender string, receiver string, "
                       "text string, delivered_text string, verdict string")
    expected = moderation_verdicts(_dumps(spark)).select(*got.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_stream_changelog_keeps_removals(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _feed(spark, scratch, (BLOCKED_USERS,),
          lambda s: sq.start_rule_changelog(spark, s[BLOCKED_USERS], BLOCKED_USERS, out, ck,
                                            trigger={"availableNow": True}))
    got = {(r["user"], r["blocked_user"]): (r["blocked"], r["last_seq"])
           for r in sq.read_rule_changelog(spark, out, BLOCKED_USERS).collect()}
    assert got == {("bob", "alice"): (False, 35), ("ann", "bob"): (False, 45)}


def test_retried_batches_do_not_count_twice(spark, scratch):
    from hushwire.plans.reports import verdict_counts_by_receiver

    out = os.path.join(scratch, "out")
    handler = sq.ModerationBatch(out, (sq.COUNTS,))
    rows = {MESSAGES: CHAT, BLOCKED_USERS: BLOCKS, BANNED_WORDS: WORDS}

    def batch(lo, hi):
        parts = [records(spark, [r for r in rs if lo <= r[0] < hi]).selectExpr(f"'{t}' as topic", "*")
                 for t, rs in rows.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    # Each batch is handled twice, as after a failure between write and commit.
    for batch_id, (lo, hi) in enumerate([(0, 25), (25, 47), (47, 100)]):
        for _ in range(2):
            handler(batch(lo, hi), batch_id)
    got = sorted(tuple(r) for r in sq.read_counts(spark, out).collect())
    expected = verdict_counts_by_receiver(moderation_verdicts(_dumps(spark)))
    assert got == sorted(tuple(r) for r in expected.select(*sq.read_counts(spark, out).columns).collect())


BROKER = "topic string, partition int, offset bigint, seq bigint, ts timestamp, key string, value string"


def _broker_rows():
    """Invented topics in which many different records share a time."""
    import random

    rng = random.Random(9)
    users, rows = ["ann", "bob", "carl"], []
    for offset in range(240):
        time, partition, key = offset // 20, rng.randrange(3), rng.choice([None, "k"])
        a, b, word = rng.choice(users), rng.choice(users), rng.choice(["spam", "eggs", "a*"])
        value = rng.choices(
            [f"m|{a}|{b}|spam and Eggs a* {offset}", f"{a}|{b}|{rng.choice(['BLOCK', 'UNBLOCK'])}",
             f"{word}|{rng.choice(['ADD', 'REMOVE'])}", "too few"], [5, 2, 2, 1])[0]
        topic = (BANNED_WORDS, BLOCKED_USERS, MESSAGES, MESSAGES)[value.count("|") - 1 if "|" in value else 3]
        rows.append((topic, partition, offset, time, None, key, value))
    return rows


def test_broker_records_apply_by_time_partition_and_offset(spark, scratch):
    import brute

    rows = _broker_rows()
    # The model wants one position per record.
    order = sorted(rows, key=lambda r: (r[3], r[0] == MESSAGES, r[1], r[2]))
    ranked = {t: [(i, r[5], r[6]) for i, r in enumerate(order) if r[0] == t] for t in (MESSAGES, BLOCKED_USERS, BANNED_WORDS)}
    kept = [m for m in brute.replay(*ranked.values()) if m["verdict"] != "blocked"]
    want = sorted((*order[m["seq"]][1:3], str(m["key"]), f"{m['message_id']}|{m['sender']}|{m['receiver']}|{m['delivered_text']}") for m in kept)

    for n, cuts in enumerate(([0, 5, 12], [0, 1, 2, 8, 12])):
        out, sent = os.path.join(scratch, f"out{n}"), []
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            part = [r for r in rows if lo <= r[3] < hi]
            spark.createDataFrame(part, BROKER).write.parquet(os.path.join(scratch, f"src{n}", f"c{i}"))
            stream = spark.readStream.schema(BROKER).parquet(os.path.join(scratch, f"src{n}", "*"))
            sources = {t: stream.where(f"topic = '{t}'") for t in ranked}
            sink = lambda delivered, batch: sent.extend((batch, r.partition, r.offset) for r in delivered.collect())
            sq.run_to_completion(lambda: sq.start_moderation(
                spark, sources, out, os.path.join(scratch, f"ck{n}"), trigger={"availableNow": True}, sink=sink))
            # The batch comes again, as after a failure before its commit.
            batch = spark.createDataFrame(part, BROKER)
            sq.ModerationBatch(out, (sq.DELIVERED, sq.REJECTS), sink)(batch, i)
        got = sq.read_runs(spark, out, sq.DELIVERED, "partition int, offset bigint, key string, value string").collect()
        assert sorted((r.partition, r.offset, str(r.key), r.value) for r in got) == want
        assert len(sent) == 2 * len(want) and len(set(sent)) == len(want)
        rejects = sq.read_runs(spark, out, sq.REJECTS, "topic string, partition int, offset bigint, value string")
        assert sorted(r.offset for r in rejects.collect()) == sorted(r[2] for r in rows if r[6] == "too few")


def test_state_is_a_log_of_changes(spark, scratch, monkeypatch):
    from hushwire.plans import state

    monkeypatch.setattr(state, "COMPACT_EVERY", 3)
    handler = sq.ModerationBatch(scratch, (sq.DELIVERED,))
    columns = "topic string, seq bigint, ts timestamp, key string, value string"
    words = [f"word{i}" for i in range(40)]

    def batch(events, at):
        rows = [(BANNED_WORDS, at, None, None, e) for e in events] + [(MESSAGES, at + 1, None, "b", f"m{at}|a|b|word7 word8 new")]
        return spark.createDataFrame(rows, columns)

    handler(batch([f"{w}|ADD" for w in words], 0), 0)
    for i in range(1, 7):
        action = "REMOVE" if i % 2 else "ADD"
        for _ in range(2):
            handler(batch([f"word7|{action}", "new|ADD"], 10 * i), i)
    folder = os.path.join(scratch, "state", "words")
    assert spark.read.parquet(f"{folder}/run=6").count() == 2
    assert state.numbered_folders(spark, folder, "base=") == [5]
    assert state.numbered_folders(spark, folder) == [6]
    got = sq.read_runs(spark, scratch, sq.DELIVERED, "seq bigint, value string").collect()
    texts = [r.value.split("|")[3] for r in sorted(got)]
    assert texts == ["***** ***** new", *["word7 ***** ***", "***** ***** ***"] * 3]
