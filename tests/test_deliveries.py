"""Inboxes and word reviews against the sequential model.  All rows are made up."""

import collections
import datetime as dt
import os
import random

import brute
import duckdb
import pytest
from conftest import records

from hushwire import jobs
from hushwire.plans import inboxes, word_review
from hushwire.plans.moderation import moderation_verdicts
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES


def active_words(words, seq):
    return {w for w in brute.final_rules([], [r for r in words if r[0] <= seq])[1] if not brute.is_blank(w)}


def spellings(text, word):
    """Every place of the word, with the word characters around it."""
    for i in range(len(text) - len(word) + 1):
        if text[i : i + len(word)] == word:
            a, b = i, i + len(word)
            while a and brute.is_word_char(text[a - 1]):
                a -= 1
            while b < len(text) and brute.is_word_char(text[b]):
                b += 1
            yield text[a:b]


def expected_evasions(chat, blocks, words):
    found = collections.defaultdict(set)
    lists = {}
    for m in brute.replay(chat, blocks, words):
        if m["verdict"] != "blocked":
            past = sum(r[0] <= m["seq"] for r in words)
            if past not in lists:
                lists[past] = active_words(words, m["seq"])
            for w in lists[past]:
                for s in spellings(m["delivered_text"].lower(), w):
                    found[w, s].add(m["seq"])
    return {k: len(v) for k, v in found.items()}


def test_readable_words_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["spam", "Spam", "anti", "_", " ", "!", "c++", "x", "СПАМ", "bad", " word", "\n", "😀", "é", "*", "ß", "a.b", "|"]
    chat = [(s, "b", f"m{s}|a|b|" + "".join(rng.choices(parts, k=rng.randint(0, 14)))) for s in range(10, 260)]
    words = [(1, "k", f"{w}|ADD") for w in ("spam", "c++")] + [(i + 2, "k", f"{w}|ADD") for i, w in enumerate(
        ["спам", "bad word", "x", " ", "😀", "a.b", "ß", "*", "mspa"])] + [(100, "k", "SPAM|REMOVE"), (150, "k", "spam|ADD")]
    blocks = [(50, "b", "b|a|BLOCK"), (70, "b", "b|a|UNBLOCK")]
    # Word events of one position differ in their word, so the order is clear.
    dumps = {MESSAGES: records(spark, chat), BLOCKED_USERS: records(spark, blocks), BANNED_WORDS: records(spark, words)}
    delivered = moderation_verdicts(dumps).where("verdict != 'blocked'")
    from hushwire.operators.decode import decode_word_events

    got = word_review.readable_words(delivered, decode_word_events(dumps[BANNED_WORDS]), (10, 259)).collect()
    want = expected_evasions(chat, blocks, words)
    assert {(r.word, r.spelling): r.messages for r in got} == want
    assert len(want) > 50


def test_words_are_looked_up_in_distinct_runs(spark):
    runs = spark.createDataFrame([("antispam",), ("spa",), ("x",), ("xy",), ("yx",), ("+++",)], "run string")
    words = spark.createDataFrame([("spam",), ("x++",), ("a x",), ("++",)], "word string")
    found = {tuple(r) for r in word_review._runs_holding(runs, words).collect()}
    # "x++" goes on after its run, so that run ends there; "a x" has its own before.
    assert found == {("antispam", "spam"), ("x", "x++"), ("yx", "x++"), ("x", "a x"), ("xy", "a x"), ("+++", "++")}


def rows(folder, table, columns="seq, key, value"):
    return duckdb.sql(f"select distinct {columns} from '{folder}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_stored_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    chat, blocks, words = (rows(path, f"{t}_records") for t in ("chat", "block", "word"))
    kept = [m for m in brute.replay(chat, blocks, words) if m["verdict"] != "blocked"]

    got = jobs.banned_word_evasions_job(spark, path).collect()
    assert {(r.word, r.spelling): r.messages for r in got} == expected_evasions(chat, blocks, words)

    changes = {}
    for _, word, active in sorted(rows(path, "word_changes", "seq, word, active")):
        if word is not None and active is not None and "|" not in word:
            changes[word.lower()] = active
    now = brute.final_rules([], words)[1]
    fresh = [w for w, on in changes.items() if on and not brute.is_blank(w) and w not in now]
    masks = lambda w: sum(brute.mask_step(m["delivered_text"], w) != m["delivered_text"] for m in kept)
    assert {r.word: r.messages for r in jobs.preview_banned_words_job(spark, path).collect()} == {w: masks(w) for w in fresh}

    times = dict(rows(path, "chat_records", "seq, ts"))
    first = {}
    for m in sorted(kept, key=lambda m: m["seq"]):
        first.setdefault((m["key"], times[m["seq"]], *(m[c] for c in ("message_id", "sender", "receiver", "text"))), m)
    want = sorted((m["receiver"], m["seq"], m["message_id"], m["sender"], m["delivered_text"]) for m in first.values())
    assert sorted(map(tuple, jobs.build_inboxes_job(spark, path).collect())) == want


def test_inbox_shows_the_first_delivered_copy(spark, scratch):
    day = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    columns = "seq long, key string, ts timestamp, message_id string, sender string, receiver string, text string, delivered_text string"
    row = lambda seq, key, text, shown, ts=day: (seq, key, ts, "m", "a", "b", text, shown)
    delivered = spark.createDataFrame(
        [row(7, None, "hi", "hi"), row(5, None, "hi", "**"), row(5, None, "hi", "**"), row(6, "b", "hi", "hi"),
         row(8, None, "hi ", "hi "), row(9, None, "hi", "hi", day + dt.timedelta(microseconds=1)), row(4, "", "", "")], columns)
    shown = inboxes.inbox_messages(delivered)
    for _ in range(2):
        inboxes.write_inboxes(shown, scratch + "/inboxes")
    got = spark.read.parquet(scratch + "/inboxes")
    assert sorted((r.seq, r.text) for r in got.collect()) == [(4, ""), (5, "**"), (6, "hi"), (8, "hi "), (9, "hi")]


def last_changes(rows):
    """The last value per key of (seq, *key, value) rows without null or separator."""
    return {r[1:-1]: r[-1] for r in sorted(r for r in rows if None not in r and not any("|" in k for k in r[1:-1]))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outbox_jobs_on_stored_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    blocked, banned = map(set, brute.final_rules(rows(path, "block_records"), rows(path, "word_records")))
    for pair, on in last_changes(rows(path, "block_changes", "seq, user, blocked_user, blocked")).items():
        (blocked.add if on else blocked.discard)(pair)
    words = [(s, w and w.lower(), on) for s, w, on in rows(path, "word_changes", "seq, word, active")]
    for (word,), on in last_changes(words).items():
        (banned.add if on else banned.discard)(word)
    want = []
    for seq, mid, sender, receiver, text in rows(path, "chat_outbox", "seq, message_id, sender, receiver, text"):
        if None not in (mid, sender, receiver, text) and "|" not in mid + sender + receiver and (receiver, sender) not in blocked:
            want.append((seq, receiver, f"{mid}|{sender}|{receiver}|{brute.mask(text, banned)[0]}"))
    assert sorted(map(tuple, jobs.deliver_outbox_job(spark, path).collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reviews_of_blocked_messages_on_stored_tables(spark, data_root, folder):
    import math
    import re

    path = os.path.join(data_root, folder)
    blocks, words = rows(path, "block_records"), rows(path, "word_records")
    model = brute.replay(rows(path, "chat_records"), blocks, words)
    counts, totals = collections.defaultdict(lambda: [0, 0]), [0, 0]
    for m in model:
        kept = m["verdict"] != "blocked"
        totals[kept] += 1
        text = "".join(c if brute.is_word_char(c) else " " for c in m["text"])
        for w in {w.lower() for w in re.findall("[^ ]+", text)}:
            counts[w][kept] += 1
    want, banned = {}, brute.final_rules([], words)[1]
    for w, (b, d) in counts.items():
        if w not in banned and b * totals[1] > d * totals[0]:
            part = lambda n, all_n: n * math.log(n * sum(totals) / (all_n * (b + d))) if n else 0
            score = 2 * (part(b, totals[0]) + part(d, totals[1]))
            if score >= 6.63:
                want[w] = (b, d, pytest.approx(score))
    got = jobs.suggest_banned_words_job(spark, path).collect()
    assert {r.word: (r.blocked_messages, r.delivered_messages, r.score) for r in got} == want


def test_other_spellings_of_blocked_names(spark):
    from hushwire.functions.buckets import buckets_for
    from hushwire.plans.reports import block_evasions

    rng = random.Random(6)
    names = ["bob", "Bob", " bob", "BOB\t", "\u00a0bob", "amy", "Amy", "bobby"]
    messages = [(s, rng.choice("xy"), rng.choice(names)) for s in range(400)]
    events = [(rng.choice("xy"), rng.choice(names), s, rng.random() < 0.5) for s in range(0, 400, 9)]
    fold = lambda n: n.strip(" \t").lower()
    state, want, at = set(), collections.defaultdict(list), {e[2]: e for e in events}
    for seq, receiver, sender in messages:
        if seq in at:
            user, name, _, on = at[seq]
            (state.add if on else state.discard)((user, name))
        for user, name in state:
            if user == receiver and name != sender and fold(name) == fold(sender) and (receiver, sender) not in state:
                want[receiver, name, sender].append(seq)
    sent = spark.createDataFrame(messages + messages[:9], "seq long, receiver string, sender string")
    rules = spark.createDataFrame(events, "user string, blocked_user string, seq long, blocked boolean")
    got = block_evasions(sent, rules, buckets_for((0, 399), 5)).collect()
    assert {tuple(r) for r in got} == {(*k, len(v), v[0], v[-1]) for k, v in want.items()}
