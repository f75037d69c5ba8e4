"""Rule state: latest event wins, intervals, churn and merges."""

from pyspark.sql import functions as F

from conftest import records
from hushwire.operators.decode import decode_block_events, decode_word_events
from hushwire.operators import rules


def _blocks(spark, rows):
    return decode_block_events(records(spark, rows))


def _words(spark, rows):
    return decode_word_events(records(spark, rows))


def test_block_state_is_directed_exact_and_last_write_wins(spark):
    ev = _blocks(spark, [
        (1, "bob", "bob|alice|BLOCK"), (2, "bob", "bob|alice|BLOCK"), (3, "bob", "bob|alice|UNBLOCK"),
        (4, "ann", "ann|Bob|BLOCK"), (5, "bob", "bob|bob|BLOCK"), (6, "x", "x|y|UNBLOCK"),
        (7, "bob", "bob|alice |BLOCK"), (7, "bob", "bob|alice |BLOCK"),
    ])
    got = {(r["user"], r["blocked_user"], r["last_seq"]) for r in rules.active_blocks(ev).collect()}
    assert got == {("ann", "Bob", 4), ("bob", "bob", 5), ("bob", "alice ", 7)}
    compact = {(r["user"], r["blocked_user"]): r["blocked"] for r in rules.compact_block_changelog(ev).collect()}
    assert compact[("bob", "alice")] is False and compact[("x", "y")] is False
    as_of = {(r["user"], r["blocked_user"]) for r in rules.active_blocks(ev, as_of=2).collect()}
    assert as_of == {("bob", "alice")}


def test_word_state_folds_case_only(spark):
    ev = _words(spark, [(1, "Spam", "Spam|ADD"), (2, "SPAM", "SPAM|REMOVE"), (3, "x", "spam |ADD"),
                        (4, "y", "|ADD"), (5, "z", "never|REMOVE")])
    got = {r["word"] for r in rules.active_banned_words(ev).collect()}
    assert got == {"spam ", ""}
    d = rules.banned_word_dictionary(rules.active_banned_words(ev)).first()
    assert d["words"] == ["spam "] and d["n_words"] == 1


def test_empty_dictionary_is_one_empty_row(spark):
    ev = _words(spark, [(1, "a", "a|REMOVE")])
    rows = rules.banned_word_dictionary(rules.active_banned_words(ev)).collect()
    assert len(rows) == 1 and rows[0]["words"] == [] and rows[0]["n_words"] == 0


def test_intervals_ignore_repeats_and_noop_events(spark):
    ev = _blocks(spark, [(1, "a", "a|b|UNBLOCK"), (2, "a", "a|b|BLOCK"), (3, "a", "a|b|BLOCK"),
                         (3, "a", "a|b|BLOCK"), (4, "a", "a|b|UNBLOCK"), (5, "a", "a|b|UNBLOCK"),
                         (6, "a", "a|b|BLOCK")])
    got = sorted((r["from_seq"], r["to_seq"]) for r in rules.block_intervals(ev).collect())
    assert got == [(2, 4), (6, None)]


def test_rule_churn(spark):
    b = _blocks(spark, [(1, "a", "a|b|UNBLOCK"), (2, "a", "a|b|BLOCK"), (2, "a", "a|b|BLOCK"),
                        (3, "a", "a|b|BLOCK"), (4, "a", "a|b|UNBLOCK")])
    w = _words(spark, [(5, "S", "S|ADD"), (6, "s", "s|ADD")])
    got = {(r["rule_list"], r["rule_key"]): (r["events"], r["added"], r["removed"], r["changes"], r["last_seq"])
           for r in rules.rule_churn(rules.rule_updates(b, w)).collect()}
    assert got == {("blocked_users", "a|b"): (4, 2, 2, 2, 4), ("banned_words", "s"): (2, 2, 0, 1, 6)}


def test_merge_is_idempotent_and_equals_full_state(spark):
    ev = _blocks(spark, [(1, "a", "a|b|BLOCK"), (2, "c", "c|d|BLOCK"), (3, "a", "a|b|UNBLOCK"),
                         (4, "e", "e|f|BLOCK"), (5, "c", "c|d|BLOCK")])
    stored = rules.active_blocks(ev.where("seq < 3"))
    later = ev.where("seq >= 3")
    once = rules.merge_block_state(stored, later)
    twice = rules.merge_block_state(once, later)
    full = rules.active_blocks(ev)
    norm = lambda df: sorted(tuple(r) for r in df.select("user", "blocked_user", "last_seq").collect())
    assert norm(once) == norm(twice) == norm(full)


def test_mutual_and_top_blocked(spark):
    ev = _blocks(spark, [(1, "a", "a|b|BLOCK"), (2, "b", "b|a|BLOCK"), (3, "c", "c|c|BLOCK"),
                         (4, "Bob", "Bob|ann|BLOCK"), (5, "ann", "ann|bob|BLOCK"), (6, "c", "c|b|BLOCK")])
    active = rules.active_blocks(ev)
    assert {tuple(r) for r in rules.mutual_blocks(active).collect()} == {("a", "b")}
    top = [tuple(r) for r in rules.top_blocked_senders(active, n=2).collect()]
    assert top == [(1, "b", 2), (2, "a", 1)]
    lists = {r["user"]: r["blocked_users"] for r in rules.export_block_lists(active).collect()}
    assert lists["c"] == ["b", "c"]


def _python_intervals(events):
    """Plain scan per key: (key, from, to) for each period the flag was on."""
    out, state = [], {}
    for key, seq, on in sorted(events, key=lambda e: e[1]):
        cur = state.get(key)
        if cur is None and on:
            state[key] = seq
        elif cur is not None and not on:
            out.append((key, cur, seq))
            del state[key]
    return sorted(out + [(k, v, None) for k, v in state.items()])


def test_intervals_and_churn_split_over_buckets_match_a_plain_scan(spark):
    from hushwire.functions.buckets import buckets_for

    # Invented events: one hot word with most of the history, exact repeats,
    # repeated adds, and keys whose changes sit buckets apart.
    events = [("hot", s, (s // 3) % 2 == 0) for s in range(1, 200)]
    events += [("hot", 50, events[49][2]), ("rare", 5, True), ("rare", 5, True),
               ("rare", 190, False), ("late", 150, True), ("late", 151, True),
               ("gone", 7, False), ("flip", 20, True), ("flip", 120, False), ("flip", 121, True)]
    df = spark.createDataFrame(events, "word string, seq bigint, active boolean")
    expected = _python_intervals(events)
    for count in (1, 3, 17, 64):
        b = buckets_for((1, 199), count)
        got = sorted(tuple(r) for r in rules.change_intervals(df, ["word"], "active", buckets=b).collect())
        assert got == expected, count

    updates = df.select(
        F.lit("banned_words").alias("rule_list"), F.col("word").alias("rule_key"), "seq",
        F.when(F.col("active"), "added").otherwise("removed").alias("change"))
    base = sorted(tuple(r) for r in rules.rule_churn(updates, buckets_for((1, 199), 1)).collect())
    for count in (5, 40):
        got = sorted(tuple(r) for r in rules.rule_churn(updates, buckets_for((1, 199), count)).collect())
        assert got == base, count
    hot_events = sorted({(e[1], e[2]) for e in events if e[0] == "hot"})
    flips, prev = 0, False
    for _, on in hot_events:
        flips += on != prev
        prev = on
    hot = [r for r in base if r[1] == "hot"][0]
    assert hot[2] == 199 and hot[5] == flips
