"""As-of block filter: a hot pair split over many seq buckets."""

from hushwire.functions.buckets import buckets_for
from hushwire.operators.blocking import blocked_asof, flag_blocked_asof


def _python_flags(messages, events, initial):
    """Plain scan in seq order, a rule event before a message at equal seq."""
    state = {pair: True for pair in initial}
    rows = [(s, 0, (u, b), on) for u, b, s, on in events] + [(s, 1, (r, snd), mid) for mid, r, snd, s in messages]
    out = {}
    for seq, kind, pair, x in sorted(rows, key=lambda r: (r[0], r[1])):
        if kind == 0:
            state[pair] = x
        else:
            out[x] = state.get(pair, False)
    return out


def test_hot_pair_over_many_buckets_matches_a_plain_scan(spark):
    # Invented rows: one pair ("r", "s") sends most messages while its block
    # flips, some flips sit on bucket edges, another pair is blocked only by
    # stored state, and one event shares a seq with a message.
    messages = [(f"h{i}", "r", "s", i) for i in range(1, 300)]
    messages += [("o1", "x", "y", 10), ("o2", "x", "y", 250), ("o3", "r", "z", 40)]
    events = [("r", "s", s, (s // 37) % 2 == 1) for s in range(0, 300, 37)]
    events += [("r", "s", 150, True), ("x", "y", 200, False), ("r", "z", 40, True)]
    initial = [("x", "y")]
    msg_df = spark.createDataFrame(messages, "message_id string, receiver string, sender string, seq bigint")
    ev_df = spark.createDataFrame(events, "user string, blocked_user string, seq bigint, blocked boolean")
    init_df = spark.createDataFrame(initial, "user string, blocked_user string")
    expected = _python_flags(messages, events, initial)
    for count in (1, 7, 50):
        b = buckets_for((1, 299), count)
        got = {r["message_id"]: r["blocked"]
               for r in flag_blocked_asof(msg_df, ev_df, b, init_df).collect()}
        assert got == expected, count


def test_messages_of_pairs_without_events_are_not_shuffled(spark):
    messages = spark.createDataFrame([(i, f"r{i}", "s") for i in range(1000)], "seq bigint, receiver string, sender string")
    events = spark.createDataFrame([("r7", "s", 0, True)], "user string, blocked_user string, seq bigint, blocked boolean")
    blocked = blocked_asof(messages, events, buckets_for((0, 999), 1))
    assert [tuple(r) for r in blocked.collect()] == [(7, "r7", "s")]
    plan = blocked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("getbit") >= 2  # both reads of the messages are filtered
