"""Dropping messages whose receiver blocks their sender.

Two forms:

* :func:`filter_blocked` judges every message against one fixed block list
  (an equi anti join; Spark picks broadcast or sort-merge from the sizes).
* :func:`flag_blocked_asof` judges each message against the block list in
  force at its own ``seq``.  A later unblock never releases an earlier
  message.

The as-of form decides on narrow rows (seq, receiver, sender), shuffled by
(receiver, sender, seq bucket).  Most pairs have no block event; a bit set of
hashes drops their messages before the shuffle.  Message text is joined to the
blocked rows once, afterwards.
Inside a bucket, block events and messages of one pair are ordered by
``seq`` (a rule event before a message at the same ``seq``) and a running
``last`` gives the rule in force.  The state at the start of each bucket is
carried in from a per-bucket summary of the events, computed on a table no
larger than the number of (pair, bucket) combinations.  A pair that carries
a large share of all messages is thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushwire.functions.buckets import LONG_MIN, SeqBuckets
from hushwire.operators.masking import bit_set, in_bit_set

MSG_PAIR = ["receiver", "sender"]
MSG_KEY = ["seq", *MSG_PAIR]
# Size of the bit set of pairs with block events: one megabyte.
PAIR_BITS = 1 << 23


def filter_blocked(messages: DataFrame, active: DataFrame) -> DataFrame:
    """Messages whose (receiver, sender) is not an active (user, blocked_user) pair."""
    blocks = active.select(
        F.col("user").alias("receiver"), F.col("blocked_user").alias("sender")
    )
    return messages.join(blocks, MSG_PAIR, "left_anti")


def blocked_by(messages: DataFrame, active: DataFrame) -> DataFrame:
    """``seq``, ``receiver`` and ``sender`` of messages that a fixed block list drops."""
    blocks = active.select(F.col("user").alias("receiver"), F.col("blocked_user").alias("sender"))
    return messages.select(*MSG_KEY).join(blocks, MSG_PAIR, "left_semi").select(*MSG_KEY)


def blocked_asof(
    messages: DataFrame,
    events: DataFrame,
    buckets: SeqBuckets,
    initial: DataFrame | None = None,
) -> DataFrame:
    """``seq``, ``receiver`` and ``sender`` of messages blocked as of their seq.

    ``events`` are decoded block events (user, blocked_user, seq, blocked).
    ``initial`` optionally holds active pairs (user, blocked_user) in force
    before every event, such as the state a previous run stored.
    ``buckets`` must cover the messages' ``seq`` range.
    """
    ev = events.select(
        F.col("user").alias("receiver"),
        F.col("blocked_user").alias("sender"),
        "seq",
        F.col("blocked").alias("_flag"),
    )
    if buckets.count > 1:
        ev = ev.where(F.col("seq") < F.lit(buckets.end))
    ev = ev.withColumn("_b", buckets.of("seq", low=-1))
    if initial is not None:
        ev = ev.unionByName(
            initial.select(
                F.col("user").alias("receiver"),
                F.col("blocked_user").alias("sender"),
                F.lit(LONG_MIN).cast("long").alias("seq"),
                F.lit(True).alias("_flag"),
                F.lit(-1).cast("long").alias("_b"),
            )
        )

    pair = F.xxhash64(*MSG_PAIR)
    bits = bit_set(ev.select(pair.alias("_run")), PAIR_BITS)
    msg = messages.select(*MSG_KEY, buckets.of("seq").alias("_b")).where(in_bit_set(pair, bits, PAIR_BITS))

    # Flag at the end of each (pair, bucket) that has events, and the
    # (pair, bucket) combinations that have messages.  Both are partially
    # aggregated before their shuffle.
    bucket_end = ev.groupBy(*MSG_PAIR, "_b").agg(F.max_by("_flag", "seq").alias("_flag"))
    needed = msg.select(*MSG_PAIR, "_b").distinct()
    w_carry = (
        Window.partitionBy(*MSG_PAIR)
        .orderBy("_b", "_k")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        needed.select(*MSG_PAIR, "_b", F.lit(None).cast("boolean").alias("_flag"), F.lit(0).alias("_k"))
        .unionByName(bucket_end.withColumn("_k", F.lit(1)))
        .withColumn("_carry", F.last("_flag", ignorenulls=True).over(w_carry))
        .where(F.col("_k") == 0)
        .select(*MSG_PAIR, "_b", F.col("_carry").alias("_flag"))
    )

    # One ordered pass per (pair, bucket): the carried state, the bucket's
    # events, then its messages; an event precedes a message at equal seq.
    cols = [*MSG_KEY, "_b", "_flag", "_kind"]
    start = F.lit(LONG_MIN).cast("long").alias("seq")
    no_flag = F.lit(None).cast("boolean").alias("_flag")
    rows = (
        msg.select(*MSG_KEY, "_b", no_flag, F.lit(2).alias("_kind"))
        .unionByName(ev.where(F.col("_b") >= 0).withColumn("_kind", F.lit(1)).select(*cols))
        .unionByName(carry.select(start, *MSG_PAIR, "_b", "_flag", F.lit(0).alias("_kind")))
    )
    w = (
        Window.partitionBy(*MSG_PAIR, "_b")
        .orderBy("seq", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("_state", F.last("_flag", ignorenulls=True).over(w))
        .where((F.col("_kind") == 2) & F.col("_state"))
        .select(*MSG_KEY)
        .distinct()
    )


def flag_blocked_asof(
    messages: DataFrame,
    events: DataFrame,
    buckets: SeqBuckets,
    initial: DataFrame | None = None,
    name: str = "blocked",
) -> DataFrame:
    """Every message with ``name`` true when its pair was blocked as of its seq."""
    blocked = blocked_asof(messages, events, buckets, initial).withColumn(name, F.lit(True))
    flagged = messages.join(blocked, MSG_KEY, "left")
    return flagged.select(*messages.columns, F.coalesce(name, F.lit(False)).alias(name))


def filter_blocked_asof(
    messages: DataFrame,
    events: DataFrame,
    buckets: SeqBuckets,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Messages not blocked as of their own seq, columns unchanged."""
    kept = messages.join(blocked_asof(messages, events, buckets, initial), MSG_KEY, "left_anti")
    return kept.select(*messages.columns)


# Reference SQL (DuckDB) for both forms, over the dump tables.
def _reference_sql() -> tuple[str, str]:
    from hushwire.operators.decode import DECODED_BLOCK_EVENTS_SQL, DECODED_MESSAGES_SQL
    from hushwire.operators.rules import ACTIVE_BLOCKS_SQL

    snapshot = f"""
SELECT m.seq, m.key, m.message_id, m.sender, m.receiver, m.text
FROM ({DECODED_MESSAGES_SQL}) m
ANTI JOIN ({ACTIVE_BLOCKS_SQL}) b ON m.receiver = b.user AND m.sender = b.blocked_user
"""
    asof = f"""
SELECT m.seq, m.key, m.message_id, m.sender, m.receiver, m.text
FROM ({DECODED_MESSAGES_SQL}) m
ASOF LEFT JOIN ({DECODED_BLOCK_EVENTS_SQL}) b
  ON m.receiver = b.user AND m.sender = b.blocked_user AND m.seq >= b.seq
WHERE b.blocked IS NOT TRUE
"""
    return snapshot, asof


FILTER_BLOCKED_SQL, FILTER_BLOCKED_ASOF_SQL = _reference_sql()
