"""The moderation query: replay, snapshot, strict replay and verdicts.

Records of the three topics are applied in ``seq`` order, a rule event
before a message at equal ``seq``.  A message is dropped when its receiver
had blocked its sender as of its ``seq``; otherwise its text is masked with
the words banned as of its ``seq``.  Blocking comes first, so a blocked
message is never masked.  Later rule changes never revise earlier messages.

The plan decides on narrow rows first: which messages are blocked, and which few
banned words may occur in each.  Message text is then joined to these decisions
once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.buckets import buckets_for
from hushwire.functions.text import encode_fields
from hushwire.operators.blocking import MSG_KEY, MSG_PAIR, blocked_asof, blocked_by, flag_blocked_asof
from hushwire.operators.decode import (
    decode_block_events,
    decode_messages,
    decode_word_events,
    malformed_all,
    require_well_formed,
)
from hushwire.operators.masking import (
    Dictionary,
    apply_words,
    asof_intervals,
    build_dictionary,
    held_words,
    snapshot_intervals,
    word_list,
)
from hushwire.operators.rules import PAIR, WORD, active_banned_words, active_blocks
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES

# Messages per seq bucket of the block rule; more buckets spread a busy
# pair over more tasks.
ROWS_PER_BLOCK_BUCKET = 250_000
MIN_BLOCK_BUCKETS = 8
MAX_BLOCK_BUCKETS = 65_536

VERDICT_COLUMNS = [
    "seq",
    "message_id",
    "sender",
    "receiver",
    "text",
    "delivered_text",
    "verdict",
]


@dataclass(frozen=True)
class Decoded:
    messages: DataFrame
    block_events: DataFrame
    word_events: DataFrame


# What tells records of one position apart in a broker topic.
RECORD_ID = ["partition", "offset"]


def _last_at_each_position(events: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Of a rule's events that share a ``seq``, the last by partition and offset."""
    if not set(RECORD_ID) <= set(events.columns):
        return events
    return events.groupBy(*keys, "seq").agg(F.max_by(flag, F.struct(*RECORD_ID)).alias(flag))


def decode_dumps(dumps: dict[str, DataFrame]) -> Decoded:
    """Typed messages and rule events.

    Records may carry ``partition`` and ``offset``.  Their ``seq`` is then a
    time that different records may share: a message sees all rule events of
    its own time, the last of which holds.
    """
    return Decoded(
        messages=decode_messages(dumps[MESSAGES]),
        block_events=_last_at_each_position(decode_block_events(dumps[BLOCKED_USERS]), PAIR, "blocked"),
        word_events=_last_at_each_position(decode_word_events(dumps[BANNED_WORDS]), WORD, "active"),
    )


def message_stats(records: DataFrame) -> tuple[tuple[int, int] | None, int]:
    """``seq`` range and row count of the message records, in one pass."""
    row = records.agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if row is None or row["lo"] is None:
        return None, 0
    return (int(row["lo"]), int(row["hi"])), int(row["n"])


def block_bucket_count(n_messages: int) -> int:
    return max(MIN_BLOCK_BUCKETS, min(MAX_BLOCK_BUCKETS, n_messages // ROWS_PER_BLOCK_BUCKET))


def verdict_column(blocked: Column, text: Column, delivered: Column) -> Column:
    return (
        F.when(blocked, F.lit("blocked"))
        .when(delivered != text, F.lit("censored"))
        .otherwise(F.lit("clean"))
    )


def with_decisions(messages: DataFrame, blocked: list[DataFrame], d: Dictionary) -> DataFrame:
    """Messages with ``blocked_0`` and ``words_0``, ``blocked_1`` and so on.

    Each of ``blocked`` holds the keys of messages that one way of judging
    drops; its words are those of the same ``list`` number in ``d``.
    """
    keys = ["seq", "_pair"]
    pair = F.xxhash64(*MSG_PAIR).alias("_pair")
    messages = messages.select("*", pair)
    if set(RECORD_ID) <= set(messages.columns):
        keys = RECORD_ID
        blocked = [messages.select(*keys, *MSG_KEY).join(b, MSG_KEY, "left_semi") for b in blocked]
    found = held_words(messages, d, keys)
    for i, dropped in enumerate(blocked):
        dropped = dropped.select("*", pair).select(*keys, F.lit(i).alias("list"))
        found = found.unionByName(dropped, allowMissingColumns=True)
    columns = []
    for i in range(len(blocked)):
        mine, entry = F.col("list") == i, F.col("entry")
        columns += [
            F.bool_or(mine & entry.isNull()).alias(f"blocked_{i}"),
            word_list(F.when(mine, entry)).alias(f"words_{i}"),
        ]
    joined = messages.join(found.groupBy(*keys).agg(*columns), keys, "left").drop("_pair")
    return joined.fillna(False, [f"blocked_{i}" for i in range(len(blocked))])


def _judged(messages: DataFrame, blocked: DataFrame, d: Dictionary, words_out: str | None = None) -> DataFrame:
    decided = with_decisions(messages, [blocked], d).withColumnRenamed("blocked_0", "blocked")
    masked = apply_words(decided, "words_0", "text", "delivered_text", words_out, ~F.col("blocked"))
    verdict = verdict_column(F.col("blocked"), F.col("text"), F.col("delivered_text")).alias("verdict")
    words = [words_out] if words_out else []
    return masked.select(*messages.columns, "blocked", "delivered_text", *words, verdict)


def judge_asof(
    messages: DataFrame,
    block_events: DataFrame,
    word_events: DataFrame,
    bounds: tuple[int, int] | None,
    n_messages: int,
    initial_blocks: DataFrame | None = None,
    initial_words: DataFrame | None = None,
    words_out: str | None = None,
) -> DataFrame:
    """Decoded messages with ``blocked``, ``delivered_text`` and ``verdict``.

    ``bounds`` and ``n_messages`` describe the messages' ``seq`` range and
    size; ``initial_*`` hold rules stored by an earlier run.
    """
    bb = buckets_for(bounds, block_bucket_count(n_messages))
    blocked = blocked_asof(messages, block_events, bb, initial_blocks)
    d = build_dictionary(asof_intervals(word_events, initial_words), bounds)
    return _judged(messages, blocked, d, words_out)


def block_decisions(dumps: dict[str, DataFrame]) -> DataFrame:
    """Decoded messages with ``blocked``, rules as of their seq.

    For reports that only ask which messages were stopped: nothing is masked.
    """
    bounds, n = message_stats(dumps[MESSAGES])
    buckets = buckets_for(bounds, block_bucket_count(n))
    return flag_blocked_asof(
        decode_messages(dumps[MESSAGES]), decode_block_events(dumps[BLOCKED_USERS]), buckets
    )


def judge_by_lists(messages: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Decoded messages judged against one block list and one word list."""
    d = build_dictionary(snapshot_intervals(words), None)
    return _judged(messages, blocked_by(messages, blocks), d)


def judge_snapshot(
    messages: DataFrame, block_events: DataFrame, word_events: DataFrame
) -> DataFrame:
    """Decoded messages judged against the final block and word lists."""
    return judge_by_lists(messages, active_blocks(block_events), active_banned_words(word_events))


def moderation_verdicts(
    dumps: dict[str, DataFrame],
    message_filter: Column | None = None,
    initial_blocks: DataFrame | None = None,
    initial_words: DataFrame | None = None,
    stats: tuple[tuple[int, int] | None, int] | None = None,
    words_out: str | None = None,
) -> DataFrame:
    """One row per decoded message with the decision made, rules as of its seq.

    Columns: seq, ts, key, message_id, sender, receiver, text,
    delivered_text (null when blocked), verdict, and ``words_out`` when
    asked for.  ``message_filter`` limits which message records are judged;
    rules still come from every rule record.  ``stats`` is the result of
    :func:`message_stats` where the caller knows it.
    """
    chat = dumps[MESSAGES]
    if message_filter is not None:
        chat = chat.where(message_filter)
    bounds, n = stats or message_stats(chat)
    d = decode_dumps({**dumps, MESSAGES: chat})
    return judge_asof(
        d.messages,
        d.block_events,
        d.word_events,
        bounds,
        n,
        initial_blocks,
        initial_words,
        words_out,
    )


def delivered_records(verdicts: DataFrame) -> DataFrame:
    """Delivered messages as wire records: seq (or partition and offset), key, value."""
    position = RECORD_ID if set(RECORD_ID) <= set(verdicts.columns) else ["seq"]
    return verdicts.where(F.col("verdict") != F.lit("blocked")).select(
        *position,
        "key",
        encode_fields("message_id", "sender", "receiver", "delivered_text").alias("value"),
    )


def moderate_replay(dumps: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Delivered records and the reject table of records with too few fields."""
    return delivered_records(moderation_verdicts(dumps)), malformed_all(dumps)


def moderate_replay_strict(dumps: dict[str, DataFrame]) -> DataFrame:
    """As :func:`moderate_replay`, but any malformed record fails the job first."""
    require_well_formed(dumps)
    return delivered_records(moderation_verdicts(dumps))


def moderate_snapshot(dumps: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Every message judged against the final rule lists, and the rejects."""
    d = decode_dumps(dumps)
    verdicts = judge_snapshot(d.messages, d.block_events, d.word_events)
    return delivered_records(verdicts), malformed_all(dumps)


def asof_vs_snapshot(dumps: dict[str, DataFrame]) -> DataFrame:
    """Messages whose verdict or delivered text depends on rule timing.

    One lookup finds the words of both lists; exact repeats give one row per
    ``seq``.  Messages that both ways of judging block, or mask with the same
    words, can't differ and are left out before masking.
    """
    chat = dumps[MESSAGES]
    bounds, n = message_stats(chat)
    d = decode_dumps(dumps)
    bb = buckets_for(bounds, block_bucket_count(n))
    blocked = [blocked_asof(d.messages, d.block_events, bb), blocked_by(d.messages, active_blocks(d.block_events))]
    words = [asof_intervals(d.word_events), snapshot_intervals(active_banned_words(d.word_events))]
    listed = [w.withColumn("list", F.lit(i)) for i, w in enumerate(words)]
    both = with_decisions(d.messages, blocked, build_dictionary(listed[0].unionByName(listed[1]), bounds))
    same_words = F.col("words_0").eqNullSafe(F.col("words_1"))
    both = both.where((F.col("blocked_0") != F.col("blocked_1")) | ~(F.col("blocked_0") | same_words))
    both = apply_words(both, "words_0", out="asof_text", when=~F.col("blocked_0"))
    both = apply_words(both, "words_1", out="snapshot_text", when=~F.col("blocked_1"))
    both = both.withColumn(
        "asof_verdict", verdict_column(F.col("blocked_0"), F.col("text"), F.col("asof_text"))
    ).withColumn(
        "snapshot_verdict",
        verdict_column(F.col("blocked_1"), F.col("text"), F.col("snapshot_text")),
    )
    differs = (F.col("asof_verdict") != F.col("snapshot_verdict")) | ~(
        F.col("asof_text").eqNullSafe(F.col("snapshot_text"))
    )
    return (
        both.where(differs)
        .select(
            "seq", "message_id", "asof_verdict", "snapshot_verdict", "asof_text", "snapshot_text"
        )
        .dropDuplicates(["seq"])
    )
