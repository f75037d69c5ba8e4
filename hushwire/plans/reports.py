"""Reports over verdicts and block decisions.

Verdicts are judged and masked messages.  Block decisions are messages with a
``blocked`` flag, for reports that need no masking.  Each report
groups by its report key with map-side partial aggregation.  "Exact repeats
counted once" means once per ``seq``, since rows with equal ``seq`` are
copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.buckets import SeqBuckets
from hushwire.functions.dates import utc_date
from hushwire.operators.blocking import MSG_KEY, blocked_asof

SAMPLE_SCALE = 1_000_000


def _verdict_counts(verdicts: DataFrame, *keys) -> DataFrame:
    v = F.col("verdict")
    return verdicts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(v == "blocked").alias("blocked"),
        F.count_if(v == "censored").alias("censored"),
        F.count_if(v == "clean").alias("clean"),
    )


def verdict_counts_by_receiver(verdicts: DataFrame) -> DataFrame:
    return _verdict_counts(verdicts, "receiver")


def verdict_counts_by_sender(verdicts: DataFrame) -> DataFrame:
    return _verdict_counts(verdicts, "sender")


def daily_verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Counts per UTC create date of the message record."""
    return _verdict_counts(verdicts.withColumn("day", utc_date("ts")), "day")


def daily_rule_activity(updates: DataFrame) -> DataFrame:
    """Added and removed rule updates per UTC day and rule list."""
    c = F.col("change")
    return (
        updates.withColumn("day", utc_date("ts"))
        .groupBy("day", "rule_list")
        .agg(F.count_if(c == "added").alias("added"), F.count_if(c == "removed").alias("removed"))
    )


def blocked_messages_by_pair(decisions: DataFrame) -> DataFrame:
    return (
        decisions.where("blocked")
        .groupBy("receiver", "sender")
        .agg(
            F.count(F.lit(1)).alias("blocked_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def unused_blocks(active: DataFrame, decisions: DataFrame) -> DataFrame:
    """Active blocks that never stopped a message."""
    used = (
        decisions.where("blocked")
        .select(F.col("receiver").alias("user"), F.col("sender").alias("blocked_user"))
        .distinct()
    )
    return active.join(used, ["user", "blocked_user"], "left_anti")


def _by_pair(decisions: DataFrame) -> DataFrame:
    """Decisions with their pair named as in block events."""
    return decisions.withColumnsRenamed({"receiver": "user", "sender": "blocked_user"})


def block_latency(block_events: DataFrame, decisions: DataFrame) -> DataFrame:
    """How long blocks stay useful, per pair with a stopped message.

    ``duration_us`` runs from the pair's first message at or after its first
    block to the last message that was stopped, by their create times.
    """
    pair = ["user", "blocked_user"]
    blocked_from = block_events.where("blocked").groupBy(*pair).agg(F.min("seq").alias("blocked_from"))
    stopped = F.when(F.col("blocked"), F.col("seq"))
    return (
        _by_pair(decisions)
        .join(blocked_from, pair)
        .where("seq >= blocked_from")
        .groupBy(*pair)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max(stopped).alias("last_seq"),
            (F.unix_micros(F.max_by("ts", stopped)) - F.unix_micros(F.min_by("ts", "seq"))).alias("duration_us"),
        )
        .where("last_seq is not null")
    )


def receiver_exposure(block_events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per receiver, the messages delivered from senders they blocked later."""
    pair = ["user", "blocked_user"]
    last_block = block_events.where("blocked").groupBy(*pair).agg(F.max("seq").alias("last_block"))
    return (
        _by_pair(decisions.where("not blocked"))
        .join(last_block, pair)
        .where("seq < last_block")
        .groupBy(F.col("user").alias("receiver"))
        .agg(F.count("*").alias("exposed_messages"))
    )


def self_blocks(block_events: DataFrame, active: DataFrame, decisions: DataFrame) -> DataFrame:
    """Users who ever blocked themselves, with each message to themselves that was dropped.

    ``active`` tells whether the block still stands.  Users without such a
    message have one row with nulls.
    """
    users = block_events.where("blocked and user = blocked_user").select("user").distinct()
    standing = active.where("user = blocked_user").select("user", F.lit(True).alias("active"))
    dropped = (
        decisions.where("blocked and sender = receiver")
        .select(F.col("receiver").alias("user"), "seq", "message_id", "text")
        .dropDuplicates(["user", "seq"])
    )
    return (
        users.join(standing, "user", "left")
        .join(dropped, "user", "left")
        .select("user", F.coalesce("active", F.lit(False)).alias("active"), "seq", "message_id", "text")
    )


def approx_distinct_senders(delivered: DataFrame, lg_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct senders per receiver of delivered messages.

    With 2**14 registers the standard error is below one per cent.  A sketch
    grows with what it has seen, so receivers with few senders cost little,
    and sketches merge map-side, so a receiver with a huge inbox is no hot spot.
    """
    # Sketches ignore empty strings, but the empty name is a sender too.
    sender = F.concat(F.lit("|"), F.col("sender"))
    sketch = F.hll_sketch_agg(sender, lg_registers)
    return delivered.groupBy("receiver").agg(F.hll_sketch_estimate(sketch).cast("double").alias("senders"))


def in_sample(fraction: float = 0.01, seed: int = 7) -> Column:
    """Whether a message record is in the Bernoulli sample for review.

    Each ``seq`` is kept by a seeded hash, so the choice does not depend on
    partitioning, copies of one ``seq`` share it, and the same seed always
    picks the same rows.  Filter message records by it before judging them.
    """
    threshold = int(round(fraction * SAMPLE_SCALE))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.lit(SAMPLE_SCALE))
    return bucket < F.lit(threshold)


def review_sample(sampled: DataFrame) -> DataFrame:
    """Censored messages among the verdicts of sampled records, one row per ``seq``."""
    return (
        sampled.where(F.col("verdict") == "censored")
        .select("seq", "message_id", "sender", "receiver", "text", "delivered_text")
        .dropDuplicates(["seq"])
    )


def duplicate_deliveries(delivered: DataFrame) -> DataFrame:
    """Message ids delivered at two or more distinct positions."""
    return (
        delivered.groupBy("message_id")
        .agg(
            F.count_distinct("seq").alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("deliveries") >= 2)
    )


def masked_words_per_message(verdicts_with_words: DataFrame, words_col: str = "words") -> DataFrame:
    """Censored messages and the words whose step changed them, once per seq."""
    return (
        verdicts_with_words.where(F.col("verdict") == "censored")
        .select("seq", "message_id", F.col(words_col).alias("words"))
        .dropDuplicates(["seq"])
    )


def banned_word_hits(verdicts_with_words: DataFrame, words_col: str = "words") -> DataFrame:
    """Per word, the distinct delivered messages its masking step changed."""
    return (
        verdicts_with_words.where(F.col("verdict") == "censored")
        .select("seq", F.explode(F.col(words_col)).alias("word"))
        .groupBy("word")
        .agg(F.count_distinct("seq").alias("messages"))
    )



def daily_word_hits(verdicts_with_words: DataFrame, words_col: str = "words") -> DataFrame:
    """Per UTC create day and word, the distinct delivered messages its step changed.

    Shows which banned words still matter and which have gone quiet.  The
    distinct count is planned in two levels, so a busy word is reduced per
    (day, word, seq) across many tasks before its final count.
    """
    return (
        verdicts_with_words.where(F.col("verdict") == "censored")
        .select(utc_date("ts").alias("day"), "seq", F.explode(F.col(words_col)).alias("word"))
        .groupBy("day", "word")
        .agg(F.count_distinct("seq").alias("messages"))
    )


def folded_name(name: str) -> Column:
    """A name without white space at its ends, in lower case."""
    return F.lower(F.regexp_replace(name, r"\A\p{javaWhitespace}+|\p{javaWhitespace}+\z", ""))


def block_evasions(messages: DataFrame, events: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """Senders who reached a receiver who was blocking another spelling of their name.

    Only names that some receiver has blocked in another spelling are looked at
    again: for each, the block rule is asked as if the blocked name had sent the
    message.
    """
    sent = messages.select(*MSG_KEY).distinct().withColumn("name", folded_name("sender"))
    rules = events.where("blocked").select(F.col("user").alias("receiver"), "blocked_user").distinct()
    alike = sent.join(rules.withColumn("name", folded_name("blocked_user")), ["receiver", "name"]).where("sender != blocked_user")
    posed = alike.select("seq", "receiver", F.col("blocked_user").alias("sender"))
    in_force = blocked_asof(posed, events, buckets).withColumnRenamed("sender", "blocked_user")
    evading = alike.join(in_force, ["seq", "receiver", "blocked_user"], "left_semi")
    evading = evading.join(blocked_asof(messages, events, buckets), MSG_KEY, "left_anti")
    return evading.groupBy("receiver", "blocked_user", "sender").agg(
        F.count("*").alias("messages"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


__all__ = [
    "approx_distinct_senders",
    "banned_word_hits",
    "block_evasions",
    "block_latency",
    "blocked_messages_by_pair",
    "daily_rule_activity",
    "daily_verdict_counts",
    "daily_word_hits",
    "duplicate_deliveries",
    "in_sample",
    "masked_words_per_message",
    "receiver_exposure",
    "review_sample",
    "self_blocks",
    "unused_blocks",
    "verdict_counts_by_receiver",
    "verdict_counts_by_sender",
]
