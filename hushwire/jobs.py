"""Batch jobs over a folder of input tables.

Each job takes a session and the folder holding the topic dumps
(``chat_records``, ``block_records``, ``word_records``) and the outbox
tables (``chat_outbox``, ``block_changes``, ``word_changes``), one Parquet
file or folder each, and returns its result as a DataFrame.  Jobs that
produce tables for others to read (reject tables, verdicts, archives,
stored state) write them below the session's checkpoint folder first and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.functions.buckets import buckets_for, seq_range
from hushwire.operators import audit, publish, rules
from hushwire.operators.blocking import filter_blocked, filter_blocked_asof
from hushwire.operators.decode import (
    decode_block_events,
    decode_messages,
    decode_word_events,
    drop_blank_records,
    malformed_all,
    misrouted_records,
)
from hushwire.operators.masking import censor, censor_asof, shadowed_words
from hushwire.plans import erasure, inboxes, moderation, reports, runs, unwanted, word_review
from hushwire.plans.moderation import block_bucket_count, message_stats
from hushwire.session import job_dir
from hushwire.sources.outbox import read_outbox
from hushwire.sources.records import (
    BANNED_WORDS,
    BLOCKED_USERS,
    MESSAGES,
    archive_records,
    read_archive,
    read_records,
    read_topic,
    read_topics,
    union_topics,
)

# Log position used by the point-in-time rule lists and by the rule-table merge.
AS_OF = 1_792_000_000_000_000_000
CUT = 1_792_000_000_000_000_000
# The day the backfill job re-moderates.
BACKFILL_START = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
BACKFILL_END = dt.datetime(2026, 10, 16, tzinfo=dt.timezone.utc)
# The user whose deletion request the erasure job carries out.
ERASED_USER = "promo_blast"

MESSAGE_COLUMNS = ["seq", "key", "message_id", "sender", "receiver", "text"]


def _spread(df: DataFrame) -> DataFrame:
    """Round-robin small inputs over all cores before CPU-heavy masking.

    Large inputs already arrive in many splits and are left alone; a small
    file with one row group would otherwise be masked by a single task.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def _spread_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The dumps for jobs that mask messages, which no shuffle precedes."""
    dumps = read_topics(spark, data_dir)
    return {**dumps, MESSAGES: _spread(dumps[MESSAGES])}


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_block_events(read_topic(spark, data_dir, BLOCKED_USERS))


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_word_events(read_topic(spark, data_dir, BANNED_WORDS))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_topic(spark, data_dir, MESSAGES))


# --- record layer ---------------------------------------------------------


def read_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def archive_topic_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_dir(spark, "archive_topic_records")
    archive_records(union_topics(read_topics(spark, data_dir)), path)
    return read_archive(spark, path)


def drop_blank_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_blank_records(union_topics(read_topics(spark, data_dir))).select(
        "topic", "seq", "key", "value"
    )


def decode_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _messages(spark, data_dir).select(*MESSAGE_COLUMNS)


def decode_block_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blocks(spark, data_dir).select("seq", "key", "user", "blocked_user", "blocked")


def decode_word_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _words(spark, data_dir).select("seq", "key", "word", "active")


def malformed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = malformed_all(read_topics(spark, data_dir))
    return _write_read(rejects, job_dir(spark, "malformed_records"))


def misrouted_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return misrouted_records(read_topics(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_records(spark, data_dir)
    bounds, n = message_stats(records)
    return audit.late_arrivals(records, buckets_for(bounds, block_bucket_count(n)))


def resent_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.resent_records(read_records(spark, data_dir)).select(
        "topic", "key", "value", "ts", "copies", "first_seq", "last_seq"
    )


def erase_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    remaining = union_topics(erasure.without_user(read_topics(spark, data_dir), ERASED_USER))
    return _write_read(remaining.select("topic", "seq", "ts", "key", "value"), job_dir(spark, "erase_user"))


# --- outbox ------------------------------------------------------------------


def _outbox(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_outbox(spark, data_dir, t) for t in publish.OUTBOX_FIELDS}


def outbox_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = publish.outbox_rejects(_outbox(spark, data_dir))
    return _write_read(rejects, job_dir(spark, "outbox_rejects"))


def _publish(spark: SparkSession, data_dir: str, table: str, encode, name: str) -> DataFrame:
    df = read_outbox(spark, data_dir, table)
    base = job_dir(spark, name)
    publish.outbox_rejects({table: df}).write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return _write_read(encode(df), os.path.join(base, "records"))


def publish_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, "chat_outbox", publish.publish_messages, "publish_messages")


def publish_block_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(
        spark, data_dir, "block_changes", publish.publish_block_events, "publish_block_events"
    )


def publish_word_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(
        spark, data_dir, "word_changes", publish.publish_word_events, "publish_word_events"
    )


# --- rule state --------------------------------------------------------------


def active_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.active_blocks(_blocks(spark, data_dir))


def active_banned_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.active_banned_words(_words(spark, data_dir))


def active_blocks_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.active_blocks(_blocks(spark, data_dir), as_of=AS_OF)


def active_banned_words_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.active_banned_words(_words(spark, data_dir), as_of=AS_OF)


def compact_block_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.compact_block_changelog(_blocks(spark, data_dir))


def compact_word_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.compact_word_changelog(_words(spark, data_dir))


def merge_block_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.merge_rule_table(
        spark,
        _blocks(spark, data_dir),
        rules.PAIR,
        "blocked",
        CUT,
        job_dir(spark, "merge_block_state"),
        runs.BLOCK_STATE_SCHEMA,
    )


def merge_word_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.merge_rule_table(
        spark,
        _words(spark, data_dir),
        rules.WORD,
        "active",
        CUT,
        job_dir(spark, "merge_word_state"),
        runs.WORD_STATE_SCHEMA,
    )


def block_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.block_intervals(_blocks(spark, data_dir))


def word_active_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.word_active_intervals(_words(spark, data_dir))


def _rule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_updates(_blocks(spark, data_dir), _words(spark, data_dir))


def rule_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = _rule_updates(spark, data_dir).select("seq", "rule_list", "rule_key", "change")
    return _write_read(updates, job_dir(spark, "rule_updates"))


def rule_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_churn(_rule_updates(spark, data_dir))


def daily_rule_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_rule_activity(_rule_updates(spark, data_dir))


def banned_word_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.banned_word_dictionary(rules.active_banned_words(_words(spark, data_dir)))


def shadowed_banned_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    words = rules.banned_word_dictionary(rules.active_banned_words(_words(spark, data_dir)))
    return shadowed_words(words.select(F.explode("words").alias("word")))


def export_block_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.export_block_lists(rules.active_blocks(_blocks(spark, data_dir)))


def mutual_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.mutual_blocks(rules.active_blocks(_blocks(spark, data_dir)))


def top_blocked_senders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.top_blocked_senders(rules.active_blocks(_blocks(spark, data_dir)))


# --- blocking and masking on their own ---------------------------------------


def filter_blocked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    active = rules.active_blocks(_blocks(spark, data_dir))
    return filter_blocked(_messages(spark, data_dir), active).select(*MESSAGE_COLUMNS)


def filter_blocked_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chat = read_topic(spark, data_dir, MESSAGES)
    bounds, n = message_stats(chat)
    buckets = buckets_for(bounds, block_bucket_count(n))
    msgs = decode_messages(chat).select(*MESSAGE_COLUMNS)
    return filter_blocked_asof(msgs, _blocks(spark, data_dir), buckets)


def censor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    active = rules.active_banned_words(_words(spark, data_dir))
    msgs = _spread(_messages(spark, data_dir).select(*MESSAGE_COLUMNS))
    return censor(msgs, active)


def censor_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chat = read_topic(spark, data_dir, MESSAGES)
    bounds = seq_range(chat)
    msgs = _spread(decode_messages(chat).select(*MESSAGE_COLUMNS))
    return censor_asof(msgs, _words(spark, data_dir), bounds)


# --- whole moderation ---------------------------------------------------------


def moderate_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: replay the log, write delivered records and rejects."""
    base = job_dir(spark, "moderate_replay")
    delivered, rejects = moderation.moderate_replay(_spread_topics(spark, data_dir))
    rejects.write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return _write_read(delivered, os.path.join(base, "delivered"))


def moderate_replay_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = moderation.moderate_replay_strict(read_topics(spark, data_dir))
    return _write_read(delivered, job_dir(spark, "moderate_replay_strict"))


def moderate_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "moderate_snapshot")
    delivered, rejects = moderation.moderate_snapshot(_spread_topics(spark, data_dir))
    rejects.write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return _write_read(delivered, os.path.join(base, "delivered"))


def moderate_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "moderate_incremental")
    return runs.moderate_incremental(spark, read_topics(spark, data_dir), out)


def moderate_window_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "moderate_window_backfill")
    return runs.moderate_window(
        spark, read_topics(spark, data_dir), BACKFILL_START, BACKFILL_END, out
    )


def _verdicts(spark: SparkSession, data_dir: str, words_out: str | None = None) -> DataFrame:
    return moderation.moderation_verdicts(_spread_topics(spark, data_dir), words_out=words_out)


def moderation_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = _verdicts(spark, data_dir).select(*moderation.VERDICT_COLUMNS)
    return _write_read(verdicts, job_dir(spark, "moderation_verdicts"))


def asof_vs_snapshot_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.asof_vs_snapshot(_spread_topics(spark, data_dir))


# --- reports -----------------------------------------------------------------


def _block_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.block_decisions(read_topics(spark, data_dir))


def verdict_counts_by_receiver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.verdict_counts_by_receiver(_verdicts(spark, data_dir))


def verdict_counts_by_sender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.verdict_counts_by_sender(_verdicts(spark, data_dir))


def daily_verdict_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_verdict_counts(_verdicts(spark, data_dir))


def blocked_messages_by_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.blocked_messages_by_pair(_block_decisions(spark, data_dir))


def unused_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    active = rules.active_blocks(_blocks(spark, data_dir))
    return reports.unused_blocks(active, _block_decisions(spark, data_dir))


def block_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.block_latency(_blocks(spark, data_dir), _block_decisions(spark, data_dir))


def receiver_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.receiver_exposure(_blocks(spark, data_dir), _block_decisions(spark, data_dir))


def self_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _blocks(spark, data_dir)
    return reports.self_blocks(events, rules.active_blocks(events), _block_decisions(spark, data_dir))


def approx_distinct_senders_per_receiver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_senders(_block_decisions(spark, data_dir).where("not blocked"))


def review_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dumps = read_topics(spark, data_dir)
    return reports.review_sample(moderation.moderation_verdicts(dumps, reports.in_sample()))


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_deliveries(_block_decisions(spark, data_dir).where("not blocked"))


def masked_words_per_message_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.masked_words_per_message(_verdicts(spark, data_dir, words_out="words"))


def banned_word_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.banned_word_hits(_verdicts(spark, data_dir, words_out="words"))


def daily_word_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_word_hits(_verdicts(spark, data_dir, words_out="words"))


# --- delivered messages --------------------------------------------------------


def _delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Delivered messages, stored once for jobs that read them several times."""
    columns = ["seq", *inboxes.SAME, "delivered_text"]
    kept = _verdicts(spark, data_dir).where("verdict != 'blocked'").select(*columns)
    return _write_read(kept, os.path.join(job_dir(spark, name), "delivered"))


def build_inboxes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = inboxes.inbox_messages(_delivered(spark, data_dir, "build_inboxes"))
    path = job_dir(spark, "inboxes")
    inboxes.write_inboxes(messages, path)
    return spark.read.schema(messages.schema).parquet(path)


def banned_word_evasions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = _delivered(spark, data_dir, "banned_word_evasions")
    return word_review.readable_words(delivered, _words(spark, data_dir), seq_range(delivered))


def preview_banned_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    active = rules.active_banned_words(_words(spark, data_dir))
    words = word_review.new_words(read_outbox(spark, data_dir, "word_changes"), active)
    return word_review.preview_words(_delivered(spark, data_dir, "preview_banned_words"), words)


def suggest_banned_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    active = rules.active_banned_words(_words(spark, data_dir))
    return word_review.typical_words(_block_decisions(spark, data_dir), active)


def block_evasions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds, n = message_stats(read_topic(spark, data_dir, MESSAGES))
    buckets = buckets_for(bounds, block_bucket_count(n))
    return reports.block_evasions(_messages(spark, data_dir), _blocks(spark, data_dir), buckets)


def spam_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds, n = message_stats(read_topic(spark, data_dir, MESSAGES))
    buckets = buckets_for(bounds, block_bucket_count(n))
    return unwanted.spam_campaigns(_messages(spark, data_dir), _blocks(spark, data_dir), buckets)


def score_unwanted_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = _block_decisions(spark, data_dir).select(*MESSAGE_COLUMNS, "blocked")
    stored = _write_read(decisions, job_dir(spark, "score_unwanted_messages"))
    return unwanted.score_messages(stored)


def deliver_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, word and block changes first, and deliver its messages."""
    base, outbox = job_dir(spark, "deliver_outbox"), _outbox(spark, data_dir)
    publish.outbox_rejects(outbox).write.parquet(os.path.join(base, "rejects"))
    encoders = {
        "word_changes": publish.publish_word_events,
        "block_changes": publish.publish_block_events,
        "chat_outbox": publish.publish_messages,
    }
    for table, encode in encoders.items():
        encode(outbox[table]).write.parquet(os.path.join(base, table))
    ready = {t: publish.publishable(df, t) for t, df in outbox.items()}
    words = ready["word_changes"].withColumn("word", F.lower("word"))
    verdicts = moderation.judge_by_lists(
        ready["chat_outbox"].withColumn("key", F.col("receiver")),
        rules.with_changes(rules.active_blocks(_blocks(spark, data_dir)), ready["block_changes"], rules.PAIR, "blocked"),
        rules.with_changes(rules.active_banned_words(_words(spark, data_dir)), words, rules.WORD, "active"),
    )
    return _write_read(moderation.delivered_records(verdicts), os.path.join(base, "delivered"))
