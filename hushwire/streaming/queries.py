"""Continuous moderation with Structured Streaming.

Record streams are read from folders of Parquet record files (the offline
transport; a Kafka source gives the same columns, see :func:`kafka_records`)
and tagged by topic.  Stateful moderation runs as one query over the union
of its topics, so one checkpoint covers every source position.

Each micro-batch is moderated by :func:`hushwire.plans.runs.moderate_part`
inside ``foreachBatch``: it starts from the block and word rules stored by
earlier batches, applies the batch's records in ``seq`` order,
replaces its own output partition and stores the rules it changed under its batch
id.  A batch that is retried after a failure therefore reads the same
predecessor, produces the same rows and overwrites them, and rules set
before a stop still apply after a restart.

The rule changelogs use Spark's own state store instead: a streaming
``max_by`` aggregation in update mode, emitting every changed key,
removals included.  The decision log is a plain append to a file sink,
which is exactly-once through its own metadata log.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hushwire.operators.decode import decode_block_events, decode_word_events
from hushwire.operators.rules import PAIR, WORD, rule_updates
from hushwire.plans.moderation import delivered_records
from hushwire.plans.runs import moderate_part, write_run_partition
from hushwire.plans.state import hadoop_path, numbered_folders, replaced_folders
from hushwire.sources.records import (
    BANNED_WORDS,
    BLOCKED_USERS,
    MESSAGES,
    RECORD_SCHEMA,
    TOPIC_TABLES,
    write_kafka_records,
)

# What a moderation stream writes per batch.
DELIVERED = "delivered"  # seq, key, value of delivered messages
VERDICTS = "verdicts"  # one verdict row per message
KEPT = "kept"  # typed delivered messages: seq, key, message_id, sender, receiver, text
COUNTS = "counts"  # running verdict counts per receiver
REJECTS = "rejects"  # records with too few fields


def read_record_stream(
    spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of record files as a stream tagged with its topic."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(F.lit(topic).alias("topic"), "seq", "ts", "key", "value")


def kafka_records(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a tagged record stream (needs the Kafka connector).

    ``seq`` is the record timestamp in microseconds.  Different records may
    share it, so ``partition`` and ``offset`` tell them apart and order them.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.unix_micros(F.col("timestamp")).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def union_streams(streams: dict[str, DataFrame]) -> DataFrame:
    out = None
    for df in streams.values():
        out = df if out is None else out.unionByName(df)
    return out


COUNTS_SCHEMA = "receiver string, messages bigint, blocked bigint, censored bigint, clean bigint"

# Takes a batch's delivered records and its id.  A batch that is retried comes
# again under the same id, by which a consumer can tell repeats.
Sink = Callable[[DataFrame, int], None]


def kafka_sink(servers: str, topic: str) -> Sink:
    """Publishes delivered records to a Kafka topic, each with its batch id as a header."""

    def send(delivered: DataFrame, batch_id: int) -> None:
        write_kafka_records(delivered, servers, topic, {"batch": str(batch_id)})

    return send


class ModerationBatch:
    """``foreachBatch`` handler that moderates one micro-batch.

    ``outputs`` names what each batch writes below ``out_dir``, as
    partitions ``run=<batch id>``.  ``sink`` also gets the delivered records.
    State that a newer base has replaced is removed if this handler wrote it.
    """

    def __init__(self, out_dir: str, outputs: tuple[str, ...], sink: Sink | None = None):
        self.out_dir = out_dir
        self.outputs = outputs
        self.sink = sink
        self.handled: set[int] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            part = {
                t: batch.where(F.col("topic") == F.lit(t)).drop("topic") for t in TOPIC_TABLES
            }
            previous = batch_id - 1
            self._drop_replaced_state(spark, previous)
            direct = tuple(o for o in self.outputs if o in (DELIVERED, REJECTS, VERDICTS))
            verdicts = moderate_part(
                spark, part, self.out_dir, batch_id, previous, outputs=direct
            )
            self.handled.add(batch_id)
            if self.sink is not None:
                self.sink(delivered_records(verdicts), batch_id)
            if KEPT in self.outputs:
                kept = verdicts.where(F.col("verdict") != "blocked").select(
                    "seq", "key", "message_id", "sender", "receiver", F.col("delivered_text").alias("text")
                )
                write_run_partition(kept, os.path.join(self.out_dir, KEPT), batch_id)
            if COUNTS in self.outputs:
                self._write_counts(spark, verdicts, batch_id)
        finally:
            batch.unpersist()

    def _drop_replaced_state(self, spark: SparkSession, previous: int) -> None:
        for run, folder in replaced_folders(spark, self.out_dir, previous):
            if run in self.handled:
                path, fs = hadoop_path(spark, folder)
                fs.delete(path, True)

    def _write_counts(self, spark: SparkSession, verdicts: DataFrame, batch_id: int) -> None:
        from hushwire.plans.reports import verdict_counts_by_receiver

        write_run_partition(verdict_counts_by_receiver(verdicts), os.path.join(self.out_dir, COUNTS), batch_id)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_moderation(
    spark: SparkSession,
    sources: dict[str, str | DataFrame],
    out_dir: str,
    checkpoint: str,
    outputs: tuple[str, ...] = (DELIVERED, REJECTS),
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Start moderating ``sources``: per topic a folder of record files, or a
    stream such as :func:`kafka_records` gives.

    A batch must hold all topics up to the same position, since a message only
    sees rule events of its own and earlier batches.
    Topics left out of ``sources`` count as empty: with no block stream no
    message is blocked, with no word stream nothing is masked.
    """
    streams = {
        t: read_record_stream(spark, source, t, max_files_per_trigger) if isinstance(source, str) else source
        for t, source in sources.items()
    }
    writer = (
        union_streams(streams)
        .writeStream.foreachBatch(ModerationBatch(out_dir, outputs, sink))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_runs(spark: SparkSession, out_dir: str, output: str, schema: str) -> DataFrame:
    """Every batch's rows of one output, without the run column."""
    return spark.read.schema(f"{schema}, run bigint").parquet(os.path.join(out_dir, output)).drop("run")


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running verdict counts: the sums over all batches."""
    folder = os.path.join(out_dir, COUNTS)
    if not numbered_folders(spark, folder):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    counts = ("messages", "blocked", "censored", "clean")
    return read_runs(spark, out_dir, COUNTS, COUNTS_SCHEMA).groupBy("receiver").agg(*[F.sum(c).alias(c) for c in counts])


CHANGELOG_SCHEMAS = {
    BLOCKED_USERS: "user string, blocked_user string, blocked boolean, last_seq bigint",
    BANNED_WORDS: "word string, active boolean, last_seq bigint",
}
_CHANGELOG = {
    BLOCKED_USERS: (decode_block_events, PAIR, "blocked"),
    BANNED_WORDS: (decode_word_events, WORD, "active"),
}


def start_rule_changelog(
    spark: SparkSession,
    source: str,
    topic: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the latest event per rule key from one rule stream.

    The aggregation state lives in Spark's state store under the
    checkpoint; each batch writes the keys it changed, flag false
    included, as partition ``run=<batch id>``.
    """
    decode, keys, flag = _CHANGELOG[topic]
    decoded = decode(read_record_stream(spark, source, topic).drop("topic"))
    latest = decoded.groupBy(*keys).agg(
        F.max_by(F.col(flag), F.col("seq")).alias(flag), F.max("seq").alias("last_seq")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_run_partition(batch, out_dir, batch_id)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_rule_changelog(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """The current changelog: per key, the update with the greatest last_seq."""
    _, keys, flag = _CHANGELOG[topic]
    updates = spark.read.schema(CHANGELOG_SCHEMAS[topic] + ", run bigint").parquet(out_dir)
    return updates.groupBy(*keys).agg(
        F.max_by(F.col(flag), F.col("last_seq")).alias(flag), F.max("last_seq").alias("last_seq")
    )


def start_rule_updates(
    spark: SparkSession,
    sources: dict[str, str],
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one decision-log row per decoded rule event to a file sink."""
    blocks = decode_block_events(read_record_stream(spark, sources[BLOCKED_USERS], BLOCKED_USERS).drop("topic"))
    words = decode_word_events(read_record_stream(spark, sources[BANNED_WORDS], BANNED_WORDS).drop("topic"))
    updates = rule_updates(blocks, words).select("seq", "rule_list", "rule_key", "change")
    writer = (
        updates.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_rule_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("seq", "rule_list", "rule_key", "change")


def run_to_completion(start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an ``availableNow`` trigger and wait for it."""
    q = start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
