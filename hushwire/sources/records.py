"""Topic dumps: reading, tagging, writing and archiving wire records.

A wire record is ``(seq, ts, key, value)``: the position in the combined log
of the three topics, the producer create time, the record key and the
'|'-separated payload.  Reads always use the fixed schema, never inference.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.functions.dates import utc_date

RECORD_SCHEMA = "seq bigint, ts timestamp, key string, value string"

# Topic names and the dump table that carries each of them.
MESSAGES = "messages"
BLOCKED_USERS = "blocked_users"
BANNED_WORDS = "banned_words"
TOPIC_TABLES = {
    MESSAGES: "chat_records",
    BLOCKED_USERS: "block_records",
    BANNED_WORDS: "word_records",
}
# Fields each topic's payload needs.
TOPIC_FIELDS = {MESSAGES: 4, BLOCKED_USERS: 3, BANNED_WORDS: 2}


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """One topic dump with the fixed record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_dump(spark, table_path(data_dir, TOPIC_TABLES[topic]))


def read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dumps keyed by topic name."""
    return {t: read_topic(spark, data_dir, t) for t in TOPIC_TABLES}


def tag_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.select(F.lit(topic).alias("topic"), *df.columns)


def union_topics(dumps: dict[str, DataFrame]) -> DataFrame:
    """The dumps as one table with a ``topic`` column; nothing is dropped."""
    tagged = [tag_topic(df, t) for t, df in dumps.items()]
    return reduce(DataFrame.unionByName, tagged)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three dumps as one record table tagged by topic."""
    return union_topics(read_topics(spark, data_dir)).select(
        "topic", "seq", "ts", "key", "value"
    )


def write_records(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write wire records ``(seq, key, value)`` with their keys to Parquet."""
    df.select("seq", "key", "value").write.mode(mode).parquet(path)


def write_kafka_records(df: DataFrame, servers: str, topic: str, headers: dict[str, str] | None = None) -> None:
    """Publish wire records to a Kafka topic, keeping their keys (needs the Kafka connector).

    Delivery is at least once: a retried task may publish its records again.
    ``headers`` go with every record.
    """
    tags = [F.struct(F.lit(k).alias("key"), F.lit(v).cast("binary").alias("value")) for k, v in (headers or {}).items()]
    (
        df.select("key", "value", *([F.array(*tags).alias("headers")] if tags else []))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


ARCHIVE_SCHEMA = (
    "seq bigint, ts timestamp, key string, value string, topic string, day date"
)


def archive_records(records: DataFrame, path: str) -> None:
    """Land tagged records in a folder partitioned by topic and UTC day.

    The folder's earlier content is replaced as a whole, so it holds exactly
    the given records.  Rows are clustered by their partition
    before the write so that each task writes few files; the ``rebalance``
    hint lets adaptive execution split a day that holds a large share of
    all records over several tasks instead of one.
    """
    out = records.withColumn("day", utc_date("ts"))
    (
        out.hint("rebalance", "topic", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("topic", "day")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive folder read back as one table."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .parquet(path)
        .select("topic", "day", "seq", "ts", "key", "value")
    )


# Reference SQL (DuckDB) for the tagged record table.
READ_RECORDS_SQL = """
SELECT 'messages' AS topic, seq, ts, key, value FROM chat_records
UNION ALL SELECT 'blocked_users', seq, ts, key, value FROM block_records
UNION ALL SELECT 'banned_words', seq, ts, key, value FROM word_records
"""
