"""Outbox tables: typed rows that producers are about to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushwire.sources.records import table_path

OUTBOX_SCHEMAS = {
    "chat_outbox": "seq bigint, message_id string, sender string, receiver string, text string",
    "block_changes": "seq bigint, user string, blocked_user string, blocked boolean",
    "word_changes": "seq bigint, word string, active boolean",
}


def read_outbox(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(OUTBOX_SCHEMAS[table]).parquet(table_path(data_dir, table))
