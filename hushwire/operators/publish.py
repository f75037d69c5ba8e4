"""Encoding outbox rows as wire records, and rejecting rows that cannot be.

A row can be encoded only when no column is null and no field except the
last one on the wire holds the separator; otherwise decoding would lose or
shift fields.  Rejected rows go to a reject table, never to the output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import (
    ADD_ACTION,
    BLOCK_ACTION,
    REMOVE_ACTION,
    SEP,
    UNBLOCK_ACTION,
    encode_fields,
)

# Per outbox table: its payload columns and the columns that must be free of
# the separator (every field but the last one on the wire).
OUTBOX_FIELDS = {
    "chat_outbox": (["message_id", "sender", "receiver", "text"], ["message_id", "sender", "receiver"]),
    "block_changes": (["user", "blocked_user", "blocked"], ["user", "blocked_user"]),
    "word_changes": (["word", "active"], ["word"]),
}


def reject_reason(table: str) -> Column:
    """'null_field', 'separator', or null when the row can be encoded."""
    cols, inner = OUTBOX_FIELDS[table]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    any_sep = reduce(lambda a, b: a | b, [F.col(c).contains(SEP) for c in inner])
    return F.when(any_null, F.lit("null_field")).when(any_sep, F.lit("separator"))


def outbox_rejects(tables: dict[str, DataFrame]) -> DataFrame:
    """source, seq, reason for every outbox row that cannot be encoded."""
    parts = [
        df.select(F.lit(name).alias("source"), "seq", reject_reason(name).alias("reason")).where(
            F.col("reason").isNotNull()
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def publishable(df: DataFrame, table: str) -> DataFrame:
    """Outbox rows that can be encoded."""
    return df.where(reject_reason(table).isNull())


def publish_messages(outbox: DataFrame) -> DataFrame:
    """Wire records keyed by receiver: message_id|sender|receiver|text."""
    return publishable(outbox, "chat_outbox").select(
        "seq",
        F.col("receiver").alias("key"),
        encode_fields("message_id", "sender", "receiver", "text").alias("value"),
    )


def publish_block_events(changes: DataFrame) -> DataFrame:
    """Wire records keyed by the blocking user: user|blocked_user|BLOCK or UNBLOCK."""
    action = F.when(F.col("blocked"), F.lit(BLOCK_ACTION)).otherwise(F.lit(UNBLOCK_ACTION))
    return publishable(changes, "block_changes").select(
        "seq",
        F.col("user").alias("key"),
        encode_fields("user", "blocked_user", action).alias("value"),
    )


def publish_word_events(changes: DataFrame) -> DataFrame:
    """Wire records keyed by the word as typed: word|ADD or REMOVE."""
    action = F.when(F.col("active"), F.lit(ADD_ACTION)).otherwise(F.lit(REMOVE_ACTION))
    return publishable(changes, "word_changes").select(
        "seq",
        F.col("word").alias("key"),
        encode_fields("word", action).alias("value"),
    )


# Reference SQL (DuckDB) over the outbox tables.
def _nulls(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


def _seps(cols: list[str]) -> str:
    return " OR ".join(f"contains({c}, '|')" for c in cols)


def _rejects_sql(table: str) -> str:
    cols, inner = OUTBOX_FIELDS[table]
    return (
        f"SELECT '{table}' AS source, seq, CASE WHEN {_nulls(cols)} THEN 'null_field' "
        f"ELSE 'separator' END AS reason FROM {table} WHERE {_nulls(cols)} OR {_seps(inner)}"
    )


OUTBOX_REJECTS_SQL = "\nUNION ALL\n".join(_rejects_sql(t) for t in OUTBOX_FIELDS)


def _ok(table: str) -> str:
    cols, inner = OUTBOX_FIELDS[table]
    return f"NOT ({_nulls(cols)} OR {_seps(inner)})"


PUBLISH_MESSAGES_SQL = (
    "SELECT seq, receiver AS key, message_id || '|' || sender || '|' || receiver || '|' || text AS value "
    f"FROM chat_outbox WHERE {_ok('chat_outbox')}"
)
PUBLISH_BLOCK_EVENTS_SQL = (
    "SELECT seq, user AS key, user || '|' || blocked_user || '|' || "
    "CASE WHEN blocked THEN 'BLOCK' ELSE 'UNBLOCK' END AS value "
    f"FROM block_changes WHERE {_ok('block_changes')}"
)
PUBLISH_WORD_EVENTS_SQL = (
    "SELECT seq, word AS key, word || '|' || CASE WHEN active THEN 'ADD' ELSE 'REMOVE' END AS value "
    f"FROM word_changes WHERE {_ok('word_changes')}"
)
