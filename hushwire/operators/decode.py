"""Decoding wire records into typed tables, and finding bad records.

Every consumer first skips null and blank values.  A value with too few
'|'-separated fields cannot be decoded; it is never silently dropped but
reported by :func:`malformed_records`.  The last field of each format takes
the rest of the line, separators included; nothing is trimmed.

Decoders keep every input column except ``value`` (``seq``, ``ts``, ``key``
and any tag) and append the decoded fields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import field_count, is_present, split_fields
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS, MESSAGES, TOPIC_FIELDS


def drop_blank_records(records: DataFrame) -> DataFrame:
    """Rows whose value is neither null nor blank; values are not trimmed."""
    return records.where(is_present("value"))


def _decoded(records: DataFrame, n: int, names: list[str]) -> DataFrame:
    parts = split_fields("value", n)
    keep = [c for c in records.columns if c != "value"]
    # Of two fields or more, so never null or blank.
    return records.where(field_count("value") >= n).select(
        *keep, *[F.get(parts, i).alias(name) for i, name in enumerate(names)]
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """``message_id|sender|receiver|text``; text keeps later separators."""
    return _decoded(records, 4, ["message_id", "sender", "receiver", "text"])


def decode_block_events(records: DataFrame) -> DataFrame:
    """``user|blocked_user|action``; only the action 'BLOCK' (any case) blocks."""
    df = _decoded(records, 3, ["user", "blocked_user", "action"])
    return df.withColumn("blocked", F.lower(F.col("action")) == F.lit("block")).drop("action")


def decode_word_events(records: DataFrame) -> DataFrame:
    """``word|action``; the word is lower-cased, only 'ADD' (any case) adds.

    ``raw_word`` keeps the word as written, which producers key by.
    """
    df = _decoded(records, 2, ["raw_word", "action"])
    return (
        df.withColumn("word", F.lower(F.col("raw_word")))
        .withColumn("active", F.lower(F.col("action")) == F.lit("add"))
        .drop("action")
    )


def malformed_records(records: DataFrame, topic: str) -> DataFrame:
    """Non-blank values with fewer fields than the topic's format needs."""
    need = TOPIC_FIELDS[topic]
    return (
        drop_blank_records(records)
        .withColumn("fields", field_count("value"))
        .where(F.col("fields") < need)
    )


def malformed_all(dumps: dict[str, DataFrame]) -> DataFrame:
    """Reject table over all topics: topic, seq, key, value, fields, and the
    partition and offset where records have them."""
    parts = [
        malformed_records(df, topic).select(
            F.lit(topic).alias("topic"), "seq", "key", "value", "fields",
            *[c for c in ("partition", "offset") if c in df.columns],
        )
        for topic, df in dumps.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class MalformedRecordError(ValueError):
    """Raised by strict decoding when a record has too few fields."""


def require_well_formed(dumps: dict[str, DataFrame]) -> None:
    """Fail on the first (smallest ``seq``) malformed record of any topic.

    One distributed aggregation finds it; only that record reaches the
    driver, so the check costs one pass over the ``value`` column.
    """
    first = (
        malformed_all(dumps)
        .agg(
            F.min_by(F.struct("topic", "seq", "value"), "seq").alias("first"),
        )
        .first()
    )
    if first is not None and first["first"] is not None:
        bad = first["first"]
        raise MalformedRecordError(
            f"record with too few fields in topic {bad['topic']!r} at seq {bad['seq']}: {bad['value']!r}"
        )


def misrouted_records(dumps: dict[str, DataFrame]) -> DataFrame:
    """Decoded records whose key is null or differs from their routing field.

    Producers key messages by receiver, block events by the blocking user
    and word events by the word as typed.
    """
    expected = {
        MESSAGES: (decode_messages, "receiver"),
        BLOCKED_USERS: (decode_block_events, "user"),
        BANNED_WORDS: (decode_word_events, "raw_word"),
    }
    parts = []
    for topic, df in dumps.items():
        decode, field = expected[topic]
        d = decode(df)
        parts.append(
            d.where(F.col("key").isNull() | (F.col("key") != F.col(field))).select(
                F.lit(topic).alias("topic"),
                "seq",
                "key",
                F.col(field).alias("expected_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over the dump tables, used by the tests to check
# the jobs above.  Blank is Java white space spelled out as code points.
BLANK_SQL_RE = (
    r"^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]*$"
)
PRESENT_SQL = f"(value IS NOT NULL AND NOT regexp_matches(value, '{BLANK_SQL_RE}'))"
SEPARATORS_SQL = "(length(value) - length(replace(value, '|', '')))"

DECODED_MESSAGES_SQL = f"""
SELECT seq, key,
       split_part(value, '|', 1) AS message_id,
       split_part(value, '|', 2) AS sender,
       split_part(value, '|', 3) AS receiver,
       substr(value, length(split_part(value, '|', 1)) + length(split_part(value, '|', 2))
                     + length(split_part(value, '|', 3)) + 4) AS text
FROM chat_records WHERE {PRESENT_SQL} AND {SEPARATORS_SQL} >= 3
"""

DECODED_BLOCK_EVENTS_SQL = f"""
SELECT seq, key,
       split_part(value, '|', 1) AS user,
       split_part(value, '|', 2) AS blocked_user,
       lower(substr(value, length(split_part(value, '|', 1))
                           + length(split_part(value, '|', 2)) + 3)) = 'block' AS blocked
FROM block_records WHERE {PRESENT_SQL} AND {SEPARATORS_SQL} >= 2
"""

DECODED_WORD_EVENTS_SQL = f"""
SELECT seq, key,
       lower(split_part(value, '|', 1)) AS word,
       lower(substr(value, length(split_part(value, '|', 1)) + 2)) = 'add' AS active
FROM word_records WHERE {PRESENT_SQL} AND {SEPARATORS_SQL} >= 1
"""

NONBLANK_RECORDS_SQL = f"""
SELECT 'messages' AS topic, seq, key, value FROM chat_records WHERE {PRESENT_SQL}
UNION ALL SELECT 'blocked_users', seq, key, value FROM block_records WHERE {PRESENT_SQL}
UNION ALL SELECT 'banned_words', seq, key, value FROM word_records WHERE {PRESENT_SQL}
"""

MALFORMED_RECORDS_SQL = f"""
SELECT topic, seq, key, value, CAST({SEPARATORS_SQL} + 1 AS INTEGER) AS fields
FROM ({NONBLANK_RECORDS_SQL})
WHERE {SEPARATORS_SQL} + 1 < CASE topic WHEN 'messages' THEN 4 WHEN 'blocked_users' THEN 3 ELSE 2 END
"""

MISROUTED_RECORDS_SQL = f"""
SELECT 'messages' AS topic, seq, key, receiver AS expected_key FROM ({DECODED_MESSAGES_SQL})
WHERE key IS NULL OR key <> receiver
UNION ALL
SELECT 'blocked_users', seq, key, user FROM ({DECODED_BLOCK_EVENTS_SQL})
WHERE key IS NULL OR key <> user
UNION ALL
SELECT 'banned_words', seq, key, split_part(value, '|', 1) FROM word_records
WHERE {PRESENT_SQL} AND {SEPARATORS_SQL} >= 1
  AND (key IS NULL OR key <> split_part(value, '|', 1))
"""

DROP_BLANK_RECORDS_SQL = NONBLANK_RECORDS_SQL
