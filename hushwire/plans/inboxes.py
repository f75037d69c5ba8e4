"""Receivers' inboxes, built from delivered messages.

Producers retry, so one message may be logged more than once.  Copies agree in
key, value and create time.  They are looked for by a hash of these, and only
where a hash repeats are the full values compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What copies of one message have in common; the four fields are its value.
SAME = ["key", "ts", "message_id", "sender", "receiver", "text"]
INBOX = ["receiver", "seq", "message_id", "sender", "text"]


def inbox_messages(delivered: DataFrame) -> DataFrame:
    """One row per delivered message: the first delivered copy, with its masked text.

    ``delivered`` holds the columns in ``SAME``, ``seq`` and ``delivered_text``.
    It is read more than once, so it should be a stored table.
    """
    rows = delivered.withColumn("_same", F.xxhash64(F.col("key").isNull(), *SAME))
    repeated = rows.groupBy("_same").agg(F.count("*").alias("n")).where("n > 1").select("_same")
    single = rows.join(repeated, "_same", "left_anti")
    copies = rows.join(repeated, "_same", "left_semi").groupBy(*SAME)
    first = copies.agg(F.min("seq").alias("seq"), F.min_by("delivered_text", "seq").alias("delivered_text"))
    shown = [c if c != "text" else F.col("delivered_text").alias("text") for c in INBOX]
    return single.select(*shown).unionByName(first.select(*shown))


def write_inboxes(inboxes: DataFrame, path: str) -> None:
    """Replace the inbox table.  Files hold few receivers each, in ``seq`` order,
    so that serving one inbox reads little; a very busy one spans several files."""
    ordered = inboxes.hint("rebalance", "receiver").sortWithinPartitions("receiver", "seq")
    ordered.write.mode("overwrite").parquet(path)
