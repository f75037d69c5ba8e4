"""Erasing one user's data from the recorded topics."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import field_count, is_present, split_fields
from hushwire.sources.records import BLOCKED_USERS, MESSAGES, TOPIC_FIELDS

# Where a topic's payload names users.
USER_FIELDS = {MESSAGES: (1, 2), BLOCKED_USERS: (0, 1)}


def without_user(dumps: dict[str, DataFrame], user: str) -> dict[str, DataFrame]:
    """The dumps without messages and block events that name ``user``.

    Names compare exactly.  A record with too few fields goes if it holds the
    name anywhere, since its fields can't be told apart.  Other rows stay as they
    are, blank ones and repeats included, but for a key that is the name: it
    becomes null.  A text that only mentions the user stays.  What other users
    get delivered does not change, because a block concerns its own pair only.
    """
    kept = dict(dumps)
    for topic, places in USER_FIELDS.items():
        fields = TOPIC_FIELDS[topic]
        parts = split_fields("value", fields)
        named = reduce(or_, (F.get(parts, i) == F.lit(user) for i in places))
        holds = F.when(field_count("value") >= fields, named).otherwise(F.col("value").contains(user))
        key = F.when(F.col("key") == F.lit(user), F.lit(None)).otherwise(F.col("key"))
        kept[topic] = dumps[topic].where(~(is_present("value") & holds)).withColumn("key", key)
    return kept
