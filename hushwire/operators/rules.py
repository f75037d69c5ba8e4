"""Rule lists built from their changelogs.

Both rule lists are sets where the last write wins: each block event sets or
clears one directed pair (case-sensitive, untrimmed), each word event adds or
removes one lower-cased word.  Current state is the latest event per key,
computed with ``max_by`` so that Spark combines map-side before the shuffle;
a hot key therefore costs one partial row per task, not a skewed task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushwire.functions.buckets import LONG_MIN, SeqBuckets, buckets_for
from hushwire.functions.text import BLANK_RE, SEP
from hushwire.operators.decode import (
    BLANK_SQL_RE,
    DECODED_BLOCK_EVENTS_SQL,
    DECODED_WORD_EVENTS_SQL,
)
from hushwire.sources.records import BANNED_WORDS, BLOCKED_USERS

PAIR = ["user", "blocked_user"]
WORD = ["word"]


def _latest(events: DataFrame, keys: list[str], flag: str, as_of: int | None) -> DataFrame:
    ev = events if as_of is None else events.where(F.col("seq") <= F.lit(as_of))
    return ev.groupBy(*keys).agg(
        F.max_by(F.col(flag), F.col("seq")).alias(flag),
        F.max("seq").alias("last_seq"),
    )


def compact_block_changelog(events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Latest event per pair, unblocks included: user, blocked_user, blocked, last_seq."""
    return _latest(events, PAIR, "blocked", as_of)


def active_blocks(events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Pairs whose latest event (up to ``as_of``) blocks: user, blocked_user, last_seq."""
    return compact_block_changelog(events, as_of).where("blocked").drop("blocked")


def compact_word_changelog(events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Latest event per lower-cased word, removals included: word, active, last_seq."""
    return _latest(events, WORD, "active", as_of)


def active_banned_words(events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Words whose latest event (up to ``as_of``) adds them: word, last_seq.

    Empty and blank words are kept; masking skips them.
    """
    return compact_word_changelog(events, as_of).where("active").drop("active")


def state_events(state: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Stored active rules as events that hold before every logged event."""
    return state.select(
        *keys, F.lit(LONG_MIN).cast("long").alias("seq"), F.lit(True).alias(flag)
    )


# Rule events per seq bucket when a key's history is split over tasks.
ROWS_PER_RULE_BUCKET = 1_000_000
MAX_RULE_BUCKETS = 4096


def rule_buckets(events: DataFrame, rows_per_bucket: int = ROWS_PER_RULE_BUCKET) -> SeqBuckets:
    """``seq`` buckets for per-key scans of rule events, sized from one small aggregate.

    Stored-state rows (at the lowest position) are left out of the range;
    they fall into bucket -1.
    """
    seq = F.col("seq")
    row = events.agg(
        F.min(F.when(seq > F.lit(LONG_MIN), seq)).alias("lo"),
        F.max("seq").alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if row is None or row["lo"] is None:
        return SeqBuckets.single()
    count = max(1, min(MAX_RULE_BUCKETS, int(row["n"]) // rows_per_bucket))
    return buckets_for((int(row["lo"]), int(row["hi"])), count)


def with_previous(
    events: DataFrame, keys: list[str], flag: str, buckets: SeqBuckets
) -> DataFrame:
    """Events with the flag and position of the key's previous event.

    Adds ``_b`` (the seq bucket), ``_prev`` (flag of the key's previous
    event, null for its first) and ``_prev_seq`` (position of the previous
    event in the same bucket).  Each key's history is scanned per (key,
    bucket); the flag before a bucket comes from the last event of the
    nearest earlier bucket, read off a per-(key, bucket) summary.  So a key
    holding a large share of all events is spread over many tasks.
    """
    ev = events.select(*keys, "seq", flag).withColumn("_b", buckets.of("seq", low=-1))
    w = Window.partitionBy(*keys, "_b").orderBy("seq")
    if buckets.count == 1:
        carried = ev.withColumn("_carry", F.lit(None).cast("boolean"))
    else:
        ends = ev.groupBy(*keys, "_b").agg(F.max_by(F.col(flag), F.col("seq")).alias("_end"))
        w_b = Window.partitionBy(*keys).orderBy("_b")
        carry = ends.select(*keys, "_b", F.lag("_end").over(w_b).alias("_carry"))
        carried = ev.join(carry, [*keys, "_b"], "left")
    return (
        carried.withColumn("_prev", F.coalesce(F.lag(flag).over(w), F.col("_carry")))
        .withColumn("_prev_seq", F.lag("seq").over(w))
        .drop("_carry")
    )


def change_intervals(
    events: DataFrame,
    keys: list[str],
    flag: str,
    lo: str = "from_seq",
    hi: str = "to_seq",
    buckets: SeqBuckets | None = None,
) -> DataFrame:
    """Periods in which each key's flag was on.

    Every key starts off.  An event changes the key when its flag differs
    from the flag before it; exact repeats share a ``seq`` and flag and so
    never count as a change.  One row per change to on, with the ``seq`` of
    the next change to off, or null when the key is still on.  Changes of a
    key alternate, so the next change after a change to on is the change to
    off; it is found in the same bucket, or else is the first change of the
    key's nearest later bucket that has one.
    """
    b = buckets if buckets is not None else rule_buckets(events)
    changes = (
        with_previous(events, keys, flag, b)
        .where(F.col(flag) != F.coalesce(F.col("_prev"), F.lit(False)))
        .select(*keys, "seq", flag, "_b")
    )
    w = Window.partitionBy(*keys, "_b").orderBy("seq")
    if b.count == 1:
        nxt = changes.withColumn("_next", F.lit(None).cast("long"))
    else:
        firsts = changes.groupBy(*keys, "_b").agg(F.min("seq").alias("_first"))
        w_b = Window.partitionBy(*keys).orderBy("_b")
        later = firsts.select(*keys, "_b", F.lead("_first").over(w_b).alias("_next"))
        nxt = changes.join(later, [*keys, "_b"], "left")
    return (
        nxt.withColumn(hi, F.coalesce(F.lead("seq").over(w), F.col("_next")))
        .where(F.col(flag))
        .select(*keys, F.col("seq").alias(lo), F.col(hi))
    )


def block_intervals(events: DataFrame) -> DataFrame:
    """user, blocked_user, from_seq, to_seq for each period a pair was blocked."""
    return change_intervals(events, PAIR, "blocked")


def word_active_intervals(events: DataFrame) -> DataFrame:
    """word, from_seq, to_seq for each period a lower-cased word was banned."""
    return change_intervals(events, WORD, "active")


def rule_updates(block_events: DataFrame, word_events: DataFrame) -> DataFrame:
    """One row per applied rule event: seq, ts, rule_list, rule_key, change.

    Updates that change nothing are kept; this is the decision log.
    """
    blocks = block_events.select(
        "seq",
        "ts",
        F.lit(BLOCKED_USERS).alias("rule_list"),
        F.concat(F.col("user"), F.lit(SEP), F.col("blocked_user")).alias("rule_key"),
        F.when(F.col("blocked"), "added").otherwise("removed").alias("change"),
    )
    words = word_events.select(
        "seq",
        "ts",
        F.lit(BANNED_WORDS).alias("rule_list"),
        F.col("word").alias("rule_key"),
        F.when(F.col("active"), "added").otherwise("removed").alias("change"),
    )
    return blocks.unionByName(words)


def rule_churn(updates: DataFrame, buckets: SeqBuckets | None = None) -> DataFrame:
    """Per rule key: events, added, removed, real changes and last_seq.

    Exact repeats (same ``seq``) count once; they share a (key, bucket)
    partition with the original.  Keys are scanned per seq bucket as in
    :func:`with_previous`, so a hot key is no single task.
    """
    keys = ["rule_list", "rule_key"]
    ev = updates.select(*keys, "seq", (F.col("change") == F.lit("added")).alias("_on"))
    b = buckets if buckets is not None else rule_buckets(ev)
    flagged = (
        with_previous(ev, keys, "_on", b)
        .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
        .withColumn("_changed", F.col("_on") != F.coalesce(F.col("_prev"), F.lit(False)))
    )
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_on")).alias("added"),
        F.count_if(~F.col("_on")).alias("removed"),
        F.count_if(F.col("_changed")).alias("changes"),
        F.max("seq").alias("last_seq"),
    )


def merge_state(stored: DataFrame, events: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Apply newer events to a stored active-rule table as upserts and deletes.

    Per key the row with the greatest ``last_seq`` wins among the stored row
    and the key's latest event; keys whose winner is off are deleted.  A
    second merge of the same events therefore changes nothing.
    """
    latest = _latest(events, keys, flag, None)
    current = stored.select(*keys, F.lit(True).alias(flag), "last_seq")
    return (
        current.unionByName(latest)
        .groupBy(*keys)
        .agg(
            F.max_by(F.col(flag), F.col("last_seq")).alias(flag),
            F.max("last_seq").alias("last_seq"),
        )
        .where(F.col(flag))
        .drop(flag)
    )


def with_changes(active: DataFrame, changes: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Active rules after a separate set of changes: the last change of a rule decides.

    Positions of the changes are never compared with those of the active rules.
    """
    last = changes.groupBy(*keys).agg(F.max_by(flag, "seq").alias(flag))
    return active.join(last, keys, "left_anti").select(*keys).union(last.where(flag).select(*keys))


def merge_block_state(stored: DataFrame, events: DataFrame) -> DataFrame:
    return merge_state(stored, events, PAIR, "blocked")


def merge_word_state(stored: DataFrame, events: DataFrame) -> DataFrame:
    return merge_state(stored, events, WORD, "active")


def banned_word_dictionary(active_words: DataFrame) -> DataFrame:
    """One row: the non-blank active words sorted by UTF-8 bytes, and their count."""
    words = active_words.where(~F.col("word").rlike(BLANK_RE))
    return words.agg(F.array_sort(F.collect_set("word")).alias("words")).select(
        "words", F.size("words").cast("int").alias("n_words")
    )


def export_block_lists(active: DataFrame) -> DataFrame:
    """Per user the sorted list of users they block."""
    return (
        active.groupBy("user")
        .agg(F.array_sort(F.collect_set("blocked_user")).alias("blocked_users"))
        .withColumn("n_blocked", F.size("blocked_users").cast("int"))
    )


def mutual_blocks(active: DataFrame) -> DataFrame:
    """Unordered pairs of different users who block each other."""
    a = active.select(F.col("user").alias("a_user"), F.col("blocked_user").alias("a_blocked"))
    b = active.select(F.col("user").alias("b_user"), F.col("blocked_user").alias("b_blocked"))
    return (
        a.where(F.col("a_user") < F.col("a_blocked"))
        .join(
            b,
            (F.col("a_user") == F.col("b_blocked")) & (F.col("a_blocked") == F.col("b_user")),
        )
        .select(F.col("a_user").alias("user_a"), F.col("a_blocked").alias("user_b"))
    )


def top_blocked_senders(active: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users blocked by the most users, ranked without gaps.

    ``limit`` after ``orderBy`` plans as a per-task top-n merged once, so
    only ``n`` rows per task travel; the rank is numbered over those.
    """
    counts = active.groupBy("blocked_user").agg(F.count(F.lit(1)).alias("blockers"))
    top = counts.orderBy(F.desc("blockers"), F.asc("blocked_user")).limit(n)
    w = Window.orderBy(F.desc("blockers"), F.asc("blocked_user"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "blocked_user", "blockers"
    )


# Reference SQL (DuckDB) for the rule-state jobs, over the dump tables.
_B, _W, _BLANK = DECODED_BLOCK_EVENTS_SQL, DECODED_WORD_EVENTS_SQL, BLANK_SQL_RE

COMPACT_BLOCK_CHANGELOG_SQL = f"""
SELECT user, blocked_user, arg_max(blocked, seq) AS blocked, max(seq) AS last_seq
FROM ({_B}) GROUP BY user, blocked_user
"""
COMPACT_WORD_CHANGELOG_SQL = f"""
SELECT word, arg_max(active, seq) AS active, max(seq) AS last_seq FROM ({_W}) GROUP BY word
"""
ACTIVE_BLOCKS_SQL = f"""
SELECT user, blocked_user, last_seq FROM ({COMPACT_BLOCK_CHANGELOG_SQL}) WHERE blocked
"""
ACTIVE_BANNED_WORDS_SQL = f"""
SELECT word, last_seq FROM ({COMPACT_WORD_CHANGELOG_SQL}) WHERE active
"""
ACTIVE_BLOCKS_AS_OF_SQL = f"""
SELECT user, blocked_user, max(seq) AS last_seq FROM ({_B}) WHERE seq <= 1792000000000000000
GROUP BY user, blocked_user HAVING arg_max(blocked, seq)
"""
ACTIVE_BANNED_WORDS_AS_OF_SQL = f"""
SELECT word, max(seq) AS last_seq FROM ({_W}) WHERE seq <= 1792000000000000000
GROUP BY word HAVING arg_max(active, seq)
"""


def _intervals_sql(events: str, keys: str, flag: str) -> str:
    return f"""
WITH e AS (SELECT DISTINCT {keys}, seq, {flag} FROM ({events})),
c AS (SELECT *, {flag} <> coalesce(lag({flag}) OVER (PARTITION BY {keys} ORDER BY seq), false) AS ch FROM e),
d AS (SELECT {keys}, seq, {flag}, lead(seq) OVER (PARTITION BY {keys} ORDER BY seq) AS nxt FROM c WHERE ch)
SELECT {keys}, seq AS from_seq, nxt AS to_seq FROM d WHERE {flag}
"""


BLOCK_INTERVALS_SQL = _intervals_sql(_B, "user, blocked_user", "blocked")
WORD_ACTIVE_INTERVALS_SQL = _intervals_sql(_W, "word", "active")

RULE_UPDATES_SQL = f"""
SELECT seq, 'blocked_users' AS rule_list, user || '|' || blocked_user AS rule_key,
       CASE WHEN blocked THEN 'added' ELSE 'removed' END AS change FROM ({_B})
UNION ALL
SELECT seq, 'banned_words', word, CASE WHEN active THEN 'added' ELSE 'removed' END FROM ({_W})
"""

RULE_CHURN_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM ({RULE_UPDATES_SQL})),
c AS (SELECT *, (change = 'added') <> coalesce(lag(change = 'added')
        OVER (PARTITION BY rule_list, rule_key ORDER BY seq), false) AS ch FROM u)
SELECT rule_list, rule_key, count(*) AS events,
       count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed,
       count(*) FILTER (WHERE ch) AS changes, max(seq) AS last_seq
FROM c GROUP BY rule_list, rule_key
"""

BANNED_WORD_DICTIONARY_SQL = f"""
SELECT coalesce(list_sort(list(DISTINCT word) FILTER (WHERE NOT regexp_matches(word, '{_BLANK}'))), [])
       AS words,
       CAST(count(DISTINCT word) FILTER (WHERE NOT regexp_matches(word, '{_BLANK}')) AS INTEGER)
       AS n_words
FROM ({ACTIVE_BANNED_WORDS_SQL})
"""

EXPORT_BLOCK_LISTS_SQL = f"""
SELECT user, list_sort(list(DISTINCT blocked_user)) AS blocked_users,
       CAST(count(DISTINCT blocked_user) AS INTEGER) AS n_blocked
FROM ({ACTIVE_BLOCKS_SQL}) GROUP BY user
"""

MUTUAL_BLOCKS_SQL = f"""
SELECT a.user AS user_a, a.blocked_user AS user_b
FROM ({ACTIVE_BLOCKS_SQL}) a JOIN ({ACTIVE_BLOCKS_SQL}) b
  ON a.user = b.blocked_user AND a.blocked_user = b.user
WHERE a.user < a.blocked_user
"""

TOP_BLOCKED_SENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, blocked_user) AS INTEGER) AS rank,
       blocked_user, count(*) AS blockers
FROM ({ACTIVE_BLOCKS_SQL}) GROUP BY blocked_user
ORDER BY rank LIMIT 100
"""

DAILY_RULE_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS day, 'blocked_users' AS rule_list, e.blocked AS on_
  FROM ({_B}) e JOIN (SELECT DISTINCT seq, ts FROM block_records) r USING (seq)
  UNION ALL
  SELECT CAST(r.ts AT TIME ZONE 'UTC' AS DATE), 'banned_words', e.active
  FROM ({_W}) e JOIN (SELECT DISTINCT seq, ts FROM word_records) r USING (seq)
)
SELECT day, rule_list, count(*) FILTER (WHERE on_) AS added, count(*) FILTER (WHERE NOT on_) AS removed
FROM u GROUP BY day, rule_list
"""
