"""Audits of the raw record log: late create times and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushwire.functions.buckets import SeqBuckets
from hushwire.functions.text import is_present

LATE_AFTER_US = 60_000_000


def late_arrivals(records: DataFrame, buckets: SeqBuckets, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Rows whose ``ts`` lags the greatest earlier ``ts`` of their topic.

    ``records`` carries topic, seq and ts; ``buckets`` covers its ``seq``
    range.  The greatest ``ts`` among rows with a smaller ``seq`` is a
    running maximum.  It is computed per (topic, bucket) plus the maximum of
    all earlier buckets, which comes from a per-bucket summary, so no task
    holds a whole topic.  Exact repeats (same ``seq``) give one row.
    """
    r = records.select("topic", "seq", "ts").withColumn("_b", buckets.of("seq"))
    per_bucket = r.groupBy("topic", "_b").agg(F.max("ts").alias("_bmax"))
    w_carry = Window.partitionBy("topic").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("topic", "_b", F.max("_bmax").over(w_carry).alias("_carry"))

    w = Window.partitionBy("topic", "_b").orderBy("seq")
    w_before = w.rangeBetween(Window.unboundedPreceding, -1)
    scanned = (
        r.withColumn("_prev_seq", F.lag("seq").over(w))
        .withColumn("_inmax", F.max("ts").over(w_before))
        .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
    )
    joined = scanned.join(carry, ["topic", "_b"], "left")
    earlier = F.greatest(F.col("_inmax"), F.col("_carry"))
    lateness = F.unix_micros(earlier) - F.unix_micros(F.col("ts"))
    return (
        joined.withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > F.lit(late_after_us))
        .select("topic", "seq", "ts", "lateness_us")
    )


def resent_records(records: DataFrame) -> DataFrame:
    """Groups of equal (topic, key, value, ts) logged at two or more positions.

    Null and blank values are ignored; a null key equals a null key.  The
    distinct count is planned as a two-level aggregation, so a large group
    of copies is first reduced per (group, seq) across many tasks.
    """
    present = records.where(is_present("value"))
    return (
        present.groupBy("topic", "key", "value", "ts")
        .agg(
            F.count_distinct("seq").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB) over the dump tables.
def _reference_sql() -> tuple[str, str]:
    from hushwire.operators.decode import PRESENT_SQL
    from hushwire.sources.records import READ_RECORDS_SQL

    late = f"""
WITH r AS (SELECT DISTINCT topic, seq, ts FROM ({READ_RECORDS_SQL})),
w AS (SELECT topic, seq, ts, max(ts) OVER (PARTITION BY topic ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT topic, seq, ts, epoch_us(prev) - epoch_us(ts) AS lateness_us
FROM w WHERE epoch_us(prev) - epoch_us(ts) > {LATE_AFTER_US}
"""
    resent = f"""
SELECT topic, key, value, ts, count(DISTINCT seq) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({READ_RECORDS_SQL}) WHERE {PRESENT_SQL}
GROUP BY topic, key, value, ts HAVING count(DISTINCT seq) >= 2
"""
    return late, resent


LATE_ARRIVALS_SQL, RESENT_RECORDS_SQL = _reference_sql()
