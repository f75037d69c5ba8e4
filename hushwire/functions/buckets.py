"""Ranges of the log position ``seq`` used to split work over time.

Several jobs need, for each row, something computed from every earlier row
(the rule in force, the greatest earlier timestamp).  A window over a whole
key would put a hot key into one task.  Instead the ``seq`` axis is cut into
buckets of equal width: work inside a bucket runs per (key, bucket), and the
state at the start of each bucket is carried in from a small per-bucket
summary.  The buckets follow the data's own range because the unit of
``seq`` is not fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


@dataclass(frozen=True)
class SeqBuckets:
    """``count`` buckets of ``width`` positions starting at ``origin``."""

    origin: int
    width: int
    count: int

    @property
    def end(self) -> int:
        """First position after the last bucket."""
        return self.origin + self.width * self.count

    def of(self, seq: Column | str, low: int = 0) -> Column:
        """Bucket of a position, clamped to ``[low, count - 1]``.

        With ``low=-1`` positions before ``origin`` land in bucket -1, which
        callers use for state that holds before the first bucket.
        """
        s = F.col(seq) if isinstance(seq, str) else seq
        if self.count == 1:
            return F.lit(0).cast("long")
        origin = F.lit(self.origin).cast("long")
        end = F.lit(self.end - 1).cast("long") if self.end - 1 < LONG_MAX else F.lit(LONG_MAX)
        # Exact integer division through decimals: seq values are too large
        # for doubles to bucket them exactly.
        offset = (F.least(s, end) - origin).cast("decimal(20,0)")
        quotient = F.floor(offset / F.lit(self.width).cast("decimal(20,0)")).cast("long")
        raw = F.when(s < origin, F.lit(-1).cast("long")).otherwise(quotient)
        return F.least(F.greatest(raw, F.lit(low).cast("long")), F.lit(self.count - 1).cast("long"))

    def start(self, bucket: Column) -> Column:
        return F.lit(self.origin).cast("long") + bucket * F.lit(self.width).cast("long")

    @staticmethod
    def single() -> "SeqBuckets":
        """One bucket covering every position."""
        return SeqBuckets(origin=LONG_MIN + 1, width=LONG_MAX, count=1)


def seq_range(df: DataFrame, column: str = "seq") -> tuple[int, int] | None:
    """Smallest and greatest position of a table, or None when it is empty."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def buckets_for(bounds: tuple[int, int] | None, count: int) -> SeqBuckets:
    """Split ``[lo, hi]`` into at most ``count`` buckets of equal width."""
    if bounds is None or count <= 1:
        return SeqBuckets.single()
    lo, hi = bounds
    span = hi - lo + 1
    width = max(1, -(-span // count))
    n = max(1, -(-span // width))
    return SeqBuckets(origin=lo, width=width, count=n)
