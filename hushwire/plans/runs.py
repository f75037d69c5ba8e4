"""Jobs that keep state in stored tables between runs.

* :func:`moderate_run` / :func:`moderate_incremental` moderate the log in
  consecutive periods.  Each run starts from the block and word state the
  previous runs stored, appends its delivered records under its own run id
  and stores the rules it changed.  A rerun overwrites only its own partition
  and changes, so together the runs equal one full replay.
* :func:`moderate_window` re-moderates the messages created in one time
  window against every rule event before each message, overwriting only
  that window's output.
* :func:`merge_rule_table` keeps a stored active-rule table current by
  merging newer events into a new version of it.

Stored tables live in folders given by the caller; on a cluster those are
below the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.operators.decode import malformed_all
from hushwire.operators.rules import merge_state
from hushwire.plans.moderation import VERDICT_COLUMNS, decode_dumps, delivered_records, moderation_verdicts
from hushwire.plans.state import BLOCKS, WORDS, read_rules, store_rules
from hushwire.sources.records import MESSAGES

DAY_NS = 86_400_000_000_000

BLOCK_STATE_SCHEMA = "user string, blocked_user string, last_seq bigint"
WORD_STATE_SCHEMA = "word string, last_seq bigint"


def period_of(seq: Column, period: int) -> Column:
    """``floor(seq / period)`` computed exactly."""
    return F.floor(seq.cast("decimal(20,0)") / F.lit(period).cast("decimal(20,0)")).cast("long")


def run_sizes(dumps: dict[str, DataFrame], period: int) -> dict[int, int]:
    """Messages per period that holds any record; one small row per period."""
    runs = None
    for topic, df in dumps.items():
        part = df.select(period_of(F.col("seq"), period).alias("run"), F.lit(int(topic == MESSAGES)).alias("n"))
        runs = part if runs is None else runs.union(part)
    return {int(r["run"]): int(r["n"]) for r in runs.groupBy("run").agg(F.sum("n").alias("n")).orderBy("run").collect()}


def run_ids(dumps: dict[str, DataFrame], period: int) -> list[int]:
    """The periods that hold at least one record."""
    return list(run_sizes(dumps, period))


def store_state(spark: SparkSession, part: dict[str, DataFrame], out_dir: str, run: int) -> None:
    """Store what the run's events changed in the block and word lists."""
    d = decode_dumps(part)
    store_rules(spark, out_dir, BLOCKS, d.block_events, run)
    store_rules(spark, out_dir, WORDS, d.word_events, run)


def write_outputs(
    spark: SparkSession,
    part: dict[str, DataFrame],
    out_dir: str,
    run: int,
    previous: int | None,
    stats: tuple[tuple[int, int] | None, int] | None = None,
    outputs: tuple[str, ...] = ("delivered", "rejects"),
) -> DataFrame:
    """Moderate one slice of the log, starting from ``previous``'s stored state.

    Writes the slice's ``outputs`` (delivered records, rejects, verdicts)
    as partition ``run=<run>`` of each output table, replacing only that
    partition.  Returns the verdicts.
    """
    blocks = read_rules(spark, out_dir, BLOCKS, previous)
    words = read_rules(spark, out_dir, WORDS, previous)
    verdicts = moderation_verdicts(part, initial_blocks=blocks, initial_words=words, stats=stats)
    tables = {
        "delivered": lambda: delivered_records(verdicts),
        "rejects": lambda: malformed_all(part),
        "verdicts": lambda: verdicts.select(*VERDICT_COLUMNS),
    }
    for name in outputs:
        write_run_partition(tables[name](), os.path.join(out_dir, name), run)
    return verdicts


def moderate_part(
    spark: SparkSession,
    part: dict[str, DataFrame],
    out_dir: str,
    run: int,
    previous: int | None,
    stats: tuple[tuple[int, int] | None, int] | None = None,
    outputs: tuple[str, ...] = ("delivered", "rejects"),
) -> DataFrame:
    """One whole run: write its outputs, then store the state it leaves."""
    verdicts = write_outputs(spark, part, out_dir, run, previous, stats, outputs)
    store_state(spark, part, out_dir, run)
    return verdicts


def write_run_partition(df: DataFrame, path: str, run: int) -> None:
    """Replace partition ``run=<run>`` of a table, leaving the others.

    Each run writes its own partition folder, so runs written at the same
    time never share a staging folder.
    """
    df.write.mode("overwrite").parquet(os.path.join(path, f"run={run}"))


def _period_part(dumps: dict[str, DataFrame], run: int, period: int):
    # floor(seq / period) == run, as a range the Parquet scan can push down
    # and skip row groups with.
    lo, hi = run * period, (run + 1) * period - 1
    seq = F.col("seq")
    part = {t: df.where((seq >= F.lit(lo)) & (seq <= F.lit(hi))) for t, df in dumps.items()}
    return part, (lo, hi)


def moderate_run(
    spark: SparkSession,
    dumps: dict[str, DataFrame],
    out_dir: str,
    run: int,
    previous: int | None,
    period: int = DAY_NS,
) -> None:
    """Moderate the records of one period, starting from ``previous``'s state."""
    part, _ = _period_part(dumps, run, period)
    moderate_part(spark, part, out_dir, run, previous)


def read_delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        spark.read.schema("seq bigint, key string, value string, run bigint")
        .parquet(os.path.join(out_dir, "delivered"))
        .select("seq", "key", "value")
    )


# Runs whose starting state is stored may write their outputs at the same
# time; this many are in flight at once.
CONCURRENT_RUNS = 6


def moderate_incremental(
    spark: SparkSession,
    dumps: dict[str, DataFrame],
    out_dir: str,
    period: int = DAY_NS,
    concurrent_runs: int = CONCURRENT_RUNS,
) -> DataFrame:
    """Run every period in order and return the accumulated output table.

    Each run is :func:`moderate_run`.  Catching up over many periods, the
    state chain is stored run after run, and each run's outputs are
    submitted as soon as the state it starts from is stored, so the
    outputs of several runs are computed together.
    """
    previous = None
    with ThreadPoolExecutor(max_workers=max(1, concurrent_runs)) as pool:
        pending = []
        for run, n_messages in run_sizes(dumps, period).items():
            part, bounds = _period_part(dumps, run, period)
            pending.append(
                pool.submit(write_outputs, spark, part, out_dir, run, previous, (bounds, n_messages))
            )
            store_state(spark, part, out_dir, run)
            previous = run
        for f in pending:
            f.result()
    return read_delivered(spark, out_dir)


def moderate_window(
    spark: SparkSession,
    dumps: dict[str, DataFrame],
    start: dt.datetime,
    end: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """Re-moderate messages with ``start <= ts < end``; overwrite that day's output."""
    in_window = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    verdicts = moderation_verdicts(dumps, message_filter=in_window)
    path = os.path.join(out_dir, f"day={start.date()}")
    delivered_records(verdicts).write.mode("overwrite").parquet(path)
    return spark.read.schema("seq bigint, key string, value string").parquet(path)


def merge_rule_table(
    spark: SparkSession,
    events: DataFrame,
    keys: list[str],
    flag: str,
    cut: int,
    table_dir: str,
    schema: str,
    merges: int = 1,
) -> DataFrame:
    """Store the active rules of events before ``cut``, then merge the rest.

    Each merge writes a new version folder; the events from ``cut`` on are
    merged ``merges`` times, and since a merge is idempotent every version
    after the first merge is equal.  Returns the last version.
    """
    before = events.where(F.col("seq") < F.lit(cut))
    after = events.where(F.col("seq") >= F.lit(cut))
    empty = spark.createDataFrame([], schema)
    base = merge_state(empty, before, keys, flag)
    path = os.path.join(table_dir, "version=0")
    base.write.mode("overwrite").parquet(path)
    for v in range(1, merges + 1):
        stored = spark.read.schema(schema).parquet(path)
        path = os.path.join(table_dir, f"version={v}")
        merge_state(stored, after, keys, flag).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
