"""Rule state between runs, kept as a log of changes.

Each run writes only the rules that its events touched, so what it writes
does not grow with the lists.  Now and then the whole list is written as a new
base, and later runs read that base and the changes after it.  A run that is
repeated reads what earlier runs left and replaces its own changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.operators.rules import PAIR, WORD

# Runs between two bases.
COMPACT_EVERY = 16

BLOCKS, WORDS = "blocks", "words"
RULES = {BLOCKS: (PAIR, "blocked"), WORDS: (WORD, "active")}


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, which may be any that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def numbered_folders(spark: SparkSession, folder: str, prefix: str = "run=") -> list[int]:
    """The numbers N of subfolders ``<prefix>N``, ascending."""
    p, fs = hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix))


def _folder(out_dir: str, kind: str) -> str:
    return os.path.join(out_dir, "state", kind)


def _schema(kind: str) -> str:
    keys, flag = RULES[kind]
    return ", ".join([*(f"{k} string" for k in keys), f"{flag} boolean", "last_seq bigint"])


def _versions(spark: SparkSession, folder: str, run: int) -> tuple[int | None, list[int]]:
    """The last base up to ``run``, and the runs after it that wrote changes."""
    bases = [b for b in numbered_folders(spark, folder, "base=") if b <= run]
    base = bases[-1] if bases else None
    return base, [r for r in numbered_folders(spark, folder) if r <= run and (base is None or r > base)]


def read_rules(spark: SparkSession, out_dir: str, kind: str, run: int | None) -> DataFrame | None:
    """Active rules after ``run``, with ``last_seq``; None if nothing is stored."""
    folder, (keys, flag) = _folder(out_dir, kind), RULES[kind]
    base, changes = (None, []) if run is None else _versions(spark, folder, run)
    paths = [f"{folder}/base={base}"] * (base is not None) + [f"{folder}/run={r}" for r in changes]
    if not paths:
        return None
    latest = spark.read.schema(_schema(kind)).parquet(*paths).groupBy(*keys).agg(
        F.max_by(flag, "last_seq").alias(flag), F.max("last_seq").alias("last_seq")
    )
    return latest.where(flag).drop(flag)


def store_rules(spark: SparkSession, out_dir: str, kind: str, events: DataFrame, run: int) -> None:
    """Write the rules that a run's events touched; a new base when it is due."""
    folder, (keys, flag) = _folder(out_dir, kind), RULES[kind]
    latest = events.groupBy(*keys).agg(F.max_by(flag, "seq").alias(flag), F.max("seq").alias("last_seq"))
    latest.write.mode("overwrite").parquet(f"{folder}/run={run}")
    if len(_versions(spark, folder, run)[1]) >= COMPACT_EVERY:
        active = read_rules(spark, out_dir, kind, run).withColumn(flag, F.lit(True))
        active.select(*keys, flag, "last_seq").write.mode("overwrite").parquet(f"{folder}/base={run}")


def replaced_folders(spark: SparkSession, out_dir: str, run: int) -> list[tuple[int, str]]:
    """``(run, folder)`` of state that no run after ``run`` reads."""
    old = []
    for kind in RULES:
        folder = _folder(out_dir, kind)
        base, _ = _versions(spark, folder, run)
        if base is not None:
            old += [(r, f"{folder}/run={r}") for r in numbered_folders(spark, folder) if r <= base]
            old += [(b, f"{folder}/base={b}") for b in numbered_folders(spark, folder, "base=") if b < base]
    return old
