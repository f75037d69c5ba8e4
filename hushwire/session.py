"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution with skew splitting
# and partition coalescing, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Shuffle sizing for cluster runs over tens of terabytes, applied only where
# the cluster has not set them.  Moderation shuffles the message text once; at 100 TB of records that is tens of TB, so the first shuffle
# starts with many partitions and adaptive execution merges them towards
# the advisory size (and splits skewed ones).  Scans read splits of the
# same size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32768",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32768",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(
    master: str | None = None,
    app_name: str = "hushwire",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster leave ``master`` unset so that the launcher decides; the
    shuffle sizing in ``CLUSTER_CONF`` then fills in what the cluster left
    unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        apply_cluster_sizing(spark, conf or {})
    return spark


def apply_cluster_sizing(spark: SparkSession, given: dict[str, str] | None = None) -> None:
    """Set the ``CLUSTER_CONF`` values that neither the cluster nor the caller set."""
    given = given or {}
    launched = dict(spark.sparkContext.getConf().getAll())
    for k, v in CLUSTER_CONF.items():
        if k not in given and k not in launched:
            spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, reject tables and streaming checkpoints below
    it.  On a cluster it must be set.  Only a local-mode session, where
    every task runs on this machine, gets a fresh temporary folder when it
    is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hushwire-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, below the checkpoint folder.

    Runs of the same job never share a folder, so a later or simultaneous run
    can't change a result that is still being read.
    """
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "hushwire", name, uuid.uuid4().hex)
