"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from hushwire.plans.state import hadoop_path
from hushwire.session import job_dir

# Folders that this process has written, by the tables that read them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back, so that no later step, retry or
    lost executor computes it again.  Each call writes a folder of its own."""
    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def drop(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned and that nothing will read again."""
    for table in tables:
        path, fs = hadoop_path(table.sparkSession, _folders.pop(table))
        fs.delete(path, True)
