"""Allow and block rules for urls, by host suffix and path prefix.

Hosts are compared by their labels in reverse, ``net.example.www.``, so that a
rule's host and all of its subdomains form one interval of the sorted keys.
Urls and rules are dealt out by key range, each range is sorted, and one sweep
over it keeps a stack of the rules whose intervals are open.  Ranges may split
a single host, or a single url with many rows.  A rule is copied into the
ranges that its interval touches; at any point only the rules of a host and
its parents are open, so there are few copies.

A url that is null or has no ``://`` has an empty host and path.  Where several
rules fit, the longest wins, then the one with the longer host, then a block.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LAST = "\U0010ffff"
# Keys sampled for each range boundary, and the most ranges made.
KEYS_PER_RANGE = 20
MOST_RANGES = 4096


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a url column."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def _sweep(batches: Iterable[pa.RecordBatch], schema: pa.Schema, default: str):
    """Judge sorted rows; ``open_rules`` is the stack of (key, rules by path)."""
    open_rules: list[tuple[str, dict]] = []
    within = None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["range"] != within:
                within, open_rules = row["range"], []
            key = row["key"]
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if row["is_url"]:
                fits = [
                    (len(host) + len(path), len(host), verdict == "block", host + path, verdict)
                    for _, paths in open_rules
                    for path, (host, verdict) in paths.items()
                    if row["path"].startswith(path)
                ]
                *_, rule, verdict = max(fits, default=(None, default))
                rows.append({**row, "rule": rule, "verdict": verdict})
                continue
            if not open_rules or open_rules[-1][0] != key:
                open_rules.append((key, {}))
            paths = open_rules[-1][1]
            if paths.get(row["path"], ("", ""))[1] != "block":
                paths[row["path"]] = row["host"], row["verdict"]
        if rows:
            yield pa.RecordBatch.from_pylist(
                [{k: r[k] for k in schema.names} for r in rows], schema
            )


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    id_col: str = "page_id",
    default: str = "allow",
) -> DataFrame:
    """Host, path, winning rule and verdict of every row's ``url``.

    ``rules`` holds (host, path, verdict); without a fitting rule the verdict
    is ``default``.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn(
        "key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    )
    # What follows the key tells apart the rows of one host, so that it can be split.
    urls = urls.withColumn(
        "sort_key", F.concat_ws("\x00", "key", F.hex(F.xxhash64("path", F.col(id_col))))
    )
    ranges = min(MOST_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sample = urls.select("sort_key").orderBy(F.xxhash64("sort_key")).limit(ranges * KEYS_PER_RANGE)
    keys = sorted(r[0] for r in sample.collect())
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []

    @F.arrow_udf("int")
    def range_of(sort_keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, k) for k in sort_keys.to_pylist()], pa.int32())

    copies = []
    for rule_host, rule_path, verdict in rules:
        key = host_key(rule_host)
        for i in range(bisect_right(cuts, key), bisect_left(cuts, key + LAST) + 1):
            copies.append((i, key, key, False, None, rule_host, rule_path, verdict))
    fields = [
        T.StructField("range", T.IntegerType()),
        T.StructField("sort_key", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("is_url", T.BooleanType()),
        T.StructField(id_col, pages.schema[id_col].dataType),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("verdict", T.StringType()),
    ]
    dealt = urls.select(
        range_of("sort_key").alias("range"), "sort_key", "key", F.lit(True).alias("is_url"),
        id_col, "host", "path", F.lit(None).cast("string").alias("verdict"),
    ).unionByName(spark.createDataFrame(copies, T.StructType(fields)))
    result = T.StructType([*fields[4:7], T.StructField("rule", T.StringType()), fields[7]])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = {f.name: f.type for f in first.schema} | {"rule": pa.string()}
        schema = pa.schema([(n, names[n]) for n in result.names])
        yield from _sweep(_chain(first, batches), schema, default)

    return (
        dealt.repartition(ranges, "range")
        .sortWithinPartitions("range", "sort_key", "is_url")
        .mapInArrow(sweep, result)
    )


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
