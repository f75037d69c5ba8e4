"""Removal of long passages that an earlier document already has.

A window is ``size`` consecutive words of one document.  Every word of a
window that also starts in a document with a smaller ``doc_id`` is removed.

Windows are not shuffled one by one.  Each window belongs to the least hash of
any five words in it, its minimiser.  Consecutive windows mostly share it, and
travel as one packed string to the minimiser's bucket.  Equal windows have
equal minimisers, so each bucket can compare its windows exactly.  Five-word
sequences that are very frequent come last in the order: a window that holds
anything else goes elsewhere, so a passage that a third of all documents share
doesn't draw their different surroundings into one bucket.  Within a task,
equal strings are merged, and the strings of one part of the buckets are
compressed together, before they are shuffled.

Null texts and texts shorter than a window keep all they have.  Rows without a
``doc_id`` neither lose words nor cause others to.  Rows that share one don't
repeat each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hushwire.llm import words
from hushwire.llm.storage import stored

SEED_WORDS = 5
# A minimiser of more than one in so many strings is frequent; there can't be
# more frequent ones than this.
FREQUENT_SHARE = 2000
# Packed text gathered in a task before it is passed on.
PACKED_BYTES = 16 << 20

STRINGS = "bucket bigint, packed binary, docs array<bigint>, texts array<int>, starts array<int>"
COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd")
KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("text", T.StringType())])


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values, np.concatenate([values[span:], values[-1:].repeat(min(span, len(values)))]))
        span *= 2
    shift = width - span
    return np.minimum(values[: len(values) - shift], values[shift:]) if shift else values


def runs(block: words.Words, size: int, frequent: np.ndarray):
    """(row, first word, word after the last, minimiser) of each packed string."""
    hashes, _ = block.windows(SEED_WORDS)
    if len(hashes) < size:
        return
    order = hashes >> np.uint64(1)
    order |= np.isin(order, frequent).astype(np.uint64) << np.uint64(63)
    least = least_of(order, size - SEED_WORDS + 1)[: len(hashes) - size + 1]
    row = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
    whole = np.flatnonzero(np.arange(len(least)) + size <= block.first[1:][row[: len(least)]])
    if not len(whole):
        return
    least, row = least[whole], row[whole]
    change = np.flatnonzero((np.diff(least) != 0) | (np.diff(row) != 0)) + 1
    begin = np.concatenate([[0], change])
    end = np.concatenate([change, [len(whole)]]) - 1
    yield from zip(
        row[begin].tolist(), whole[begin].tolist(), (whole[end] + size).tolist(),
        (least[begin] & np.uint64(2**63 - 1)).astype(np.int64).tolist(),
    )


def minimisers(text: Column, size: int) -> Column:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def found(texts: pa.Array) -> pa.Array:
        rows = [[] for _ in texts]
        for at, block in words.blocks(texts):
            for row, _, _, least in runs(block, size, np.zeros(0, np.uint64)):
                rows[at + row].append(least)
        return pa.array(rows, pa.list_(pa.int64()))

    return found(text)


def packed(block: words.Words) -> tuple[bytes, np.ndarray]:
    """The block's words with one space after each, and where each starts."""
    lengths = block.ends - block.starts
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(at[-1], 0x20, np.uint8)
    source = np.flatnonzero(words.IS_WORD[block.data])
    out[source - np.repeat(block.starts - at[:-1], lengths)] = block.data[source]
    return out.tobytes(), at


def compressed(held: dict, parts: int) -> pa.RecordBatch:
    """The strings gathered so far, as one compressed table for each part."""
    by_part = defaultdict(list)
    for (bucket, text), places in held.items():
        by_part[bucket % parts].append((bucket, text, *places))
    kinds = (pa.int64(), pa.binary(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int32())))
    tables = []
    for rows in by_part.values():
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        batch = pa.RecordBatch.from_arrays(columns, ["bucket", "packed", "docs", "texts", "starts"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=COMPRESSED) as stream:
            stream.write_batch(batch)
        tables.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(list(by_part), pa.int32()), pa.array(tables, pa.binary())], ["part", "strings"]
    )


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in batch.column(1):
            yield from pa.ipc.open_stream(table.as_buffer())


def pack_windows(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray, parts: int):
    """Packed strings with their minimiser and the places that hold them."""
    held: dict = defaultdict(lambda: ([], [], []))
    gathered = 0
    for batch in batches:
        ids, marks, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)
        for at, block in words.blocks(texts):
            data, place = packed(block)
            place, first = place.tolist(), block.first.tolist()
            for row, begin, end, least in runs(block, size, frequent):
                text = data[place[begin] : place[end] - 1]
                docs, text_marks, starts = held[least, text]
                docs.append(ids[at + row])
                text_marks.append(marks[at + row])
                starts.append(begin - first[row])
                gathered += len(text)
            if gathered > PACKED_BYTES:
                yield compressed(held, parts)
                held.clear()
                gathered = 0
    if held:
        yield compressed(held, parts)


def repeated_ranges(strings: list[dict], size: int):
    """(doc, text mark, first word, word after the last) to remove in one bucket."""
    if sum(len(s["docs"]) for s in strings) < 2:
        return
    earliest: dict[bytes, int] = {}
    windows = []
    for s in strings:
        text, low = s["packed"], min(s["docs"])
        ends = np.flatnonzero(np.frombuffer(text + b" ", np.uint8) == 0x20).tolist()
        starts = [0, *(e + 1 for e in ends)]
        own = [text[a:b] for a, b in zip(starts, ends[size - 1 :])]
        for window in own:
            earliest[window] = min(earliest.get(window, low), low)
        windows.append(own)
    for s, own in zip(strings, windows):
        first = np.array([earliest[w] for w in own])
        lowest = first.min()
        for doc, mark, start in zip(s["docs"], s["texts"], s["starts"]):
            if lowest >= doc:
                continue
            hit = np.flatnonzero(first < doc)
            cut = np.flatnonzero(np.diff(hit) > 1)
            for a, b in zip([0, *(cut + 1)], [*cut, len(hit) - 1]):
                yield doc, mark, int(start + hit[a]), int(start + hit[b] + size)


def compare_buckets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    names, found = ["doc_id", "text_mark", "start", "stop"], []
    for _, strings in groupby(rows, lambda row: row["bucket"]):
        found += repeated_ranges(list(strings), size)
        if len(found) > 50_000:
            yield pa.RecordBatch.from_arrays(_columns(found), names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays(_columns(found), names)


def _columns(rows: list[tuple]) -> list[pa.Array]:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
    return [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]


@F.arrow_udf(KEPT)
def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Word count, and the words outside the ranges joined by single spaces."""
    counts, kept = [], []
    for text, cuts in zip(texts, ranges):
        found = (text.as_py() or "").encode().split()
        counts.append(len(found))
        for cut in sorted(cuts.as_py() or [], key=lambda c: c["start"]):
            found[cut["start"] : cut["stop"]] = [None] * (cut["stop"] - cut["start"])
        kept.append(b" ".join(w for w in found if w is not None).decode())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(kept, pa.string())], KEPT.names)


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document: ``n_words`` it had, and the ``text`` that is left."""
    rows = docs.select("doc_id", F.hash("text").alias("text_mark"), "text")
    named = rows.where("doc_id is not null")
    total = Observation("minimisers")
    seeds = named.select(F.explode(minimisers(F.col("text"), size)).alias("seed")).groupBy("seed").count()
    seeds = stored(seeds.observe(total, F.sum("count").alias("n")).where("count > 100"), "minimisers")
    # All counts make up the total, so at most FREQUENT_SHARE can reach the share.
    common = seeds.where(F.col("count") > (total.get["n"] or 0) / FREQUENT_SHARE).select("seed").collect()
    frequent = np.array([r.seed for r in common], np.uint64)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strings = named.mapInArrow(
        lambda batches: pack_windows(batches, size, frequent, parts), "part int, strings binary"
    )
    ranges = (
        strings.repartition(parts, "part")
        .mapInArrow(unpacked, STRINGS)
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: compare_buckets(batches, size), "doc_id bigint, text_mark int, start int, stop int")
        .groupBy("doc_id", "text_mark")
        .agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    )
    return (
        rows.join(ranges, ["doc_id", "text_mark"], "left")
        .select("doc_id", without("text", "ranges").alias("left"))
        .select("doc_id", "left.*")
    )


def removal_digests(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document: words, words removed, and a digest of what is left."""
    left = F.size(F.array_remove(F.split("text", " "), "")).cast("long")
    return remove_repeats(docs, size).select(
        "doc_id", "n_words", (F.col("n_words") - left).alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )
