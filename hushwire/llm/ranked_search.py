"""Ranked lexical search of many queries at once: a K2-treap over terms and documents.

Every document is weighted for every term that it shares with a query, by how
often it holds the term, how long it is, and how few documents hold the term.
Ranges of documents are spread over the tasks.  Within a range, the weights form
a grid of terms by documents, kept as a quadtree: a cell names its filled
quarters and the greatest weight below it, and empty cells take no space.

A query follows the rows of all its terms down the tree together.  The greatest
weights of their cells add up to a bound for a span of documents, so the most
promising spans are opened first, and those below the best scores found so far
are never opened.  What each range returns is merged into one ranking.

A term is a run of letters or digits; every character beyond ASCII counts as a
letter, and only A-Z is lower-cased.  Texts that are null or without terms are
neither counted nor found, nor are rows without a ``doc_id``.  Rows that share a ``doc_id`` are ranked one by one.
Queries that share an id are one query; those without an id or a term find
nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hushwire.llm import words
from hushwire.llm.storage import stored

# Queries searched in one pass over the documents.
QUERIES_AT_ONCE = 5_000
# Documents and filled cells of one tree; they bound the memory of a task.
RANGE_DOCS, RANGE_CELLS = 1 << 14, 1_000_000
# Spans opened together.
OPENED = 2048
# Parts into which one query's results are cut before the last merge.
MERGE_PARTS = 64

TERM = np.full(256, 0x20, np.uint8)
for first, last in ("09", "AZ", "az", "\x80\xff"):
    TERM[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)

# Filled quarters before each quarter of a cell, by the cell's four bits.
BEFORE = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], np.int64)


def term_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the terms of each text, in order."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, content = texts.buffers()
    if content:
        content = pa.py_buffer(TERM[np.frombuffer(content, np.uint8)])
        texts = pa.LargeStringArray.from_buffers(len(texts), ends, content, offset=texts.offset)
    for _, block in words.blocks(texts, lower=True):
        yield from np.split(block.hashes, block.first[1:-1])


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: ``n`` terms in all, and how often it has those of the sorted
    ``vocabulary`` (``terms``, ``times``)."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n long, terms array<int>, times array<int>")
    def count(texts: pa.Array) -> pa.Array:
        n, terms, times = [], [], []
        for found in term_hashes(texts):
            at = np.searchsorted(known.value, found)
            at[at == len(known.value)] = 0
            held, often = np.unique(at[known.value[at] == found], return_counts=True)
            n.append(len(found))
            terms.append(held.astype(np.int32))
            times.append(often.astype(np.int32))
        lists = pa.list_(pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(terms, lists), pa.array(times, lists)], ["n", "terms", "times"]
        )

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*").where("n > 0 and doc_id is not null")


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """Quadtree over a grid of terms (rows) by documents (columns) with positive weights.

    Cells of all levels stand in one list, the whole grid first.  Of each cell,
    ``filled`` has a bit per quarter that is not empty, ``below`` is the place of
    its first filled quarter, and ``top`` the greatest weight in it.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, weights: np.ndarray, n_terms: int, n_docs: int):
        self.depth = max(n_terms - 1, n_docs - 1, 1).bit_length()
        # Rows far apart, so that the upper levels already tell terms apart.
        self.row_shift = self.depth - max(n_terms - 1, 1).bit_length()
        codes = (_spread(terms << self.row_shift) << np.uint64(1)) | _spread(docs)
        order = np.argsort(codes)
        codes, tops = codes[order], weights[order]
        levels = [(np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64), tops)]
        for _ in range(self.depth):
            parents = codes >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            quarter = np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8)
            levels.append((np.bitwise_or.reduceat(quarter, starts), starts, np.maximum.reduceat(levels[-1][2], starts)))
            codes = parents[starts]
        levels.reverse()
        level_at = np.cumsum([len(top) for _, _, top in levels])
        self.filled = np.concatenate([filled for filled, _, _ in levels])
        self.below = np.concatenate([starts + at for (_, starts, _), at in zip(levels, level_at)])
        self.top = np.concatenate([top for _, _, top in levels])

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and summed weights of documents with a sum above 0.

        Has all of the ``k`` best that reach ``floor``, and their equals.
        """
        rows = terms << self.row_shift
        cells = np.zeros((1, len(rows)), np.int64)
        bounds, columns, levels = np.array([len(rows) * self.top[0]]), np.zeros(1, np.int64), np.zeros(1, np.int64)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bounds):
            open_now = np.zeros(len(bounds), bool)
            open_now[np.argpartition(-bounds, OPENED)[:OPENED] if len(bounds) > OPENED else slice(None)] = True
            parents, level = cells[open_now], levels[open_now]
            row_bits = (rows >> (self.depth - 1 - level)[:, None]) & 1
            filled, below = self.filled[parents], self.below[parents]
            made = []
            for half in (0, 1):
                quarter = 2 * row_bits + half
                there = (parents >= 0) & ((filled >> quarter) & 1 == 1)
                child = np.where(there, below + BEFORE[filled, quarter], -1)
                bound = np.where(there, self.top[child], 0).sum(axis=1)
                made.append((child, bound, 2 * columns[open_now] + half, level + 1))
            child, bound, column, level = map(np.concatenate, zip(*made))
            done = (level == self.depth) & (bound > 0)
            if done.any():
                found, scores = np.concatenate([found, column[done]]), np.concatenate([scores, bound[done]])
                if len(scores) >= k:
                    floor = max(floor, -np.partition(-scores, k - 1)[k - 1])
                    found, scores = found[scores >= floor], scores[scores >= floor]
            wait, go_on = ~open_now & (bounds >= floor), (level < self.depth) & (bound > 0) & (bound >= floor)
            cells, bounds = np.concatenate([cells[wait], child[go_on]]), np.concatenate([bounds[wait], bound[go_on]])
            columns, levels = np.concatenate([columns[wait], column[go_on]]), np.concatenate([levels[wait], level[go_on]])
        return found[scores >= floor], scores[scores >= floor]


class RangeSearch:
    """Answers all queries over one task's documents, a range at a time."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.n_docs, self.n_terms = n_docs, n_terms
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, table: pa.Table) -> None:
        """Search a range of documents, and keep the best of it and of earlier ones."""
        table = table.sort_by("doc_id").combine_chunks()
        ids = table["doc_id"].to_numpy()
        terms, times = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
        docs = np.repeat(np.arange(len(ids)), pc.list_value_length(table["terms"]).to_numpy())
        length = 50 + 50 * table["n"].to_numpy() * self.n_docs // self.n_terms
        weights = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[docs]))
        some = weights > 0
        if not some.any():
            return
        treap = Treap(terms[some], docs[some], weights[some], len(self.weights), len(ids))
        for q, (query, (old, old_scores)) in enumerate(zip(self.queries, self.best)):
            floor = old_scores[-1] if len(old) == self.k else 1
            columns, scores = treap.best(query, self.k, floor)
            found, scores = np.concatenate([old, ids[columns]]), np.concatenate([old_scores, scores])
            order = np.lexsort([found, -scores])[: self.k]
            self.best[q] = found[order], scores[order]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, docs, cells = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            docs, cells = docs + len(part), cells + len(part["terms"].flatten())
            if docs >= RANGE_DOCS or cells >= RANGE_CELLS:
                yield pa.Table.from_batches(held)
                held, docs, cells = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    """The ``k`` best documents of each query, for queries given as term hashes."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([*queries.values(), np.zeros(0, np.uint64)]))
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holders[term] = count
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    asked = spark.sparkContext.broadcast(([np.searchsorted(vocabulary, t) for t in queries.values()], rarity))
    names = list(queries)

    def search(batches):
        task = RangeSearch(*asked.value, n_docs, n_terms, k)
        for table in _ranges(batches):
            task.add(table)
        for name, (found, scores) in zip(names, task.best):
            columns = [pa.array(np.full(len(found), name)), pa.array(found), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query (``item_id``, ``text``): ``rank``,
    ``doc_id`` and ``score``.

    Equal scores rank by ``doc_id``.  Queries are read in blocks of about
    ``QUERIES_AT_ONCE``, each of which takes one pass over all documents.
    """
    asked = queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        terms = defaultdict(list)
        for item, hashes in zip(part["item_id"].to_pylist(), term_hashes(part["text"].combine_chunks())):
            terms[item].append(hashes)
        found = found.union(_search_block(docs, {i: np.unique(np.concatenate(t)) for i, t in terms.items()}, k))
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("item_id", F.pmod("doc_id", F.lit(MERGE_PARTS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return best.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
