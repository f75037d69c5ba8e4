"""Aligning the tokens of two tokenizers, and counting which tokens go together.

Both tokenizers cut the same bytes, so each gives a sorted list of the offsets
at which its tokens end.  The shorter list is looked up in the longer: a search
doubles its reach from the last place found until it has passed the next
offsets, and then searches that stretch by halves.  Offsets on which both agree
cut the tokens into groups, and the places of these offsets in both lists say
which tokens a group holds.  Every token of the one side is linked with every
token of the other in its group.

A pair of tokens counts once per document that links it.  Pairs that a fixed
share of all links needs fit a table of bounded size, which goes to every task;
the many rare pairs are few in each document and are joined by a shuffle.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library and reads the
text behind a space; tokenizer B is a ``sentencepiece`` model, which adds this
space itself.  Special tokens are plain text for both.  Texts that are null or
empty have no tokens, nor have texts that either tokenizer does not give back
byte by byte.  Each row counts as a document of its own, whatever its id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hushwire.llm.bpe import PRE_TOKEN, UNSETTLED, Memo, byte_alphabet
from hushwire.llm.storage import stored

# Most pairs in the table that every task gets.
FREQUENT_PAIRS = 500_000
# Text aligned at once, in characters; a longer text is aligned alone.
BLOCK_CHARS = 1 << 19
# Offsets looked up together.
STRIDE = 256
# Groups with more links than this are counted by distinct tokens.
MANY_LINKS = 4096
# Neither tokenizer has a token that crosses such a space, so texts may be cut there.
SAFE_SPACE = regex.compile("(?<=[!-~À-ӿ]) (?=[!-~À-ӿ])")
# Pieces of text whose tokens a worker remembers, and their greatest length.
MEMO_PIECES, MEMO_CHARS = 400_000, 24

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class BothTokenizers:
    """Ids of both tokenizers for pieces of text, and the bytes of their tokens."""

    def __init__(self, a_model: str, b_model: bytes):
        spec = json.loads(a_model)
        special = {t["content"] for t in spec["added_tokens"]}
        as_byte = {ord(c): b for b, c in enumerate(byte_alphabet())}
        ids = {t.translate(as_byte).encode("latin-1"): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ids, special_tokens={})
        self.a_rules = Tokenizer.from_str(a_model)
        self.a_rules.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = dict(zip(ids.values(), ids))
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.vocab_size())]
        self.a_size = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_size[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_size = np.array([len(t) for t in self.b_bytes])
        crosses = regex.compile("[^▁]▁")
        self.cuttable = not any(crosses.search(self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        self.known = Memo(self._encode, MEMO_PIECES)
        numbers = [str(i) for i in range(max(len(self.a_size), len(self.b_size)))]
        self.written = np.array([n + mark for mark in ",|;" for n in numbers], object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode(self, piece: str) -> tuple[bytes, bytes] | None:
        """32-bit ids of both tokenizers, or None if the bytes do not come back."""
        text = " " + piece
        a = self.a_rules.encode(text, add_special_tokens=False).ids if UNSETTLED.search(text) else self.a.encode_ordinary(text)
        b = self.b.encode(piece)
        same = b"".join(map(self.a_bytes.get, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode()
        return (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if same else None

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        if not text:
            return b"", b""
        pieces = SAFE_SPACE.split(text) if self.cuttable else [text]
        coded = [self.known[p] if len(p) <= MEMO_CHARS else self._encode(p) for p in pieces]
        return (b"", b"") if None in coded else tuple(map(b"".join, zip(*coded)))


@lru_cache(maxsize=1)
def _tokenizers(a_model: str, b_model: bytes) -> BothTokenizers:
    return BothTokenizers(a_model, b_model)


def gallop(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Where each of the sorted values would stand in the longer sorted list."""
    places, at = [np.zeros(0, np.int64)], 0
    for start in range(0, len(shorter), STRIDE):
        wanted, reach = shorter[start : start + STRIDE], STRIDE
        while at + reach < len(longer) and longer[at + reach] < wanted[-1]:
            reach *= 2
        places.append(at + np.searchsorted(longer[at : at + reach + 1], wanted))
        at = places[-1][-1]
    return np.concatenate(places)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that both sorted lists have, in each of them."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    places = gallop(a, b)
    same = np.append(b, -1)[places] == a
    return np.flatnonzero(same), places[same]


def _links(a: np.ndarray, b: np.ndarray, a_n: np.ndarray, b_n: np.ndarray):
    """``(group, a id, b id, times)`` of the links; ``a_n`` and ``b_n`` are group sizes."""
    a_at, b_at = np.cumsum(a_n) - a_n, np.cumsum(b_n) - b_n
    large = a_n * b_n > MANY_LINKS
    for g in np.flatnonzero(large):
        (x, x_times), (y, y_times) = (
            np.unique(ids[at[g] : at[g] + n[g]], return_counts=True) for ids, at, n in ((a, a_at, a_n), (b, b_at, b_n))
        )
        yield np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(x_times, y_times).ravel()
    group = np.repeat(np.arange(len(a_n)), a_n)
    each = np.where(large, 0, b_n)[group]
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    yield np.repeat(group, each), np.repeat(a, each), b[np.repeat(b_at[group], each) + within], np.ones(len(within), np.int64)


def _lists(owner: np.ndarray, n: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values, kind))


def align_texts(both: BothTokenizers, texts: list[str | None]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after the id, for a block of texts."""
    coded = [both.encode(t) for t in texts]
    a, b = (np.frombuffer(b"".join(side), np.int32) for side in zip(*coded))
    a_last, b_last = (np.cumsum([len(ids) // 4 for ids in side]) for side in zip(*coded))
    # Offsets run on through the block; every text ends both lists at once.
    a_cut, b_cut = common_ends(np.cumsum(both.a_size[a]), np.cumsum(both.b_size[b]))
    a_n, b_n = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
    doc = np.searchsorted(a_last, a_cut, "right")
    count = lambda last: pa.array(np.diff(last, prepend=0), pa.int64())
    n_links = np.bincount(doc, a_n * b_n, len(texts)).astype(np.int64)

    per_doc = len(both.a_size) * len(both.b_size)
    keys, times = [], []
    for group, x, y, n in _links(a, b, a_n, b_n):
        keys.append(doc[group] * per_doc + x.astype(np.int64) * len(both.b_size) + y)
        times.append(n)
    keys, which = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.bincount(which, np.concatenate(times), len(keys))

    # Each group is written as its tokens of A, then those of B.
    a_place = np.arange(len(a)) + np.repeat(b_cut + 1 - b_n, a_n)
    b_place = np.arange(len(b)) + np.repeat(a_cut + 1, b_n)
    marks = len(both.written) // 3
    order = np.empty(len(a) + len(b), np.int64)
    order[a_place], order[b_place] = a, b
    order[a_place[a_cut]] += marks
    order[b_place[b_cut]] += 2 * marks
    written = both.written[order].tolist()
    ends = [0, *(a_last + b_last).tolist()]
    groups = ["".join(written[i:j])[:-1] for i, j in zip(ends, ends[1:])]
    return [
        count(a_last),
        count(b_last),
        pa.array(np.bincount(doc, minlength=len(texts)), pa.int64()),
        pa.array(n_links),
        pa.array(groups, pa.string()),
        _lists(keys // per_doc, len(texts), keys % per_doc, pa.int64()),
        _lists(keys // per_doc, len(texts), times.astype(np.int32), pa.int32()),
    ]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, held = 0, 0
    for i, text in enumerate(batch["text"]):
        size = len(text.as_buffer() or b"") if text.is_valid else 0
        if held and held + size > BLOCK_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def align(docs: DataFrame, a_model: str, b_model: bytes) -> DataFrame:
    """Groups and links of every document, as in ``ALIGNED``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the distinct linked
    pairs as ``a * size of B's vocabulary + b``, and ``times`` how often each is linked.
    """
    models = docs.sparkSession.sparkContext.broadcast((a_model, b_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*models.value)
        names = [part.split()[0] for part in ALIGNED.split(", ")]
        for batch in batches:
            for block in _blocks(batch) if len(batch) else ():
                columns = align_texts(both, block["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([block["doc_id"], *columns], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Per linked ``pair``: the documents that hold it (``held``), and whether no
    pair of the same A token is held by more (``best``)."""
    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    held = stored(held.withColumn("a", F.expr(f"pair div {b_size}")), "pair-counts")
    # One row per token of A, so never more than its vocabulary.
    tops = F.broadcast(held.groupBy("a").agg(F.max("held").alias("top")))
    return held.join(tops, "a").select("pair", "held", (F.col("held") == F.col("top")).alias("best"))


def link_strength(aligned: DataFrame, b_size: int) -> DataFrame:
    """The stored rows of ``align`` with ``n_best``, the links whose pair is the
    most widely held of its A token, and ``count_sum``, the documents that hold
    each link's pair, summed."""
    counts = stored(pair_counts(aligned, b_size), "pair-strength")
    total = counts.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    # Fewer than FREQUENT_PAIRS pairs can each have more than this share.
    frequent = F.col("held") > total / FREQUENT_PAIRS
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times")
    )
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    ]
    common = F.broadcast(counts.where(frequent))
    by_table = links.join(common, "pair").groupBy("row").agg(*sums)
    by_shuffle = links.join(common, "pair", "left_anti").join(counts.where(~frequent), "pair").groupBy("row").agg(*sums)
    found = by_table.union(by_shuffle).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(found, "row", "left").fillna(0, ["n_best", "count_sum"])


def alignment_digests(docs: DataFrame, a_model: str, b_model: bytes) -> DataFrame:
    """Per document: tokens, groups and links, their strength, and a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    sizes = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    rows = align(docs, a_model, b_model).select(*sizes, digest, "pairs", "times")
    aligned = stored(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    b_size = sentencepiece.SentencePieceProcessor(model_proto=b_model).vocab_size()
    return link_strength(aligned, b_size).select(*sizes, "n_best", "count_sum", "groups_sha256")
