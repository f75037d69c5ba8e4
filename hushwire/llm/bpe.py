"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pre-tokens, and each pre-token is encoded by
backtracking: an Aho-Corasick automaton lists every vocabulary entry that
starts at each byte, the longest is tried first, and it is kept only if the
merge rules could really leave it beside its left neighbour.  A position that
leads nowhere is never entered again, so the work is linear in the length of
the pre-token, however long it is, and the result equals applying the merges
in order.  Decoding gathers token bytes through an offset table.

Null and empty texts give no tokens; a null token list decodes to null.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters whose class is the same in every Unicode version that a regular
# expression library may carry: the scripts up to Armenian, general
# punctuation, kana, CJK ideographs and Hangul.  Texts with any other
# character are split by the tokenizer file's own rules.
SETTLED = r"\x00-՗‐- ぁ-ゖァ-ヺ一-鿯가-힣"
UNSETTLED = regex.compile(f"[^{SETTLED}]")

# Entries kept in a worker's memo of encoded pre-tokens before it starts anew;
# about 200 bytes each.
MEMO_ENTRIES = 1_500_000
# Rows decoded together; bounds the index arrays of the gather.
DECODE_ROWS = 256


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Memo(dict):
    """Results by key; emptied when full, so that it stays bounded."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute = compute
        self.entries = entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairCoder:
    """Encoder and decoder built from the JSON text of a byte-level BPE file."""

    def __init__(self, model: str):
        spec = json.loads(model)
        self.library = Tokenizer.from_str(model)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            if self.special
            else None
        )
        as_byte = {ord(c): b for b, c in enumerate(byte_alphabet())}
        ids = {t.translate(as_byte): i for t, i in spec["model"]["vocab"].items()}
        self._prepare_merges(spec["model"]["merges"], ids, as_byte)
        self._prepare_matches(ids)
        self._prepare_bytes(ids)
        self.pieces = Memo(self._encode_piece)

    def _prepare_merges(self, merges, ids, as_byte):
        """Index merge ranks, and each token's pieces along its two edges."""
        self.merge_rank = {}
        parts = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = left.translate(as_byte), right.translate(as_byte)
            pair = ids[left], ids[right]
            self.merge_rank[pair] = rank
            parts.setdefault(ids[left + right], (rank, *pair))
        never = len(merges)

        def edge(token, side):
            """(piece, rank of the merge that uses it up), outermost last."""
            found = [(token, never)]
            while token in parts:
                rank, *pair = parts[token]
                token = pair[side]
                found.append((token, rank))
            return found

        self.right_edge = Memo(lambda token: edge(token, 1))
        self.left_edge = Memo(lambda token: edge(token, 0))
        self.compatible = Memo(self._compatible, MEMO_ENTRIES)

    def _compatible(self, pair) -> bool:
        """Whether the merges can leave these two tokens side by side.

        They can't if a piece at the end of the left token would merge with
        one at the start of the right token before either is used up.  Of
        equal merges the leftmost goes first.
        """
        for left, left_used in self.right_edge[pair[0]]:
            for right, right_used in self.left_edge[pair[1]]:
                rank = self.merge_rank.get((left, right))
                if rank is not None and rank < left_used and rank <= right_used:
                    return False
        return True

    def _prepare_matches(self, ids):
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()

    def _prepare_bytes(self, ids):
        """All tokens' bytes in one array, and where each token starts in it."""
        tokens = {i: t.encode("latin-1") for t, i in ids.items()}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_at = np.cumsum([0, *map(len, table)])

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one pre-token, as the bytes of 32-bit integers."""
        text = piece.encode().decode("latin-1")
        starting = [[] for _ in text]
        for end, (token, length) in self.automaton.iter(text):
            starting[end + 1 - length].append((token, length))
        compatible, tokens, at, dead = self.compatible, [], 0, set()
        while at < len(text):
            while starting[at]:
                token, length = starting[at].pop()
                if at + length not in dead and (
                    not tokens or compatible[tokens[-1][0], token]
                ):
                    tokens.append((token, length))
                    at += length
                    break
            else:
                dead.add(at)
                at -= tokens.pop()[1]
        return array("i", [t for t, _ in tokens]).tobytes()

    def _split(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            found = self.library.pre_tokenizer.pre_tokenize_str(text)
            return [text[a:b] for _, (a, b) in found]
        return PRE_TOKEN.findall(text)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; special strings in it become their own ids."""
        if not text:
            return b""
        if self.special_split is None or not self.special_split.search(text):
            return b"".join(map(self.pieces.__getitem__, self._split(text)))
        return b"".join(
            np.int32(self.special[part]).tobytes()
            if part in self.special
            else b"".join(map(self.pieces.__getitem__, self._split(part)))
            for part in self.special_split.split(text)
        )

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive token lists that end at ``ends`` in ``ids``."""
        sizes = self.token_at[ids + 1] - self.token_at[ids]
        written = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.token_at[ids] - written[:-1], sizes)
        data = self.token_bytes[source + np.arange(written[-1])].tobytes()
        cuts = [0, *written[ends].tolist()]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def coder(model: str) -> BytePairCoder:
    """One coder per worker and tokenizer file."""
    return BytePairCoder(model)


def encode_text(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Token ids (array of int) of a text column."""
    model = spark.sparkContext.broadcast(Path(tokenizer_path).read_text())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        made = coder(model.value)
        rows = [made.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows), np.int32))

    return encode(text)


def decode_tokens(spark: SparkSession, tokens: Column, tokenizer_path: str) -> Column:
    """Text of a token id column, special tokens included."""
    model = spark.sparkContext.broadcast(Path(tokenizer_path).read_text())

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        made, texts = coder(model.value), []
        for at in range(0, len(lists), DECODE_ROWS):
            part = lists.slice(at, DECODE_ROWS)
            sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = part.flatten().to_numpy(zero_copy_only=False)
            texts += made.decode(ids, np.cumsum(sizes))
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(False))

    return decode(tokens)


def round_trip_digests(docs, tokenizer_path: str):
    """Per document: token count, and digests of its ids and its decoded text."""
    spark = docs.sparkSession
    coded = docs.select("doc_id", encode_text(spark, F.col("text"), tokenizer_path).alias("ids"))
    decoded = coded.withColumn("decoded", decode_tokens(spark, F.col("ids"), tokenizer_path))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
