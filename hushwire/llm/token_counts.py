"""Token counts of whole texts, without keeping the tokens.

Every task looks pre-tokens up in two tiers.  The first is a broadcast table
of frequent pre-tokens and their token counts: the words that the tokenizer's
vocabulary holds whole, which are the most frequent ones of its training
corpus.  It never grows beyond the vocabulary.  Other pre-tokens are encoded
once and remembered in the worker's own second tier, which is emptied when
full.  Pre-tokens never leave their task, so nothing is shuffled and a word
that fills a third of the corpus costs no more than any other.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hushwire.llm.bpe import UNSETTLED, byte_alphabet

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Entries of the second tier.
LEARNED_ENTRIES = 500_000


def frequent_lengths(model: str) -> dict[str, int]:
    """Token counts of the plain words that the vocabulary holds whole."""
    spec = json.loads(model)
    end = spec["model"]["end_of_word_suffix"] or ""
    shown = {ord(c): b for b, c in enumerate(byte_alphabet())}
    bpe = Tokenizer.from_str(model).model
    table = {}
    for token in spec["model"]["vocab"]:
        if end and token.endswith(end):
            stem = token.removesuffix(end)
            word = stem.translate(shown).encode("latin-1", "replace").decode("utf-8", "ignore")
            if PRE_TOKEN.fullmatch(word):
                table[word] = len(bpe.tokenize(stem))
    return table


class TokenCounter(dict):
    """Token counts by pre-token: the frequent ones, and those met so far."""

    def __init__(self, model: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.library = Tokenizer.from_str(model)
        self.bpe = self.library.model
        special = [t["content"] for t in json.loads(model)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.alphabet = byte_alphabet()

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.frequent) + LEARNED_ENTRIES:
            self.clear()
            self.update(self.frequent)
        shown = "".join(map(self.alphabet.__getitem__, piece.encode()))
        count = self[piece] = len(self.bpe.tokenize(shown))
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self._split(part))) for part in parts)

    def _split(self, text: str) -> list[str]:
        """Pre-tokens of a text without special strings."""
        if UNSETTLED.search(text):
            folded = self.library.normalizer.normalize_str(text)
            return [folded[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(folded)]
        # A capital sigma becomes the same letter wherever it stands.
        return PRE_TOKEN.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


@lru_cache(maxsize=2)
def _frequent_of(model: str, pairs: tuple) -> TokenCounter:
    return TokenCounter(model, dict(pairs))


def count_tokens(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column, without begin or end tokens."""
    model = Path(tokenizer_path).read_text()
    shared = spark.sparkContext.broadcast((model, tuple(frequent_lengths(model).items())))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _frequent_of(*shared.value)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def token_counts(docs, tokenizer_path: str, limit: int = 2048):
    """Per document: bytes, tokens, and whether it exceeds ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_tokens(docs.sparkSession, text, tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
