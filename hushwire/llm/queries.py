"""The corpus operators over stored tables: one function per job.

Each takes a session and the folder that holds the tables, reads the whole
table it is meant for, and returns one row per document or page.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm import (
    bpe,
    fingerprints,
    html_pages,
    mixing,
    near_dup,
    quality,
    ranked_search,
    repeated_lines,
    repeats,
    secret_scan,
    token_alignment,
    token_counts,
    url_rules,
)
from hushwire.llm.labelled_pages import PAGES

# Hosts and paths to block, and the parts of them to allow again.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Target weights of the training mix.  The first source is a bulk crawl; the
# others are curated.  Nodes that are not named weigh 1.
MIX_WEIGHTS = {("crawl",): 1, ("curated",): 2, ("crawl", "en"): 2, ("curated", "en"): 3}
MIX_SHARE = 0.8
# How often a document of a short source may be repeated.
MIX_EPOCHS = 4


def domain() -> Column:
    """The domain that a document's source belongs to."""
    return F.when(F.col("source") == "src0", "crawl").otherwise("curated")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests show that nothing changed."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip_digests(docs, tokenizer("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, to plan budgets and find texts over the context size."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.token_counts(docs, tokenizer("word_bpe_49k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's url may be used."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; each document is a repository of its source."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan(docs, F.col("doc_id"), F.col("source"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dup.near_duplicates(read_table(spark, data_dir, "documents"), 3, 85)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    return repeats.removal_digests(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and how they stand up to an edit."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, and how often, to meet the target weights."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, domain(), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, without what surrounds it."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", html_pages.main_text(F.col("html"), PAGES).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_alignment_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, to carry models over."""
    a_model, b_model = Path(tokenizer("byte_bpe_50k.json")), Path(tokenizer("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.alignment_digests(docs, a_model.read_text(), b_model.read_bytes())


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to look for leaked answers."""
    items = read_table(spark, data_dir, "benchmark")
    return ranked_search.search(read_table(spark, data_dir, "documents"), items)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that many documents repeat."""
    return repeated_lines.removal_digests(read_table(spark, data_dir, "documents"))
