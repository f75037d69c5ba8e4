"""From raw documents to token ids for training.

Each stage takes all that the one before has kept and is stored as a table, so
a failed run can go on from the last stage.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm import bpe, mixing, near_dup, quality, queries, secret_scan
from hushwire.llm.storage import stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dup.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked."""
    return secret_scan.mask_live(docs, F.col("doc_id"), F.col("source"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the token budget of their source; short sources are repeated."""
    return mixing.keep_mixed(docs, queries.domain(), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_EPOCHS)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = bpe.encode_text(spark, F.col("text"), queries.tokenizer("byte_bpe_50k.json"))
    coded = docs.select("doc_id", "lang", "source", ids.alias("token_ids"))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = queries.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
