"""Secrets in whole texts, judged by who else has them.

Patterns find credential-like strings.  How many distinct repositories and
owners hold each string then tells widely copied examples from credentials
that belong to one owner and look live.  Only candidates are shuffled, and they
are reduced to distinct owners and repositories before they are counted.

Base kinds (``assign``, ``access``, ``hex``) are always reported.  Strings
without a telling name (kind ``opaque``) are reported only if they look live.
Null and empty texts have no secrets.  Rows without an owner or repository
count as one further owner or repository.  Rows that share a ``doc_id`` are
one document and all report the spans found in any of them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hushwire.llm.storage import stored

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(
    r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A long run with lower case, upper case and digits, as random keys have.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")
MIXED = [re.compile(c) for c in ("[a-z]", "[A-Z]", "[0-9]")]
# A file path has such runs too, but each of its parts is short or made of
# words with a number after them.  Of 200,000 random keys of 24 characters,
# about ten look like that, and none of 40.
SEPARATOR = re.compile("[+/_-]")
PATH_PART = re.compile(
    r"(?:[A-Z]?[a-z]{2,}(?![a-z])|[A-Z]{2,}(?=[A-Z][a-z]|[^A-Za-z]|\Z))+[0-9]{0,4}|[0-9]{1,4}|[a-z0-9]{0,5}|[A-Z]"
)
ASSIGNED_CHARS = 12

# What stands in place of a masked secret.
MASK = "[secret]"

# A string in this many repositories of this many owners is an example.
EXAMPLE_REPOSITORIES = 10
EXAMPLE_OWNERS = 5

SPAN = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("start", "kind", "end")]
    + [T.StructField("value", T.StringType())]
)


def is_path(run: str) -> bool:
    return "/" in run and all(map(PATH_PART.fullmatch, SEPARATOR.split(run)))


def find_spans(text: str | None) -> list[dict]:
    """Candidates by start, then kind; ends are exclusive, in code points."""
    if not text:
        return []
    found = [
        (m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS
    ]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    base = list(found)
    for m in OPAQUE.finditer(text):
        mixed = all(c.search(m[0]) for c in MIXED) and not is_path(m[0])
        if mixed and not any(a < m.end() and m.start() < b for a, _, b, _ in base):
            found.append((m.start(), 3, m.end(), m[0]))
    return [dict(zip(("start", "kind", "end", "value"), x)) for x in sorted(found)]


@F.arrow_udf(T.ArrayType(SPAN))
def spans_of(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(t.as_py()) for t in texts], to_arrow_type(T.ArrayType(SPAN)))


def with_ownership(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per candidate: document, span, and whether it looks live."""
    found = stored(
        docs.select(
            "doc_id",
            F.hash("text").alias("text_mark"),
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
            F.explode(spans_of("text")).alias("span"),
        ).select("doc_id", "text_mark", "repository", "owner", "span.*", F.sha2("span.value", 256).alias("hash")),
        "secret-candidates",
    )
    spread = found.groupBy("hash").agg(
        F.countDistinct("owner").alias("owners"),
        F.countDistinct("repository").alias("repositories"),
    )
    example = (F.col("repositories") >= EXAMPLE_REPOSITORIES) & (F.col("owners") >= EXAMPLE_OWNERS)
    return found.join(spread, "hash").withColumn("live", ~example)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
        ",",
    )


def scan(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Per document: counts and spans of its secrets, and how many look live."""
    spans = (
        with_ownership(docs, repository, owner)
        .where((F.col("kind") < 3) | F.col("live"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "kind", "end", "live"))).alias("spans")
        )
    )
    every = F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    rows, named = docs.select("doc_id"), spans.withColumnRenamed("doc_id", "span_doc")
    return (
        rows.join(named, F.col("doc_id").eqNullSafe(F.col("span_doc")), "left")
        .withColumn("spans", every)
        .select(
            "doc_id",
            count(0).alias("n_assign"),
            count(1).alias("n_access"),
            count(2).alias("n_hex"),
            F.sha2(_listed(base), 256).alias("base_sha256"),
            _listed(F.col("spans")).alias("spans"),
            F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        )
    )


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with each (start, end) span replaced; overlapping ones are one."""
    out = []
    for text, found in zip(texts, spans):
        text, parts, at = text.as_py(), [], 0
        for span in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                parts += [text[at : span["start"]], MASK]
            at = max(at, span["end"])
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(out, pa.string())


def mask_live(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``MASK``.

    Texts without one stay as they are, and so do all other columns but
    ``n_chars``, which follows the text.
    """
    live = (
        with_ownership(docs, repository, owner)
        .where("live")
        .groupBy("doc_id", "text_mark")
        .agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
        .toDF("_doc", "_mark", "_spans")
    )
    # Stored, so that its size is known: a small table reaches the texts without a shuffle.
    live = stored(live, "live-secrets")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.hash("text") == F.col("_mark"))
    found = docs.join(live, same, "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked("text", "_spans"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length(text))
        found = found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.withColumn("text", text).select(*docs.columns)
