"""Winnowed fingerprints of documents, in built-in Spark functions.

Each run of ``GRAM`` words is hashed.  Of every ``WINDOW`` consecutive hashes
the least is kept with its position, the rightmost of equal ones.  Two texts
that share ``GRAM + WINDOW - 1`` consecutive words therefore share a hash.

A text with fewer words than a gram has one hash of all of them; a text without
words has none.  Null counts as empty.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"

# Ranges of consecutive ids that are joined to their successors together.
ROWS_PER_RANGE = 1000
MOST_RANGES = 4096


def with_fingerprint(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: array of (hash, minus position) picked from ``text``."""
    words, grams, every = f"_{name}_words", f"_{name}_grams", f"_{name}_every"
    spans = lambda count, size: F.sequence(F.lit(1), F.greatest(count - size + 1, F.lit(1)))
    hashes = F.transform(
        spans(F.size(words), GRAM),
        lambda i: F.struct(F.xxhash64(F.slice(words, i, GRAM)).alias("h"), (-i).alias("i")),
    )
    picked = F.transform(spans(F.size(grams), WINDOW), lambda i: F.array_min(F.slice(grams, i, WINDOW)))
    # Neighbouring windows mostly pick the same hash, and never an earlier one again.
    new = F.filter(every, lambda p, i: (i == 0) | (p["i"] != F.get(every, i - 1)["i"]))
    return (
        frame.withColumn(words, F.array_remove(F.split(text, SPACE), ""))
        .withColumn(grams, F.when(F.size(words) > 0, hashes))
        .withColumn(every, picked)
        .withColumn(name, F.coalesce(new, F.array().cast("array<struct<h:bigint,i:int>>")))
        .drop(words, grams, every)
    )


def as_text(picked: Column) -> Column:
    """``hash:position`` of each pick, joined by commas."""
    return F.array_join(F.transform(picked, lambda p: F.concat_ws(":", F.hex(p["h"]), -p["i"] - 1)), ",")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of both; 1 if both have none."""
    both, any_ = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.when(any_ == 0, 1.0).otherwise(both / any_)


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds that are at most ``key``, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds)
    further = lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)


def with_next(docs: DataFrame, add) -> DataFrame:
    """Rows with the column ``following``: the next row by ``doc_id`` as a struct.

    The last row is followed by the first.  Ids are cut into ranges at their
    own quantiles, and each range also gets a copy of the next one's first
    row, so that no range has to see another.  ``add`` adds columns to the
    rows once they are dealt out.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    count = min(MOST_RANGES, max(1, docs.count() // ROWS_PER_RANGE))
    cuts = [i / count for i in range(1, count)]
    bounds = docs.select(F.percentile_approx(key, cuts or [0.5], 10 * MOST_RANGES)).first()[0] or []
    dealt = docs.withColumn("_range", _range_of(key, sorted(set(bounds)))).withColumn("_copy", F.lit(False))
    firsts = sorted(tuple(r) for r in dealt.groupBy("_range").agg(F.min(key)).collect())
    if not firsts:
        return add(dealt).withColumn("following", F.struct("*"))
    # The first row of each range also ends the range before it.
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    target = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), key)
    copies = docs.where(key.isin(list(before))).withColumn("_range", target).withColumn("_copy", F.lit(True))
    rows = add(dealt.unionByName(copies).repartition("_range"))
    order = Window.partitionBy("_range").orderBy("_copy", "doc_id", F.xxhash64("text"))
    return rows.withColumn("following", F.lead(F.struct("text", "picked")).over(order)).where("not _copy")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and a copy whose second half comes from the next.

    Returns both fingerprints, and how like the document's own is to the
    edited text's and to the next document's.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, lambda frame: with_fingerprint(frame, "text", "picked"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half),
        F.substring(F.col("following.text"), F.lit(1), half),
    )
    hashes = lambda picked: F.array_distinct(F.transform(picked, lambda p: p["h"]))
    return (
        with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_picked")
        .withColumn("_own", hashes(F.col("picked")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("picked")).alias("fingerprint"),
            as_text(F.col("edited_picked")).alias("edited_fingerprint"),
            likeness(F.col("_own"), hashes(F.col("edited_picked"))).alias("near_edited"),
            likeness(F.col("_own"), hashes(F.col("following.picked"))).alias("near_next"),
        )
    )
