"""Near duplicates: HyperMinHash sketches, banding, and exact confirmation.

A document is the set of its distinct word shingles.  Documents are linked
where the similarity (shared shingles over all shingles of both) reaches a
threshold, and groups are the connected components of those links.

1. Each text becomes a sketch.  For each of 150 hash functions it keeps the
   least value of any shingle in two bytes: its count of leading zeros and the
   ten bits that follow.
2. Equal sets are one class from here on, so exact copies cost nothing more.
3. Bands of five registers bring classes together.  A pair at similarity 0.8
   shares none of the 30 bands once in 150,000 times; above that, more rarely.
4. Within a band, members are first compared with one leader.  What that has
   joined needs no more comparisons, so a large group of near copies takes one
   comparison each.  Classes that it has left out meet a second member of the
   group in each band, and then the others of their bands.  In a large band,
   they meet only those that share enough of the shingles in which both differ
   from the leader.
5. A pair is first estimated from its registers, corrected for registers that
   agree by chance, and what may reach the threshold is confirmed on the full
   sets.

Texts without words, and rows without an id, are linked with nothing.  Texts
with fewer words than a shingle have their whole sequence as the only one.
Rows that share a ``doc_id`` are one document with the links of all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hushwire.llm import words
from hushwire.llm.graph import components
from hushwire.llm.storage import drop, stored
from hushwire.operators.masking import may_be_in

BANDS, ROWS = 30, 5
MANTISSA_BITS = 10
# Two different minima agree in leading zeros about 4 times in 10, and then in
# the mantissa once in 2**MANTISSA_BITS.
CHANCE = 0.4 / 2**MANTISSA_BITS
# How far an estimate may fall short: four standard deviations.
ESTIMATE_MARGIN = 0.13
# In bands with more members, left-out classes are matched by differences.
SMALL_BAND = 50

SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("registers", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)
SEEDS = words.mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
FACTORS, TERMS = SEEDS[: BANDS * ROWS] | np.uint64(1), SEEDS[BANDS * ROWS :]


def shingle_sets(texts: pa.Array, size: int):
    """Sorted distinct shingle hashes of each text."""
    for _, block in words.blocks(texts, lower=True):
        hashes, whole = block.windows(size)
        for a, b in zip(block.first, block.first[1:]):
            if 0 < b - a < size:  # the whole sequence; its length keeps it apart
                rest = np.uint64(0)
                for h in block.hashes[a:b]:
                    rest = words.mix(np.array([rest ^ h]))[0]
                yield np.array([rest])
            else:
                yield np.unique(hashes[a:b][whole[a:b]])


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the least value under each hash function."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = np.multiply.outer(FACTORS, shingles[at : at + 4096])
        values += TERMS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(np.float64))
    mantissa = np.maximum(2 * fraction - 1, 0) * 2**MANTISSA_BITS
    return ((53 - exponent) * 2**MANTISSA_BITS + mantissa.astype(np.int64)).astype(np.uint16)


def sketch_text(text: Column, size: int) -> Column:
    """Shingle count, set identity, registers and band keys of a text column."""

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        number = np.arange(BANDS, dtype=np.uint64)
        weights = SEEDS[:ROWS] | np.uint64(1)
        for found in shingle_sets(texts, size):
            if not len(found):
                rows.append((0, None, None, None, None))
                continue
            registers = registers_of(found)
            bands = (registers.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * weights
            keys = words.mix(words.mix(bands.sum(axis=1, dtype=np.uint64)) + number)
            identity = np.array([found.sum(), words.mix(found ^ SEEDS[0]).sum()], np.uint64)
            rows.append(
                (len(found), *identity.view(np.int64).tolist(), registers.tobytes(), keys.view(np.int64))
            )
        columns = zip(*rows) if rows else [()] * len(SKETCH)
        return pa.StructArray.from_arrays(
            [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, SKETCH)], SKETCH.names
        )

    return sketch(text)


def set_column(text: Column, size: int) -> Column:
    """The full shingle set of a text column, as hashes."""

    @F.arrow_udf("array<long>")
    def full(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, size)], pa.list_(pa.int64()))

    return full(text)


@F.arrow_udf(T.DoubleType())
def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity that two columns of registers suggest."""
    same = [
        np.mean(np.frombuffer(a.as_py(), np.uint16) == np.frombuffer(b.as_py(), np.uint16))
        for a, b in zip(left, right)
    ]
    return pa.array((np.array(same, float) - CHANCE) / (1 - CHANCE), pa.float64())


def differences(leader: Column, member: Column, percent: int) -> Column:
    """Shingles that only one of two full sets has, and how far the sets are apart.

    Let t be the threshold, L the leader's size, and ``w`` what a set lacks of
    the leader plus t times what it adds.  A set reaches t with the leader if its
    ``w`` is at most ``near`` = (1 - t) L.  Counting shared shingles shows that two
    sets A and B reach t only if they share (w(A) + w(B) - near) / (1 + t) of these
    differences.  All are given in hundredths.
    """

    new, out = F.array_except(member, leader), F.array_except(leader, member)
    return F.struct(
        F.concat(new, F.transform(out, lambda x: F.bitwise_not(F.xxhash64(x)))).alias("keys"),
        (100 * F.size(out) + percent * F.size(new)).cast("long").alias("w"),
        ((100 - percent) * F.size(leader)).cast("long").alias("near"),
    )


class Comparison:
    """Confirms candidate pairs ``(u, v)`` of classes."""

    def __init__(self, sketches: DataFrame, sets: DataFrame, percent: int):
        self.sketches = sketches
        self.sets = sets
        self.percent = percent

    def links(self, pairs: DataFrame) -> DataFrame:
        side = lambda table, end, name: table.select(
            F.col("class_id").alias(end), F.col(name).alias(f"{name}_{end}")
        )
        # Stored, so that its size is known: few pairs then meet the full sets without
        # a shuffle of all sets, and no task runs both comparisons at once.
        likely = stored(
            pairs.distinct()
            .join(side(self.sketches, "u", "registers"), "u")
            .join(side(self.sketches, "v", "registers"), "v")
            .where(estimate("registers_u", "registers_v") >= self.percent / 100 - ESTIMATE_MARGIN)
            .select("u", "v"),
            "near-likely",
        )
        asked = lambda end: side(self.sets, end, "full").join(likely.select(end).distinct(), end, "left_semi")
        # Two full sets a row: compared in place, since batches of them for Python take much memory.
        shared = F.size(F.array_intersect("full_u", "full_v"))
        both = F.size("full_u") + F.size("full_v")
        return (
            likely.join(asked("u"), "u")
            .join(asked("v"), "v")
            .where((100 + self.percent) * shared >= self.percent * both)
            .select("u", "v")
        )


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))


def _labelled(members: DataFrame, leaders: DataFrame, links: DataFrame) -> DataFrame:
    """The members with their component (``label``), the ``leader`` of their
    band and its component (``led``)."""
    joined = components(links).withColumnRenamed("node", "class_id")
    label = F.coalesce("component", "class_id").alias("label")
    named = members.join(joined, "class_id", "left").select(*members.columns, label)
    heads = named.select("band", F.col("class_id").alias("leader"), F.col("label").alias("led"))
    return stored(named.join(leaders.join(heads, ["band", "leader"]), "band"), "near-named")


def _join_leaders(members: DataFrame, links: DataFrame, compare: Comparison) -> tuple[DataFrame, DataFrame]:
    """Compare the members of each band with its leader.

    The leader is the member that shares its bands with the most others, which
    is the likely original of a group of edited copies.  What it leaves out is
    compared once more, in each band with another member of its component, for
    the leader may itself be an edited copy.  Returns all links so far, and the
    labelled members.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("n"))
    central = members.join(sizes, "band").groupBy("class_id").agg(F.sum("n").alias("score"))
    leaders = stored(
        members.join(central, "class_id")
        .groupBy("band")
        .agg(F.max_by("class_id", F.struct("score", "class_id")).alias("leader"), F.count("*").alias("n")),
        "near-leaders",
    )
    star = members.join(leaders, "band").select(F.col("class_id").alias("u"), F.col("leader").alias("v"))
    links = stored(compare.links(_ordered(star.where("u != v"))).union(links), "near-links")
    named = _labelled(members, leaders, links)
    any_led = F.max_by("class_id", F.xxhash64("band", "class_id")).alias("v")
    second = named.where("label = led").groupBy("band").agg(any_led)
    again = named.where("label != led").join(second, "band").select(F.col("class_id").alias("u"), "v")
    links = stored(compare.links(_ordered(again)).union(links), "near-links")
    return links, _labelled(members, leaders, links)


def _left_out_pairs(named: DataFrame, percent: int) -> DataFrame:
    """Pairs of a class that the leader has left out and another of the band.

    Where the band is a difference from the leader, ``place`` counts the class's
    differences down to this one, the most common first.  The rarest one that
    two classes share must leave both with as many as they need to share.
    """
    columns = ["w", "place"]
    left_out = named.where("label != led").select(
        "band", F.col("class_id").alias("u"), F.col("label").alias("own"), *(F.col(c).alias(f"u_{c}") for c in columns)
    )
    return _ordered(
        named.join(left_out, "band")
        .where("label != own and class_id != u and (label = led or class_id < u)")
        .where(f"least(place, u_place) * {100 + percent} >= w + u_w - near")
        .select("u", F.col("class_id").alias("v"))
    )


def _shared_differences(named: DataFrame, compare: Comparison) -> tuple[DataFrame, DataFrame]:
    """New bands for members of large bands: differences from the same leader.

    Bands whose leaders are connected use one leader, so a class is compared with
    one for each group that it meets, not one for each band.  Classes that reach
    the threshold with it are linked to it; returns these links and the bands.

    Two classes that reach the threshold share so many differences that each may
    skip many of its most common ones.  The order is the same for all, so the
    rarest one that they share is skipped by neither.  Edited copies that have
    nothing in common but what they lack of the leader then rarely meet.
    """
    apart = F.max(F.col("label") != F.col("led")).alias("apart")
    around = named.groupBy("led", "class_id").agg(apart)
    torn = around.where("apart").select("led").distinct()
    heads = named.groupBy("led").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    # Stored, so that their sizes are known: few classes then meet the full sets
    # without a shuffle of all sets, and the leader of a large group is not one task's key.
    heads = stored(
        heads.join(torn, "led", "left_semi").join(compare.sets.toDF("leader", "full_leader"), "leader"), "near-heads"
    )
    around = stored(around.join(torn, "led", "left_semi"), "near-around")
    differ = differences(F.col("full_leader"), F.col("full"), compare.percent)
    found = stored(
        compare.sets.join(around, "class_id")
        .join(heads, "led")
        .select("leader", "class_id", "apart", differ.alias("d"))
        .select("leader", "class_id", "apart", "d.w", "d.near", F.explode("d.keys").alias("key"))
        .withColumn("band", F.xxhash64("leader", "key"))
        .drop("key"),
        "near-differences",
    )
    near = found.where("apart and w <= near").select(F.col("class_id").alias("u"), F.col("leader").alias("v"))
    links = stored(_ordered(near.distinct()), "near-links")
    shared_by = found.groupBy("band").agg(F.count("*").alias("n"), F.max("apart").alias("useful"))
    common_first = Window.partitionBy("leader", "class_id").orderBy(F.desc("n"), "band")
    # A class left out is far from the leader, so one near it shares w / (1 + t).
    needed = F.when(F.col("w") > F.col("near"), F.col("w") - F.col("near")).otherwise(F.col("w"))
    members = stored(
        found.join(shared_by.where("n > 1 and useful").select("band", "n"), "band")
        .withColumn("place", F.row_number().over(common_first))
        .where(F.col("place") * (100 + compare.percent) >= needed)
        .select("band", "class_id", "apart", "w", "near", "place"),
        "near-members",
    )
    useful = members.groupBy("band").agg(F.count("*").alias("n"), F.max("apart").alias("useful"))
    useful = useful.where("n > 1 and useful").select("band")
    # Stored, since the next leaders are chosen and compared in several reads.
    found_bands = stored(members.drop("apart").join(useful, "band", "left_semi"), "near-members")
    drop(heads, around, found, members)
    return links, found_bands


def _confirmed_links(members: DataFrame, compare: Comparison, same_id: DataFrame) -> DataFrame:
    """All links needed to connect the classes that share a band.

    ``members`` holds (band, class_id).
    """
    everywhere = members.selectExpr("*", "0L w", "0L near", "0 place")
    links, named = _join_leaders(everywhere, same_id, compare)
    pairs = _left_out_pairs(named.where(F.col("n") <= SMALL_BAND), compare.percent)
    near_leader, differing = _shared_differences(named.where(F.col("n") > SMALL_BAND), compare)
    links, named = _join_leaders(differing, links.union(near_leader), compare)
    return links.union(compare.links(pairs.union(_left_out_pairs(named, compare.percent))))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least ``doc_id`` reachable over links of at least
    ``percent`` per cent similarity; that document is the one kept.
    """
    texts = docs.select("doc_id", "text")
    rows = stored(
        texts.select("doc_id", sketch_text(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"),
        "near-sketches",
    )
    worded = rows.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    classes = stored(classes, "near-classes")
    sketches = (
        worded.join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", "set_a", "set_b"])
        .dropDuplicates(["doc_id", "set_a", "set_b"])
        .select(F.col("doc_id").alias("class_id"), "registers", "bands")
    )
    members = sketches.select("class_id", F.explode("bands").alias("band")).distinct()
    crowded = members.groupBy("band").count().where("count > 1")
    members = stored(members.join(crowded, "band", "left_semi"), "near-members")
    touched = stored(members.select(F.col("class_id").alias("doc_id")).distinct(), "near-touched")
    sketches = stored(
        sketches.select("class_id", "registers").join(
            touched.withColumnRenamed("doc_id", "class_id"), "class_id", "left_semi"
        ),
        "near-registers",
    )
    sets = stored(
        texts.join(touched, "doc_id", "left_semi")
        .select(F.col("doc_id").alias("class_id"), set_column(F.col("text"), shingle_words).alias("full")),
        "near-sets",
    )
    named = worded.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
    same_id = named.groupBy("doc_id").agg(F.min("class_id").alias("u"), F.max("class_id").alias("v"))
    links = _confirmed_links(members, Comparison(sketches, sets, percent), same_id.where("u < v").select("u", "v"))
    groups = components(links).withColumnRenamed("node", "class_id")
    found = named.join(groups, "class_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "class_id")).alias("found")
    )
    component = F.coalesce("found", "doc_id")
    return (
        rows.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group.

    Of rows that share a ``doc_id``, one stays; rows without one all stay.
    """
    found = near_duplicates(docs, shingle_words, percent)
    ids = stored(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept")), "near-kept")
    shared_ids = ids.where("kept and n > 1 and doc_id is not null").select("doc_id")
    left_out = ids.where("not kept").select("doc_id").union(shared_ids)
    # Most texts stay, so only those whose id may be listed go through a shuffle.
    may_go, may_repeat = may_be_in(left_out, "doc_id"), may_be_in(shared_ids, "doc_id")
    untouched = docs.where(~may_go)
    alone = docs.where(may_go).join(left_out, "doc_id", "left_anti")
    one_row = docs.where(may_repeat).join(shared_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return untouched.unionByName(alone.select(*docs.columns)).unionByName(one_row.select(*docs.columns))
