"""Mixing sources to target weights, in built-in Spark functions.

Documents hang under a tree of domain, language and source.  A token budget is
handed down from the root: siblings share their parent's budget by weight.
What a node can't use, because it has too few tokens, goes to its siblings, and
only what they all can't use goes to the siblings of their parent.  Each source
then gives whole epochs of its documents, and of the next epoch a prefix in an
order that the seed sets.

No source is ordered as a whole.  Order keys are hashes; tokens are summed by
slots of the hash range, and only the slot in which the budget ends is looked
at row by row.  What comes out is one cut per source, a small table against
which every document is tested.

Nodes without a weight count as weight 1; weight 0 or less leaves a node out.
Null names form a node of their own.  Documents are never cut, so a source may
stay below its budget by less than one document.  Equal rows are taken
together or not at all.  Texts without words have no tokens and come with
whichever part of the order they fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushwire.llm.storage import stored

LEVELS = ["domain", "lang", "source"]
SLOT_BITS = 10


def word_tokens(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _weights(nodes: DataFrame, depth: int, weights: dict[tuple, float]) -> Column:
    """The weight of a node at this depth, from the caller's table."""
    weight = F.lit(1.0)
    for names, value in weights.items():
        if len(names) == depth:
            here = F.lit(True)
            for column, name in zip(LEVELS, names):
                here &= F.col(column) == name
            weight = F.when(here, float(value)).otherwise(weight)
    return weight


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight.

    With children sorted by supply per weight, the rate at which the budget is
    shared rises while children run dry and falls after that, so the greatest
    rate is the one that uses the budget up.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    earlier = family.orderBy(F.col("supply") / F.col("weight"), *LEVELS[: len(parents) + 1]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    used = F.coalesce(F.sum("supply").over(earlier), F.lit(0))
    gone = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rate = (F.col("budget") - used) / (F.sum("weight").over(family) - gone)
    return (
        nodes.withColumn("rate", rate)
        .withColumn("rate", F.max("rate").over(family))
        .withColumn("budget", F.least(F.col("supply").cast("double"), F.col("rate") * F.col("weight")))
        .drop("rate", "weight")
    )


def leaf_budgets(supply: DataFrame, budget: float, weights: dict[tuple, float]) -> DataFrame:
    """Token budget of every leaf; ``supply`` holds the levels and ``supply``."""
    parents = None
    # What hangs below an excluded node is no supply for the nodes above it.
    for depth in range(1, len(LEVELS) + 1):
        supply = supply.where(_weights(supply, depth, weights) > 0)
    for depth in range(1, len(LEVELS) + 1):
        names = LEVELS[:depth]
        nodes = supply.groupBy(*names).agg(F.sum("supply").alias("supply"))
        nodes = nodes.withColumn("weight", _weights(nodes, depth, weights))
        if parents is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(parents.select(*names[:-1], "budget"), names[:-1])
        parents = _share(nodes, names[:-1])
    return parents


def order_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.hash("text"))


def _placed(docs: DataFrame, domain: Column, tokens: Column, seed: int) -> DataFrame:
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LEVELS[1:]}
    return docs.select(
        "doc_id", F.coalesce(domain, F.lit("")).alias("domain"), *(c.alias(n) for n, c in named.items()),
        tokens.alias("tokens"), order_key(seed).alias("key"),
    )


def cuts(placed: DataFrame, share: float, weights: dict[tuple, float], epochs: int) -> DataFrame:
    """Per leaf: whole epochs to take, and the last order key of the next one."""
    slot = F.shiftright("key", 64 - SLOT_BITS)
    slots = stored(placed.groupBy(*LEVELS, slot.alias("slot")).agg(F.sum("tokens").alias("tokens")), "mix-slots")
    leaves = slots.groupBy(*LEVELS).agg(F.sum("tokens").alias("total"))
    total = leaves.agg(F.sum("total")).first()[0] or 0
    supply = leaves.select(*LEVELS, (F.col("total") * epochs).alias("supply"))
    budgets = leaf_budgets(supply, total * share, weights).join(leaves, LEVELS)
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, F.col("total"))), F.lit(epochs))
    budgets = budgets.withColumn("epochs", whole).withColumn(
        "rest", F.col("budget") - F.col("epochs") * F.col("total")
    )
    running = Window.partitionBy(*LEVELS).orderBy("slot")
    ends = (
        slots.withColumn("upto", F.sum("tokens").over(running))
        .join(budgets.select(*LEVELS, "rest"), LEVELS)
        .where(F.col("upto") > F.col("rest"))
        .groupBy(*LEVELS, "rest")
        .agg(F.min("slot").alias("slot"), F.min_by(F.col("upto") - F.col("tokens"), "slot").alias("before"))
    )
    last = Window.partitionBy(*LEVELS).orderBy("key")
    inside = (
        placed.withColumn("slot", slot)
        .join(ends, [*LEVELS, "slot"])
        .withColumn("upto", F.col("before") + F.sum("tokens").over(last))
        .where("upto <= rest")
        .groupBy(*LEVELS)
        .agg(F.max("key").alias("inside"))
    )
    before_slot = F.shiftleft(F.col("slot").cast("long"), 64 - SLOT_BITS) - 1
    found = ends.join(inside, LEVELS, "left").select(
        *LEVELS, F.coalesce("inside", F.when(F.col("slot") > -(1 << (SLOT_BITS - 1)), before_slot)).alias("cut"),
        F.lit(True).alias("ends"),
    )
    limits = budgets.join(found, LEVELS, "left").select(
        *LEVELS, "epochs", F.when(F.col("ends"), F.col("cut")).otherwise(F.lit(2**63 - 1)).alias("cut")
    )
    # Once stored, its size is known, and a small table is joined without a shuffle.
    return stored(limits, "mix-cuts")


def _taken(frame: DataFrame) -> Column:
    """How many times a row is taken."""
    extra = F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("int")
    return (F.col("epochs") + extra).cast("int")


def mix(
    docs: DataFrame, domain: Column, weights: dict[tuple, float], share: float, epochs: int = 4, seed: int = 1
) -> DataFrame:
    """Documents to train on: one row per document and epoch that takes it.

    ``share`` is the token budget as a part of all tokens; ``epochs`` is how
    often a document may be repeated at most.
    """
    placed = stored(_placed(docs, domain, word_tokens(F.col("text")), seed), "mix-rows")
    found = placed.join(cuts(placed, share, weights, epochs), LEVELS)
    times = F.least(_taken(found), F.lit(epochs))
    return (
        found.withColumn("times", times)
        .where("times > 0")
        .select("doc_id", *LEVELS, F.col("tokens").alias("n_tokens"), F.explode(F.sequence(F.lit(1), "times")).alias("epoch"))
    )


def keep_mixed(
    docs: DataFrame, domain: Column, weights: dict[tuple, float], share: float, epochs: int = 1, seed: int = 1
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, unchanged, once per epoch that takes them."""
    placed = stored(_placed(docs, domain, word_tokens(F.col("text")), seed), "mix-rows")
    leaf = [F.coalesce(domain, F.lit("")), *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LEVELS[1:])]
    named = [c.alias(n) for c, n in zip(leaf, LEVELS)]
    rows = docs.select(F.struct("*").alias("row"), *named, order_key(seed).alias("key"))
    found = rows.join(cuts(placed, share, weights, epochs), LEVELS)
    times = F.least(_taken(found), F.lit(epochs))
    copies = F.explode(F.sequence(F.lit(1), "times")).alias("epoch")
    return found.withColumn("times", times).where("times > 0").select("row", copies).select("row.*")
