"""What the banned-word list misses, and what new words would do.

The first two reviews read delivered messages: ``seq`` and ``delivered_text``, the
text after masking.  Words are first found through an index, then tested on the text
where the index leaves doubt.  Rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import BLANK_RE, WORD_CLASS, quoted
from hushwire.operators.masking import (
    all_runs,
    asof_intervals,
    bit_set,
    build_dictionary,
    file_under_run,
    held_words,
    in_bit_set,
    runs_of,
    snapshot_intervals,
    word_list,
)
from hushwire.operators.publish import publishable

GRAM = 3
# Size of the bit set that drops runs without a banned word before they are shuffled.
RUN_BITS = 1 << 20


def _grams(text: Column) -> Column:
    """Distinct stretches of up to ``GRAM`` characters, overlapping."""
    sizes = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in range(1, GRAM + 1)]
    return F.array_distinct(F.concat(*sizes))


def _with_words(texts: DataFrame, found: DataFrame) -> DataFrame:
    """One row per text and word found for it; the text is joined once."""
    words = found.groupBy("seq").agg(word_list(F.col("entry")).alias("words"))
    return texts.join(words, "seq")


def _runs_holding(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs of ``run`` and ``word`` such that a text with the run may hold the word.

    The longest run of a word lies within one run of the text, and ends where
    that run ends if the word goes on after it.
    """
    at = F.instr("word", F.col("part"))
    filed = words.select("word", file_under_run(F.col("word")).alias("part"))
    filed = filed.withColumns({"starts": at > 1, "ends": at + F.length("part") <= F.length("word")})
    filed = filed.withColumn("gram", F.substring("part", 1, GRAM))
    return (
        runs.select("run", F.explode(_grams(F.col("run"))).alias("gram"))
        .join(filed, "gram")
        .where(F.contains("run", "part"))
        .where(~F.col("starts") | F.startswith("run", "part"))
        .where(~F.col("ends") | F.endswith("run", "part"))
        .select("run", "word")
    )


def readable_words(delivered: DataFrame, word_events: DataFrame, bounds: tuple[int, int] | None) -> DataFrame:
    """Spellings in which banned words stayed readable: word, spelling, messages.

    A word counts wherever the lower-cased text holds it while it is banned,
    also inside longer words.  Its spelling takes in the word characters that
    adjoin it.  ``messages`` counts distinct ``seq``.

    Words are looked up in the distinct runs of all texts, not in each text.  A
    word made only of word characters is spelled as the run that holds it; for
    others the text is searched.
    """
    texts = delivered.select("seq", F.lower("delivered_text").alias("text"))
    runs = texts.select("seq", F.explode(F.array_distinct(all_runs(F.col("text")))).alias("run"))
    words = word_events.select("word").distinct().where(~F.col("word").rlike(BLANK_RE))
    holding = _runs_holding(runs.select("run").distinct(), words)
    bits = bit_set(holding.select(F.col("run").alias("_run")), RUN_BITS)
    held = runs.where(in_bit_set("run", bits, RUN_BITS)).join(holding, "run")
    d = build_dictionary(asof_intervals(word_events), bounds, F.array)
    hits = held_words(held, d, ["seq", "run"], F.array("word")).select("seq", "run", "entry.word")
    one_run = F.col("word").rlike(rf"\A{WORD_CLASS}+\z")
    plain = hits.where(one_run).select("seq", "word", F.col("run").alias("spelling"))
    # From where the adjoining word characters begin, a word has one spelling.
    spelled = F.concat(F.lit(f"(?<!{WORD_CLASS})(?=({WORD_CLASS}*"), quoted("word"), F.lit(f"{WORD_CLASS}*))"))
    spellings = F.explode(F.array_distinct(F.regexp_extract_all("text", spelled, F.lit(1)))).alias("spelling")
    mixed = texts.join(hits.where(~one_run).select("seq", "word").distinct(), "seq").where(F.contains("text", "word"))
    found = plain.unionByName(mixed.select("seq", "word", spellings))
    return found.groupBy("word", "spelling").agg(F.count_distinct("seq").alias("messages"))


def new_words(word_changes: DataFrame, active_words: DataFrame) -> DataFrame:
    """Words that publishing the outbox would newly ban: ``word``."""
    last = publishable(word_changes, "word_changes").groupBy(F.lower("word").alias("word")).agg(F.max_by("active", "seq").alias("active"))
    return last.where(F.col("active") & ~F.col("word").rlike(BLANK_RE)).join(active_words, "word", "left_anti").select("word")


def preview_words(delivered: DataFrame, words: DataFrame) -> DataFrame:
    """How many delivered messages each word alone would mask: word, messages."""
    texts = delivered.select("seq", F.col("delivered_text").alias("text"))
    d = build_dictionary(snapshot_intervals(words), None)
    hits = _with_words(texts, held_words(texts, d, ["seq"], runs_of("text")))
    masks = lambda e: F.regexp_replace(F.col("text"), e["pattern"], e["mask"]) != F.col("text")
    masked = hits.select("seq", F.explode(F.filter("words", masks)).alias("e"))
    counts = masked.groupBy("e.word").agg(F.count_distinct("seq").alias("messages"))
    return words.join(counts, "word", "left").select("word", F.coalesce("messages", F.lit(0)).alias("messages"))


def typical_words(decisions: DataFrame, active_words: DataFrame, least_score: float = 6.63) -> DataFrame:
    """Words typical of blocked messages that are not banned yet.

    ``decisions`` holds seq, text and ``blocked``.  ``score`` is the likelihood
    ratio of the word's counts in blocked and delivered messages against equal
    rates; 6.63 is significant at 1 %.  A word counts once per message, in lower case.
    """
    messages = decisions.select("seq", "text", "blocked").dropDuplicates(["seq"])
    runs = F.regexp_extract_all("text", F.lit(f"{WORD_CLASS}+"), F.lit(0))
    words = messages.select("blocked", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count_if("blocked").alias("blocked_messages"), F.count_if(~F.col("blocked")).alias("delivered_messages")
    )
    total = messages.agg(F.count_if("blocked").alias("B"), F.count_if(~F.col("blocked")).alias("D")).first()
    b, d = F.col("blocked_messages"), F.col("delivered_messages")
    if not total["B"] or not total["D"]:
        return counts.withColumn("score", F.lit(0.0)).where(F.lit(False))
    all_b, all_d = (F.lit(total[c]).cast("double") for c in "BD")
    term = lambda seen, share: F.when(seen > 0, seen * F.log(seen * (all_b + all_d) / (share * (b + d)))).otherwise(0.0)
    scored = counts.where(b * all_d > d * all_b).withColumn("score", 2 * (term(b, all_b) + term(d, all_d)))
    return scored.where(F.col("score") >= least_score).join(active_words, "word", "left_anti")
