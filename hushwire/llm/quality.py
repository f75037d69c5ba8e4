"""Quality rules over whole texts, compiled into Spark expressions.

``BASE_RULES`` and ``QUALITY_RULES`` are threshold tables: each row names a
ratio of the measures below and the range it must lie in.  They are compiled
into two boolean columns.  Everything is a built-in Spark function on one row,
so nothing is shuffled and no text leaves the JVM.

The stop-word rule holds only for documents whose ``lang`` has a list of stop
words; all others pass it.  A region may follow the language, as in ``en-GB``.

A null text counts as empty.  A text without words has ratios of zero, and
fails the base rules because it is too short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

# Frequent function words by language.  Running text has them; lists, shouting
# and generated filler mostly don't.
STOP_WORDS = {
    "en": "the of and to in a is that for was with be by on he it not are this from",
    "de": "der die und das in von zu den mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au il",
    "es": "de la que el en y a los se del las un por con no una su para es",
}
ANY_STOP_WORD = sorted({word for words in STOP_WORDS.values() for word in words.split()})

# (ratio, least, most); None leaves a side open.
BASE_RULES = (
    ("n_words", 50, None),
    ("repeated_words", None, 0.5),
)
QUALITY_RULES = (
    ("word_length", 2.5, 12),
    ("symbols", None, 0.1),
    ("stop_words", 0.05, None),
    ("repeated_lines", None, 0.5),
)


def _ratios(lang: Column) -> dict[str, Column]:
    """What the rules compare, as numerator and denominator.

    Nothing out of nothing lies in every range.
    """
    one = F.lit(1)
    language = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0))
    listed = F.coalesce(language.isin(*STOP_WORDS), F.lit(False)).cast("int")
    return {
        "n_words": (F.col("n_words"), one),
        "repeated_words": (F.col("n_repeat_words"), F.col("n_words")),
        "word_length": (F.col("word_chars"), F.col("n_words")),
        "symbols": (F.col("n_symbols"), F.col("n_words")),
        "stop_words": (F.col("n_stop_words") * listed, F.col("n_words") * listed),
        "repeated_lines": (F.col("n_dup_lines"), F.greatest("n_lines", one)),
    }


def passes(rules, lang: Column) -> Column:
    """One condition that holds when every rule of the table holds."""
    ratios, holds = _ratios(lang), F.lit(True)
    for name, least, most in rules:
        part, whole = ratios[name]
        if least is not None:
            holds &= part >= whole * F.lit(least)
        if most is not None:
            holds &= part <= whole * F.lit(most)
    return holds


def _covered(starts: str) -> Column:
    """Words covered by three-word windows at these sorted positions."""
    steps = F.transform(
        starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures to ``docs``; working columns start with ``_q_``.

    Repeated three-word windows are found by sorting their 64-bit hashes
    together with their positions, in texts that have any.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    windows = F.transform(
        F.slice("_q_words", 1, F.greatest(F.size("_q_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_q_words", i + 1), F.get("_q_words", i + 2)),
    )
    placed = F.sort_array(F.transform("_q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, i: F.coalesce(F.get("_q_placed", i)["h"] == x["h"], F.lit(False))
    twice = F.filter("_q_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumns({"_q_words": F.array_remove(F.split(text, SPACE), ""), "_q_lines": lines})
        .withColumn("_q_windows", windows)
        .withColumn(
            "_q_placed",
            F.when(F.size(F.array_distinct("_q_windows")) < F.size("_q_windows"), placed),
        )
        .withColumn("_q_twice", F.sort_array(F.transform(twice, lambda x: x["i"])))
        .withColumns(
            {
                "n_words": F.size("_q_words").cast("long"),
                "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
                "n_lines": F.size("_q_lines").cast("long"),
                "n_dup_lines": (
                    F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))
                ).cast("long"),
                "n_repeat_words": F.coalesce(_covered("_q_twice"), F.lit(0)).cast("long"),
                "n_stop_words": F.size(
                    F.filter("_q_words", lambda w: F.lower(w).isin(ANY_STOP_WORD))
                ).cast("long"),
            }
        )
        .drop("_q_words", "_q_lines", "_q_windows", "_q_placed", "_q_twice")
    )


def judge(docs: DataFrame, rules=QUALITY_RULES) -> DataFrame:
    """Per document: its measures, ``base_failed`` and ``kept``."""
    measured, lang = measure(docs.select("doc_id", "text", "lang")).drop("text"), F.col("lang")
    return (
        measured.withColumn("base_failed", ~passes(BASE_RULES, lang))
        .withColumn("kept", ~F.col("base_failed") & passes(rules, lang))
        .drop("lang")
    )


def keep_good(docs: DataFrame, rules=QUALITY_RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, unchanged."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, lang = (names[docs.columns.index(c)] for c in ("text", "lang"))
    judged = measure(docs.toDF(*names), text)
    # A filter can't be pushed below a generator.  Pushed into the projection,
    # it would compute every measure anew wherever a rule names it.
    verdict = F.explode(F.array(passes(BASE_RULES, F.col(lang)) & passes(rules, F.col(lang)))).alias("_q_kept")
    return judged.select(*names, verdict).where("_q_kept").select(*names).toDF(*docs.columns)
