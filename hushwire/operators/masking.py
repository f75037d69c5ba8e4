"""Masking banned words in message text.

Semantics: the listed words that are not blank apply one after another in
ascending UTF-8 byte order, each to the result of the previous one.  A step
replaces, left to right without overlap, each whole-word occurrence of the
word with one '*' per UTF-16 code unit of the word; ASCII letters ignore
case, other characters match exactly.

Execution: a text is a row of runs, each made only of word characters or only
of others.  Word boundaries make a banned word begin and end between runs, so
every run of word characters in it is also a whole run of the text, and a word
without any is itself one.  Each banned word is therefore filed under one of
its runs, and joined to the messages that hold this run.  Runs that no word is
filed under are dropped first, by a bit set of hashes.  Only few words
reach a message and its regex steps.  Earlier steps write nothing but '*', so
they make no new run except of words of symbols with a '*'; those are tried on
every message.

A word's periods are one sorted list, searched by halves for the message's
position.  The list of a word that came and went very often is cut by position.

Each word is one pass over a text.  A long text is therefore cut into pieces
between which no word lies, and each piece is masked with the few words in it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.buckets import LONG_MIN, SeqBuckets, buckets_for
from hushwire.functions.text import BLANK_RE, WORD_CLASS, ascii_fold, word_mask, word_pattern

# Periods of a word in one list, about, and the most parts a word is cut into.
# Each message that holds the word gets a copy of the list, so it stays short.
LIST_PERIODS = 256
MAX_WORD_BUCKETS = 65_536
# Words that are tried on every message are copied this often, so that their
# join spreads over as many tasks.
STAR_COPIES = 64
# Size of the bit set: bits per filed word, and the least and greatest in all.
BITS_PER_WORD, MIN_BITS, MAX_BITS = 16, 1 << 10, 1 << 26
# Characters in a piece of a long text, at least; shorter texts than LONG_TEXT stay whole.
PIECE, LONG_TEXT = 250, 1000

_WORD_RUN = f"{WORD_CLASS}+"
_OTHER_RUN = f"{WORD_CLASS.replace('[', '[^', 1)}+"
_ANY_RUN = f"{_WORD_RUN}|{_OTHER_RUN}"
# Without the single spaces between words, which are half of all runs and no banned word.
_FILED_RUN = f"{_WORD_RUN}|(?! {WORD_CLASS}){_OTHER_RUN}"


@dataclass(frozen=True)
class Dictionary:
    """Banned words by run: _run, _part, list, entry, periods, steps.

    ``_part`` is the ``seq`` bucket for words that are cut, and -1 for others.
    ``bits`` is one row with the bit set of ``n_bits`` run hashes.
    """

    table: DataFrame
    buckets: SeqBuckets
    bits: DataFrame
    n_bits: int


def _longest_run(word: Column) -> Column:
    runs = F.regexp_extract_all(word, F.lit(_WORD_RUN), F.lit(0))
    return F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("run"))))["run"]


def file_under_run(word: Column) -> Column:
    """The longest run of word characters, or the whole word if it has none."""
    return F.coalesce(_longest_run(word), word)


def _runs_to_file_under(word: Column) -> Column:
    """As :func:`file_under_run`, but words that earlier steps may bring about go to every text."""
    folded = ascii_fold(word)
    longest = _longest_run(folded)
    stars = F.transform(F.sequence(F.lit(0), F.lit(STAR_COPIES - 1)), _star_run)
    return F.when(longest.isNotNull(), F.array(longest)).when(word.contains("*"), stars).otherwise(F.array(folded))


def _star_run(copy: Column) -> Column:
    # A run never mixes '*' and digits, so this is no run of any text.
    return F.concat(F.lit("*"), copy.cast("string"))


def _bit_of(run: Column | str, n_bits: int) -> Column:
    return F.xxhash64(run).bitwiseAND(F.lit(n_bits - 1))


def in_bit_set(run: Column | str, bits: DataFrame, n_bits: int) -> Column:
    """False only for runs that :func:`bit_set` was not given."""
    bit = _bit_of(run, n_bits)
    return F.getbit(F.get(bits.scalar(), F.shiftright(bit, 6)), bit.bitwiseAND(F.lit(63))) == 1


def bit_set(runs: DataFrame, n_bits: int) -> DataFrame:
    """One row: the bits of all runs in column ``_run``, 64 to a number."""
    bit = runs.select(_bit_of("_run", n_bits).alias("bit"))
    ones = bit.select(F.shiftright("bit", 6).alias("at"), F.expr("shiftleft(1L, cast(bit & 63L as int))").alias("bits"))
    zeros = runs.sparkSession.range(n_bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("bits"))
    numbers = ones.union(zeros).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return numbers.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))), lambda n: n["bits"]).alias("bits"))


def bits_for(entries: int) -> int:
    """Size of a bit set for so many entries."""
    return 1 << (min(MAX_BITS, max(MIN_BITS, BITS_PER_WORD * entries)) - 1).bit_length()


def may_be_in(listed: DataFrame, column: str) -> Column:
    """False only for values of ``column`` that ``listed`` does not hold."""
    n_bits = bits_for(listed.count())
    return in_bit_set(column, bit_set(listed.select(F.col(column).alias("_run")), n_bits), n_bits)


def build_dictionary(
    intervals: DataFrame,
    bounds: tuple[int, int] | None,
    file_under: Callable[[Column], Column] = _runs_to_file_under,
) -> Dictionary:
    """Dictionary from word intervals ``(word, lo, hi)``, ``hi`` null when open.

    ``bounds`` is the ``seq`` range of the messages to mask, or None where every
    interval is open on both sides.  A column ``list`` may tell several word
    lists apart, so that one lookup serves all of them.  ``file_under`` gives the
    pieces of text under which to file a word.
    """
    if "list" not in intervals.columns:
        intervals = intervals.withColumn("list", F.lit(0))
    words = intervals.where(~F.col("word").rlike(BLANK_RE))
    sizes = words.groupBy("list", "word").agg(F.count("*").alias("n"))
    stats = sizes.agg(F.count("*").alias("words"), F.max("n").alias("most")).first()
    b = buckets_for(bounds, min(MAX_WORD_BUCKETS, (stats["most"] or 0) // LIST_PERIODS))
    lo, hi = F.col("lo"), F.col("hi")
    part = F.lit(-1).cast("long")
    if b.count > 1:
        words = words.join(sizes, ["list", "word"]).where(hi.isNull() | (hi > F.lit(b.origin))).where(lo < F.lit(b.end))
        last = F.when(hi.isNull(), F.lit(b.count - 1).cast("long")).otherwise(b.of(hi - 1))
        part = F.explode(F.when(F.col("n") > LIST_PERIODS, F.sequence(b.of(lo), last)).otherwise(F.array(part)))
    listed = words.select("list", "word", F.struct("lo", "hi").alias("period"), part.alias("_part"))
    listed = listed.groupBy("list", "word", "_part").agg(F.array_sort(F.collect_set("period")).alias("periods"))
    word = F.col("word")
    table = listed.select(
        "list",
        "_part",
        "periods",
        F.filter(F.array(*[F.lit(1 << k) for k in range(30, -1, -1)]), lambda s: s <= F.size("periods")).alias("steps"),
        F.struct(word, word_pattern(word).alias("pattern"), word_mask(word).alias("mask")).alias("entry"),
        F.explode(file_under(word)).alias("_run"),
    )
    n_bits = bits_for(stats["words"])
    return Dictionary(table, b, bit_set(words.select(F.explode(file_under(word)).alias("_run")), n_bits), n_bits)


def snapshot_intervals(active_words: DataFrame) -> DataFrame:
    """A fixed word list as intervals open on both sides."""
    return active_words.select(
        "word", F.lit(LONG_MIN).cast("long").alias("lo"), F.lit(None).cast("long").alias("hi")
    )


def asof_intervals(word_events: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Intervals ``[lo, hi)`` in which each lower-cased word is active.

    ``initial`` optionally holds words active before every event.
    """
    from hushwire.operators.rules import WORD, change_intervals, state_events

    ev = word_events.select("word", "seq", "active")
    if initial is not None:
        ev = ev.unionByName(state_events(initial, WORD, "active"))
    return change_intervals(ev, WORD, "active", lo="lo", hi="hi")


def _in_force() -> Column:
    """Whether one of the sorted ``periods`` holds ``seq``: a search by halves."""
    started = F.aggregate(
        "steps",
        F.lit(0),
        lambda n, step: F.when(F.get("periods", n + step - 1)["lo"] <= F.col("seq"), n + step).otherwise(n),
    )
    last = F.get("periods", started - 1)
    return (started > 0) & (last["hi"].isNull() | (F.col("seq") < last["hi"]))


def all_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_ANY_RUN), F.lit(0))


def runs_of(text: str) -> Column:
    """The runs of a text that words may be filed under, and one for the words that are tried on all."""
    runs = F.regexp_extract_all(ascii_fold(text), F.lit(_FILED_RUN), F.lit(0))
    return F.array_append(runs, _star_run(F.pmod("seq", F.lit(STAR_COPIES))))


def held_words(texts: DataFrame, d: Dictionary, keys: list[str], pieces: Column | None = None) -> DataFrame:
    """Words in force that may occur in a message: ``keys``, ``list`` and ``entry``.

    A word may come more than once.  ``keys`` name the message.  Messages that
    share them may get each other's words; a word that a text does not hold
    leaves it as it is.  ``pieces`` are
    what words are filed under, by default the runs of ``text``.
    """
    pieces = runs_of("text") if pieces is None else pieces
    held = texts.select(*{*keys, "seq"}, F.explode(pieces).alias("_run"))
    held = held.where(in_bit_set("_run", d.bits, d.n_bits))
    on = ["_run"]
    if d.buckets.count > 1:
        on = ["_run", "_part"]
        held = held.withColumn("_part", F.explode(F.array(F.lit(-1).cast("long"), d.buckets.of("seq"))))
    return held.join(d.table, on).where(_in_force()).select(*keys, "list", "entry")


def word_list(entry: Column) -> Column:
    """Aggregate: a message's words in the order in which they apply."""
    return F.array_sort(F.collect_set(entry))


def mask_with(
    messages: DataFrame,
    d: Dictionary,
    text: str = "text",
    out: str = "text",
    words_out: str | None = None,
) -> DataFrame:
    """Mask ``text`` into ``out``; optionally list the words that changed it."""
    found = held_words(messages, d, ["seq"], runs_of(text)).groupBy("seq").agg(word_list(F.col("entry")).alias("_words"))
    masked = apply_words(messages.join(found, "seq", "left"), "_words", text, out, words_out)
    new = [c for c in (out, words_out) if c and c not in messages.columns]
    return masked.select(*messages.columns, *new)


def apply_words(
    df: DataFrame,
    words: str,
    text: str = "text",
    out: str = "text",
    words_out: str | None = None,
    when: Column | None = None,
) -> DataFrame:
    """Mask ``text`` with the word list in column ``words``, which may be null.

    ``when`` restricts masking to rows where it holds; other rows get null
    in ``out`` (and ``words_out``).
    """
    if when is not None:
        df = df.withColumn(words, F.when(when, F.col(words)))
    original = F.col(text)
    others = [c for c in df.columns if c != out]
    known = F.col(words).isNotNull() & original.isNotNull()
    if words_out is None:
        masked = F.array_join(_by_piece(original, F.col(words), _mask), "")
        result = F.when(known, masked).otherwise(original)
        return _once(df, others, {out: result if when is None else F.when(when, result)})
    pieces = F.when(known, _by_piece(original, F.col(words), _mask_and_list))
    df = _once(df, [c for c in df.columns if c not in ({out, words_out} - {text})], {"_pieces": pieces})
    masked = F.coalesce(F.array_join("_pieces.text", ""), original)
    changed = F.array_distinct(F.flatten("_pieces.words"))
    listed = F.transform(F.filter(words, lambda e: F.array_contains(changed, e["word"])), lambda e: e["word"])
    listed = F.coalesce(listed, F.array().cast("array<string>"))
    if when is not None:
        masked, listed = F.when(when, masked), F.when(when, listed)
    return df.withColumn(words_out, listed).withColumn(out, masked).drop("_pieces")


def _mask(text: Column, words: Column) -> Column:
    return F.aggregate(words, text, lambda acc, e: F.regexp_replace(acc, e["pattern"], e["mask"]))


def _mask_and_list(text: Column, words: Column) -> Column:
    """The masked ``text``, and the ``words`` whose step changed it."""

    def step(acc: Column, e: Column) -> Column:
        longer = F.array_append(acc["words"], e["word"])
        return _let(
            F.regexp_replace(acc["text"], e["pattern"], e["mask"]),
            lambda new: F.struct(
                new.alias("text"), F.when(new != acc["text"], longer).otherwise(acc["words"]).alias("words")
            ),
        )

    return F.aggregate(words, F.struct(text.alias("text"), F.array().cast("array<string>").alias("words")), step)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _by_piece(text: Column, words: Column, mask: Callable[[Column, Column], Column]) -> Column:
    """``mask(piece, words)`` for each piece of a text, with the words that it holds.

    Words with a '*' may match what earlier steps wrote, so they get the whole text.
    """
    entries = F.transform(
        words,
        lambda e: F.struct(
            e.alias("entry"),
            ascii_fold(e["word"]).alias("folded"),
            e["word"].rlike(WORD_CLASS.replace("[", "[^", 1)).alias("mixed"),
        ),
    )

    def masked_pieces(listed: Column) -> Column:
        held = lambda piece: _let(
            ascii_fold(piece), lambda folded: F.filter(listed, lambda w: F.contains(folded, w["folded"]))
        )
        return F.transform(
            _pieces(text, F.filter(listed, lambda w: w["mixed"])),
            lambda piece: mask(piece, F.transform(held(piece), lambda w: w["entry"])),
        )

    cut = (F.length(text) >= LONG_TEXT) & ~F.exists(words, lambda e: F.contains(e["word"], F.lit("*")))
    return F.when(cut, _let(entries, masked_pieces)).otherwise(F.array(mask(text, words)))


def _pieces(text: Column, mixed: Column) -> Column:
    """Cut a text where a run of word characters begins.

    Only words that are not one such run can reach a cut.  Where one of these
    (``mixed``) does, the pieces stay together.
    """
    pieces = F.regexp_extract_all(
        text, F.lit(rf"(?s).{{{PIECE},}}?(?<!{WORD_CLASS})(?={WORD_CLASS})|.+"), F.lit(0)
    )
    reach = F.coalesce(F.array_max(F.transform(mixed, lambda w: F.length(w["folded"]))), F.lit(0))

    def add(done: Column, piece: Column, mixed: Column, reach: Column) -> Column:
        last = F.element_at(done, -1)
        seam = ascii_fold(F.concat(F.right(last, reach), F.left(piece, reach)))
        crossed = _let(seam, lambda s: F.exists(mixed, lambda w: F.contains(s, w["folded"])))
        joined = F.array_append(F.slice(done, 1, F.size(done) - 1), F.concat(last, piece))
        return F.when((F.size(done) > 0) & crossed, joined).otherwise(F.array_append(done, piece))

    bound = F.struct(mixed.alias("mixed"), reach.alias("reach"))
    return _let(
        bound,
        lambda b: F.aggregate(
            pieces, F.array().cast("array<string>"), lambda done, piece: add(done, piece, b["mixed"], b["reach"])
        ),
    )


def _once(df: DataFrame, keep: list[str], values: dict[str, Column]) -> DataFrame:
    """Add ``values`` as columns that are computed exactly once per row.

    They come out of a one-row generator.  The optimizer pushes a filter
    through a projection by substituting the projected expressions into
    it, which for masking would repeat the whole regex fold, inside
    per-word lambdas even; a filter on generated columns stays above the
    generator, so later filters on the verdict or the word list read the
    computed values.
    """
    row = F.struct(*[v.alias(k) for k, v in values.items()])
    return df.select(*keep, F.inline(F.array(row)))


def censor(messages: DataFrame, active_words: DataFrame) -> DataFrame:
    """Mask every message with one fixed word list; no row is dropped."""
    d = build_dictionary(snapshot_intervals(active_words), None)
    return mask_with(messages, d)


def censor_asof(
    messages: DataFrame,
    word_events: DataFrame,
    bounds: tuple[int, int] | None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Mask each message with the words active at its own seq.

    ``bounds`` is the messages' ``seq`` range (see :func:`seq_range`).
    """
    d = build_dictionary(asof_intervals(word_events, initial), bounds)
    return mask_with(messages, d)


def shadowed_words(dictionary_words: DataFrame) -> DataFrame:
    """Ordered pairs (earlier, later) where masking ``later`` with ``earlier`` changes it.

    ``dictionary_words`` has one row per non-blank active word.  A step can
    change ``later`` only where ``later`` holds ``earlier`` after ASCII
    folding, so candidates come from an equi-join between the substrings of
    each word (of the lengths that occur in the list) and the words
    themselves, instead of from all pairs.
    """
    words = dictionary_words.select("word").distinct().withColumn("_f", ascii_fold("word"))
    words = words.withColumn("_len", F.length("word"))
    lengths = words.select(F.col("_len").alias("_sub_len")).distinct()
    later = words.select(F.col("word").alias("later"), F.col("_f").alias("_lf"), F.col("_len").alias("_ll"))
    sized = later.select(
        "later", "_lf", "_ll", F.explode(F.sequence(F.lit(1), F.col("_ll"))).alias("_sub_len")
    ).join(lengths, "_sub_len")
    subs = sized.select(
        "later",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.col("_ll") - F.col("_sub_len") + 1),
                lambda i: F.substring(F.col("_lf"), i, F.col("_sub_len")),
            )
        ).alias("_sub"),
    ).distinct()
    earlier = words.select(F.col("word").alias("earlier"), F.col("_f").alias("_sub"))
    pairs = subs.join(earlier, "_sub").where(F.col("earlier") < F.col("later"))
    return pairs.where(
        F.regexp_replace(F.col("later"), word_pattern(F.col("earlier")), word_mask(F.col("earlier")))
        != F.col("later")
    ).select("earlier", "later").distinct()
