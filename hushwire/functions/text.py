"""Column expressions for the wire format and for word masking.

Everything here builds native Spark expressions, so it runs inside the JVM
and keeps whole-stage code generation where Spark offers it.  The regular
expressions are Java regular expressions, evaluated by Spark's own
``rlike``/``regexp_replace``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of every wire record, as a literal and as a Java regex.
SEP = "|"
SEP_RE = r"\|"

# A value is blank when it is empty or made only of Java white space
# (Character.isWhitespace: Unicode space, line and paragraph separators except
# the no-break spaces U+00A0, U+2007 and U+202F, plus tab, LF, U+000B, FF, CR
# and U+001C..U+001F).
BLANK_RE = r"\A\p{javaWhitespace}*\z"

# A word character for the masking boundary: a Unicode letter, a decimal
# digit or the underscore.
WORD_CLASS = r"[\p{L}\p{Nd}_]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Wire actions written by producers.
BLOCK_ACTION = "BLOCK"
UNBLOCK_ACTION = "UNBLOCK"
ADD_ACTION = "ADD"
REMOVE_ACTION = "REMOVE"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value: Column | str) -> Column:
    """True for blank values; null for null values."""
    return col(value).rlike(BLANK_RE)


def is_present(value: Column | str) -> Column:
    """True when a value is neither null nor blank."""
    v = col(value)
    return v.isNotNull() & ~v.rlike(BLANK_RE)


def field_count(value: Column | str) -> Column:
    """Number of '|'-separated fields: separators plus one."""
    v = col(value)
    # In bytes, which need no count over the text; a separator is one.
    return (F.octet_length(v) - F.octet_length(F.replace(v, F.lit(SEP), F.lit(""))) + 1).cast("int")


def split_fields(value: Column | str, n: int) -> Column:
    """Split at the first n-1 separators; the last field keeps the rest."""
    return F.split(col(value), SEP_RE, n)


def ascii_fold(value: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character as is.

    This is exactly the case folding of a Java ``(?i)`` pattern without
    UNICODE_CASE, so a containment test on folded strings is a necessary
    condition for a masking match.
    """
    v = col(value)
    # ``translate`` looks every character up; in ASCII text, ``lower`` does the same much faster.
    return F.when(F.octet_length(v) == F.char_length(v), F.lower(v)).otherwise(F.translate(v, _UPPER, _LOWER))


def utf16_length(value: Column | str) -> Column:
    """Length in UTF-16 code units: supplementary characters count twice."""
    return (F.octet_length(F.encode(col(value), "UTF-16BE")) / 2).cast("int")


def _is_word_char(ch: Column) -> Column:
    return ch.rlike(r"\A" + WORD_CLASS + r"\z")


def quoted(literal: Column | str) -> Column:
    """Java regex that matches a text as it is, the way ``Pattern.quote`` does it."""
    escaped = F.replace(col(literal), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(r"\Q"), escaped, F.lit(r"\E"))


def word_pattern(word: Column | str) -> Column:
    """Java regex matching the word literally between two word boundaries.

    ASCII letters ignore case (``(?i)`` without Unicode case); other
    characters match exactly.  A boundary sits between a word character and
    a non-word character or the edge of the text, so the look-around used on
    each side depends on whether the word itself starts or ends with a word
    character.  The word comes before both look-arounds, so that most
    positions of a text fail on its first character.  The word is quoted, so
    regex-like words (``\\E``, ``a.b``) match literally.
    """
    w = col(word)
    literal = quoted(w)
    first = F.substring(w, 1, 1)
    last = F.substring(w, -1, 1)
    lead = F.when(_is_word_char(first), F.lit(f"(?<!{WORD_CLASS}")).otherwise(F.lit(f"(?<={WORD_CLASS}"))
    trail = F.when(_is_word_char(last), F.lit(f"(?!{WORD_CLASS})")).otherwise(
        F.lit(f"(?={WORD_CLASS})")
    )
    return F.concat(F.lit("(?i)"), literal, lead, literal, F.lit(")"), trail)


def word_mask(word: Column | str) -> Column:
    """One '*' per UTF-16 code unit of the word."""
    return F.repeat(F.lit("*"), utf16_length(word))


def encode_fields(*fields: Column | str) -> Column:
    """Join fields with the separator; null when any field is null."""
    parts: list[Column] = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(SEP))
        parts.append(col(f))
    return F.concat(*parts)
