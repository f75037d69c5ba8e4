"""Lines that many documents repeat, such as menus, notices and licence headers.

Each long line becomes a hash of its key: the line without white space at its
ends and with A-Z in lower case.  The hashes are partitioned by range and
sorted by document and position, so that one pass over the sorted rows meets
the first place of every document in which a line stands.  A line that enough
documents hold stays in the last of them, by ``doc_id``, and goes from the
others.  The answer is a bitmap of kept lines per document, compressed to the
words of 64 lines in which any line goes; texts are only read again to apply it.

A line that a large share of all documents holds is cut into parts by
``doc_id``, so that no task gets all of its places.  Keys are told apart by 128
bits of hash.

Null and empty texts are one empty line.  Rows that share a ``doc_id`` count as
one document, and each loses its own lines.  Rows without a ``doc_id`` count
nowhere and stay whole.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hushwire.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
# Parts into which the documents of one line are cut.
PARTS = 64
ROW = ["doc_id", "text_id"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """Where long lines stand: key hashes ``a`` and ``b``, the row, and ``at``."""
    lines = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(_lines(F.col("text"))).alias("at", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.length("line") >= min_chars)
    key = F.translate("line", ascii_uppercase, ascii_lowercase)
    return trimmed.select(*ROW, "at", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def repeated_keys(places: DataFrame, min_docs: int) -> DataFrame:
    """Keys that at least ``min_docs`` documents hold, and the ``last`` of these."""
    parted = places.withColumn("part", F.pmod("doc_id", F.lit(PARTS))).repartitionByRange("a", "part")
    along = Window.partitionBy("a", "b", "part").orderBy(F.desc("doc_id"), "text_id", "at")
    before = F.lag("doc_id").over(along)
    first = parted.withColumn("before", before).where("before is null or before != doc_id")
    held = first.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    return held.where(F.col("n") >= min_docs).drop("n")


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of kept lines: ``doc_id``, ``text_id`` and ``keep``.

    ``keep`` maps ``line // 64`` to the bits of these 64 lines.  Words of lines
    that all stay are left out, and so are rows that keep every line.
    """
    places = stored(line_places(docs, min_chars), "line-places")
    repeated = stored(repeated_keys(places, min_docs), "repeated-lines")
    gone = places.join(repeated, ["a", "b"]).where("doc_id != last")
    words = gone.groupBy(*ROW, F.shiftright("at", 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, at % 64)"))).alias("bits")
    )
    return words.groupBy(*ROW).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _split_rows(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``lines`` and the ``kept`` ones."""
    bitmaps = stored(keep_bitmaps(docs, min_chars, min_docs), "line-bitmaps")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_id"))
    stays = lambda _, i: F.coalesce(F.getbit(F.element_at("keep", F.shiftright(i, 6)), i % 64) == 1, F.lit(True))
    lines = rows.join(bitmaps, ROW, "left").select("row", "keep", _lines(F.col("row.text")).alias("lines"))
    return lines.withColumn("kept", F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The rows of ``docs``, their ``text`` without the lines that go."""
    text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
    return _split_rows(docs, min_chars, min_docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them go, and a digest of the rest."""
    lines = _split_rows(docs.select("doc_id", "text"), 40, 5)
    return lines.select(
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
