"""Removal of runs of lines that repeat across documents.

A rolling hash over the hashes of neighbouring lines marks where a text is cut, so that a
repeated run of lines is cut in the same places wherever it stands.  A chunk reaches from one
cut to the first cut at least two lines on.  Chunks that occur again are compared byte for
byte and kept only where they occur first.

Only hashes of chunks are compared at first; text is shuffled for the repeated ones alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import WORD, stored

# Of all pairs of neighbouring lines, so many in eight are cut out on both sides.  A run of only
# two repeated lines is found if its pair is one of them, longer runs nearly always.
CUT_PAIRS = 7


def worded(lines: Column) -> Column:
    """The lines that have a word; others neither make nor part a chunk."""
    return F.filter(lines, lambda line: line.rlike(WORD))


def find_chunks(texts: DataFrame) -> DataFrame:
    """Chunks of (id, text): id, version, start and stop (lines from 0) and two hashes."""
    # Cyclic rolling hash over two lines: the older line's hash turned by one bit.
    turned = lambda h: F.shiftleft(h, 1).bitwiseXOR(F.shiftrightunsigned(h, 63))
    rolled = F.zip_with(F.slice("hashes", 1, F.size("hashes") - 1), F.slice("hashes", 2, F.size("hashes") - 1),
                        lambda older, line: turned(older).bitwiseXOR(line))
    cut = lambda pair: F.coalesce(F.get("chosen", pair), F.lit(False))
    end = lambda i, first: F.when(F.get("cuts", i + 1) >= first + 2, F.get("cuts", i + 1)).otherwise(F.get("cuts", i + 2))
    lines = lambda c: F.slice("lines", c.first + 1, c.end - c.first)
    return (texts.filter(F.col("text").contains("\n"))
            .select("id", F.xxhash64("text").alias("version"), F.split("text", "\n", -1).alias("all"))
            .select("id", "version", worded(F.col("all")).alias("lines"), F.filter(
                F.transform("all", lambda line, i: F.when(line.rlike(WORD), i)), lambda i: i.isNotNull()).alias("at"))
            .filter(F.size("lines") >= 2)
            .withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
            .withColumn("chosen", F.transform(rolled, lambda h: F.pmod(F.xxhash64(h), F.lit(8)) < CUT_PAIRS))
            # Cut before line i: the pair that begins there or the pair that ends before it is chosen.
            .withColumn("cuts", F.filter(F.sequence(F.lit(0), F.size("lines")), lambda i: (
                (i == 0) | (i == F.size("lines")) | cut(i) | cut(i - 2))))
            .withColumn("chunks", F.filter(F.transform("cuts", lambda first, i: F.struct(
                first.alias("first"), end(i, first).alias("end"))), lambda c: c.end.isNotNull()))
            .select("id", "version", F.explode(F.transform("chunks", lambda c: F.struct(
                F.get("at", c.first).alias("start"), (F.get("at", c.end - 1) + 1).alias("stop"),
                F.xxhash64(lines(c)).alias("h1"), F.xxhash64(F.lit(1), lines(c)).alias("h2")))).alias("chunk"))
            .select("id", "version", "chunk.*"))


def differing_chunks(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Hashes (h1, h2) that chunks of different text share, by comparing the bytes."""
    spans = (repeated.groupBy("id", "version")
             .agg(F.collect_set(F.struct("start", "stop", "h1", "h2")).alias("spans")))
    piece = lambda s: F.struct(s.h1.alias("h1"), s.h2.alias("h2"), worded(
        F.slice("lines", s.start + 1, s.stop - s.start)).alias("piece"))
    return (texts.select("id", F.xxhash64("text").alias("version"), "text").join(spans, ["id", "version"])
            .select(F.split("text", "\n", -1).alias("lines"), "spans")
            .select(F.explode(F.transform("spans", piece)).alias("p")).select("p.*").distinct()
            .groupBy("h1", "h2").count().filter("count > 1").select("h1", "h2"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated runs of lines taken out of ``text``, and n_removed_lines.

    ``docs`` needs ``doc_id`` and ``text``; all columns are returned, one row for each.  The
    first occurrence by doc_id (null last) and place stays.  Rows equal in id and text are
    one document and keep the same text.  Null and empty texts stay as they are, and a text
    all of whose lines go becomes empty.  Should chunks of different text ever share both
    hashes, none of them is removed.
    """
    # Unlikely names, so that columns of the caller can't clash with them.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    number = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)).alias("id")
    texts = docs.select(number, "text")
    chunks = stored(find_chunks(texts), "line_chunks")
    place = F.struct("id", "version", "start")
    first = chunks.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = stored(chunks.join(first.filter("first < last"), ["h1", "h2"])
                      .select("id", "version", "start", "stop", "h1", "h2", (F.col("first") < place).alias("again")),
                      "repeated_chunks")
    gone = (repeated.filter("again").join(differing_chunks(texts, repeated), ["h1", "h2"], "left_anti")
            .groupBy("id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("gone")))

    removed = F.flatten(F.transform("gone", lambda s: F.sequence(s.start, s.stop - 1)))
    cleaned = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
    joined = (docs.select(number, F.xxhash64("text").alias("version"), row).join(gone, ["id", "version"], "left")
              .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n", -1)))
              .withColumn("stay", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)))
    return joined.select(*[(cleaned if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns],
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("lines") - F.size("stay")).alias("n_removed_lines"))
