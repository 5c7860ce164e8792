"""Choosing documents that resemble a target set, by importance resampling.

Words and pairs of words are hashed into buckets.  A bucket that is fuller in the target set
than among the documents has a positive gain, and a document's weight is the mean gain of its
features.  Random noise on top of the weights makes the best scores a sample without
replacement in which likelier documents come up more often.

The best scores are not found by sorting everything.  Random pivots split the open range of
keys, one pass counts the rows between them, and only the part that holds the last winner stays
open.  Once that row is known, the winners alone are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import stored

# Bytes of text taken apart at once, and pivots counted in one pass over the open range.
BYTES_AT_ONCE = 1_000_000
PIVOTS = 32
# ASCII letters in lower case; all other ASCII characters but digits separate words.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all words and pairs of neighbours, a portion of the
    text at a time."""
    data = (text or "").encode().translate(FOLD)
    begin, last = 0, []
    while begin < len(data):
        stop = data.find(b" ", begin + BYTES_AT_ONCE)
        stop = len(data) if stop < 0 else stop
        words = data[begin:stop].split()
        begin = stop
        if words:
            single = list(map(crc32, words))
            # A checksum goes on from that of the word before.
            before = last + single[:-1] if last else single[:-1]
            pairs = map(crc32, words if last else words[1:], map(crc32, repeat(b" "), before))
            last = single[-1:]
            yield len(words), np.array([*single, *pairs], np.int64) % buckets


def bucket_sizes(texts: DataFrame, buckets: int) -> dict[int, int]:
    """Features of all texts in each bucket that has any; at most ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), buckets):
                    sizes += np.bincount(found, minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(sizes), "size": sizes[sizes > 0]})

    counted = texts.select("text").mapInArrow(count, "bucket bigint, size bigint")
    return dict(map(tuple, counted.groupBy("bucket").agg(F.sum("size")).collect()))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in ``target`` and in ``docs``."""
    here, there = bucket_sizes(docs, buckets), bucket_sizes(target, buckets)
    all_here, all_there = (sum(sizes.values()) + buckets for sizes in (here, there))
    return np.array([math.floor(1000 * math.log(
        float((there.get(b, 0) + 1) * all_here) / float((here.get(b, 0) + 1) * all_there)))
        for b in range(buckets)], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Struct of a text's words, features and mean gain (rounded down; 0 without features)."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.zeros((len(texts), 3), np.int64)
            for row, text in zip(rows, texts):
                for words, found in feature_buckets(text.as_py(), len(gains)):
                    row += words, len(found), gains[found].sum()
            rows[:, 2] //= np.maximum(rows[:, 1], 1)
            yield pa.StructArray.from_arrays(list(map(pa.array, rows.T)), names=["n_words", "n_features", "weight"])

    return weighed(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def last_winner(rows: DataFrame, keys: list[str], k: int) -> tuple[int, ...]:
    """The k-th smallest key (k from 1) among ``rows``; keys are distinct tuples of numbers."""
    key, open_rows, turn = F.struct(*keys), rows, 0
    while True:
        # A random row of each hash group.
        group = F.xxhash64(F.lit(turn), *keys)
        found = (open_rows.groupBy(F.pmod(group, F.lit(PIVOTS))).agg(F.min_by(key, group).alias("pivot"))
                 .select("pivot.*").collect())
        pivots = sorted(map(tuple, found))
        literals = [F.struct(*(F.lit(v).cast("bigint").alias(name) for v, name in zip(p, keys))) for p in pivots]
        counts = open_rows.agg(*(F.count_if(key < p) for p in literals)).first()
        # Exactly one row has the pivot's key, so it is row number (rows before it) + 1.
        before = [i for i, n in enumerate(counts) if n < k]
        if before and counts[before[-1]] + 1 == k:
            return pivots[before[-1]]
        if before:
            open_rows = open_rows.filter(key > literals[before[-1]])
        if len(before) < len(pivots):
            open_rows = open_rows.filter(key < literals[len(before)])
        k -= counts[before[-1]] + 1 if before else 0
        turn += 1


def ranked(winners: DataFrame, keys: list[str]) -> DataFrame:
    """``winners`` with their ``rank`` by ``keys``: sorted in ranges, each counted on from the
    ranges before it."""
    place = F.monotonically_increasing_id()  # range number, then place within the range
    in_order = stored(winners.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place),
                      "resampled")
    part = F.shiftright("_place", 33)
    sizes = sorted(map(tuple, in_order.groupBy(part).count().collect()))  # one row for each range
    begins = np.cumsum([0] + [n for _, n in sizes])[:-1].tolist()
    begin = in_order.sparkSession.createDataFrame(
        pd.DataFrame({"_part": [p for p, _ in sizes], "_begin": begins}, dtype="int64"))
    return (in_order.join(F.broadcast(begin), part == F.col("_part"))
            .withColumn("rank", F.col("_begin") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_place", "_part", "_begin"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and, where it is drawn, rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn, the highest
    scores first and ties by doc_id.  ``docs`` needs doc_id and text, ``target`` text; other
    columns are left out.  A null text counts as empty: weight 0, never drawn.  Repeated rows
    are drawn one by one; documents without id come after all others of the same score.  Texts
    of any length are taken apart in portions.  Without documents the result is empty; without
    a target, common features weigh least.
    """
    gains = bucket_gains(docs, target, buckets)
    scored = (docs.select("doc_id", weigh(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
              .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    rows = stored(scored.select("*", (-F.col("score")).alias("_low"),
                                F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_id"),
                                F.monotonically_increasing_id().alias("_row")), "resampling")
    keys = ["_low", "_id", "_row"]
    able = rows.filter(F.col("n_words") >= least_words)
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    unranked = rows.withColumn("rank", F.lit(None).cast("bigint"))
    k = able.count() * percent // 100
    if not k:
        return unranked.select(result)
    end = F.struct(*(F.lit(v).cast("bigint").alias(name) for v, name in zip(last_winner(able, keys, k), keys)))
    won = (F.col("n_words") >= least_words) & (F.struct(*keys) <= end)
    return ranked(rows.filter(won), keys).select(result).unionByName(unranked.filter(~won).select(result))
