"""Where texts of a table repeat each other: the search that both removals share.

A window is a fixed number of units (words or bytes) of one text.  The smallest hash among a
window's grams is its anchor; equal windows have equal anchors, and neighbouring windows
mostly share theirs.  So a window can only repeat if its anchor does, and only texts around
repeated anchors need comparing:

1. every text gives its anchors, a small part of its units;
2. anchors that occur once are dropped;
3. the others give pieces: the runs of windows with one anchor, gathered by anchor;
4. a ``resolve`` function compares the pieces of an anchor unit by unit.

An anchor that very many texts share gives no pieces.  Each of its windows goes by the hash of
the whole window instead, as a prefix long enough to split the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.common import stored

NO_ID = (1 << 63) - 1  # stands for a null id, so that it comes last
# Bytes of text that a task works on at once.
TEXT_AT_ONCE = 2_000_000
# An anchor is split up when it has over one in so many of all anchors, and at least so many.
COMMON_SHARE, COMMON_LEAST = 20_000, 50_000


@dataclass(frozen=True)
class Units:
    """What a text is made of.  Windows have ``window`` units and grams ``gram`` units."""

    window: int
    gram: int
    split: Callable[[bytes], list[bytes] | bytes]
    hashes: Callable[[list], np.ndarray]
    joint: bytes  # what stands between units in a piece


def _hash_bytes(texts: list[bytes]) -> np.ndarray:
    return spread(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1))


def _hash_words(texts: list[list[bytes]]) -> np.ndarray:
    words = [w for t in texts for w in t]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def byte_units(window: int) -> Units:
    return Units(window, window // 3, bytes, _hash_bytes, b"")


def word_units(window: int) -> Units:
    return Units(window, max(window // 3, 1), bytes.split, _hash_words, b" ")


def spread(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _over(x: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` of every ``width`` neighbours, by doubling; idempotent joins only."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = join(x[:len(x) - step], x[step:])
        done += step
    return x


def gram_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring units."""
    total, done, power, size = None, 0, units, 1
    while size <= width:
        if width & size:
            if total is None:
                total = power
            else:
                n = min(len(total), len(power) - done)
                total = spread(total[:n] + (power[done:done + n] << np.uint64(1)))
            done += size
        if size * 2 <= width:
            power = spread(power[:len(power) - size] + (power[size:] << np.uint64(1)))
        size *= 2
    return total


def anchors(hashes: np.ndarray, lengths: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: starts of the windows, their anchors, and the gram hashes."""
    if len(hashes) < units.window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = gram_hashes(hashes, units.gram)
    least = _over(grams, units.window - units.gram + 1, np.minimum)
    left = np.repeat(np.cumsum(lengths), lengths)[:len(least)] - np.arange(len(least))
    starts = np.flatnonzero(left >= units.window)
    return starts, least[starts], grams


def _in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], dict[str, list]]]:
    """Texts as bytes, some at a time, with the other columns."""
    for batch in batches:
        first, size = 0, 0
        sizes = [len(t.as_buffer() or b"") for t in batch["text"]]
        for i, n in enumerate(sizes):
            size += n
            if size > TEXT_AT_ONCE or i + 1 == len(sizes):
                part = batch.slice(first, i + 1 - first)
                columns = {c: part[c].to_pylist() for c in part.schema.names if c != "text"}
                yield [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]], columns
                first, size = i + 1, 0


def _find_anchors(units: Units) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, columns in _in_portions(batches):
            texts = [units.split(t) for t in texts]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            starts, least, grams = anchors(units.hashes(texts), lengths, units)
            if not len(starts):
                continue
            # A gram is an anchor if it is the smallest of any window that holds it.
            known = np.zeros(len(grams) + units.window, np.uint64)
            known[starts + units.window - units.gram] = least
            largest = _over(known, units.window - units.gram + 1, np.maximum)[:len(grams)]
            at = np.flatnonzero(largest == grams)
            anchor, text = grams[at], np.repeat(np.arange(len(texts)), lengths)[at]
            order = np.lexsort((text, anchor))
            anchor, text = anchor[order], text[order]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
            times = np.diff(np.flatnonzero(np.append(new, True)))
            anchor, text = anchor[new], text[new]
            first = np.append(True, anchor[1:] != anchor[:-1])
            together = np.add.reduceat(times, np.flatnonzero(first))
            # One row stands for all texts here that share an anchor; the others are known to
            # repeat, and are spread out by a salt.
            ids = np.array(columns["id"], np.int64)[text]
            times = np.repeat(together, np.diff(np.flatnonzero(np.append(first, True))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(np.where(first, 0, ids | 1).astype(np.int64)),
                 pa.array(ids), pa.array(times)], names=["anchor", "salt", "id", "times"])
    return find


def _cut_pieces(units: Units, common: np.ndarray, own_id_repeats: bool) -> Callable:
    """Pieces of each text around its repeated anchors.  Of equal pieces met together only
    the earliest goes on; the others are told to be repeats at once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, columns in _in_portions(batches):
            texts = [units.split(t) for t in texts]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            starts, least, _ = anchors(units.hashes(texts), lengths, units)
            text = np.repeat(np.arange(len(texts)), lengths)[starts]
            splits = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                                              | np.isin(least[1:], common)))[:len(starts)]
            ends = np.append(splits[1:], len(starts)) - 1
            base = np.cumsum(lengths) - lengths
            shared = [set(s) for s in columns["anchors"]]
            keys = least[splits].view(np.int64).tolist()
            split_up = np.isin(least[splits], common).tolist()
            rows = []
            for key, t, a, b, whole in zip(keys, text[splits].tolist(), starts[splits].tolist(),
                                           starts[ends].tolist(), split_up):
                if key in shared[t]:
                    a, b = a - int(base[t]), b - int(base[t]) + units.window
                    piece = texts[t][a:b] if not units.joint else units.joint.join(texts[t][a:b])
                    key = xxhash.xxh3_64_intdigest(piece) - (1 << 63) if whole else key
                    rows.append((key, columns["id"][t], columns["version"][t], a, b, piece))
            yield _piece_batch(*collapse(rows, own_id_repeats))
    return cut


PIECES = "anchor bigint, id bigint, version bigint, start int, stop int, piece binary"


def collapse(rows: list[tuple], own_id_repeats: bool) -> tuple[list[tuple], list[tuple]]:
    """Pieces that must be compared, and those that repeat an equal earlier piece.  Without
    ``own_id_repeats`` a piece of the same id isn't earlier."""
    rows.sort(key=lambda r: r[1:4])
    first: dict[tuple, tuple] = {}
    kept, gone = [], []
    for row in rows:
        earliest = first.setdefault((row[0], row[5]), row)
        again = earliest[1:4] < row[1:4] if own_id_repeats else earliest[1] < row[1]
        (gone if again else kept).append(row)
    return kept, gone


def _piece_batch(kept: list[tuple], gone: list[tuple]) -> pa.RecordBatch:
    # Repeats need no comparing: they travel without text, under keys of their own.
    rows = kept + [(r[1] ^ r[3], *r[1:5], None) for r in gone]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["anchor", "id", "version", "start", "stop", "piece"])


def _compare(resolve: Callable, own_id_repeats: bool) -> Callable:
    """Whole groups of pieces, some at a time, through ``resolve``; rows come by anchor."""
    def result(rows: list[tuple]) -> pa.RecordBatch:
        kept, gone = collapse([r for r in rows if r[5] is not None], own_id_repeats)
        found = [(*r[1:5],) for r in rows if r[5] is None] + [(*r[1:5],) for r in gone]
        found += resolve(kept) if kept else []
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)],
                                          names=["id", "version", "start", "stop"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if size > TEXT_AT_ONCE and row[0] != waiting[-1][0]:
                    yield result(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[5] or b"") + 8
        if waiting:
            yield result(waiting)
    return compare


def repeated_spans(docs: DataFrame, units: Units, resolve: Callable[[list[tuple]], list[tuple]],
                   own_id_repeats: bool) -> DataFrame:
    """Texts with the spans of units that repeat an earlier window: id, version, spans.

    ``docs`` needs id (no nulls) and text.  ``resolve`` gets pieces (anchor, id, version,
    start, stop, text) in order of id and returns spans (id, version, start, stop).
    """
    spark = docs.sparkSession
    found = docs.mapInArrow(_find_anchors(units), "anchor bigint, salt bigint, id bigint, times bigint")
    total = F.sum("times").over(Window.partitionBy("anchor", "salt"))
    shared = stored(found.withColumn("times", total).filter(F.col("times") > 1), "repeated_anchors")
    # At most COMMON_SHARE anchors can have so large a part each.
    everything = shared.agg(F.count(F.lit(1))).first()[0]
    common = (shared.filter((F.col("salt") == 0) & (F.col("times") > max(COMMON_LEAST, everything // COMMON_SHARE)))
              .select("anchor").distinct().collect())
    common = np.array([r.anchor for r in common], np.int64).view(np.uint64)
    anchored = shared.groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    pieces = (docs.join(anchored, "id").select("id", F.xxhash64("text").alias("version"), "anchors", "text")
              .mapInArrow(_cut_pieces(units, common, own_id_repeats), PIECES))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (pieces.repartition(partitions, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare(resolve, own_id_repeats), "id bigint, version bigint, start int, stop int")
            .groupBy("id").agg(F.collect_list(F.struct("version", "start", "stop")).alias("spans")))


def with_spans(docs: DataFrame, units: Units, resolve: Callable, own_id_repeats: bool) -> DataFrame:
    """Every row's doc_id and text, with the spans found for it (null if none)."""
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, units, resolve, own_id_repeats)
    version = F.xxhash64("text")
    own: Column = F.filter("spans", lambda s: s.version == version)
    return (texts.join(spans, "id", "left")
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", own.start.alias("starts"), own.stop.alias("stops")))


def covered(starts: list[int] | None, stops: list[int] | None, length: int) -> np.ndarray:
    """Which of ``length`` units lie in any of the spans."""
    edge = np.zeros(length + 1, np.int64)
    if starts:
        np.add.at(edge, starts, 1)
        np.add.at(edge, stops, -1)
    return np.cumsum(edge)[:-1] > 0
