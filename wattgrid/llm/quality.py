"""Quality rules: plain limits on a text's statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm import boosting

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8  # words of a repeated passage
SPACE, SYMBOLS, MARKS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", b"!?"
CAPITALS = bytes(range(65, 91))
# Statistics the trees see, and whether quality may only rise (1) or fall (-1) with them.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1,
            "repeated_words": -1, "marks_per_word": -1, "capitals": -1, "distinct_words": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words inside eight-word windows that the text holds twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the values of ``FEATURES`` of one text (null: empty)."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    count = lambda chars: len(data) - len(data.translate(None, chars))
    counts = [len(words), len(text) - count(SPACE), count(SYMBOLS), len(lines) - len(set(lines)),
              repeated_words(words)]
    n = max(len(words), 1)
    return counts, [float(np.log1p(len(words))), counts[1] / n, counts[2] / n, counts[3] / max(len(lines), 1),
                    counts[4] / n, count(MARKS) / n, count(CAPITALS) / max(counts[1], 1), len(set(words)) / n]


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> boosting.Trees | None:
    """Trees that tell good documents (quality 1) from bad ones (quality 0).

    At most ``sample`` labelled documents are used, chosen by a hash of their id.  None if
    the labels lack one of the two classes.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py())[1] for t in texts], pa.list_(pa.float64()))

    # The sample bounds the broadcast side and what comes to the driver.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features("text").alias("x")).collect())
    rows.sort(key=lambda r: r.doc_id)
    if len({r.quality for r in rows}) < 2:
        return None
    return boosting.fit(np.array([r.x for r in rows]), np.array([r.quality for r in rows], float),
                        list(FEATURES.values()))


def judge(text: Column, trees: boosting.Trees | None, threshold: float = 0.5) -> Column:
    """Struct of the counts, base_failed and kept for a text.

    A text fails the plain limits with fewer than 20 words, or with over 30% of its words in
    repeated eight-word windows.  The others are kept if the trees give them at least
    ``threshold``; without trees all of them are.
    """
    kind = ", ".join(f"{c}: bigint" for c in COUNTS) + ", base_failed: boolean, kept: boolean"

    @F.arrow_udf(f"struct<{kind}>")
    def verdict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [statistics(t.as_py()) for t in texts]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
            good = np.ones(len(found), bool) if trees is None or not found else (
                trees.probability(np.array([x for _, x in found])) >= threshold)
            yield pa.StructArray.from_arrays(
                [*map(pa.array, counts.T), pa.array(failed), pa.array(good & ~failed)],
                names=[*COUNTS, "base_failed", "kept"])

    return verdict(text)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of each document: doc_id, the counts, base_failed, kept.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns are left
    out.  A null text counts as empty and fails; repeated rows are judged alike.
    """
    return (docs.select("doc_id", judge(F.col("text"), fit_quality(docs, labels)).alias("q"))
            .select("doc_id", "q.*"))
