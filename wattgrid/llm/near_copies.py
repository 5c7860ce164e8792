"""Join of documents by the Jaccard similarity of their word n-grams.

Documents meet when a band of their MinHash values agrees.  For documents brought together
by such meetings, further MinHash values are compared some at a time; as soon as the
posterior probability that a pair reaches the threshold is below a tolerance, it is dropped.
The pairs left are verified on their n-grams.

Documents with the same n-grams are one node of all this, and links are counted where they
are found, so that a large group of copies never becomes a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import stored

GRAM = 5  # words
# Two documents at similarity 0.8 fail to agree in any band with a chance of 3 in a million.
BAND, BANDS = 5, 32
HASHES = BAND * BANDS
STEP = 32  # values compared before each look at the posterior
NO_ID = (1 << 63) - 1  # stands for a null id, so that it comes last
# Documents compared with each other in one go, and their n-grams: long documents make smaller blocks.
BLOCK, BLOCK_GRAMS = 1_000, 2_000_000
MULTIPLIERS, SHIFTS = np.random.default_rng(11).integers(1, 1 << 63, (2, HASHES), np.uint64) | np.uint64(1)


def word_grams(text: str | None) -> np.ndarray:
    """Distinct hashes of the text's five-word runs; a shorter text is one run."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - GRAM + 1, 1)
    grams = np.full(n, min(len(words), GRAM), np.uint64)
    for i in range(min(len(words), GRAM)):
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return np.unique(grams ^ (grams >> np.uint64(29)))


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a set of n-grams, a slice of it at a time."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 4096):
        least = np.minimum(least, (grams[i:i + 4096, None] * MULTIPLIERS + SHIFTS).min(axis=0))
    return least


def agreements_needed(threshold: float, tolerance: float, compared: int) -> int:
    """Fewest agreeing values, of ``compared``, with which a pair may still reach the threshold.

    From an even prior, m agreements of n give the similarity the density
    Beta(m + 1, n - m + 1), whose part above the threshold is a sum of binomial terms.
    """
    n, above = compared + 1, 0.0
    for m in range(n):
        above += math.comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if above >= tolerance:
            return m
    return n


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each document's n-grams, their number and a hash of each band of its signature."""
    for batch in batches:
        digests, sizes, bands = [], [], []
        for text in batch["text"]:
            grams = word_grams(text.as_py())
            digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            sizes.append(len(grams))
            values = signature(grams).reshape(BANDS, BAND) if len(grams) else np.zeros((0, BAND), np.uint64)
            bands.append([xxhash.xxh3_64_intdigest(v.tobytes(), i) - (1 << 63) for i, v in enumerate(values)])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                                          pa.array(bands, pa.list_(pa.int64()))], names=["id", "digest", "grams", "bands"])


def _links(threshold: float, tolerance: float) -> Callable:
    """Links among the nodes of a group: node, root (smallest node it hangs together with
    here) and links (documents it is similar to, copies included)."""
    needed = [(n, agreements_needed(threshold, tolerance, n)) for n in range(STEP, HASHES + 1, STEP)]

    def link(rows: list[dict]) -> list[tuple[int, int, int]]:
        # Repeated rows of the table are one node.
        rows = [r for _, r in sorted({r["node"]: r for r in rows}.items())]
        grams = [word_grams(r["text"]) for r in rows]
        values = np.stack([signature(g) for g in grams])
        sizes = np.array(list(map(len, grams)))
        _, numbers = np.unique(np.concatenate(grams), return_inverse=True)
        begin = np.cumsum(sizes) - sizes
        copies, side = np.array([r["copies"] for r in rows]), np.array([r["side"] for r in rows])
        across = rows[0]["low"] != rows[0]["high"]  # two blocks, of which one may be empty: only pairs between them are new
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        marked = np.zeros(numbers.max() + 1, bool)
        for a in range(len(rows) - 1):
            others = np.arange(a + 1, len(rows))
            if across:
                others = others[side[others] != side[a]]
            agree = np.zeros(len(others), np.int64)
            for n, least in needed:
                agree += (values[others, n - STEP:n] == values[a, n - STEP:n]).sum(axis=1)
                others, agree = others[agree >= least], agree[agree >= least]
            if not len(others):
                continue
            own = numbers[begin[a]:begin[a] + sizes[a]]
            marked[own] = True
            common = np.add.reduceat(marked[numbers], begin, dtype=np.int64)[others]
            marked[own] = False
            similar = others[common >= threshold * (sizes[a] + sizes[others] - common) - 1e-9]
            if len(similar):
                links[a] += copies[similar].sum()
                links[similar] += copies[a]
                joined = np.unique(root[np.append(similar, a)])
                root[np.isin(root, joined)] = joined[0]
        return [(rows[i]["node"], rows[root[i]]["node"], int(links[i])) for i in np.flatnonzero(links)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[dict]) -> pa.RecordBatch:
            found = link(rows) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)],
                                              names=["node", "root", "links"])
        group: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if group and any(row[k] != group[0][k] for k in ("root", "low", "high")):
                    yield result(group)
                    group = []
                group.append(row)
        if group:
            yield result(group)
    return compare


def connected(edges: DataFrame) -> DataFrame:
    """Smallest node that each node hangs together with: (a, b) -> (node, root).

    Every round ties the neighbours of each node to the smallest of them, alternately those
    with larger and those with smaller numbers, until each component is a star.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
                 .select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).filter("a != b").distinct())
        edges = stored(small, "links")


def similar_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """The group of near copies of each document: doc_id, class_id, n_links.

    Documents are linked when their sets of five-word runs have a Jaccard similarity of
    ``threshold`` or more; ``n_links`` counts a document's links.  Linked documents hang
    together, and the smallest doc_id among them names the class.  ``docs`` needs doc_id and
    text; other columns are left out.  A text of one to four words is one run.  A text
    without words has no links.  Repeated rows are linked to each other; a null id is the
    largest, and comes back as null.
    """
    return _classes(docs, threshold, tolerance).select(
        F.nullif("id.id", F.lit(NO_ID)).alias("doc_id"), F.nullif("class.id", F.lit(NO_ID)).alias("class_id"), "n_links")


def one_of_each_group(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    All columns are returned.  A null id is the largest.  Rows equal in id and text are one
    document, of which any row stays; documents without words each stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    first = (_classes(docs, threshold, tolerance).filter("id = class")
             .groupBy("id.id", "id.version").agg(F.count(F.lit(1)).alias("times")))
    kept = docs.select(_number(F.col("doc_id")), F.xxhash64("text").alias("version"), row).join(first, ["id", "version"])
    # Only repeated rows, mostly few, are gathered once more.
    again = kept.filter("times > 1").groupBy("id", "version").agg(F.first("row").alias("row"))
    return kept.filter("times = 1").select("row").union(again.select("row")).select("row.*")


def _number(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(NO_ID)).alias("id")


def _classes(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """id, class and n_links of each row; an id is the doc_id with a hash of the text."""
    texts = docs.select(_number(F.col("doc_id")), "text")
    signed = stored(texts.withColumn("id", F.struct("id", F.xxhash64("text").alias("version")))
                    .mapInArrow(_sign, "id struct<id:bigint,version:bigint>, digest binary, grams bigint, bands array<bigint>"),
                    "signatures")
    # A node for each set of n-grams; documents with the same set have the same bands.
    nodes = stored(signed.filter(F.col("digest").isNotNull()).groupBy("digest")
                   .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("grams").alias("grams"),
                        F.any_value("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "gram_sets")
    met = nodes.select("node", F.explode("bands").alias("band"))
    hubs = met.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = connected(met.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # A group too large to compare at once is split into blocks, and every two blocks meet.
    near = (near.union(near.select("root", "root").distinct())
            .join(nodes.select("node", "first.*", "copies", "grams"), "node"))
    needed = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("grams") / BLOCK_GRAMS)
    blocks = near.groupBy("root").agg(F.ceil(needed).cast("int").alias("blocks"))
    placed = (near.join(blocks, "root")
              .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    pairs = (texts.withColumn("version", F.xxhash64("text")).join(placed, ["id", "version"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                     "side", "node", "copies", "text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(pairs.repartition(partitions, "root", "low", "high").sortWithinPartitions("root", "low", "high")
                   .mapInArrow(_links(threshold, tolerance), "node bigint, root bigint, links bigint"), "similar")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = stored(nodes.select("digest", "node", "first", "copies")
                   .join(links, "node", "left")
                   .join(connected(found.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left")
                   .select("digest", "first", F.coalesce("root", "node").alias("root"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "classes")
    names = named.groupBy("root").agg(F.min("first").alias("class"))
    return (signed.select("id", "digest").join(named.join(names, "root").select("digest", "class", "links"), "digest", "left")
            .select("id", F.coalesce("class", "id").alias("class"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))
