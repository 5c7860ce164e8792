"""Nearest vectors by inner product with forests of hash prefixes.

Each tree gives every vector a long string of bits, one for each of its random planes, and
keeps the strings sorted.  A query descends in each tree to the vectors with the longest
prefix in common, then ascends in all trees together, one bit at a time, until the prefix
ranges hold enough candidates.  Candidates are ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 24


class Forest:
    """Sorted hash strings of a block of vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS), np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings as numbers, one row for each tree."""
        above = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return (above @ (1 << np.arange(BITS)[::-1])).T

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Prefix range of each tree (rows) for each query, from the longest common prefix
        length at which all trees together hold ``wanted`` entries."""
        strings = self.strings(queries)
        low, high = np.zeros(strings.shape, np.int64), np.full(strings.shape, self.sorted.shape[1])
        waiting = np.arange(len(queries))
        for free in range(BITS + 1):
            first = strings[:, waiting] >> free << free
            lo, hi = (np.stack([np.searchsorted(s, f) for s, f in zip(self.sorted, edge)])
                      for edge in (first, first + (1 << free)))
            enough = (hi - lo).sum(axis=0) >= wanted
            low[:, waiting[enough]], high[:, waiting[enough]] = lo[:, enough], hi[:, enough]
            waiting = waiting[~enough]
            if not len(waiting):
                break
        return low, high


def search_block(k: int, trees: int, share: float, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Search of one block of candidates for one block of queries."""
    def search(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = block["asks"].to_numpy()
        queries, query_ids = vectors[asks], ids[asks]
        vectors, ids = vectors[~asks], ids[~asks]
        found: list[tuple] = []
        if len(ids) and len(queries):
            # Equal vectors are one entry of the forest; only their k + 1 smallest ids can be
            # among the k nearest of another row.
            order = np.argsort(ids, kind="stable")
            vectors, ids = vectors[order], ids[order]
            _, entry = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
            order = np.argsort(entry, kind="stable")
            begin = np.flatnonzero(np.diff(entry[order], prepend=-1))
            place = np.arange(len(order)) - np.repeat(begin, np.diff(begin, append=len(order)))
            order = order[place <= k]
            vectors, ids, entry = vectors[order], ids[order], entry[order]
            distinct = np.unique(entry, return_index=True)[1]
            # One more component makes all lengths equal, so that the smallest angle to a query
            # is the largest inner product.
            length = (vectors[distinct] ** 2).sum(axis=1)
            level = np.sqrt(length.max() - length)[:, None]
            rough, size = vectors.astype(np.float32), np.abs(vectors).sum(axis=1).max()
            forest = Forest(np.hstack([vectors[distinct], level]).astype(np.float32), trees, seed)
            low, high = forest.ranges(np.pad(queries, ((0, 0), (0, 1))).astype(np.float32),
                                      int(np.ceil(share * len(distinct))))
            for q, (query, own) in enumerate(zip(queries, query_ids)):
                seen = np.zeros(len(distinct), bool)
                for order, lo, hi in zip(forest.order, low[:, q], high[:, q]):
                    seen[order[lo:hi]] = True
                near = np.flatnonzero(seen[entry] & (ids != own))
                # Single precision is enough to leave out what can't be among the k nearest.
                about = rough[near] @ query.astype(np.float32)
                if len(near) > k:
                    slack = 1e-5 * size * np.abs(query).max()
                    near = near[about >= np.partition(about, -k)[-k] - slack]
                score = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), own), ids[near[best]], score[best]))
        columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def nearest(vectors: DataFrame, asks: Column, k: int = 20, trees: int = 32, share: float = 1.1,
            block: int = 20_000, query_block: int = 5_000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest found for each row where ``asks`` holds: query_id, rank, vec_id, score.

    ``vectors`` needs vec_id and embedding; other columns are left out.  Candidates are all
    rows but those with the query's id, of the same length.  Rows without id, and vectors
    that are null, zero or hold null, NaN or infinity, take no part.  Ties go to the smaller
    vec_id.  Ascending ends when the trees' ranges hold ``share`` times as many entries as
    the block has vectors: vectors without any structure need a large share for a high
    recall, clustered ones a small share.  Queries meet the candidates in pairs of blocks of
    bounded size, whatever their number.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
              .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                      F.coalesce(asks, F.lit(False)).alias("asks"), F.size("embedding").alias("length")))
    rows, queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-rows // block) or 1, -(-queries // query_block) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.withColumn("asks", F.lit(False)).withColumn("b", part(blocks)).withColumn("q", every(query_blocks))
    searching = usable.filter("asks").withColumn("q", part(query_blocks)).withColumn("b", every(blocks))
    found = (candidates.unionByName(searching).groupBy("length", "b", "q")
             .applyInArrow(search_block(k, trees, share, seed), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
