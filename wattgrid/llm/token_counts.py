"""Token counts of a byte-level byte-pair vocabulary, without producing tokens.

A text is cut into words by the vocabulary's pattern.  Each word starts as one symbol per
byte; the adjacent pair of lowest rank is merged again and again, taken from a heap, with
the symbols in a linked list.  The count is the number of bytes less the merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The vocabulary's own rule for cutting text, with white space by its Unicode property.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Counts kept per Python worker before starting afresh.
REMEMBERED_WORDS = 400_000


class WordLengths(dict):
    """Number of tokens by word, worked out when first asked for."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]], symbols: list[int]):
        super().__init__()
        self.pairs = pairs
        self.symbols = symbols

    def __missing__(self, word: str) -> int:
        length = self[word] = merged_length([self.symbols[b] for b in word.encode()], self.pairs)
        return length


def merged_length(ids: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols left after all merges.  ``pairs``: (left, right) -> (rank, merged symbol)."""
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(*pairs[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in pairs]
    heapq.heapify(heap)
    left_over = n
    while heap:
        _, merged, i, a, b = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j >= n or ids[j] != b:
            continue  # one of the two has been merged since
        ids[i], ids[j] = merged, -1
        after[i] = k = after[j]
        left_over -= 1
        if k < n:
            before[k] = i
            if (p := (merged, ids[k])) in pairs:
                heapq.heappush(heap, (*pairs[p], i, *p))
        if (h := before[i]) >= 0 and (p := (ids[h], merged)) in pairs:
            heapq.heappush(heap, (*pairs[p], h, *p))
    return left_over


def read_vocabulary(content: str) -> tuple[dict, list[int], list[str]]:
    """Pair ranks, the symbol of each byte and the special strings of a tokenizer file."""
    rules = json.loads(content)
    ids = rules["model"]["vocab"]
    pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(rules["model"]["merges"])}
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    letters = [chr(b) if b in set(printable) else chr(next(rest)) for b in range(256)]
    special = [t["content"] for t in rules.get("added_tokens", [])]
    return pairs, [ids[c] for c in letters], special


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """Length in tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Special strings of
    the vocabulary count as one token each where they stand in a text; none are added.  A
    null text counts as empty, and repeated rows are counted each.  The vocabulary file
    (a byte-level tokenizer's JSON, a few MB) is read once and sent to the executors.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, symbols, special = read_vocabulary(shared.value)
        lengths = WordLengths(pairs, symbols)
        cut = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        for texts in batches:
            tokens = []
            for text in texts:
                parts = cut.split(text.as_py() or "")
                tokens.append(len(parts) - 1 + sum(
                    sum(map(lengths.__getitem__, SPLIT.findall(part))) for part in parts))
                if len(lengths) > REMEMBERED_WORDS:
                    lengths.clear()
            yield pa.array(tokens, pa.int64())

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
