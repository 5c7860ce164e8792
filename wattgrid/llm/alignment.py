"""Which tokens of two vocabularies stand for the same text.

Both vocabularies split the same bytes.  Where tokens of both end at the same byte, the text can
be cut.  The cuts are found by divide and conquer: a shared end near the middle of an interval
is looked up by bisection, then both halves are searched in the same way; an interval without
one is a group, whose tokens of either vocabulary are linked to one another.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattgrid.llm.common import stored

# No token of either vocabulary reaches from a character that is no white space into a space or
# line break after it, so what lies between such places is encoded on its own.
PART = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*$)?|\s+")
SPACE = "▁"
# Characters of text that a Python worker remembers before starting afresh, and that it aligns
# at once.
REMEMBERED_CHARS = 3_000_000
CHARS_AT_ONCE = 200_000
ID_BITS = 20  # of a token's id within a pair
# A pair of tokens that holds more than this share of all links goes to every executor; there
# can't be more of them than its inverse.
COMMON = 1 / (1 << 18)


class Tokens:
    """Both vocabularies: ids of a part of text, and the bytes that each id stands for."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte = {chr(c): b for c, b in chain(zip(printable, printable), zip(range(256, 512), rest))}
        size = max(self.a.get_vocab().values()) + 1
        self.a_bytes = [b""] * size
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte[c] for c in token) if set(token) <= byte.keys() else token.encode()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id(SPACE)
        self.width = [np.array(list(map(len, v)), np.int64) for v in (self.a_bytes, self.b_bytes)]
        self.forget()

    def forget(self) -> None:
        """Parts by number; the ids of all parts side by side, with each one's place in them."""
        self.number: dict[str, int] = {}
        self.chars = 0
        self.spelled = np.zeros(0, bool)
        self.ids, self.begin, self.size = ([np.zeros(0, np.int64)] * 2 for _ in range(3))

    def learn(self, parts: list[str]) -> None:
        """Encode new parts by both vocabularies, and see whether the tokens' bytes are the text's."""
        encoded = self.a.encode_batch(parts, add_special_tokens=False)
        # The library writes a space before each text, as most parts begin with one.
        spaced = self.b.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        pieces = [[self.space] if p == " " else ids if p[0] == " " else ids[1:] for p, ids in zip(parts, spaced)]
        lengths = np.array([len(p.encode()) for p in parts])
        text = np.frombuffer("".join(parts).encode(), np.uint8)
        spelled = np.ones(len(parts), bool)
        for side, rows, table in ((0, [e.ids for e in encoded], self.a_bytes), (1, pieces, self.b_bytes)):
            size = np.fromiter(map(len, rows), np.int64, len(rows))
            ids = np.fromiter(chain.from_iterable(rows), np.int64, int(size.sum()))
            part = np.repeat(np.arange(len(parts)), size)
            fits = np.bincount(part, self.width[side][ids], len(parts)) == lengths
            written = np.frombuffer(b"".join(map(table.__getitem__, ids[fits[part]].tolist())), np.uint8)
            of_part = np.repeat(np.arange(len(parts)), lengths)
            of_part, expected = of_part[fits[of_part]], text[fits[of_part]]
            fits[of_part[written != expected]] = False
            spelled &= fits
            self.begin[side] = np.concatenate([self.begin[side], len(self.ids[side]) + starts(size)])
            self.size[side] = np.concatenate([self.size[side], size])
            self.ids[side] = np.concatenate([self.ids[side], ids])
        self.spelled = np.concatenate([self.spelled, spelled])
        self.number.update(zip(parts, range(len(self.number), len(self.number) + len(parts))))
        self.chars += len(text)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By both vocabularies: the ids of all texts, with a space before each, and their number
        in each text.  Texts whose tokens don't spell them have none."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        rows = [PART.findall(" " + text) if text else [] for text in texts]
        if new := set(chain.from_iterable(rows)).difference(self.number):
            self.learn(sorted(new))
        part = np.fromiter(map(self.number.__getitem__, chain.from_iterable(rows)), np.int64)
        row = np.repeat(np.arange(len(texts)), list(map(len, rows)))
        whole = np.ones(len(texts), bool)
        whole[row[~self.spelled[part]]] = False
        part, row = part[whole[row]], row[whole[row]]
        out = []
        for ids, begin, size in zip(self.ids, self.begin, self.size):
            n = size[part]
            at = np.repeat(begin[part] - starts(n), n) + np.arange(n.sum())
            out.append((ids[at], np.bincount(row, n, len(texts)).astype(np.int64)))
        return out


def nearest_shared(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval, the place in ``a`` from ``low`` up to ``high`` nearest to its middle
    whose value is in ``b`` too; -1 without one."""
    found, middle, todo = np.full(len(low), -1), (low + high) // 2, np.arange(len(low))
    for away in range(8):
        for at in (middle[todo] + away, middle[todo] - away - 1):
            open_ones = (at >= low[todo]) & (at < high[todo]) & (found[todo] < 0)
            i, at = todo[open_ones], at[open_ones]
            hit = b[np.searchsorted(b, a[at])] == a[at]
            found[i[hit]] = at[hit]
        todo = todo[(found[todo] < 0) & ((middle[todo] + away + 1 < high[todo]) | (middle[todo] - away - 1 > low[todo]))]
        if not len(todo):
            return found
    for i in todo:  # long stretches without a shared end near the middle are rare
        ends = a[low[i]:high[i]]
        shared = np.flatnonzero(b[np.searchsorted(b, ends)] == ends) + low[i]
        if len(shared):
            found[i] = shared[np.argmin(np.abs(shared - middle[i]))]
    return found


def shared_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all values that are in ``b`` too.  Both are rising; ``last`` are places
    known to be shared, the last place among them."""
    cuts, low, high = [last], np.concatenate([[0], last + 1])[:-1], last
    while len(low):
        cut = nearest_shared(a, b, low, high)
        found = cut >= 0
        low, high, cut = low[found], high[found], cut[found]
        cuts.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        longer = high > low
        low, high = low[longer], high[longer]
    return np.sort(np.concatenate(cuts))


def starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def groups_of(last: np.ndarray, n: int) -> np.ndarray:
    """Number of the group of each of ``n`` tokens, given the last token of each group."""
    after = np.zeros(n + 1, np.int64)
    after[last + 1] = 1
    return np.cumsum(after[:n])


def align_texts(texts: list[str], tokens: Tokens, names: np.ndarray) -> dict[str, pa.Array]:
    """Groups of linked tokens of each text, written out, and its distinct pairs with their number."""
    (a, n_a), (b, n_b) = tokens.encode(texts)
    a_end, b_end = np.cumsum(tokens.width[0][a]), np.cumsum(tokens.width[1][b])
    cuts = shared_ends(a_end, b_end, np.cumsum(n_a)[n_a > 0] - 1)
    a_group, b_group = groups_of(cuts, len(a)), groups_of(np.searchsorted(b_end, a_end[cuts]), len(b))
    text = np.searchsorted(np.cumsum(n_a), cuts, side="right")  # of each group
    n_groups = np.bincount(text, minlength=len(texts))

    # Within a group, a token that repeats is linked once and counted.
    (a_key, a_times), (b_key, b_times) = (
        np.unique(group << ID_BITS | ids, return_counts=True) for group, ids in ((a_group, a), (b_group, b)))
    width = np.bincount(b_key >> ID_BITS, minlength=len(cuts))
    each = width[a_key >> ID_BITS]
    left = np.repeat(np.arange(len(a_key)), each)
    right = np.repeat(starts(width)[a_key >> ID_BITS] - starts(each), each) + np.arange(len(left))
    low = (1 << ID_BITS) - 1
    pair = (a_key[left] & low) << ID_BITS | b_key[right] & low
    order = np.lexsort((pair, text[a_key[left] >> ID_BITS]))
    of_text, pair, times = text[a_key[left] >> ID_BITS][order], pair[order], (a_times[left] * b_times[right])[order]
    first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(of_text, prepend=-1) != 0))
    links = pa.StructArray.from_arrays(
        [pa.array(pair[first]), pa.array(np.add.reduceat(times, first) if len(first) else times)], names=["pair", "times"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of_text[first], minlength=len(texts)))])

    # Ids in reading order, group by group: those of a, "|", those of b, ";".
    written = np.zeros(len(a) + len(b), np.int64)
    per_a, per_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
    written[np.arange(len(a)) + starts(per_b)[a_group]] = 3 * a + (np.diff(a_group, append=-1) != 0)
    written[np.arange(len(b)) + np.cumsum(per_a)[b_group]] = 3 * b + 2 * (np.diff(b_group, append=-1) != 0)
    stops = np.cumsum(n_a + n_b).tolist()
    words = names[written].tolist()
    groups = ["".join(words[i:j])[:-1] for i, j in zip([0, *stops], stops)]
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)}


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``count_sum`` and ``n_best`` in place of ``links``.

    The count of a pair of ids is the number of rows that link it.  ``count_sum`` adds up the
    counts of a row's links; ``n_best`` are its links whose count is the highest that their first
    id has with any other.  Rows without links have zeros.
    """
    zero = F.lit(0).cast("bigint")
    n_links = F.coalesce(F.aggregate("links.times", zero, lambda total, n: total + n), zero)
    rows = stored(aligned.withColumns({"_row": F.monotonically_increasing_id(), "n_links": n_links}), "aligned_tokens")
    counts = stored(rows.select(F.explode("links.pair").alias("pair")).groupBy("pair").count(), "linked_pairs")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("count").alias("highest"))
    judged = (counts.join(F.broadcast(highest), F.shiftright("pair", ID_BITS) == F.col("a"))
              .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    least = (counts.agg(F.sum("count")).first()[0] or 0) * COMMON
    common, rare = judged.filter(F.col("count") > least), judged.filter(F.col("count") <= least)
    links = rows.select("_row", F.inline("links"))

    def summed(counted: DataFrame) -> DataFrame:
        best = F.when(F.col("best"), F.col("times")).otherwise(0)
        return counted.groupBy("_row").agg(F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(best).alias("n_best"))

    # Most links hold a common pair, and need no shuffle.
    others = links.join(F.broadcast(common.select("pair")), "pair", "left_anti")
    sums = (summed(links.join(F.broadcast(common), "pair")).unionByName(summed(others.join(rare, "pair")))
            .groupBy("_row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["count_sum", "n_best"])


def align_documents(docs: DataFrame, byte_vocabulary_file: str, piece_model_file: str) -> DataFrame:
    """Aligned tokens of every document: doc_id, n_a, n_b, n_groups, groups, links.

    ``n_a`` and ``n_b`` are the tokens of each vocabulary.  ``groups`` lists the ids between
    shared ends as ``a1,a2|b1;a3|b2``; ``links`` has the linked pairs of ids with their number.

    ``docs`` needs doc_id and text; other columns are left out.  Each text is encoded with a
    space before it.  Null and empty texts, and those whose tokens do not spell the text (it
    holds the character that stands for a space, for one), have no tokens, no groups and no
    links.  Repeated rows are aligned each; texts of any length are taken whole.
    """
    with open(byte_vocabulary_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        byte_vocabulary, piece_model = a.read(), b.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core; threads take memory
        tokens = Tokens(byte_vocabulary, piece_model)
        size = max(len(tokens.a_bytes), len(tokens.b_bytes))
        names = np.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], object)
        for batch in batches:
            ids, texts, first, chars = batch.column("doc_id"), [], 0, 0
            for i, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars > CHARS_AT_ONCE or i == len(ids):
                    columns = align_texts(texts, tokens, names)
                    yield pa.record_batch({"doc_id": ids[first:i], **columns})
                    texts, first, chars = [], i, 0

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {doc_id}, n_a bigint, n_b bigint, n_groups bigint, groups string, "
                 "links array<struct<pair: bigint, times: bigint>>")
