"""Removal of word passages that an earlier document holds, by suffix trees around repeated anchors.

The suffixes aren't split by their prefixes, as then every word of every text would be sent
on with the words of a window.  Only texts around anchors that repeat are gathered, by anchor (see
``repeats``); equal windows have equal anchors, so no repeat is lost.  The suffix trees of the
gathered pieces are grown from the root, word by word, following only nodes with two suffixes
or more.  The nodes as deep as a window is long are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm import repeats


def grow_tree(suffixes: np.ndarray, words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``depth`` words with another, and their tree nodes."""
    node = np.zeros(len(suffixes), np.int64)
    width = np.int64(words.max()) + 1 if len(words) else 1
    for level in range(depth):
        _, node, size = np.unique(node * width + words[suffixes + level], return_inverse=True, return_counts=True)
        inner = size[node] > 1
        suffixes, node = suffixes[inner], node[inner]
    return suffixes, node


def resolve_passages(window: int):
    """Spans of the pieces' windows that a document with a smaller id holds too."""
    def resolve(pieces: list[tuple]) -> list[tuple]:
        numbers: dict[bytes, int] = {}
        split = [p[5].split() for p in pieces]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        words = np.array([numbers.setdefault(w, len(numbers)) for s in split for w in s], np.int64)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        base = np.cumsum(lengths) - lengths
        left = np.repeat(base + lengths, lengths) - np.arange(len(words))
        suffixes, node = grow_tree(np.flatnonzero(left >= window), words, window)
        if not len(suffixes):
            return []
        owner = np.array([p[1] for p in pieces], np.int64)[piece[suffixes]]
        smallest = np.full(node.max() + 1, repeats.NO_ID)
        np.minimum.at(smallest, node, owner)
        return runs(np.sort(suffixes[owner > smallest[node]]), piece, base, pieces, window)
    return resolve


def runs(windows: np.ndarray, piece: np.ndarray, base: np.ndarray, pieces: list[tuple], window: int) -> list[tuple]:
    """Spans (id, version, start, stop) that neighbouring windows of a piece cover."""
    if not len(windows):
        return []
    new = np.append(True, (np.diff(windows) > 1) | (np.diff(piece[windows]) > 0))
    first, last = windows[new], windows[np.append(new[1:], True)]
    return [(pieces[p][1], pieces[p][2], pieces[p][3] + a, pieces[p][3] + b + window) for p, a, b in
            zip(piece[first].tolist(), (first - base[piece[first]]).tolist(), (last - base[piece[first]]).tolist())]


def remove_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Each document without the passages of ``window`` words or more that a document with a
    smaller id holds: doc_id, n_words, n_removed, kept_sha256, kept.

    ``docs`` needs doc_id and text; other columns are left out.  ``kept`` has the kept words
    joined by single spaces.  A null text has no words, a null id is the largest, and rows
    with the same id don't take anything from each other.
    """
    units = repeats.word_units(window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
                words = text.as_py().encode().split()
                gone = repeats.covered(starts.as_py(), stops.as_py(), len(words))
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return (repeats.with_spans(docs, units, resolve_passages(window), own_id_repeats=False)
            .mapInArrow(clean, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string"))
