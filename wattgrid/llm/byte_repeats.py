"""Removal of long byte strings that occur earlier, by suffix sorting with bucket pointers.

Suffixes start in buckets of equal first bytes.  A bucket is refined by sorting its suffixes
on the buckets of the suffixes some bytes later, which themselves have been refined, so that
the compared length doubles each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattgrid.llm import repeats
from wattgrid.llm.passages import runs

FIRST = 8  # bytes of the first buckets, as one number


def equal_strings(data: bytes, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``length`` (8 or more) bytes occur elsewhere too, and their buckets.

    ``left``: bytes from each position to the end of its text.
    """
    active = np.flatnonzero(left >= FIRST)
    values = np.ndarray(max(len(data) - FIRST + 1, 0), "<u8", data, strides=(1,))[active]
    bucket = np.full(len(data), -1)
    known, fresh = 0, 0
    while True:
        _, values, size = np.unique(values, return_inverse=True, return_counts=True)
        # New numbers each time: a suffix alone in its bucket keeps the one it has.
        bucket[active] = values + fresh
        fresh += len(size)
        active = active[size[values] > 1]
        known = known or FIRST
        if known == length or not len(active):
            return active, bucket[active]
        step = min(known, length - known)
        active = active[left[active] >= known + step]
        values = bucket[active] * np.int64(fresh) + bucket[active + step]
        known += step


def resolve_strings(length: int):
    """Spans of the pieces that are covered by strings which also start earlier."""
    def resolve(pieces: list[tuple]) -> list[tuple]:
        lengths = np.fromiter((len(p[5]) for p in pieces), np.int64, len(pieces))
        piece = np.repeat(np.arange(len(pieces)), lengths)
        base = np.cumsum(lengths) - lengths
        left = np.repeat(base + lengths, lengths) - np.arange(len(piece))
        at, bucket = equal_strings(b"".join(p[5] for p in pieces), left, length)
        if not len(at):
            return []
        # Pieces come in order of id, text and start, but those of one text may overlap.
        text = np.cumsum([i == 0 or p[1:3] != pieces[i - 1][1:3] for i, p in enumerate(pieces)])[piece[at]]
        start = np.array([p[3] for p in pieces])[piece[at]] + at - base[piece[at]]
        order = np.lexsort((start, text, bucket))
        first = np.append(True, np.diff(bucket[order]) > 0)
        earliest = order[np.flatnonzero(first)][np.cumsum(first) - 1]
        again = (text[order] != text[earliest]) | (start[order] != start[earliest])
        return runs(np.sort(at[order[again]]), piece, base, pieces, length)
    return resolve


def remove_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document's UTF-8 bytes without those in strings of ``length`` bytes that also start
    earlier: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    ``docs`` needs doc_id and text; other columns are left out.  Earlier is a smaller id, or
    an earlier place in the same document.  A null text is empty, a null id is the largest,
    and rows equal in id and text are one document, each returned.
    """
    units = repeats.byte_units(length)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
                data = text.as_py().encode()
                gone = repeats.covered(starts.as_py(), stops.as_py(), len(data))
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (repeats.with_spans(docs, units, resolve_strings(length), own_id_repeats=True)
            .mapInArrow(clean, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                               "kept_sha256 string, kept binary"))
