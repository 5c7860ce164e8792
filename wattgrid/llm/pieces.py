"""SentencePiece encoding by sampling from the piece lattice, and lossless decoding.

A text is cut where no piece can cross.  For each cut-out part, forward filtering sums the
weights of all ways to reach each character; backward sampling then walks from the end to
the start, choosing the last piece by its share.  The choices depend only on the row's key,
so the same row always gets the same segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces are spaces, or characters after optional spaces.
PART = re.compile(r" *[^ \n]+| +|\n")
SPACE = "▁"
SPELLED = 1e-5  # weight of a character without a piece, which is spelled in bytes
# Lattice edges remembered per Python worker before starting afresh, and characters of
# text sampled at once.
REMEMBERED_EDGES = 4_000_000
CHARS_AT_ONCE = 500_000
ROWS_AT_ONCE = 200  # rows decoded at once


class Pieces:
    """The vocabulary: ids by text, sampling weights, and the bytes of each id.

    A vocabulary of merges has ranks in place of scores; a piece's weight falls with either.
    """

    def __init__(self, model: bytes):
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.weights: list[float] = []
        self.bytes: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(spm.get_piece_size()):
            piece, score = spm.id_to_piece(i), spm.get_score(i)
            self.weights.append(1 / (2 + min(abs(score), 1e9)))
            if spm.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i):
                self.bytes.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                if not PART.fullmatch(text):
                    raise ValueError(f"piece {piece!r} crosses a word boundary")
                self.ids[text] = i
                self.bytes.append(text.encode())
        # All beginnings of pieces as a tree: (state, character) -> state, and the piece there.
        states = {"": 0}
        for text in self.ids:
            for end in range(1, len(text) + 1):
                states.setdefault(text[:end], len(states))
        steps = np.array(sorted((states[t[:-1]] << 21 | ord(t[-1]), n) for t, n in states.items() if t), np.int64)
        self.step, self.leads_to = steps.reshape(-1, 2).T.copy()
        self.piece_at = np.array([self.ids.get(t, -1) for t in states], np.int64)
        self.weight = np.array(self.weights)
        self.joined = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.width = np.array(list(map(len, self.bytes)))
        self.begin = np.cumsum(self.width) - self.width

    def decode(self, rows: pa.ListArray) -> list[str | None]:
        """The texts that were encoded to ``rows``."""
        ids, offsets = rows.values.to_numpy(), rows.offsets.to_numpy()
        ids, offsets = ids[offsets[0]:offsets[-1]], offsets - offsets[0]
        width = self.width[ids]
        stop = np.concatenate([[0], np.cumsum(width)])
        # Where each byte of the output lies in the joined pieces.
        spot = np.arange(stop[-1]) + np.repeat(self.begin[ids] - stop[:-1], width)
        text, cuts = self.joined[spot].tobytes(), stop[offsets].tolist()
        # The first byte is the space that every text is encoded with.
        return [text[a + 1:b].decode() if known else None
                for a, b, known in zip(cuts, cuts[1:], rows.is_valid().to_pylist())]


class Lattices(dict):
    """End node of the lattice of each part met so far.

    A node's edges are the pieces that can end there.  They lie side by side in flat arrays:
    ``share`` is the chance of the edge or one before it, ``source`` the node it comes from.
    Node 0 is every part's start; ``edges`` has each node's first edge.
    """

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.columns = {"share": np.zeros(0, np.float32), "source": np.zeros(0, np.int32),
                        "piece": np.zeros(0, np.int32), "edges": np.zeros(1, np.int32)}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.filled = {"share": 0, "source": 0, "piece": 0, "edges": 1}

    def add(self, parts: list[str]) -> None:
        """Forward filtering of new parts, all at once: sum the weights of all ways to each
        character."""
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        stop = np.cumsum(lengths)
        begin = np.repeat(stop - lengths, lengths)
        begins, ends, ids = self._edges(chars, np.repeat(stop, lengths))
        order = np.argsort(ends, kind="stable")
        begins, ends, ids = begins[order], ends[order], ids[order]
        depth = ends - begin[ends - 1]
        source = np.where(begins == begin[begins], 0, begins)  # node: characters before it
        # Logarithms, as the weights of a long part's segmentations are too small for a double.
        weight = np.log(np.where(ids < 0, SPELLED, self.pieces.weight[ids]))
        ways, share = np.zeros(len(chars) + 1), np.zeros(len(ids))
        by_depth = np.argsort(depth, kind="stable")
        for edges in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            way, node = ways[source[edges]] + weight[edges], ends[edges]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            each = np.diff(first, append=len(node))
            most = np.maximum.reduceat(way, first)
            way = np.exp(way - np.repeat(most, each))
            total = np.add.reduceat(way, first)
            ways[node[first]] = most + np.log(total)
            share[edges] = way / np.repeat(total, each)
        first = np.flatnonzero(np.diff(ends, prepend=-1))
        summed = np.cumsum(share)
        before = np.repeat(summed[first] - share[first], np.diff(first, append=len(ends)))
        share = summed - before
        share[np.append(first[1:], len(share)) - 1] = 2.0  # a node's last edge takes what is left
        nodes, edges = self.filled["edges"] - 1, self.filled["share"]
        self._append(share=share, source=np.where(source > 0, source + nodes, 0), piece=ids, edges=first + edges)
        self.update(zip(parts, (stop + nodes).tolist()))

    def _edges(self, chars: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and id of every piece in the characters; -code point where none fits."""
        tree, found = self.pieces, []
        at, state, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        while len(at):
            key = state << 21 | chars[at + length]
            spot = np.minimum(np.searchsorted(tree.step, key), len(tree.step) - 1)
            hit = tree.step[spot] == key
            state = np.where(hit, tree.leads_to[spot], 0)
            piece = tree.piece_at[state]
            length += 1
            if length == 1:
                alone = np.flatnonzero(piece < 0)
                found.append((alone, alone + 1, -chars[alone]))
            whole = np.flatnonzero(piece >= 0)
            found.append((at[whole], at[whole] + length, piece[whole]))
            longer = np.flatnonzero(hit & (at + length < stop[at]))
            at, state = at[longer], state[longer]
        return tuple(map(np.concatenate, zip(*found)))

    def _append(self, **new: np.ndarray) -> None:
        for name, values in new.items():
            old, used = self.columns[name], self.filled[name]
            if used + len(values) > len(old):
                old = self.columns[name] = np.concatenate([old[:used], np.zeros(used + 2 * len(values), old.dtype)])
            old[used:used + len(values)] = values
            self.filled[name] += len(values)

    def sample(self, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling: pieces of each part in order, and their number."""
        share, source, piece, edges = self.columns.values()
        steps, open_parts, at = [], np.arange(len(ends)), ends
        while len(open_parts):
            chance = ((mixed(seeds + np.uint64(len(steps))) >> np.uint64(41)) / 2.0 ** 23).astype(np.float32)
            edge = edges[at]
            later = np.flatnonzero(share[edge] <= chance)
            while len(later):
                edge[later] += 1
                later = later[share[edge[later]] <= chance[later]]
            steps.append((open_parts, piece[edge]))
            at = source[edge]
            goes_on = np.flatnonzero(at)
            open_parts, at, seeds = open_parts[goes_on], at[goes_on], seeds[goes_on]
        number = np.zeros(len(ends), np.int64)
        for parts, _ in steps:
            number[parts] += 1
        last = np.cumsum(number) - 1
        out = np.zeros(int(number.sum()), np.int64)
        for back, (parts, pieces) in enumerate(steps):
            out[last[parts] - back] = pieces
        return out, number


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from consecutive ones."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spell(ids: np.ndarray, number: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters without a piece (negative code points) as one id for each UTF-8 byte."""
    spelled = np.flatnonzero(ids < 0)
    if not len(spelled):
        return ids, number
    letters = [chr(-c).encode() for c in ids[spelled]]
    width = np.ones(len(ids), np.int64)
    width[spelled] = list(map(len, letters))
    part = np.repeat(np.arange(len(number)), number)
    out = np.repeat(ids, width)
    out[out < 0] = byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
    return out, np.bincount(part, width, len(number)).astype(np.int64)


def encode_texts(texts: list[str], seeds: np.ndarray, lattices: Lattices) -> pa.ListArray:
    """Piece ids of each text; ``seeds`` are the rows' keys as unsigned numbers."""
    parts = [PART.findall(" " + t) if t else [] for t in texts]
    if lattices.filled["share"] > REMEMBERED_EDGES:
        lattices.forget()
    if new := list(set(chain.from_iterable(parts)).difference(lattices)):
        lattices.add(sorted(new))
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.fromiter(map(lattices.__getitem__, chain.from_iterable(parts)), np.int64, int(lengths.sum()))
    place = np.arange(len(ends)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    start = mixed(np.repeat(mixed(seeds), lengths) + place.astype(np.uint64))
    ids, number = spell(*lattices.sample(ends, start), lattices.pieces.byte_ids)
    offsets = np.concatenate([[0], np.cumsum(number)])[np.concatenate([[0], np.cumsum(lengths)])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column, key: Column, model: bytes) -> Column:
    """Struct of a text's piece ids, sampled by ``key``, and whether decoding them gives the
    text again.  A null or empty text has no pieces."""

    @F.arrow_udf("struct<pieces: array<int>, lossless: boolean>")
    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = Pieces(model)
        lattices = Lattices(pieces)
        for texts, keys in batches:
            seeds, done, same = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), [], []
            rows: list[str] = []
            size = 0
            for i, t in enumerate(texts):
                rows.append(t.as_py() or "")
                size += len(rows[-1])
                if size > CHARS_AT_ONCE or i + 1 == len(texts):
                    done.append(encode_texts(rows, seeds[i + 1 - len(rows):i + 1], lattices))
                    same += [a == b for a, b in zip(rows, pieces.decode(done[-1]))]
                    rows, size = [], 0
            ids = pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], names=["pieces", "lossless"])

    return encoded(text, F.xxhash64(key))


def decode(ids: Column, model: bytes) -> Column:
    """The texts that ``encode`` was given; null texts come back empty."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(model)
        for rows in batches:
            # Long texts take ten times their size while they are put together.
            done = [pieces.decode(rows.slice(i, ROWS_AT_ONCE)) for i in range(0, len(rows), ROWS_AT_ONCE)]
            yield pa.array(chain.from_iterable(done), pa.string())

    return text(ids)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Sampled pieces of every document: doc_id, pieces, n_pieces, lossless.

    ``docs`` needs doc_id and text; other columns are left out.  ``lossless`` tells whether
    decoding the pieces gave the text again.  Null texts count as empty; rows with the same
    id and text get the same pieces.  Long texts are encoded whole, also where they have no
    spaces; no rows give no result.
    """
    return (docs.select("doc_id", encode(F.col("text"), F.col("doc_id"), read_model(model_file)).alias("e"))
            .select("doc_id", "e.pieces", F.size("e.pieces").alias("n_pieces"), "e.lossless"))
