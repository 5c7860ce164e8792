"""Encoding and decoding with a byte-pair vocabulary, fragment by fragment.

Two neighbouring bytes that stand together in no entry of the vocabulary can never end up in
one token.  Between them is a certain cut: what lies on either side is encoded on its own and
the tokens are put together again.  Fragments are short and come back often, so most of them
are looked up rather than encoded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

# White space that no vocabulary pattern puts into a word.
RUN = re.compile(r"[^\x20\x09-\x0D]+")
# Characters of text whose tokens a Python worker remembers before starting afresh.
REMEMBERED_CHARS = 8_000_000
TEXTS_AT_ONCE = 200


class Encoder:
    """The rules of a tokenizer file, with the cuts that its vocabulary forces."""

    def __init__(self, content: str):
        rules = json.loads(content)
        model = rules["model"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.library = Tokenizer.from_str(content)
        self.inner = models.BPE(model["vocab"], merges)
        self.final = models.BPE(model["vocab"], merges, end_of_word_suffix=suffix) if suffix else self.inner
        # Which characters (each stands for a byte) may follow one another in a token.  A space
        # marks the end of a word, as no byte is written so.
        entries = [entry.removesuffix(suffix) for entry in model["vocab"]]
        size = max(map(ord, chain.from_iterable(entries))) + 1
        self.joined = np.zeros((size, size), bool)
        self.joined[:, ord(" ")] = True
        for left, right in {pair for entry in entries for pair in zip(entry, entry[1:])}:
            self.joined[ord(left), ord(right)] = True
        self.special = {t["content"]: t["id"] for t in rules.get("added_tokens", [])}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.ascii = {i: self.library.normalizer.normalize_str(chr(i)) for i in range(128)}
        self.runs: dict[str, tuple[int, ...]] = {}
        self.fragments: dict[str, tuple[int, ...]] = {}
        self.chars = 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.chars > REMEMBERED_CHARS:
            self.runs.clear()
            self.fragments.clear()
            self.chars = 0
        rows = [RUN.findall(text) for text in texts]
        self.learn(sorted(set(chain.from_iterable(rows)).difference(self.runs)))
        return [list(chain.from_iterable(map(self.runs.__getitem__, row))) for row in rows]

    def learn(self, runs: list[str]) -> None:
        """Tokens of new runs: special strings are cut out, the rest is encoded in plain parts."""
        parts = list(map(self.cut.split, runs))
        plain = self.encode_plain([p for row in parts for p in row if p not in self.special])
        for run, row in zip(runs, parts):
            self.runs[run] = next(plain) if len(row) == 1 else tuple(chain.from_iterable(
                (self.special[p],) if p in self.special else next(plain) for p in row))
            self.chars += len(run)

    def encode_plain(self, parts: list[str]) -> Iterator[tuple[int, ...]]:
        """Tokens of each part, which holds no special string."""
        parts = [p.translate(self.ascii) if p.isascii() else self.library.normalizer.normalize_str(p) for p in parts]
        words = self.library.pre_tokenizer.pre_tokenize_str("\n".join(parts))
        stops = np.cumsum([len(p) + 1 for p in parts])
        begins = np.array([begin for _, (begin, _) in words], np.int64)
        fragments, ends = self.fragments_of([word for word, _ in words])
        ids = [self.fragments.get(f) or self.encode_fragment(f) for f in fragments]
        first = np.concatenate([[0], ends])[np.searchsorted(begins, np.concatenate([[0], stops]))].tolist()
        return (ids[a] if b == a + 1 else tuple(chain.from_iterable(ids[a:b])) for a, b in zip(first, first[1:]))

    def fragments_of(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The words cut wherever the vocabulary forces it, and how many fragments there are up
        to the end of each word."""
        text = "".join(word + " " for word in words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cuts = np.flatnonzero(~self.joined[chars[:-1], chars[1:]]) + 1
        bounds = [0, *cuts.tolist(), len(text)] if text else [0]
        ends = np.searchsorted(bounds, np.flatnonzero(chars == ord(" ")) + 1)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])], ends

    def encode_fragment(self, fragment: str) -> tuple[int, ...]:
        model = self.final if fragment[-1] == " " else self.inner
        ids = self.fragments[fragment] = tuple([t.id for t in model.tokenize(fragment.rstrip(" "))])
        self.chars += len(fragment)
        return ids


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that the vocabulary's own decoder makes of token ids, special ones included."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = Tokenizer.from_str(vocabulary)
        for rows in batches:
            yield pa.array((library.decode(r.as_py() or [], skip_special_tokens=False) for r in rows), pa.string())

    return text(ids)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokens of every document and what they decode to: doc_id, ids, decoded.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Null and empty texts
    have no tokens and decode to empty text; each repeated row gives a row; no rows, no result.
    Texts are encoded whole, whatever their length.  Special strings of the vocabulary become
    their own ids where they stand in a text.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE)):
                ids = encoder.encode([text.as_py() or "" for text in part.column("text")])
                decoded = [encoder.library.decode(row, skip_special_tokens=False) for row in ids]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                                       "decoded": pa.array(decoded, pa.string())})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {doc_id}, ids array<int>, decoded string")
