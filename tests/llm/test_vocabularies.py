"""Alignment of two vocabularies, word encoding, and resampling, against plain versions."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import SCHEMA, documents
from wattgrid.llm import alignment, resampling, word_codec

BYTES, PIECES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
# Made-up parts of odd texts: white space of many kinds, special strings, rare scripts.
PARTS = [*" " * 9, "\n", "\t", "\r", "　", "\xa0", "\x1c", "\x85", "a", "B", "é", "é", "Σ", "<s>", "</w>", "<|endoftext|>",
         "<|ENDOFTEXT|>", "日本", "😀", "▁", "the", "Quick", "don't", "'s", "12", "\0", "﻿", "İ", "각"]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(1, 50))) for _ in range(n)]
    return texts + ["", None, "z" * 3_000, "ab" * 60_000, " " * 500, "x" + " " * 99, "one two " * 40_000]


def expected_groups(text: str, byte_library: Tokenizer, tokens: alignment.Tokens) -> list[tuple[tuple, tuple]]:
    """Groups of ids of both vocabularies, from the libraries' tokens of the whole text."""
    sides = []
    for ids, table in ((byte_library.encode(" " + text, add_special_tokens=False).ids, tokens.a_bytes),
                       (tokens.b.encode(text), tokens.b_bytes)):
        if not text or b"".join(table[i] for i in ids) != (" " + text).encode():
            return []
        sides.append((ids, np.cumsum([len(table[i]) for i in ids]).tolist()))
    shared = set(sides[0][1]) & set(sides[1][1])
    cut = []
    for ids, ends in sides:
        groups, group = [], []
        for i, end in zip(ids, ends):
            group.append(i)
            if end in shared:
                groups.append(tuple(group))
                group = []
        cut.append(groups)
    return list(zip(*cut))


@pytest.mark.parametrize("common", [alignment.COMMON, 1 / 200, 2])
def test_alignment(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)  # 2: no pair is looked up, all are joined
    texts = odd_texts(400) + [t for _, t, *_ in documents()]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, links int, pair int")
    aligned = alignment.align_documents(docs.repartition(5), BYTES, PIECES)
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        content = a.read()
        tokens = alignment.Tokens(content, b.read())
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    groups = [expected_groups(t or "", library, tokens) for t in texts]
    links = [collections.Counter(pair for a, b in row for pair in ((i, j) for i in a for j in b)) for row in groups]
    counts = collections.Counter(pair for row in links for pair in row)
    highest = collections.Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    got = {r.doc_id: r for r in alignment.weigh_links(aligned).collect()}
    assert len(got) == len(texts)
    for i, (row, linked) in enumerate(zip(groups, links)):
        r = got[i]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in row)
        assert (r.groups, r.n_groups) == (written, len(row)), texts[i]
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in row) for side in (0, 1))
        assert r.n_links == linked.total()
        assert r.count_sum == sum(n * counts[pair] for pair, n in linked.items())
        assert r.n_best == sum(n for pair, n in linked.items() if counts[pair] == highest[pair[0]])


def test_cuts_of_long_stretches():
    rng = np.random.default_rng(8)
    a = np.cumsum(rng.integers(1, 9, 5_000))
    b = np.unique(np.concatenate([a[[3, 700, 702, 4_000]], a[-1:], a[:-1][np.diff(a) > 1] + 1]))
    expected = np.flatnonzero(np.isin(a, b))
    assert (alignment.shared_ends(a, b, np.array([len(a) - 1])) == expected).all()


def test_word_codec(spark):
    texts = odd_texts(2_000) + [t for _, t, *_ in documents()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    library = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as f:
        decoded_later = word_codec.decode(F.col("ids"), f.read())
    got = word_codec.encode_documents(docs.repartition(3), WORDS).withColumn("again", decoded_later).collect()
    assert len(got) == len(texts) and all(r.again == r.decoded for r in got)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, texts[r.doc_id]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_forgetting_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(word_codec, "REMEMBERED_CHARS", 50)
    monkeypatch.setattr(alignment, "REMEMBERED_CHARS", 50)
    with open(WORDS, encoding="utf-8") as w, open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        encoder, tokens = word_codec.Encoder(w.read()), alignment.Tokens(a.read(), b.read())
    texts = [t or "" for t in odd_texts(20)]
    assert [encoder.encode([t])[0] for t in texts] == encoder.encode(texts)
    one_by_one = [np.concatenate(side) for side in zip(*([ids for ids, _ in tokens.encode([t])] for t in texts))]
    assert all((x == y).all() for x, (y, _) in zip(one_by_one, tokens.encode(texts)))


def test_resampling(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 64)
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rng = random.Random(9)
    rows = [(d, t, s, h) for d, t, s, h in documents(n=150) if d is not None] + [(900, "Long tail " * 30_000, "s", 0)]
    rows += [(901 + i, " ".join(rng.choices(["Kilo", "watt-hour", "año", "7x", "·"], k=30)), "s", 0) for i in range(200)]
    target = ["kilo watt hour 7x", None, "", "año kilo"] * 3
    got = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(4),
                              spark.createDataFrame([(t,) for t in target], "text string")).collect()

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    here = collections.Counter(f for r in rows for f in features(r[1])[1])
    there = collections.Counter(f for t in target for f in features(t)[1])
    gain = lambda f: math.floor(1000 * math.log((there[f] + 1) * (here.total() + 10_000)
                                                / ((here[f] + 1) * (there.total() + 10_000))))
    expected, able = [], []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
        able += [expected[-1]] if n_words >= 20 else []
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:25 * len(able) // 100], 1):
        row[4] = rank
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, expected))


def test_resampling_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "same words " * 20)] * 40 + [(1, None)], "doc_id bigint, text string")
    got = resampling.resample(docs, docs.limit(0)).collect()
    assert sorted(r.rank for r in got if r.rank) == list(range(1, 11)) and len(got) == 41


def test_no_documents_to_align_encode_or_draw(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert alignment.weigh_links(alignment.align_documents(docs, BYTES, PIECES)).count() == 0
    assert word_codec.encode_documents(docs, WORDS).count() == 0
    assert resampling.resample(docs, docs).count() == 0
    only_null = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    row = alignment.weigh_links(alignment.align_documents(only_null, BYTES, PIECES)).first()
    assert (row.n_a, row.n_links, row.count_sum, row.groups) == (0, 0, 0, "")
