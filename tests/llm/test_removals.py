"""Removal of repeats against brute force."""

import collections
import hashlib

import pytest

from tests.llm.texts import SCHEMA, documents
from wattgrid.llm import byte_repeats, line_chunks, passages, repeats

LAST = (1 << 63) - 1


def rank(doc_id):
    return LAST if doc_id is None else doc_id


def covered(length, windows, width):
    return {i for w in windows for i in range(w, w + width) if i < length}


@pytest.fixture(params=[None, 2])
def common_least(request, monkeypatch):
    """Also with anchors counted as common from two occurrences on."""
    if request.param:
        monkeypatch.setattr(repeats, "COMMON_LEAST", request.param)
        monkeypatch.setattr(repeats, "COMMON_SHARE", 1 << 60)


def test_passages(spark, common_least):
    docs = documents()
    first = {}
    split = [(rank(d), (t or "").encode().split()) for d, t, *_ in docs]
    for d, words in sorted(split, key=lambda x: x[0]):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), d)
    expected = collections.Counter()
    for (doc_id, *_), (d, words) in zip(docs, split):
        gone = covered(len(words), [k for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < d], 13)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()] += 1
    got = passages.remove_passages(spark.createDataFrame(docs, SCHEMA))
    assert collections.Counter(map(tuple, got.collect())) == expected
    assert sum(r[2] for r in expected) > 100


def test_strings(spark, common_least):
    docs = documents()
    texts = {(rank(d), (t or "").encode()) for d, t, *_ in docs}
    first = {}
    # Texts that share an id, or have none, count in any order that is kept to.
    order = sorted(texts, key=lambda x: x[0])
    for n, (_, data) in enumerate(order):
        for k in range(len(data) - 99):
            first.setdefault(data[k:k + 100], (n, k))
    got = byte_repeats.remove_strings(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(got) == len(docs)
    by_id = collections.defaultdict(list)
    for r in got:
        by_id[r.doc_id].append(r)
    for n, (d, data) in enumerate(order):
        if d == LAST:
            continue
        gone = covered(len(data), [k for k in range(len(data) - 99) if first[data[k:k + 100]] < (n, k)], 100)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        for r in by_id[d]:
            assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(data), len(gone), kept)
            assert r.n_spans == sum(i - 1 not in gone for i in gone)
            assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_lines(spark):
    docs = documents()
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(docs, SCHEMA))
    assert got.columns == ["doc_id", "text", "source", "h1", "n_removed_lines"]
    rows = got.collect()
    assert len(rows) == len(docs) and sum(r.n_removed_lines for r in rows) > 10
    lines = lambda texts: {line for t in texts if t for line in t.split("\n")}
    assert lines(t for _, t, *_ in docs) - {""} == lines(r.text for r in rows) - {""}
    before = {(d, t) for d, t, *_ in docs}
    assert all((r.doc_id, r.text) in before for r in rows if not r.n_removed_lines)
    # The first copy of a document stays whole, the later one keeps single lines at most.
    texts = {r.doc_id: r.text for r in rows}
    assert texts[7] == docs[7][1] and len(texts[60]) < len(docs[7][1])


def test_short_runs_of_lines(spark):
    # Made-up passages of two to four lines, some with a blank line inside, between lines of one document only.
    passages = [[f"passage {p} line {i}" for i in range(2 + p % 3)] for p in range(60)]
    joint = lambda p: "\n\n" if p % 2 else "\n"
    docs = [(d * 60 + p, f"top {d} {p}\n{joint(p).join(lines)}\nend {d} {p}", "s", 0)
            for d in range(3) for p, lines in enumerate(passages)]
    rows = line_chunks.remove_repeated_chunks(spark.createDataFrame(docs, SCHEMA)).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert all(texts[i] == text for i, text, *_ in docs[:60])
    assert all(texts[i].startswith(text.split("\n")[0]) and texts[i].endswith(text.split("\n")[-1]) for i, text, *_ in docs)
    left = sum(texts[i].count("passage") for i in range(60, 180))
    assert left < 0.15 * 2 * sum(map(len, passages))
    # A single line that repeats is no run.
    single = [(i, f"own {i}\nshared line\nlast {i}", "s", 0) for i in range(9)]
    assert all(r.n_removed_lines == 0 for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(single, SCHEMA)).collect())


@pytest.mark.parametrize("remove", [passages.remove_passages, byte_repeats.remove_strings, line_chunks.remove_repeated_chunks])
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
