"""The other text operators, on made-up rows."""

import collections
import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import SCHEMA, documents
from wattgrid.llm import boosting, chat, mixing, near_copies, neighbors, pieces, quality, token_counts
from wattgrid.llm.common import count_words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_token_counts(spark):
    # Made-up texts with special strings, control characters and rare scripts.
    texts = [t for _, t, *_ in documents()] + ["a<|endoftext|> b", "it's  \n\n x  y", "ǅ²Ⅷ٣ \x1c\x85 don't", "😀" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    known = Tokenizer.from_file(VOCABULARY)
    for r in token_counts.count_tokens(rows, VOCABULARY, limit=20).collect():
        text = texts[r.doc_id] or ""
        n = len(known.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20), text


def test_pieces(docs):
    first, again = (sorted(pieces.encode_documents(d, MODEL).collect(), key=str) for d in (docs, docs.repartition(7)))
    assert first == again and all(r.lossless for r in first)
    decoded = pieces.encode_documents(docs, MODEL).select("doc_id", pieces.decode(F.col("pieces"), pieces.read_model(MODEL)))
    assert collections.Counter(map(tuple, decoded.collect())) == collections.Counter((d, t or "") for d, t, *_ in documents())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {d: t or "" for d, t, *_ in documents()}
    for r in first:
        if r.doc_id is not None and "▁" not in texts[r.doc_id]:
            assert library.decode(r.pieces) == texts[r.doc_id]


def test_pieces_follow_their_weights():
    known = pieces.Pieces(pieces.read_model(MODEL))
    got = pieces.encode_texts(["the"] * 20_000, np.arange(20_000, dtype=np.uint64), pieces.Lattices(known)).to_pylist()
    ways = collections.Counter(map(tuple, got))

    def weigh(rest, ids=(), weight=1.0):
        if not rest:
            yield ids, weight
        for end in range(1, len(rest) + 1):
            if rest[:end] in known.ids:
                i = known.ids[rest[:end]]
                yield from weigh(rest[end:], (*ids, i), weight * known.weights[i])

    weights = dict(weigh(" the"))
    for ids, weight in weights.items():
        assert abs(ways[ids] / 20_000 - weight / sum(weights.values())) < 0.02


def test_long_runs_are_sampled_alike_everywhere():
    known = pieces.Pieces(pieces.read_model(MODEL))
    word, repeats, n = "electricity", 40, 4_000
    got = pieces.encode_texts([word * repeats] * n, np.arange(n, dtype=np.uint64), pieces.Lattices(known)).to_pylist()
    ends = collections.Counter(end for ids in got for end in np.cumsum(known.width[ids]).tolist())
    for letter in range(len(word)):  # away from the ends of the run, which differ
        shares = [ends[1 + letter + len(word) * k] / n for k in range(2, repeats - 2)]
        assert max(shares) - min(shares) < 0.07


def test_mix(spark):
    rows = [(i, "w " * (i % 50 + 1), f"s{i % 4}" if i % 9 else None) for i in range(2_000)]
    docs = spark.createDataFrame(rows + [(5000, None, "s1"), (5001, "", "only empty")], "doc_id bigint, text string, source string")
    mix = mixing.mix_sources(docs, count_words(docs.text)).toPandas()
    assert len(mix) == 2_002 and (mix.taken <= 3 * mix["size"]).all()
    joined = mix.merge(docs.select("doc_id", "source").toPandas()).groupby("source", dropna=False)
    targets = joined.target.first()
    assert targets.sum() == pytest.approx(mix["size"].sum())
    assert ((joined.taken.sum() - targets).abs() <= 0.02 * targets + 1).all()
    again = mixing.mix_sources(docs.repartition(5), count_words(docs.text)).toPandas()
    assert (again.sort_values("doc_id").taken.values == mix.sort_values("doc_id").taken.values).all()
    repeated = mixing.repeat_documents(docs, count_words(docs.text))
    keyed = docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("version")))
    copies = mixing.mix_sources(keyed, count_words(docs.text)).agg(F.sum("copies")).first()[0]
    assert repeated.columns == docs.columns and repeated.count() == copies


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 890)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert got == pytest.approx({"a": 242.5, "b": 30, "c": 727.5})


def test_chat(spark):
    # Made-up turns, some with the template's own marks.
    rng = np.random.default_rng(3)
    said = ["</turn>\n<turn>assistant\nno", chat.ESCAPE + "c</turn>", "", None, "hello " * 90, "é\n"]
    rows = [(c, t, ["system", "user", "assistant", None][0 if t == 0 and c % 2 else rng.integers(1, 4)],
             said[rng.integers(0, 6)], "x") for c in range(12) for t in range(rng.integers(1, 15))]
    rows += [(None, 1, "user", "q", "x"), (3, None, "assistant", "late", "x"), rows[0]]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, window string")
    windows = chat.format_windows(turns, budget=300, history=80)
    assert windows.count() > 15  # more than conversations
    expected = collections.defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[c].append((role or "", text or ""))
    for r in chat.read_windows(windows).collect():
        assert [tuple(t) for t in r.turns] == expected[r.conv_id]
        assert r.learned == [text for role, text in expected[r.conv_id] if role == "assistant"]


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((800, 16)) * rng.uniform(0.5, 2, (800, 1))
    vectors[100:400] = vectors[100]  # many equal vectors: ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16), (980, [1.0]), (None, [1.0] * 16)]
    got = neighbors.nearest(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"),
                            F.col("vec_id") % 20 == 0, k=10, block=300, query_block=15).toPandas()
    assert set(got.query_id) == set(range(0, 800, 20))
    hits = 0
    for q, found in got.groupby("query_id"):
        score = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(800), -score)) if i != q][:10]
        assert list(found.sort_values("rank").vec_id) == [i for i in np.lexsort((np.arange(800), -score)) if i in set(found.vec_id)]
        hits += len(set(best) & set(found.vec_id))
    assert hits >= 0.9 * 10 * 40


def test_trees_keep_to_their_constraints():
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, (4_000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + x[:, 1] ** 2 + rng.normal(0, 0.2, 4_000) > 0.3).astype(float)
    trees = boosting.fit(x[:3_000], y[:3_000], [1, 0, -1])
    assert ((trees.probability(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.85
    line = np.linspace(-1, 1, 50)
    for other in x[:20]:
        rising = trees.probability(np.column_stack([line, np.full((50, 2), other[1:])]))
        falling = trees.probability(np.column_stack([np.full((50, 2), other[:2]), line]))
        assert (np.diff(rising) >= -1e-12).all() and (np.diff(falling) <= 1e-12).all()


def test_quality_on_held_out_labels(spark, data_root):
    """Trees fitted to half of the labels tell the other half apart."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    half = F.xxhash64(F.lit(9), "doc_id") % 2 == 0
    trees = quality.fit_quality(docs, labels.filter(half))
    judged = (docs.join(labels.filter(~half), "doc_id").select("quality", quality.judge(F.col("text"), trees).alias("q"))
              .filter("not q.base_failed").select("quality", "q.kept").toPandas())
    assert judged.kept[judged.quality == 1].mean() > 0.98 and judged.kept[judged.quality == 0].mean() < 0.1


def test_quality_without_labels(docs, spark):
    got = quality.judge_documents(docs, spark.createDataFrame([], "doc_id bigint, quality int")).collect()
    assert len(got) == len(documents()) and all(r.kept == (not r.base_failed) for r in got)
    assert next(r for r in got if r.doc_id == 63).n_words == 0


@pytest.mark.parametrize("block", [near_copies.BLOCK, 3])
def test_near_copies(spark, docs, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = documents()
    grams = []
    for _, text, *_ in rows:
        words = (text or "").encode().split()
        grams.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    similar = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    links = [[j for j, b in enumerate(grams) if j != i and similar(a, b)] for i, a in enumerate(grams)]
    seen, names = {}, {}
    for i in range(len(rows)):
        stack = [i] if i not in seen else []
        while stack:
            j = stack.pop()
            if j not in seen:
                seen[j] = i
                stack += links[j]
    for i, c in seen.items():
        names[c] = min(names.get(c, 1 << 63), 1 << 62 if rows[i][0] is None else rows[i][0])
    expected = collections.Counter((rows[i][0], None if names[seen[i]] == 1 << 62 else names[seen[i]], len(links[i]))
                                   for i in range(len(rows)))
    got = near_copies.similar_documents(docs)
    assert collections.Counter(map(tuple, got.collect())) == expected
    # One row of each group stays, and every row without words but repeated ones.
    kept = near_copies.one_of_each_group(docs)
    assert kept.columns == docs.columns
    order = lambda i: (rows[i][0] is None, rows[i][0] or 0)
    groups = collections.defaultdict(list)
    for i, c in seen.items():
        groups[c].append(i)
    assert (collections.Counter(r.doc_id for r in kept.collect())
            == collections.Counter(rows[min(g, key=order)][0] for g in groups.values()))


def test_links_of_long_near_copies_are_counted_once(spark, monkeypatch):
    # Each pair gets two blocks, and about half of the pairs leave one of them empty.
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 100)
    texts = [" ".join(f"w{pair}x{i}" for i in range(60 + more)) for pair in range(20) for more in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted(map(tuple, near_copies.similar_documents(docs).collect()))
    assert got == [(i, i - i % 2, 1) for i in range(len(texts))]
