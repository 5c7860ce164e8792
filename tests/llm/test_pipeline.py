"""The stages of the corpus pipeline, on made-up rows with null ids and repeated rows."""

import collections

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents
from wattgrid.llm.common import stored


def test_stages(spark, tmp_path):
    good = [(i, t, s, h) for i, t, s, h in documents() if t and len(t.split()) > 25]
    good += [(None, " ".join(f"other{i}" for i in range(90)), "s1", 0)]
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(documents() + good[-1:] + [good[-1]], SCHEMA)
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "_"))
        assert docs.columns == ["doc_id", "text", "source", "h1"], name
        sizes.append(collections.Counter(map(tuple, docs.collect())))
    judged, cleaned, single, mixed = sizes
    assert good[-1] in judged and cleaned.total() > single.total()
    # Document 60 is a copy of document 7, so all of its lines stand in an earlier place.
    ids = [collections.Counter({row[0]: n for row, n in rows.items() if row[0] is not None}) for rows in (judged, cleaned)]
    assert ids[0] - ids[1] == {60: 1}
    assert good[-1] in single and set(single.values()) == {1}
    assert set(mixed) <= set(single) and max(mixed.values()) <= 3
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(pieces) == mixed.total() and all(r.lossless for r in pieces)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
