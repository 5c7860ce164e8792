"""From raw documents to sampled token pieces, in five stages.

Each stage takes (spark, docs, tables_dir) and works on everything its predecessor kept.  Its
result is written as Parquet and read back before the next stage begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import line_chunks, mixing, near_copies, pieces, quality
from wattgrid.llm.common import count_words, stored
from wattgrid.session import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    trees = quality.fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.filter(quality.judge(F.col("text"), trees).kept)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines from elsewhere; those with nothing left go."""
    cleaned = line_chunks.remove_repeated_chunks(docs)
    return (cleaned.filter((F.col("n_removed_lines") == 0) | (count_words(F.col("text")) > 0))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.repeat_documents(docs, count_words(docs.text))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled SentencePiece pieces of each document."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result as stored."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
