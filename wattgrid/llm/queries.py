"""The text operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import (
    alignment, byte_repeats, line_chunks, mixing, near_copies, neighbors, passages, pieces, quality,
    resampling, token_counts, word_codec)
from wattgrid.llm.common import count_words
from wattgrid.session import table_path


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the document sources by weights 1, 2, 3 takes from each
    document, at most three times its size."""
    docs = _documents(spark, tables_dir)
    mix = mixing.mix_sources(docs, count_words(docs.text))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the runs of lines removed that occur in an earlier place."""
    return line_chunks.remove_repeated_chunks(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_documents(_documents(spark, tables_dir),
                                   spark.read.parquet(table_path(tables_dir, "labels")))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document into SentencePiece pieces."""
    return pieces.encode_documents(_documents(spark, tables_dir), _vocabulary("piece_bpe_32k.model"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return neighbors.nearest(vectors, F.col("vec_id") % 20 == 0)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 13-word passages of earlier documents."""
    return passages.remove_passages(_documents(spark, tables_dir)).drop("kept")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 100-byte strings that start earlier."""
    return byte_repeats.remove_strings(_documents(spark, tables_dir)).drop("kept")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and its number of links."""
    return near_copies.similar_documents(_documents(spark, tables_dir))


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how common its
    links between them are in all documents."""
    aligned = alignment.align_documents(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"),
                                        _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_the_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def encoded_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of what they decode to."""
    encoded = word_codec.encode_documents(_documents(spark, tables_dir), _vocabulary("word_bpe_49k.json"))
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
