"""What the text operators share: the word rule and working tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.session import new_run_dir

# A word is a run of characters other than ASCII white space; Python's bytes.split()
# cuts UTF-8 text in the same places.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
