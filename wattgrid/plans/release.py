"""Publishing imputed series without their supply-point codes."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.plans.inputs import write_parquet
from wattgrid.session import new_run_dir
from wattgrid.sources.archives import write_archives


def keyed_id(code: Column, secret: bytes) -> Column:
    """A 64-character id that only holders of the secret can work out from a code.

    A keyed hash (HMAC-SHA-256), taken in Python so that the secret appears in no query plan.
    """

    @F.arrow_udf("string")
    def ids(codes: pa.Array) -> pa.Array:
        coded = codes.dictionary_encode()
        hashed = [c if c is None else hmac.digest(secret, c.encode(), "sha256").hex() for c in coded.dictionary.to_pylist()]
        return pa.array(hashed, pa.string()).take(coded.indices)

    return ids(code)


def publish_series_release(series: DataFrame, release_dir: str, secret: bytes) -> DataFrame:
    """Write imputed series (id, dt, fl, kWh, imp) as archives of ``series/<keyed id>.csv``.

    Rows are dealt out and sorted by the new ids, so that a member's place says nothing about
    its code.  Returns one row per released meter: id, first_ts, last_ts, hours, imputed, kwh.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    spark: SparkSession = series.sparkSession
    keyed = write_parquet(series.withColumn("id", keyed_id(F.col("id"), secret)), new_run_dir(spark, "release"))
    write_archives(keyed.select(F.concat(F.lit("series/"), "id", F.lit(".csv")).alias("member"),
                                F.col("dt").alias("index"), "fl", "kWh", "imp"), release_dir)
    return keyed.groupBy("id").agg(
        F.min("dt").alias("first_ts"), F.max("dt").alias("last_ts"), F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("imp") == 1).alias("imputed"), F.coalesce(F.sum("kWh"), F.lit(0.0)).alias("kwh"))
