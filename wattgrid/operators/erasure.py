"""Erasing what was delivered about supply points that are no longer active."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.text import field_at, split_fields, strip_ws


def inactive_ids(entries: DataFrame, before: _dt.date) -> DataFrame:
    """Ids whose latest entry of all is earlier than ``before``."""
    return (entries.groupBy("id").agg(F.max("dt").alias("last"))
            .filter(F.col("last") < F.lit(before).cast("timestamp_ntz")).select("id"))


def without_lines_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Lines of any file whose first field, white space aside, is none of ``ids``; unchanged."""
    code = strip_ws(field_at(split_fields(F.col("line")), 0))
    return lines.withColumn("_code", code).join(ids.select(F.col("id").alias("_code")), "_code", "left_anti").drop("_code")


def erased_per_file(lines: DataFrame, remaining: DataFrame) -> DataFrame:
    """Files that lost lines, with the number of lines removed and kept."""
    before, after = (df.groupBy("file_name").agg(F.count(F.lit(1)).alias(n)) for df, n in ((lines, "all"), (remaining, "kept")))
    kept = F.coalesce("kept", F.lit(0).cast("bigint"))
    return (before.join(after, "file_name", "left")
            .select("file_name", (F.col("all") - kept).alias("removed"), kept.alias("kept"))
            .filter(F.col("removed") > 0))
