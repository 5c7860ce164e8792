"""Which hours distributors should send again: stretches of imputed hours with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def main_senders(entries: DataFrame, files: DataFrame) -> DataFrame:
    """(id, sender): whose files hold the most entries of each meter, ties to the smallest name.

    Entries are counted per file before they meet the file list.  Meters known only from files
    without a sender are left out.
    """
    counts = entries.groupBy("id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    named = files.filter(F.col("sender").isNotNull()).select("file_name", "sender").distinct()
    totals = counts.join(named, "file_name").groupBy("id", "sender").agg(F.sum("n").alias("n"))
    return totals.groupBy("id").agg(F.min(F.struct(-F.col("n"), "sender")).alias("first")).select("id", "first.sender")


def resend_requests(imputed: DataFrame, decided: DataFrame, senders: DataFrame) -> DataFrame:
    """One row per unbroken run of imputed hours of a meter with the same reason.

    ``reason`` is 'missing' without any report of the hour, 'conflict' where its reports gave
    different values, and 'unusable' where none gave a value.  ``imputed`` is the imputed
    series, ``decided`` every slot with its rule, ``senders`` from :func:`main_senders`.
    """
    value = F.when(~F.col("rule").isin("skipped", "error"), F.col("kWh"))
    reported = decided.groupBy("id", "dt").agg((F.min(value) < F.max(value)).alias("differs"), F.lit(True).alias("reported"))
    reason = (F.when(F.col("reported").isNull(), "missing").when(F.col("differs"), "conflict").otherwise("unusable"))
    hours = (imputed.filter(F.col("imp") == 1).select("id", "dt").join(reported, ["id", "dt"], "left")
             .select("id", "dt", reason.alias("reason")))
    # Within a run, the time less the number of earlier hours stays the same.
    number = F.row_number().over(Window.partitionBy("id", "reason").orderBy("dt"))
    runs = (hours.withColumn("run", F.col("dt") - F.make_dt_interval(hours=number))
            .groupBy("id", "reason", "run")
            .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("hours")))
    return runs.join(senders, "id", "left").select("sender", "id", "reason", "first_dt", "last_dt", "hours")
