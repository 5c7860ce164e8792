"""Jobs over the archive readings and the cohort: window, daily totals, zero runs,
features and profiling reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.functions.numbers import nan_to_null
from wattgrid.functions.times import epoch_seconds, format_seconds, month_start, summer_flag
from wattgrid.operators import cohort as cohort_ops
from wattgrid.operators import readings as ops
from wattgrid.operators import summaries
from wattgrid.operators.validity import with_valid_contract
from wattgrid.plans.cohort import cohort_table
from wattgrid.plans.inputs import archive_rows, meter_metadata, output_dir, write_parquet
from wattgrid.sources.archives import members_to_rows, read_archive_members, rejected_members
from wattgrid.sources.csv_tables import list_series_files, read_contract_metadata, read_series_files


def archive_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as one long typed readings table (lazy)."""
    return ops.load_meter_archive(archive_rows(spark, tables_dir))


def load_meter_archive(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Store the archive's per-meter members as one Parquet table sorted by id and
    time, and return it as stored."""
    path = output_dir(spark, "archive", out_dir) + "/readings"
    return write_parquet(archive_readings(spark, tables_dir), path,
                         sort_by=["id", "timestamp"], cluster_by=["id"])


def cohort_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort readings in the analysis window (lazy)."""
    meters = cohort_ops.cohort_meters(cohort_table(spark, tables_dir))
    return ops.gather_cohort_readings(archive_readings(spark, tables_dir), meters)


def gather_cohort_readings(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the cohort readings table and return it as stored."""
    path = output_dir(spark, "cohort_readings", out_dir) + "/readings"
    return write_parquet(cohort_readings(spark, tables_dir), path, sort_by=["id", "timestamp"])


def count_near_zero_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_near_zero_readings(cohort_readings(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_totals(cohort_readings(spark, tables_dir))


def zero_day_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zero_day_runs(daily_totals(spark, tables_dir))


def meters_with_zero_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.meters_with_zero_runs(zero_day_runs(spark, tables_dir))


def features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The household feature table as a lazy plan."""
    cohort = cohort_table(spark, tables_dir)
    readings = ops.gather_cohort_readings(archive_readings(spark, tables_dir),
                                          cohort_ops.cohort_meters(cohort))
    flagged = ops.meters_with_zero_runs(ops.zero_day_runs(ops.daily_totals(readings)))
    return ops.household_features(readings, flagged, cohort)


def household_features(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Readings of cohort households without zero-day runs, with contract attributes;
    writes the feature table and returns it as stored."""
    path = output_dir(spark, "features", out_dir) + "/features"
    return write_parquet(features_table(spark, tables_dir), path, sort_by=["id", "timestamp"])


def lookup_meter(spark: SparkSession, tables_dir: str, meter_id: str | None = None) -> DataFrame:
    """One meter's cohort readings joined to its cohort rows.

    Without ``meter_id`` the smallest id with such readings is used; it is found by an
    aggregate and joined as a one-row table, never collected.
    """
    cohort = cohort_table(spark, tables_dir)
    meters = cohort_ops.cohort_meters(cohort)
    raw = archive_rows(spark, tables_dir)
    if meter_id is not None:
        # A pushable predicate on the member name lets the scan skip other meters'
        # row groups; the exact id match follows after the id is derived.
        member = F.col("member")
        raw = raw.filter(member.endswith(f"/{meter_id}.csv") | (member == f"{meter_id}.csv"))
    readings = ops.gather_cohort_readings(ops.load_meter_archive(raw), meters)
    if meter_id is None:
        chosen = readings.agg(F.min("id").alias("id"))
    else:
        chosen = spark.range(1).select(F.lit(meter_id).alias("id"))
    picked = readings.join(F.broadcast(chosen), "id", "left_semi")
    contracts = cohort.join(F.broadcast(chosen), "id", "left_semi").drop("days_from_ref_to_end")
    return picked.join(contracts, "id", "left").select(
        "id", "timestamp", "kWh", "start_date", "end_date", "cnae", "postal_code",
        "p1_kw", "tarriff")


def sample_meter(spark: SparkSession, tables_dir: str, seed: str = "42") -> DataFrame:
    """All archive rows of one cohort meter picked reproducibly: the smallest
    MD5 of '<seed>:<id>' among cohort meters that have archive rows."""
    readings = archive_readings(spark, tables_dir)
    meters = cohort_ops.cohort_meters(cohort_table(spark, tables_dir))
    with_rows = meters.join(readings.select("id"), "id", "left_semi")
    chosen = with_rows.agg(F.min_by("id", F.md5(F.concat(F.lit(seed + ":"), F.col("id"))))
                           .alias("id"))
    return readings.join(F.broadcast(chosen), "id", "left_semi").select(
        "id", "timestamp", "fl", "kWh", "imp")


def top_values_per_column(spark: SparkSession, tables_dir: str, k: int = 5,
                          buckets: int = 64) -> DataFrame:
    """Five most frequent values of each column of the cohort's archive readings.

    Values are counted per (column, value); the top k per column is taken in two
    steps, first within hash buckets of the values and then over the bucket winners,
    so no single task ever holds all distinct values of a column.
    """
    meters = cohort_ops.cohort_meters(cohort_table(spark, tables_dir))
    raw = ops.load_meter_archive(archive_rows(spark, tables_dir))
    rows = ops.cohort_archive_rows(raw, meters)
    kwh_text = (F.when(F.col("kWh").isNull(), F.lit(None).cast("string"))
                .when(F.isnan("kWh"), F.lit("NaN"))
                .otherwise(F.format_string("%.6f", F.col("kWh"))))
    texts = rows.select(
        F.col("id").alias("id"),
        format_seconds(F.col("timestamp")).alias("timestamp"),
        kwh_text.alias("kWh"),
        F.col("imp").cast("string").alias("imp"))
    long = texts.unpivot([], ["id", "timestamp", "kWh", "imp"], "column", "value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc_nulls_last()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    local = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("column", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    top = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("column").orderBy(*order)).cast("int")).filter(F.col("rank") <= k)
    return top.select("column", "rank", "value", "count")


def meter_series_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived series: first and last hour, rows, distinct, missing and
    repeated hours, null and imputed rows."""
    rows = archive_rows(spark, tables_dir).filter(ops.is_published_series(F.col("member")))
    rows = rows.select(ops.member_meter_id(F.col("member")).alias("id"), "index", "kWh", "imp")
    per = (rows.groupBy("id")
           .agg(F.min("index").alias("first_ts"), F.max("index").alias("last_ts"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("index").alias("n_hours"),
                F.count_if(nan_to_null(F.col("kWh")).isNull()).alias("n_null"),
                F.count_if(F.col("imp") == 1).alias("n_imputed")))
    expected = F.floor((epoch_seconds(F.col("last_ts")) - epoch_seconds(F.col("first_ts")))
                       / 3600).cast("long") + 1
    return per.select(
        "id", "first_ts", "last_ts", "n_rows", F.col("n_hours").cast("long").alias("n_hours"),
        expected.alias("expected"), (expected - F.col("n_hours")).alias("missing"),
        (F.col("n_rows") - F.col("n_hours")).alias("repeated"), "n_null", "n_imputed")


def summer_flag_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows whose summer flag disagrees with the Madrid clock."""
    rows = archive_rows(spark, tables_dir)
    return (rows.select("member", "index", "fl", summer_flag(F.col("index")).alias("expected_fl"))
            .filter(~F.col("fl").eqNullSafe(F.col("expected_fl"))))


def archive_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours between consecutive present hours of each series."""
    rows = archive_rows(spark, tables_dir).filter(ops.is_published_series(F.col("member")))
    hours = rows.select(ops.member_meter_id(F.col("member")).alias("id"), "index").distinct()
    w = Window.partitionBy("id").orderBy("index")
    prev = F.lag("index").over(w)
    pairs = hours.select("id", prev.alias("_prev"), F.col("index").alias("_cur"))
    gap = F.floor((epoch_seconds(F.col("_cur")) - epoch_seconds(F.col("_prev"))) / 3600).cast("long")
    return (pairs.filter(F.col("_prev").isNotNull())
            .select("id", (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("_cur") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    (gap - 1).alias("hours"))
            .filter(F.col("hours") >= 1))


def monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: rows, energy, missing and imputed rows."""
    readings = archive_readings(spark, tables_dir)
    per = (readings.groupBy("id", month_start(F.col("timestamp")).alias("month"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("kWh"), F.lit(0.0)).alias("kwh"),
                F.count_if(F.col("kWh").isNull()).alias("null_rows"),
                F.count_if(F.col("imp") == 1).alias("imputed_rows")))
    return per.withColumn("imputed_share", F.col("imputed_rows") / F.col("rows"))


def sample_readings(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                    seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of the cohort readings.

    Each row is kept when a seeded 64-bit hash of its values and of its number among
    equal rows falls below ``fraction``, so the choice does not depend on partitioning or
    row order, and repeated rows are chosen one by one.
    """
    values = ["id", "timestamp", "kWh"]
    copies = cohort_readings(spark, tables_dir).groupBy(*values).count()
    readings = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    h = F.xxhash64(F.lit(seed), *values, "copy")
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return readings.filter(u < F.lit(fraction)).select(*values)


def approx_kwh_quantiles_by_tariff(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly kWh per tariff.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a tariff
    holding most readings is summarized map-side instead of sorted in one task.
    """
    cohort = cohort_table(spark, tables_dir)
    readings = cohort_readings(spark, tables_dir)
    flagged = ops.meters_with_zero_runs(ops.zero_day_runs(ops.daily_totals(readings)))
    # Repeated readings go before the join, which then can't multiply them.
    readings = (readings.filter(F.col("kWh").isNotNull()).join(flagged, "id", "left_anti")
                .select("id", "timestamp", "kWh").distinct()
                .join(cohort.select("id", "tarriff").distinct(), "id"))
    q = F.percentile_approx("kWh", [0.5, 0.9, 0.99], accuracy)
    per = readings.groupBy("tarriff").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("tarriff", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def features_from_csv_files(spark: SparkSession, series_folder: str, metadata_csv: str,
                            out_dir: str | None = None) -> DataFrame:
    """Household features from files instead of tables: a folder of per-meter series CSV files
    and the contract metadata as a header CSV.

    Writes below ``out_dir``: ``series_files`` (every series file, with a reason where it could
    not be read), ``cohort``, ``readings`` and ``features``; returns the features as stored.
    Only the files of cohort meters are read beyond their header.
    """
    out = output_dir(spark, "csv_features", out_dir)
    contracts = cohort_ops.standardize_contracts(read_contract_metadata(spark, metadata_csv))
    cohort = write_parquet(cohort_ops.select_cohort(contracts), f"{out}/cohort", sort_by=["id"])
    meters = cohort_ops.cohort_meters(cohort)
    files = write_parquet(list_series_files(spark, series_folder), f"{out}/series_files")
    rows = read_series_files(spark, files.join(meters, "id", "left_semi"))
    readings = write_parquet(ops.gather_cohort_readings(ops.load_meter_archive(rows), meters),
                             f"{out}/readings", sort_by=["id", "timestamp"])
    flagged = ops.meters_with_zero_runs(ops.zero_day_runs(ops.daily_totals(readings)))
    return write_parquet(ops.household_features(readings, flagged, cohort), f"{out}/features",
                         sort_by=["id", "timestamp"])


def read_compressed_archives(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """The rows of all readable members of a folder of compressed archives."""
    out = output_dir(spark, "archive_lines", out_dir)
    return members_to_rows(write_parquet(read_archive_members(spark, location), f"{out}/lines"))


def cohort_readings_from_archives(spark: SparkSession, location: str, metadata: DataFrame,
                                  out_dir: str | None = None) -> DataFrame:
    """Cohort readings in the analysis window straight from a folder of compressed archives.

    Writes ``lines`` (all lines of all members), ``rejected`` (members and archives that could not be read, with a reason) and
    ``readings`` below ``out_dir``, and returns the readings as stored.  A storage error
    fails the job.
    """
    out = output_dir(spark, "archive_readings", out_dir)
    # The lines are stored, so that the archives are unpacked once for both results.
    lines = write_parquet(read_archive_members(spark, location), f"{out}/lines")
    write_parquet(rejected_members(lines), f"{out}/rejected")
    cohort = cohort_ops.select_cohort(cohort_ops.standardize_contracts(metadata))
    readings = ops.gather_cohort_readings(ops.load_meter_archive(members_to_rows(lines)), cohort_ops.cohort_meters(cohort))
    return write_parquet(readings, f"{out}/readings", sort_by=["id", "timestamp"])


def readings_with_valid_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived reading once, with the one contract valid on its day."""
    contracts = cohort_ops.standardize_contracts(meter_metadata(spark, tables_dir))
    return with_valid_contract(archive_readings(spark, tables_dir), contracts)


def household_month_overlap(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many cohort households have readings in both months of each pair; stores one small
    summary for each month and answers from these."""
    path = output_dir(spark, "month_summaries", out_dir) + "/households"
    return summaries.month_overlaps(write_parquet(summaries.monthly_households(cohort_readings(spark, tables_dir)), path))


def load_percentiles_for_periods(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 periods: list[tuple[_dt.date, _dt.date]] | None = None) -> DataFrame:
    """Percentiles of the cohort's hourly load in each period (first and last day; by default
    every month and year with readings); stores one small summary for each day and answers from these."""
    path = output_dir(spark, "day_summaries", out_dir) + "/loads"
    daily = write_parquet(summaries.daily_loads(cohort_readings(spark, tables_dir)), path)
    asked = (summaries.calendar_periods(daily) if periods is None
             else spark.createDataFrame(periods, "first_day date, last_day date"))
    return summaries.load_percentiles(daily, asked)
