"""Archive readings, the cohort's analysis window, daily totals, zero-day runs and
the household feature table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.numbers import nan_to_null
from wattgrid.functions.text import base_name
from wattgrid.schemas import COHORT_COLUMNS, FEATURE_COLUMNS

# Analysis window of the cohort readings, inclusive at both ends.
WINDOW_START = _dt.datetime(2021, 6, 1, 0, 0)
WINDOW_END = _dt.datetime(3023, 1, 1, 0, 0)
# A day whose total is below this (kWh) counts as a zero day.
ZERO_DAY_KWH = "0.01"
# Readings below this (kWh) count as near zero.
NEAR_ZERO_KWH = 0.001

# A series member is 'series/<id>.csv' with no other dot in its base name.
SERIES_MEMBER = r"^[^.]+\.csv$"


def member_meter_id(member) -> "F.Column":
    """Meter id of an archive member: base name up to its first dot."""
    return F.substring_index(base_name(member), ".", 1)


def is_series_member(member) -> "F.Column":
    return F.coalesce(base_name(member).rlike(SERIES_MEMBER), F.lit(False))


def is_published_series(member) -> "F.Column":
    """Series members in the archive's own folder, ``series/<id>.csv``."""
    return F.coalesce(member.rlike(r"^series/[^./]+\.csv$"), F.lit(False))


def load_meter_archive(archive_rows: DataFrame) -> DataFrame:
    """One long readings table with a meter id column, from per-meter members.

    Members other than '<id>.csv' (backups such as '.csv.bak') are ignored; NaN
    energy becomes null; repeated rows stay repeated.
    """
    return (archive_rows.filter(is_series_member(F.col("member")))
            .select(member_meter_id(F.col("member")).alias("id"),
                    F.col("index").alias("timestamp"), "fl",
                    nan_to_null(F.col("kWh")).alias("kWh"), "imp"))


def cohort_archive_rows(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Archive rows of cohort meters at any time (semi join on the meter id).

    The cohort side is one row per meter; adaptive execution broadcasts it when its
    measured size is small and falls back to a shuffled join otherwise.
    """
    return readings.join(meters.select("id"), "id", "left_semi")


def in_analysis_window(df: DataFrame, col: str = "timestamp",
                       start: _dt.datetime = WINDOW_START,
                       end: _dt.datetime = WINDOW_END) -> DataFrame:
    return df.filter(F.col(col).between(F.lit(start).cast("timestamp_ntz"),
                                        F.lit(end).cast("timestamp_ntz")))


def gather_cohort_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Cohort readings inside the analysis window; fl and imp are dropped."""
    rows = in_analysis_window(readings).select("id", "timestamp", "kWh")
    return cohort_archive_rows(rows, meters)


def count_near_zero_readings(cohort_readings: DataFrame,
                             threshold: float = NEAR_ZERO_KWH) -> DataFrame:
    """Per meter: readings below ``threshold`` kWh (the column name is historical)."""
    return (cohort_readings.groupBy("id")
            .agg(F.count_if(F.col("kWh") < F.lit(threshold)).alias("n_lt_0_01")))


def daily_totals(cohort_readings: DataFrame) -> DataFrame:
    """kWh per meter and calendar day, with a flag for effectively-zero days.

    The zero test sums the values rounded half up to 6 decimals as exact decimals,
    so it does not depend on addition order; exactly 0.01 is not a zero day.
    """
    exact = F.sum(F.col("kWh").cast("decimal(24,6)"))
    return (cohort_readings.groupBy("id", F.col("timestamp").cast("date").alias("date"))
            .agg(F.coalesce(F.sum("kWh"), F.lit(0.0)).alias("kwh_day"),
                 (F.coalesce(exact, F.lit(0)) < F.lit(ZERO_DAY_KWH).cast("decimal(24,6)"))
                 .alias("zero_day")))


def zero_day_runs(daily: DataFrame) -> DataFrame:
    """Runs of consecutive zero days per meter: run_id, first and last day, length.

    Days of a meter are bounded by the calendar, so a per-meter window stays small.
    A run is an island of dates whose difference to their row number is constant.
    """
    zero = daily.filter(F.col("zero_day")).select("id", "date")
    w = Window.partitionBy("id").orderBy("date")
    islands = zero.withColumn("_key", F.date_sub(F.col("date"), F.row_number().over(w)))
    runs = (islands.groupBy("id", "_key")
            .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("run_len")))
    return runs.select("id", F.dense_rank().over(Window.partitionBy("id").orderBy("run_start"))
                       .cast("int").alias("run_id"), "run_start", "run_end", "run_len")


def meters_with_zero_runs(runs: DataFrame, min_len: int = 2) -> DataFrame:
    """Meters with a run of at least ``min_len`` zero days, and their longest run."""
    return (runs.filter(F.col("run_len") >= min_len).groupBy("id")
            .agg(F.max("run_len").cast("int").alias("longest_run")))


def household_features(cohort_readings: DataFrame, flagged: DataFrame,
                       cohort: DataFrame) -> DataFrame:
    """Readings of unflagged cohort meters with their contract attributes.

    All readings of a flagged meter are removed first (anti join), then each reading
    is joined to every cohort row of its meter, so kWh sums over this table can count
    a reading more than once.
    """
    kept = cohort_readings.join(flagged.select("id"), "id", "left_anti")
    return kept.join(cohort.select(*COHORT_COLUMNS).drop("days_from_ref_to_end"),
                     "id", "left").select(*FEATURE_COLUMNS)


def readings_outside_periods(cohort_readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Per meter with readings: readings, those outside every one of its periods
    [start_date, end_date] (a null start is open to the past), and the first and
    last such timestamp.

    Readings are reduced to meter-days, then a day is covered exactly when the latest
    end among the meter's periods starting on or before it reaches it.  Period starts
    and reading days are swept in date order with a running maximum of the ends, so
    no day is paired with every period of its meter.
    """
    days = (cohort_readings.groupBy("id", F.col("timestamp").cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"),
                 F.max("timestamp").alias("_last")))
    starts = periods.select(
        "id", F.coalesce(F.col("start_date"), F.lit("0001-01-01").cast("date")).alias("date"),
        F.lit(0).alias("_kind"), F.col("end_date").alias("_end"),
        F.lit(None).cast("long").alias("_n"), F.lit(None).cast("timestamp_ntz").alias("_first"),
        F.lit(None).cast("timestamp_ntz").alias("_last"))
    events = starts.unionByName(days.select(
        "id", "date", F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_end"),
        "_n", "_first", "_last"))
    sweep = (Window.partitionBy("id").orderBy("date", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    checked = (events.withColumn("_until", F.max("_end").over(sweep))
               .filter(F.col("_kind") == 1)
               .withColumn("_out", F.coalesce(F.col("_until") < F.col("date"), F.lit(True))))
    out = F.col("_out")
    return (checked.groupBy("id")
            .agg(F.sum("_n").alias("readings"),
                 F.coalesce(F.sum(F.when(out, F.col("_n"))), F.lit(0)).cast("long").alias("outside"),
                 F.min(F.when(out, F.col("_first"))).alias("first_outside"),
                 F.max(F.when(out, F.col("_last"))).alias("last_outside")))
