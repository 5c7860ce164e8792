"""Cohort jobs over the contract metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import cohort as ops
from wattgrid.operators import readings as reading_ops
from wattgrid.plans.inputs import archive_rows, meter_metadata, output_dir, write_parquet


def standardize_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contract rows, one per distinct profile."""
    return ops.standardize_contracts(meter_metadata(spark, tables_dir))


def cohort_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort as a lazy plan (no write), for jobs that build on it."""
    return ops.select_cohort(standardize_contracts(spark, tables_dir))


def select_cohort(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Household profiles with a year of coverage after the cutoff; writes the cohort
    table and returns it as stored."""
    path = output_dir(spark, "cohort", out_dir) + "/cohort"
    return write_parquet(cohort_table(spark, tables_dir), path, sort_by=["id"])


def coverage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.coverage_histogram(standardize_contracts(spark, tables_dir))


def coverage_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.coverage_survival(coverage_histogram(spark, tables_dir))


def duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_profiles(cohort_table(spark, tables_dir))


def rows_of_duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = cohort_table(spark, tables_dir)
    return ops.rows_of_duplicate_profiles(cohort, ops.duplicate_profiles(cohort))


def one_contract_per_meter(spark: SparkSession, tables_dir: str,
                           keep: str = "shortest") -> DataFrame:
    return ops.one_contract_per_meter(cohort_table(spark, tables_dir), keep)


def cohort_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cohort_meters(cohort_table(spark, tables_dir))


def preview_contracts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.preview_contracts(cohort_table(spark, tables_dir), n)


def pad_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pad_postal_codes(standardize_contracts(spark, tables_dir))


def contract_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.contract_overlaps(standardize_contracts(spark, tables_dir))


def approx_distinct_meters_by_postal_code(spark: SparkSession, tables_dir: str,
                                          rsd: float = 0.01, small: int = 1_000) -> DataFrame:
    """Distinct cohort households per postal code: exact up to about ``small`` of them,
    estimated beyond by a HyperLogLog++ sketch.

    Sketches merge map-side.  Only the ids of small postal codes are compared exactly.
    """
    cohort = cohort_table(spark, tables_dir).filter(F.col("postal_code").isNotNull())
    estimate = (cohort.groupBy("postal_code")
                .agg(F.approx_count_distinct("id", rsd).cast("long").alias("approx_households")))
    exact = (cohort.join(estimate.filter(F.col("approx_households") <= small), "postal_code", "left_semi")
             .groupBy("postal_code").agg(F.count_distinct("id").alias("exact")))
    return (estimate.join(exact, "postal_code", "left")
            .select("postal_code", F.coalesce("exact", "approx_households").alias("approx_households")))


def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract rows and meters left after each selection step, from raw metadata to the
    feature households."""
    contracts = standardize_contracts(spark, tables_dir)
    household = ops.household_filter()
    passed = {"standardized": F.lit(True), "active": F.col("end_date").between(F.lit(ops.CUTOFF), F.lit(ops.MAX_END)),
              "household": household, "one_year": household & (ops.coverage_days() >= ops.MIN_COVERAGE_DAYS)}
    profiles = contracts.groupBy(*ops.PROFILE_KEY).agg(*[F.count_if(c).alias(name) for name, c in passed.items()])
    # The cohort keeps one row of each profile with a year of coverage.
    profiles = profiles.withColumn("profile", (F.col("one_year") > 0).cast("long"))
    meters = profiles.groupBy("id").agg(*[F.sum(name).alias(name) for name in [*passed, "profile"]])

    readings = reading_ops.gather_cohort_readings(
        reading_ops.load_meter_archive(archive_rows(spark, tables_dir)), meters.filter(F.col("profile") > 0).select("id"))
    daily = reading_ops.daily_totals(readings)
    flagged = reading_ops.meters_with_zero_runs(reading_ops.zero_day_runs(daily)).select("id", F.lit(True).alias("_flagged"))
    read = daily.select("id").distinct().join(flagged, "id", "left").select("id", F.lit(True).alias("_read"), "_flagged")
    meters = meters.join(read, "id", "left").withColumns({
        "with_readings": F.when(F.col("_read"), F.col("profile")),
        "features": F.when(F.col("_read") & F.col("_flagged").isNull(), F.col("profile"))})

    steps = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"),
                      F.coalesce(F.sum(name), F.lit(0).cast("bigint")).alias("rows"), F.count_if(F.col(name) > 0).alias("meters"))
             for i, name in enumerate([*passed, "profile", "with_readings", "features"], start=1)]
    return meters.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
