"""Jobs writing and reading the legacy exchange formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import impute, ingest, reconcile
from wattgrid.plans.inputs import exchange_lines, output_dir
from wattgrid.sources import meter_files, wide_slots


def _raw_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = ingest.parse_exchange_entries(exchange_lines(spark, tables_dir), keep_raw=True)
    return reconcile.collect_slots(ingest.dedupe_entries(entries), keep_raw=True)


def export_wide_slots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every slot in the wide text format, one folder per meter in time order,
    and return the rows written (id, dt, fl, row)."""
    path = output_dir(spark, "wide_slots", out_dir) + "/slots"
    rows = wide_slots.slots_to_wide(_raw_slots(spark, tables_dir))
    wide_slots.write_wide_slots(rows, path)
    stored = wide_slots.read_wide_text(spark, path)
    dt = F.get(F.split(F.col("row"), ";"), 0)
    from wattgrid.functions.times import parse_wall_clock
    return stored.select("id", parse_wall_clock(dt, F.lit(False)).alias("dt"),
                         F.get(F.split(F.col("row"), ";"), 1).try_cast("int").alias("fl"), "row")


def read_wide_slots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the slots in the wide format, then read the files back into one row
    per entry (id, dt, fl, pos, type, energy_in, energy_out, dcm)."""
    path = output_dir(spark, "wide_slots", out_dir) + "/slots"
    rows = wide_slots.slots_to_wide(_raw_slots(spark, tables_dir))
    wide_slots.write_wide_slots(rows, path)
    return wide_slots.wide_to_entries(wide_slots.read_wide_text(spark, path))


def export_meter_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       mode: str = "overwrite") -> DataFrame:
    """Write the imputed series as one CSV folder per meter and return rows written
    per meter, counted from the files."""
    path = output_dir(spark, "meter_files", out_dir) + "/series"
    entries = ingest.parse_exchange_entries(exchange_lines(spark, tables_dir))
    decided = reconcile.decide_slots(reconcile.collect_slots(ingest.dedupe_entries(entries)))
    series = impute.impute_series(reconcile.reconcile_slots(decided))
    meter_files.write_by_meter(series, path, mode=mode)
    stored = meter_files.read_meter_files(spark, path)
    return stored.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
