"""Jobs that turn raw meter exchange files into reconciled and imputed series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators import erasure, impute, ingest, reconcile, resend
from wattgrid.plans.inputs import exchange_files, exchange_lines, output_dir, write_parquet
from wattgrid.session import table_path
from wattgrid.sources.exchange_files import read_exchange_files


def select_exchange_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.select_exchange_files(exchange_files(spark, tables_dir))


def entries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted entries as a lazy plan."""
    return ingest.parse_exchange_entries(exchange_lines(spark, tables_dir))


def _write_classified(lines: DataFrame, out: str) -> DataFrame:
    """Write every selected line once, partitioned by outcome (entry or quarantine),
    keeping the raw text only for quarantined lines; return the stored table."""
    classified = ingest.classify_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("entry")).otherwise(F.lit("quarantine"))
    ).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    classified.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/lines")
    # Declared, so that a delivery without any exchange line reads as an empty table.
    return lines.sparkSession.read.schema(classified.schema).parquet(f"{out}/lines")


def parse_exchange_entries(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Parse the selected exchange files: writes the entries and the quarantined lines
    (one stored table partitioned by outcome) and returns the entries as stored."""
    stored = _write_classified(exchange_lines(spark, tables_dir), output_dir(spark, "entries", out_dir))
    return stored.filter(F.col("outcome") == "entry").select(*ingest.ENTRY_OUTPUT)


def quarantine_exchange_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.quarantine_exchange_lines(exchange_lines(spark, tables_dir))


def file_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.file_load_status(exchange_files(spark, tables_dir),
                                   exchange_lines(spark, tables_dir))


def strict_meter_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.strict_meter_entries(exchange_lines(spark, tables_dir))


def _distinct_entries(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    entries = ingest.parse_exchange_entries(exchange_lines(spark, tables_dir), keep_raw=keep_raw)
    return ingest.dedupe_entries(entries)


def dedupe_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_entries(spark, tables_dir)


def collect_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.collect_slots(_distinct_entries(spark, tables_dir))


def decided_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot with its chosen value and rule (lazy)."""
    return reconcile.decide_slots(collect_slots(spark, tables_dir))


def reconcile_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile_slots(decided_slots(spark, tables_dir))


def reconciliation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter reconciliation counters as a lazy plan."""
    return reconcile.reconciliation_stats(decided_slots(spark, tables_dir))


def _append_run(df: DataFrame, path: str, run_ts: _dt.datetime | None) -> DataFrame:
    """Append ``df`` with a run timestamp to the audit table at ``path`` and return
    this run's rows as stored, without the timestamp."""
    stamp = F.lit(run_ts or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    df.select(stamp.alias("run_ts"), *df.columns).write.mode("append").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.filter(F.col("run_ts") == stamp).drop("run_ts")


def _audit_path(spark: SparkSession, name: str, audit_dir: str | None) -> str:
    from wattgrid.session import checkpoint_root
    base = audit_dir.rstrip("/") if audit_dir else f"{checkpoint_root(spark)}/wattgrid/audit"
    return f"{base}/{name}"


def reconciliation_stats(spark: SparkSession, tables_dir: str, audit_dir: str | None = None,
                         run_ts: _dt.datetime | None = None) -> DataFrame:
    """Per meter: largest slot, slot count and one counter per rule; appended with a
    run timestamp to the reconciliation audit log and returned for this run."""
    return _append_run(reconciliation_table(spark, tables_dir),
                       _audit_path(spark, "reconciliation_stats", audit_dir), run_ts)


def source_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.source_mix_by_month(reconcile_slots(spark, tables_dir))


def count_repeated_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.count_repeated_times(reconcile_slots(spark, tables_dir))


def conflicting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.conflicting_times(reconcile_slots(spark, tables_dir))


def complete_hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.complete_hourly_grid(reconcile_slots(spark, tables_dir))


def impute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.impute_series(reconcile_slots(spark, tables_dir))


def imputation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.imputation_backtest(reconcile_slots(spark, tables_dir))


def monthly_energy_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each meter's monthly energy changed as late and corrected files arrived."""
    return reconcile.monthly_restatements(entries_table(spark, tables_dir), exchange_files(spark, tables_dir))


def imputation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter imputation counters as a lazy plan."""
    resolved = reconcile_slots(spark, tables_dir)
    return impute.imputation_stats(resolved, impute.impute_series(resolved))


def imputation_stats(spark: SparkSession, tables_dir: str, audit_dir: str | None = None,
                     run_ts: _dt.datetime | None = None) -> DataFrame:
    """Per meter: repeated times, grid size and imputed hours; appended with a run
    timestamp to the imputation audit log and returned for this run."""
    return _append_run(imputation_table(spark, tables_dir),
                       _audit_path(spark, "imputation_stats", audit_dir), run_ts)


def build_meter_series(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """End to end: exchange files to imputed hourly series, with audit tables.

    Writes, below ``out_dir`` (overwritten on every run, never appended):
    ``lines`` (every selected line, partitioned by outcome: entries or quarantine with
    a reason), ``load_status``, ``slots`` (decided slots), ``resolved``, ``imputed``,
    ``reconciliation_stats`` and ``imputation_stats``.  Each stage reads the stored
    output of the one before, so a lost executor recomputes one stage, not the chain.
    Returns the imputed series as stored.
    """
    return _build_series(exchange_files(spark, tables_dir), exchange_lines(spark, tables_dir),
                         output_dir(spark, "meter_series", out_dir))


def series_from_exchange_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same from a folder of exchange files as delivered, one text file each.

    Files with other names are left out, and empty files are in the load status.
    """
    names = spark.read.format("binaryFile").load(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"))
    return _build_series(names, read_exchange_files(spark, folder), output_dir(spark, "meter_series", out_dir))


def _build_series(files: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    stored = _write_classified(lines, out)
    entries = stored.filter(F.col("outcome") == "entry").select(*ingest.ENTRY_OUTPUT)

    counts = (stored.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("outcome") == "entry").alias("accepted"),
                   F.count_if(F.col("outcome") == "quarantine").alias("rejected")))
    status = ingest.load_status(files, counts)
    status.write.mode("overwrite").parquet(f"{out}/load_status")

    slots = reconcile.decide_slots(reconcile.collect_slots(ingest.dedupe_entries(entries)))
    slots = write_parquet(slots, f"{out}/slots")
    resolved = write_parquet(reconcile.reconcile_slots(slots), f"{out}/resolved",
                             sort_by=["id", "dt"])
    reconcile.reconciliation_stats(slots).write.mode("overwrite").parquet(
        f"{out}/reconciliation_stats")
    imputed = write_parquet(impute.impute_series(resolved), f"{out}/imputed",
                            sort_by=["id", "dt"])
    impute.imputation_stats(resolved, imputed).write.mode("overwrite").parquet(
        f"{out}/imputation_stats")
    return imputed


def append_audit_log(spark: SparkSession, tables_dir: str, audit_path: str | None = None,
                     run_ts: _dt.datetime | None = None) -> DataFrame:
    """Append this run's per-meter reconciliation and imputation counters to a
    persistent audit table (earlier runs' rows are kept) and return this run's rows.

    ``audit_path`` defaults to ``<checkpoint>/wattgrid/audit/runs``, shared by all runs.
    """
    path = audit_path or _audit_path(spark, "runs", None)
    stamp = F.lit(run_ts or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    slots = decided_slots(spark, tables_dir)
    resolved = reconcile.reconcile_slots(slots)
    rec = reconcile.reconciliation_stats(slots).select("id", "rows", "max_entries", "skipped")
    imp = impute.imputation_stats(resolved, impute.impute_series(resolved))
    rows = (rec.join(imp, "id", "full")
            .select(stamp.alias("run_ts"), "id", "rows", "max_entries",
                    "skipped", "rep", "samples", "imp"))
    rows.write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    return stored.filter(F.col("run_ts") == stamp)



def meter_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, how much of its hourly series is backed by data.

    Accepted and quarantined lines (a quarantined line belongs to the non-blank id
    in its first field), slots and slots that kept a value, hours with conflicting
    values, grid hours, and the observed and imputed hours of the imputed series
    with the observed share.  Each part is aggregated per meter before the joins.
    """
    classified = ingest.classify_lines(exchange_lines(spark, tables_dir))
    named = classified.filter(F.col("id") != "")
    lines = named.groupBy("id").agg(
        F.count_if(F.col("reason").isNull()).alias("entries"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    entries = classified.filter(F.col("reason").isNull()).select(*ingest.ENTRY_OUTPUT)
    decided = reconcile.decide_slots(reconcile.collect_slots(ingest.dedupe_entries(entries)))
    slots = decided.groupBy("id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(~F.col("rule").isin("skipped", "error")).alias("kept_slots"))
    resolved = reconcile.reconcile_slots(decided)
    conflicts = impute.count_repeated_times(resolved).select("id", "conflicts")
    hours = impute.impute_series(resolved).groupBy("id").agg(
        F.count(F.lit(1)).alias("grid_hours"),
        F.count_if(F.col("imp") == 0).alias("observed_hours"),
        F.count_if(F.col("imp") == 1).alias("imputed_hours"))
    out = (lines.join(slots, "id", "left").join(conflicts, "id", "left")
           .join(hours, "id", "left"))
    counts = ["entries", "quarantined", "slots", "kept_slots", "conflicts", "grid_hours",
              "observed_hours", "imputed_hours"]
    filled = out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in counts])
    share = F.when(F.col("grid_hours") > 0, F.col("observed_hours") / F.col("grid_hours"))
    return filled.withColumn("observed_share", share)


def record_type_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each two record types agree on the hours that both report: slots, equal
    slots, mean values and mean absolute difference.

    A type's value in a slot is the mean of its energies there.  A slot holds at most one
    value for each of the eight types, so its pairs are few.
    """
    entries = collect_slots(spark, tables_dir).select("id", "dt", "fl", F.inline("entries"))
    values = (entries.filter(F.col("energy_in").isNotNull()).groupBy("id", "dt", "fl", "type")
              .agg(F.avg("energy_in").alias("value"))
              .groupBy("id", "dt", "fl").agg(F.collect_list(F.struct("type", "value")).alias("values")))
    pairs = (values.filter(F.size("values") > 1)
             .select("values", F.explode("values").alias("a")).select("a", F.explode("values").alias("b"))
             .filter(F.col("a.type") < F.col("b.type"))
             .select(F.col("a.type").alias("type_a"), F.col("b.type").alias("type_b"),
                     F.col("a.value").alias("a"), F.col("b.value").alias("b"),
                     F.abs(F.col("a.value") - F.col("b.value")).alias("d")))
    differs = F.when(F.col("d") < 0.00001, 0.0).otherwise(F.col("d"))
    return pairs.groupBy("type_a", "type_b").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(differs == 0).alias("equal_slots"),
        F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"), F.avg(differs).alias("mean_abs_diff"))


def monthly_surplus_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy that each meter took from and fed into the grid per month, to pay for surplus."""
    return reconcile.monthly_surplus(collect_slots(spark, tables_dir))


def resend_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hours that each distributor should send again, and why they had to be imputed.

    Stores the parsed lines and the decided slots below ``out_dir``; the series, the reasons
    and the senders all come from these.
    """
    out = output_dir(spark, "resend_requests", out_dir)
    entries = parse_exchange_entries(spark, tables_dir, out)
    decided = write_parquet(reconcile.decide_slots(reconcile.collect_slots(ingest.dedupe_entries(entries))), f"{out}/slots")
    imputed = impute.impute_series(reconcile.reconcile_slots(decided))
    return resend.resend_requests(imputed, decided, resend.main_senders(entries, exchange_files(spark, tables_dir)))


def erase_inactive_supply_points(spark: SparkSession, tables_dir: str, before: _dt.date = _dt.date(2022, 1, 1),
                                 out_dir: str | None = None) -> DataFrame:
    """Erase every delivered line of supply points without an entry since ``before``.

    Writes the remaining lines of all files as the table ``exchange_lines`` below ``out_dir``,
    and returns how many lines each file lost and kept.  The input stays as it is; the erased
    codes are written nowhere.
    """
    lines = exchange_lines(spark, tables_dir)
    inactive = erasure.inactive_ids(entries_table(spark, tables_dir), before)
    path = table_path(output_dir(spark, "erased_lines", out_dir), "exchange_lines")
    return erasure.erased_per_file(lines, write_parquet(erasure.without_lines_of(lines, inactive), path))
