"""Restated months and the gap-filling backtest against plain repetitions of the rules."""

from pyspark.sql import functions as F

from tests.compare import normalized
from wattgrid.functions.times import month_start
from wattgrid.operators import impute, ingest, reconcile
from wattgrid.plans import series
from wattgrid.plans.inputs import exchange_files


def test_restatements_repeat_the_reconciliation_of_the_files_known(spark, data_root):
    tables = f"{data_root}/sf0.001"
    entries = series.entries_table(spark, tables).cache()
    known = month_start(F.col("received_at"))
    files = exchange_files(spark, tables).select("file_name", known.alias("known_month"))
    got = series.monthly_energy_restatements(spark, tables).cache()
    months = [r[0] for r in got.select("known_month").distinct().orderBy("known_month").collect()]
    assert len(months) > 1
    for month in (months[0], months[len(months) // 2], months[-1]):
        so_far = entries.join(files.filter(F.col("known_month") <= F.lit(month)), "file_name", "left_semi")
        slots = reconcile.reconcile_slots(reconcile.decide_slots(reconcile.collect_slots(ingest.dedupe_entries(so_far))))
        sums = slots.groupBy("id", month_start(F.col("dt")).alias("month")).agg(F.sum("kWh").alias("kwh"), F.count("*").alias("slots"))
        expected = (entries.join(files.filter(F.col("known_month") == F.lit(month)), "file_name")
                    .groupBy("id", month_start(F.col("dt")).alias("month"), "known_month")
                    .agg(F.count_distinct("file_name").alias("files")).join(sums, ["id", "month"], "left")
                    .select("id", "month", "known_month", "files", F.coalesce("kwh", F.lit(0.0)).alias("kwh"),
                            F.coalesce("slots", F.lit(0)).alias("slots")))
        # Sums of doubles depend on their order in the last digits.
        got_rows, expected_rows = (normalized(df.withColumn("kwh", F.round("kwh", 6)).collect())
                                   for df in (got.filter(F.col("known_month") == F.lit(month)), expected))
        assert got_rows == expected_rows


def test_restatements_gather_each_slot_once(spark, data_root, capsys):
    # Sorts that follow each other in one task each hold its whole share of the reports.
    series.monthly_energy_restatements(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert plan.count("collect_list") > 0 and "SortAggregate" not in plan and "Window" not in plan


def test_backtest(spark):
    # Made-up meter M1: the same hour in three weeks and another hour; M2 has one hour only.
    rows = [("M1", "2021-01-04 10:00:00", 1.0), ("M1", "2021-01-11 10:00:00", 4.0), ("M1", "2021-01-18 10:00:00", 3.0),
            ("M1", "2021-01-18 11:00:00", 8.0), ("M2", "2021-01-04 10:00:00", 5.0), ("M3", "2021-01-04 10:00:00", None)]
    resolved = spark.createDataFrame(rows, "id string, dt string, kWh double").withColumn("dt", F.col("dt").cast("timestamp_ntz"))
    got = {r.id: tuple(r)[1:] for r in impute.imputation_backtest(resolved).collect()}
    # Estimates: 4 for the first hour, (1 + 3) / 2, 4, and the mean (1 + 4 + 3) / 3.
    expected = (4, 1, 2, 1, 16.0, 4 + 2 + 4 + 8 / 3, (3 + 2 + 1 + 8 - 8 / 3) / 4)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got["M1"], expected))
    assert got["M2"] == (1, 0, 0, 0, None, None, None) and got["M3"] == (0, 0, 0, 0, None, None, None)
