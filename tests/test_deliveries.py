"""Surplus energy, resend requests, erasure and the forecast backtest against plain versions of
their rules.  Small inputs are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.test_golden import STAR5, _rules_by_hand
from wattgrid.functions.times import month_start
from wattgrid.operators import erasure, impute, reconcile, resend
from wattgrid.operators.forecast import forecast_backtest
from wattgrid.plans import series
from wattgrid.plans.inputs import exchange_files, exchange_lines

ENTRIES = ("id string, dt timestamp_ntz, fl int, type string, energy_in double, energy_out double, dcm double, "
           "first_file string, first_line int")
JANUARY = dt.datetime(2021, 1, 1)


def test_surplus_follows_the_reconciliation_rules(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for slot in range(300):
        meter, time = f"M{slot % 7}", JANUARY + dt.timedelta(hours=slot * 5)
        both = ([], [])
        for place in range(rng.choice([1, 1, 2, 3, 5])):
            kind = rng.choice(["A5D", "B5D", "F5D", "P5D", "RF5D", "F1", "P1", "P1D"])
            taken, fed = rng.choice([None, 0.25, 0.5]), rng.choice([None, 0.0, 0.5, 0.5, 2.0])
            rank = None if kind == "P5D" else rng.choice([None, 1.0, 2.0])
            written = fed * 1000 if fed is not None and kind in STAR5 else fed
            rows.append((meter, time, 0, kind, taken, written, rank, f"f{place}", 1))
            both[0].append((kind, taken, rank))
            both[1].append((kind, fed, rank))
        values = [None if rule in ("error", "skipped") else kwh for kwh, rule in map(_rules_by_hand, both)]
        sums = expected.setdefault((meter, time.date().replace(day=1)), [0.0, 0.0, 0])
        sums[0] += values[0] or 0
        sums[1] += values[1] or 0
        sums[2] += (values[1] or 0) > 0
    got = reconcile.monthly_surplus(reconcile.collect_slots(spark.createDataFrame(rows, ENTRIES))).collect()
    assert {(r.id, r.month): pytest.approx(list(r)[2:]) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_imported_energy_is_that_of_the_reconciled_slots(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = series.monthly_surplus_energy(spark, tables).select("id", "month", F.round("imported_kwh", 6)).collect()
    kept = (series.decided_slots(spark, tables).withColumn("kWh", F.when(~F.col("rule").isin("skipped", "error"), F.col("kWh")))
            .groupBy("id", month_start(F.col("dt")).alias("month")).agg(F.round(F.coalesce(F.sum("kWh"), F.lit(0.0)), 6)))
    assert normalized(got) == normalized(kept.collect())


def test_resend_runs_and_reasons(spark):
    def report(hour, kwh, flag=0, kind="B5D", file="B5D_a.0"):
        return ("M1", JANUARY + dt.timedelta(hours=hour), flag, kind, kwh, 0.0, None, file, 1)

    rows = [report(0, 1.0), report(4, None), report(5, 1.0), report(5, 2.0, flag=1), report(6, 1.0), report(6, 2.0, kind="F1"),
            report(7, None), report(9, 1.0)]
    decided = reconcile.decide_slots(reconcile.collect_slots(spark.createDataFrame(rows, ENTRIES)))
    imputed = impute.impute_series(reconcile.reconcile_slots(decided))
    entries = spark.createDataFrame([("M1", "a"), ("M1", "a"), ("M1", "b"), ("M1", "c"), ("M1", "c"), ("M1", "none")] + [("M1", "none")] * 3
                                    + [("M2", "none")], "id string, file_name string")
    files = spark.createDataFrame([("a", "S2"), ("b", "S1"), ("c", "S1"), ("none", None)], "file_name string, sender string")
    senders = resend.main_senders(entries, files)
    assert [tuple(r) for r in senders.collect()] == [("M1", "S1")]
    got = resend.resend_requests(imputed, decided, senders).orderBy("first_dt").collect()
    assert [(r.sender, r.reason, r.first_dt.hour, r.last_dt.hour, r.hours) for r in got] == [
        ("S1", "missing", 1, 3, 3), ("S1", "unusable", 4, 4, 1), ("S1", "conflict", 5, 5, 1), ("S1", "unusable", 6, 7, 2),
        ("S1", "missing", 8, 8, 1)]
    unknown = resend.resend_requests(imputed, decided, senders.filter("id = 'M2'"))
    assert {r.sender for r in unknown.collect()} == {None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resend_requests_cover_all_imputed_hours(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    requests = series.resend_requests(spark, tables)
    hours = requests.select("id", F.explode(F.sequence("first_dt", "last_dt", F.expr("INTERVAL 1 HOUR"))).alias("dt"))
    assert normalized(hours.collect()) == normalized(series.impute_series(spark, tables).filter("imp = 1").select("id", "dt").collect())


def test_erasure_removes_every_line_of_a_code(spark):
    lines = spark.createDataFrame(
        [("F1_a.0", 1, " OLD ;x"), ("F1_a.0", 2, "old;x"), ("notes.txt", 1, "OLD"), ("notes.txt", 2, None), ("notes.txt", 3, "OLDER;OLD"),
         ("F1_b.0", 1, "\tOLD\r"), ("F1_c.0", 1, "NEW;x"), ("F1_c.0", 1, "NEW;x")], "file_name string, line_no int, line string")
    entries = spark.createDataFrame([("OLD", dt.datetime(2021, 12, 31, 23)), ("NEW", dt.datetime(2021, 1, 1)), ("NEW", dt.datetime(2022, 1, 1))],
                                    "id string, dt timestamp_ntz")
    left = erasure.without_lines_of(lines, erasure.inactive_ids(entries, dt.date(2022, 1, 1)))
    assert left.columns == lines.columns
    assert normalized(left.collect()) == normalized(
        [("F1_a.0", 2, "old;x"), ("notes.txt", 2, None), ("notes.txt", 3, "OLDER;OLD"), ("F1_c.0", 1, "NEW;x"), ("F1_c.0", 1, "NEW;x")])
    assert {tuple(r) for r in erasure.erased_per_file(lines, left).collect()} == {("F1_a.0", 1, 1), ("notes.txt", 1, 2), ("F1_b.0", 1, 0)}


def test_series_after_erasure(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    removed = series.erase_inactive_supply_points(spark, tables, out_dir=scratch_dir)
    assert removed.agg(F.sum("removed") + F.sum("kept")).first()[0] == (
        exchange_lines(spark, tables).join(removed, "file_name", "left_semi").count())
    exchange_files(spark, tables).write.parquet(f"{scratch_dir}/exchange_files.parquet")
    inactive = erasure.inactive_ids(series.entries_table(spark, tables), dt.date(2022, 1, 1))
    expected = series.impute_series(spark, tables).join(inactive, "id", "left_anti")
    assert inactive.count() and normalized(series.impute_series(spark, scratch_dir).collect()) == normalized(expected.collect())
    assert series.erase_inactive_supply_points(spark, scratch_dir).count() == 0


def plain_backtest(values: dict[dt.datetime, float]) -> tuple | None:
    """Hours, energy and both mean errors of one household, hour by hour."""
    def mean(time, lags):
        known = [values[t] for lag in lags if (t := time - dt.timedelta(days=lag)) in values]
        return sum(known) / len(known) if known else None

    errors, full = {}, {}
    for time, value in values.items():
        full[time.date()] = full.get(time.date(), 0) + 1
        if time - dt.timedelta(days=7) in values:
            weekday, week, month = mean(time, (7, 14, 21, 28)), mean(time, range(1, 8)), mean(time, range(1, 29))
            forecasts = (mean(time, [7]), weekday, week, month, (weekday + week) / 2, (weekday + month) / 2)
            errors.setdefault(time.date(), []).append((value, [abs(value - f) for f in forecasts]))
    hours, kwh, naive, model = 0, 0.0, 0.0, 0.0
    for day in sorted(d for d, n in full.items() if n == 24)[-28:]:
        past = [e for d, of_day in errors.items() if 0 < (day - d).days <= 56 for _, e in of_day]
        sums = [sum(e[i] for e in past) for i in range(6)]
        for value, e in errors.get(day, []):
            hours, kwh, naive, model = hours + 1, kwh + value, naive + e[0], model + e[sums.index(min(sums))]
    return (hours, kwh, naive / hours, model / hours) if hours else None


def test_forecast_backtest(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for meter, days in (("A", 100), ("B", 20), ("C", 6)):
        values = {}
        for hour in range(days * 24):
            if rng.random() < 0.01:
                continue
            time = JANUARY + dt.timedelta(hours=hour)
            values[time] = round(0.2 + 0.1 * (time.hour > 17) + 0.1 * rng.random(), 3)
            rows += [(meter, time, values[time])] * rng.choice([1, 1, 2])
        conflict = rng.choice(list(values))
        rows += [(meter, conflict, 9.0), (meter, conflict + dt.timedelta(minutes=30), 5.0), (meter, conflict, None)]
        del values[conflict]
        expected[meter] = plain_backtest(values)
    got = forecast_backtest(spark.createDataFrame(rows, "id string, timestamp timestamp_ntz, kWh double")).collect()
    assert {r.id: pytest.approx(tuple(r)[1:]) for r in got} == {k: v for k, v in expected.items() if v}
    assert expected["C"] is None and expected["A"][3] < 0.9 * expected["A"][2]
