"""Queries without expected-result SQL, checked against brute-force versions, exact round
trips or their stated error bounds.  Small inputs are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from wattgrid.operators import cohort as cohort_ops
from wattgrid.operators.clustering import kmeans_profiles
from wattgrid.operators.forecast import forecast_next_day
from wattgrid.plans import cohort, exports, readings, series


def test_forecast_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2021, 3, 1)
    for meter, days in (("A", 40), ("B", 9), ("C", 3)):
        for h in range(days * 24):
            if meter == "C" and h >= 60:  # C never completes its third day
                continue
            if rng.random() < 0.05:
                continue
            rows.append((meter, start + dt.timedelta(hours=h), round(rng.random(), 3)))
    df = spark.createDataFrame(rows, "id string, timestamp timestamp_ntz, kWh double")
    got = {(r.id, r.hour): (r.forecast_kwh, r.basis) for r in forecast_next_day(df).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "timestamp", "kWh"])
    pdf["date"] = pdf.timestamp.dt.date
    pdf["hour"] = pdf.timestamp.dt.hour
    for meter, g in pdf.groupby("id"):
        full = g.groupby("date").hour.nunique()
        full_days = full[full == 24].index
        if len(full_days) == 0:
            assert not any(k[0] == meter for k in got)
            continue
        target = max(full_days) + dt.timedelta(days=1)
        for hour in range(24):
            gh = g[g.hour == hour].groupby("date").kWh.mean()
            lags = {(target - d).days: v for d, v in gh.items() if d < target}
            same = [v for lag, v in lags.items() if lag % 7 == 0 and 7 <= lag <= 28]
            week = [v for lag, v in lags.items() if 1 <= lag <= 7]
            every = list(lags.values())
            expected = (np.mean(same), "same_weekday") if same else \
                (np.mean(week), "last_week") if week else \
                (np.mean(every), "all_days") if every else (None, None)
            value, basis = got[(meter, hour)]
            assert basis == expected[1]
            if expected[0] is not None:
                assert math.isclose(value, expected[0], rel_tol=1e-9)


def _brute_kmeans(profiles: dict[str, np.ndarray], k: int, rounds: int):
    ids = sorted(profiles)
    x = np.array([profiles[i] for i in ids])
    centres = x[:k].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    d = ((x - centres[assign]) ** 2).sum(axis=1)
    return {i: (int(a), float(v)) for i, a, v in zip(ids, assign, d)}


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    shapes = [np.sin(np.linspace(0, np.pi, 24)) + 1.2, np.cos(np.linspace(0, np.pi, 24)) + 1.2,
              np.ones(24), np.linspace(0.1, 2, 24)]
    for m in range(30):
        base = shapes[m % 4] * (1 + rng.random()) + rng.random(24) * 0.3
        for h in range(24):
            rows.append((f"m{m:02d}", h, float(base[h])))
    rows += [("lacks_hour", h, 1.0) for h in range(23)]
    rows += [("zero", h, 0.0) for h in range(24)]
    means = spark.createDataFrame(rows, "id string, hour int, mean double")
    got = {r.id: (r.cluster, r.distance) for r in kmeans_profiles(means, 4, 50).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "hour", "mean"])
    profiles = {}
    for meter, g in pdf.groupby("id"):
        if len(g) == 24 and g["mean"].sum() != 0:
            v = g.sort_values("hour")["mean"].to_numpy()
            profiles[meter] = v / v.sum()
    want = _brute_kmeans(profiles, 4, 50)
    assert set(got) == set(want)
    for meter, (cluster, distance) in want.items():
        assert got[meter][0] == cluster
        assert math.isclose(got[meter][1], distance, rel_tol=1e-6, abs_tol=1e-12)


def test_sample_readings_laws(spark, data_root):
    d = f"{data_root}/sf0.1"
    full = readings.cohort_readings(spark, d)
    n = full.count()
    a = readings.sample_readings(spark, d, fraction=0.1, seed=5)
    b = readings.sample_readings(spark, d, fraction=0.1, seed=5)
    got_a, got_b = normalized(a.collect()), normalized(b.collect())
    assert got_a == got_b
    sd = math.sqrt(n * 0.1 * 0.9)
    assert abs(len(got_a) - 0.1 * n) <= 5 * sd
    counts = full.groupBy("id", "timestamp", "kWh").count()
    s_counts = a.groupBy("id", "timestamp", "kWh").count().alias("s")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("id", "timestamp", "kWh")]
    over = (s_counts.join(counts.alias("f"), cond, "left")
            .filter(F.col("f.count").isNull() | (F.col("s.count") > F.col("f.count"))))
    assert over.count() == 0


def test_kwh_quantiles_within_rank_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    feats = readings.features_table(spark, d)
    dist = (feats.filter(F.col("kWh").isNotNull()).select("id", "timestamp", "kWh", "tarriff")
            .distinct().toPandas())
    for row in readings.approx_kwh_quantiles_by_tariff(spark, d).collect():
        sel = dist[dist.tarriff.isna()] if row.tarriff is None else dist[dist.tarriff == row.tarriff]
        values = np.sort(sel.kWh.to_numpy())
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - target) <= 0.01 * len(values) + 1 for rk in ranks)


def test_wide_slots_round_trip(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.01"
    back = exports.read_wide_slots(spark, d, out_dir=scratch_dir)
    grouped = (back.groupBy("id", "dt", "fl")
               .agg(F.count(F.lit(1)).cast("int").alias("n"),
                    F.transform(F.array_sort(F.collect_list(F.struct(
                        "pos", "type", "energy_in", "energy_out", "dcm"))),
                        lambda e: F.struct(e["type"], e["energy_in"], e["energy_out"], e["dcm"]))
                    .alias("entries")))
    raw = series._distinct_entries(spark, d, keep_raw=True)
    from wattgrid.operators import reconcile
    slots = reconcile.collect_slots(raw, keep_raw=True).select(
        "id", "dt", "fl", "n", F.transform("entries", lambda e: F.struct(
            e["type"], e["energy_in_raw"], e["energy_out"], e["dcm"])).alias("entries"))
    assert normalized(grouped.collect()) == normalized(slots.collect())
    rows = spark.read.text(f"{scratch_dir}/slots").collect()
    assert all(len(r.value.split(";")) >= 50 for r in rows)


def test_wide_rows_keep_time_order_per_meter(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    exports.export_wide_slots(spark, d, out_dir=scratch_dir)
    files = spark.read.text(f"{scratch_dir}/slots").select(
        F.input_file_name().alias("f"), F.col("value"))
    for f, texts in files.toPandas().groupby("f"):
        stamps = [t.split(";")[0] for t in texts.value]
        assert stamps == sorted(stamps)


def test_meter_files_and_audit_log(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    written = normalized(exports.export_meter_files(spark, d, out_dir=scratch_dir).collect())
    again = normalized(exports.export_meter_files(spark, d, out_dir=scratch_dir).collect())
    expected = normalized(series.impute_series(spark, d).groupBy("id").count().collect())
    assert written == expected
    assert again == expected
    header = open(next(p for p in __import__("glob").glob(f"{scratch_dir}/series/id=*/*.csv"))).readline()
    assert header.strip() == "index,fl,kWh,imp"
    audit = f"{scratch_dir}/audit"
    first = series.append_audit_log(spark, d, audit_path=audit, run_ts=dt.datetime(2024, 1, 1))
    second = series.append_audit_log(spark, d, audit_path=audit, run_ts=dt.datetime(2024, 1, 2))
    assert first.count() == second.count() > 0
    assert spark.read.parquet(audit).count() == 2 * first.count()


def test_build_writes_every_stage_and_reruns_without_duplicates(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/build"
    series.build_meter_series(spark, d, out_dir=out)
    series.build_meter_series(spark, d, out_dir=out)
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in
              ("load_status", "resolved", "imputed", "reconciliation_stats", "imputation_stats")}
    assert normalized(stored["load_status"].collect()) == normalized(
        series.file_load_status(spark, d).collect())
    assert normalized(stored["resolved"].collect()) == normalized(
        series.reconcile_slots(spark, d).collect())
    assert normalized(stored["imputed"].collect()) == normalized(
        series.impute_series(spark, d).collect())
    assert normalized(stored["reconciliation_stats"].collect()) == normalized(
        series.reconciliation_stats(spark, d).collect())
    assert normalized(stored["imputation_stats"].collect()) == normalized(
        series.imputation_stats(spark, d).collect())
    lines = spark.read.parquet(f"{out}/lines")
    quarantined = lines.filter(F.col("outcome") == "quarantine").select(
        "file_name", "line_no", "line", "reason")
    assert normalized(quarantined.collect()) == normalized(
        series.quarantine_exchange_lines(spark, d).collect())


def test_meter_files_append_only_when_asked(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    once = {r.id: r.rows for r in exports.export_meter_files(spark, d, out_dir=scratch_dir).collect()}
    twice = {r.id: r.rows for r in
             exports.export_meter_files(spark, d, out_dir=scratch_dir, mode="append").collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_audit_queries_append_per_run(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.001"
    audit = f"{scratch_dir}/audit_logs"
    first = series.reconciliation_stats(spark, d, audit_dir=audit, run_ts=dt.datetime(2024, 1, 1))
    n = first.count()
    series.reconciliation_stats(spark, d, audit_dir=audit, run_ts=dt.datetime(2024, 1, 2))
    assert "run_ts" not in first.columns
    assert spark.read.parquet(f"{audit}/reconciliation_stats").count() == 2 * n
    imp = series.imputation_stats(spark, d, audit_dir=audit, run_ts=dt.datetime(2024, 1, 1))
    assert imp.count() == n
    assert spark.read.parquet(f"{audit}/imputation_stats").select("run_ts").distinct().count() == 1


def test_forecast_recovers_a_held_out_weekly_day(spark):
    start = dt.datetime(2021, 3, 1)
    # Made-up weekly pattern: the value depends only on weekday and hour.
    def value(ts):
        return round(0.1 + 0.01 * ts.weekday() + 0.02 * ts.hour, 4)
    hours = [start + dt.timedelta(hours=h) for h in range(36 * 24)]
    held_out_day = hours[-1].date()
    train = [("M", ts, value(ts)) for ts in hours if ts.date() != held_out_day]
    df = spark.createDataFrame(train, "id string, timestamp timestamp_ntz, kWh double")
    got = {r.hour: (r.forecast_kwh, r.target_date) for r in forecast_next_day(df).collect()}
    for hour in range(24):
        kwh, target = got[hour]
        assert target == held_out_day
        assert math.isclose(kwh, value(dt.datetime.combine(held_out_day, dt.time(hour))), rel_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attrition_counts_the_rows_of_each_step(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    contracts = cohort.standardize_contracts(spark, tables)
    households, selected = cohort_ops.household_contracts(contracts), cohort.cohort_table(spark, tables)
    read = selected.join(readings.cohort_readings(spark, tables), "id", "left_semi")
    steps = [contracts, contracts.filter("end_date between '2021-06-01' and '3020-03-01'"), households,
             households.filter("days_from_ref_to_end >= 365"), selected, read,
             read.join(readings.meters_with_zero_runs(spark, tables), "id", "left_anti")]
    got = cohort.cohort_attrition(spark, tables).orderBy("step").collect()
    assert [(r.rows, r.meters) for r in got] == [(s.count(), s.select("id").distinct().count()) for s in steps]


def test_attrition_of_empty_tables_has_every_step(spark, data_root, scratch_dir):
    for name in ("archive_rows", "meter_metadata"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert [tuple(r)[2:] for r in cohort.cohort_attrition(spark, scratch_dir).collect()] == [(0, 0)] * 7
