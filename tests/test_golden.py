"""Hand-worked cases for parsing, daylight saving, reconciliation, imputation,
contract cleaning and zero-day runs.  All meter ids and values are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wattgrid.functions.times import summer_flag
from wattgrid.operators import cohort, impute, ingest, readings, reconcile

T = dt.datetime


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_layouts_and_rejections(spark):
    rows = [
        ("P5D_a.0", 1, "M1;2021/07/01 12:00;1;250;0;"),
        ("F5D_a.1", 1, "M1;2021/01/10 08:00;0;1200;0;;;;;2;"),
        ("F1_a.0", 1, "M2;11;2021/01/10 08:00:45;0;3;0;;;;;;;1;"),
        ("P1D_a.0", 1, "M2;11;2021/07/01 00:00:00;1;4;0;0;;;;;;;;;;;;;;3;"),
        ("A5D_a.0", 1, "M1;2021/01/10 08:00;0;500;0\r"),
        ("A5D_b.0", 1, "M1;2021/01/10 08:00;0;500"),
        ("P5D_b.0", 1, "M3;2021/01/10 24:00;0;1;0;"),
        ("P5D_b.0", 2, ";2021/01/10 10:00;0;1;0;"),
        ("P5D_b.0", 3, "M3;2021/01/10 10:00;S;1;0;"),
        ("P5D_b.0", 4, "M3;2021/01/10 10:00;0;1,5;0;"),
        ("P5D_b.0", 5, "M3;2021/02/30 10:00;0;1;0;"),
        ("P5D_a.csv", 1, "M1;2021/07/01 12:00;1;250;0;"),
        ("P2D_a.0", 1, "M1;2021/07/01 12:00;1;250;0;"),
    ]
    classified = {(r.file_name, r.line_no): r for r in ingest.classify_lines(lines_df(spark, rows)).collect()}
    assert ("P5D_a.csv", 1) not in classified and ("P2D_a.0", 1) not in classified
    p5 = classified[("P5D_a.0", 1)]
    assert (p5.dt, p5.fl, p5.energy_in, p5.dcm, p5.reason) == (T(2021, 7, 1, 11), 1, 0.25, None, None)
    f5 = classified[("F5D_a.1", 1)]
    assert (f5.dt, f5.energy_in, f5.dcm) == (T(2021, 1, 10, 8), 1.2, 2.0)
    f1 = classified[("F1_a.0", 1)]
    assert (f1.dt, f1.energy_in, f1.dcm) == (T(2021, 1, 10, 8), 3.0, 1.0)
    p1d = classified[("P1D_a.0", 1)]
    assert (p1d.dt, p1d.energy_in, p1d.dcm) == (T(2021, 6, 30, 23), 4.0, 3.0)
    a5 = classified[("A5D_a.0", 1)]
    assert (a5.energy_in, a5.dcm, a5.reason) == (0.5, None, None)
    assert classified[("A5D_b.0", 1)].reason == "short"
    assert [classified[("P5D_b.0", i)].reason for i in range(1, 6)] == [
        "bad_time", "no_id", "bad_flag", "bad_number", "bad_time"]


@pytest.mark.parametrize("wall,flag,expected_dt,expected_fl", [
    ("2021/03/28 01:00", 0, T(2021, 3, 28, 1), 0),
    ("2021/03/28 03:00", 1, T(2021, 3, 28, 2), 1),
    ("2021/03/28 04:00", 1, T(2021, 3, 28, 3), 1),
    ("2021/10/31 02:00", 1, T(2021, 10, 31, 1), 1),
    ("2021/10/31 02:00", 0, T(2021, 10, 31, 2), 0),
])
def test_daylight_saving(spark, wall, flag, expected_dt, expected_fl):
    df = lines_df(spark, [("P5D_x.0", 1, f"M1;{wall};{flag};100;0;")])
    row = ingest.parse_exchange_entries(df).select("dt", summer_flag(F.col("dt")).alias("f")).first()
    assert (row.dt, row.f) == (expected_dt, expected_fl)


STAR5 = {"A5D", "B5D", "F5D", "P5D", "RF5D"}
RECONCILE_CASES = [
    ([("B5D", 500, None)], 0.5, "unique"),
    ([("F5D", 900, 1), ("P5D", 250, None)], 0.25, "p5d_wins"),
    ([("P5D", 250, None), ("P5D", 750, None)], 0.5, "p5d_mean"),
    ([("P5D", 250, None), ("P5D", None, None)], None, "p5d_mean"),
    ([("P1D", 2, 1), ("F5D", 750, 6)], 0.75, "f5d_wins"),
    ([("F5D", 250, 3), ("F5D", 750, 1)], 0.75, "f5d_min"),
    ([("F5D", 750, 1), ("F5D", 250, 1)], 0.75, "f5d_min"),
    ([("F5D", 250, 1), ("F5D", 250, 2), ("F5D", 750, 3)], 0.25, "f5d_mean"),
    ([("F5D", 250, None), ("F5D", 750, 2)], 0.75, "f5d_min"),
    ([("F5D", 250, None), ("F5D", 750, None), ("A5D", 500, None)], None, "error"),
    ([("A5D", 500, None), ("P1D", 2, 1)], 2.0, "p1d_wins"),
    ([("P1D", 2, 2), ("P1D", 3, 1)], 3.0, "p1d_min"),
    ([("P1D", 2, 1), ("P1D", 2, 2)], 2.0, "p1d_mean"),
    ([("RF5D", 900, None), ("A5D", 500, None)], 0.5, "a5d_wins"),
    ([("A5D", 500, None), ("A5D", 1000, None)], 0.75, "a5d_mean"),
    ([("B5D", 2000, None), ("F1", 2, None)], 2.0, "equal_in"),
    ([("B5D", 2000, None), ("P1", 3, None)], None, "skipped"),
]


def test_reconciliation_rules(spark):
    rows = []
    for case_no, (entries, _, _) in enumerate(RECONCILE_CASES):
        for pos, (typ, raw, dcm) in enumerate(entries):
            kwh = None if raw is None else (raw / 1000 if typ in STAR5 else float(raw))
            rows.append((f"M{case_no:02d}", T(2021, 1, 1), 0, typ, kwh, 0.0,
                         None if dcm is None else float(dcm), f"file{pos:02d}", 1))
    schema = ("id string, dt timestamp_ntz, fl int, type string, energy_in double, "
              "energy_out double, dcm double, first_file string, first_line int")
    decided = reconcile.decide_slots(reconcile.collect_slots(spark.createDataFrame(rows, schema)))
    got = {r.id: (r.kWh, r.rule) for r in decided.collect()}
    for case_no, (_, kwh, rule) in enumerate(RECONCILE_CASES):
        assert got[f"M{case_no:02d}"][1] == rule, case_no
        if rule not in ("error", "skipped"):
            assert got[f"M{case_no:02d}"][0] == pytest.approx(kwh) if kwh is not None \
                else got[f"M{case_no:02d}"][0] is None
    stats = reconcile.reconciliation_stats(decided).agg(F.sum("rows"), F.sum("skipped")).first()
    assert stats[0] == len(RECONCILE_CASES) and stats[1] == 1


def test_imputation_case(spark):
    rows = [("M", T(2021, 1, 4, 0), 0, 1.0), ("M", T(2021, 1, 4, 0), 1, 1.0),
            ("M", T(2021, 1, 4, 1), 0, 0.1234), ("M", T(2021, 1, 11, 0), 0, 5.0),
            ("M", T(2021, 1, 11, 0), 1, 6.0), ("M", T(2021, 1, 24, 23), 0, 3.0),
            ("M", T(2021, 1, 25, 0), 0, 2.0)]
    resolved = spark.createDataFrame(rows, "id string, dt timestamp_ntz, fl int, kWh double")
    series = impute.impute_series(resolved)
    got = {r.dt: (r.kWh, r.imp) for r in series.collect()}
    assert len(got) == 505
    assert got[T(2021, 1, 4, 0)] == (1.0, 0)
    assert got[T(2021, 1, 11, 0)] == (1.5, 1)
    assert got[T(2021, 1, 18, 0)] == (1.5, 1)
    assert got[T(2021, 1, 11, 1)] == (0.1234, 1)
    assert got[T(2021, 1, 10, 23)] == (3.0, 1)
    assert got[T(2021, 1, 5, 0)] == (1.531, 1)
    stats = impute.imputation_stats(resolved, series).first()
    assert (stats.rep, stats.samples, stats.imp) == (4, 505, 501)


def test_half_even_rounding_of_neighbours(spark):
    rows = [("M", T(2021, 1, 4, 0), 0, 0.002), ("M", T(2021, 1, 18, 0), 0, 0.003)]
    resolved = spark.createDataFrame(rows, "id string, dt timestamp_ntz, fl int, kWh double")
    got = {r.dt: r.kWh for r in impute.impute_series(resolved).collect()}
    assert got[T(2021, 1, 11, 0)] == 0.002


def test_meter_without_grid_gets_minus_one(spark):
    rows = [("M", T(2021, 1, 4, 0), 0, 1.0), ("M", T(2021, 1, 4, 0), 1, 2.0)]
    resolved = spark.createDataFrame(rows, "id string, dt timestamp_ntz, fl int, kWh double")
    stats = impute.imputation_stats(resolved, impute.impute_series(resolved)).first()
    assert (stats.rep, stats.samples, stats.imp) == (-1, 0, 0)


def test_contract_cohort_cases(spark):
    def raw(cups, alta, baja, cnae, p1):
        return (cups, alta, baja, cnae, "48001", "Bilbao", "2.0TD", p1, "NA", "NA", "NA", "NA", "NA")
    rows = [raw("C1", "15/03/2019", "2022-06-01", "9820", "3.45"),
            raw("C2", "2019-03-15", "31/05/2022", "9820", "3.45"),
            raw("C3", "NA", "2023-06-01", "9810", "NA"),
            raw("C4", "2019-03-15", "NA", "9820", "3.45"),
            raw("C5", "2019-03-15", "2023-06-01", "9699", "3.45"),
            raw("C5", "2019-03-15", "2023-06-01", "9900", "3.45"),
            raw("C6", "2019-03-15", "2023-06-01", "98", "3.45"),
            raw("C7", "2019-03-15", "2022-06-01", "9820", "3.45"),
            raw("C7", "2019-03-15", "2023-06-01", "9820", "4.6"),
            raw("C7", "2019-03-15", "2022-12-01", "9820", "4.6"),
            raw("C7", "2019-03-15", "2022-12-01", "9820", "4.6")]
    cols = ("cups string, fecha_alta string, fecha_baja string, cnae string, codigo_postal string, "
            "municipio string, tarifa_atr string, p1_kw string, p2_kw string, p3_kw string, "
            "p4_kw string, p5_kw string, p6_kw string")
    contracts = cohort.standardize_contracts(spark.createDataFrame(rows, cols))
    assert contracts.count() == 10
    result = cohort.select_cohort(contracts)
    got = sorted((r.id, r.days_from_ref_to_end, r.start_date, r.p1_kw) for r in result.collect())
    cut = dt.date(2021, 6, 1)
    assert got == [("C1", 365, cut, 3.45), ("C3", 730, None, None), ("C6", 730, cut, 3.45),
                   ("C7", 365, cut, 3.45), ("C7", 730, cut, 4.6)]
    one = {r.id: r.days_from_ref_to_end for r in cohort.one_contract_per_meter(result).collect()}
    assert one["C7"] == 365
    longest = {r.id: r.days_from_ref_to_end
               for r in cohort.one_contract_per_meter(result, keep="longest").collect()}
    assert longest["C7"] == 730


@pytest.mark.parametrize("totals,flagged", [
    ([1, 0, 0.009, 1], True),
    ([0, 1, 0], False),
    ([0, None, 0], False),
    ([0, 0.010], False),
    ([0, "nulls"], True),
])
def test_zero_day_runs(spark, totals, flagged):
    rows = []
    for day, total in enumerate(totals):
        ts = T(2021, 7, 1 + day, 12)
        if total is None:
            continue
        if total == "nulls":
            rows += [("M", ts, None), ("M", ts.replace(hour=13), None)]
        else:
            rows.append(("M", ts, float(total)))
    df = spark.createDataFrame(rows, "id string, timestamp timestamp_ntz, kWh double")
    runs = readings.zero_day_runs(readings.daily_totals(df))
    assert (readings.meters_with_zero_runs(runs).count() == 1) == flagged


def test_readings_outside_periods(spark):
    d = dt.date
    periods = spark.createDataFrame(
        [("A", None, d(2021, 1, 10)), ("A", d(2021, 1, 5), d(2021, 1, 7)),
         ("A", d(2021, 1, 20), d(2021, 1, 25)), ("B", d(2021, 2, 1), d(2021, 2, 1))],
        "id string, start_date date, end_date date")
    stamps = [("A", T(2021, 1, 1, 5)), ("A", T(2021, 1, 10, 23)), ("A", T(2021, 1, 11, 0)),
              ("A", T(2021, 1, 15, 1)), ("A", T(2021, 1, 15, 1)), ("A", T(2021, 1, 22, 3)),
              ("A", T(2021, 1, 26, 0)), ("B", T(2021, 2, 1, 0)), ("C", T(2021, 3, 1, 0))]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in stamps],
                               "id string, timestamp timestamp_ntz, kWh double")
    got = {r.id: (r.readings, r.outside, r.first_outside, r.last_outside)
           for r in readings.readings_outside_periods(df, periods).collect()}
    assert got["A"] == (7, 4, T(2021, 1, 11, 0), T(2021, 1, 26, 0))
    assert got["B"] == (1, 0, None, None)
    assert got["C"] == (1, 1, T(2021, 3, 1, 0), T(2021, 3, 1, 0))


@pytest.fixture()
def madrid_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_logic_ignores_the_session_zone(madrid_session):
    spark = madrid_session
    rows = [("P5D_x.0", 1, "M1;2021/03/28 03:00;1;100;0;"),
            ("P5D_x.0", 2, "M1;2021/03/28 02:00;0;100;0;"),
            ("P5D_x.0", 3, "M1;2021/10/31 02:00;1;100;0;"),
            ("P5D_x.0", 4, "M1;2021/10/31 02:00;0;100;0;")]
    got = [(r.dt, r.f) for r in ingest.parse_exchange_entries(lines_df(spark, rows))
           .select("line_no", "dt", summer_flag(F.col("dt")).alias("f")).orderBy("line_no").collect()]
    assert got == [(T(2021, 3, 28, 2), 1), (T(2021, 3, 28, 2), 1),
                   (T(2021, 10, 31, 1), 1), (T(2021, 10, 31, 2), 0)]
    test_imputation_case(spark)


def test_contract_overlaps_match_all_pairs(spark):
    import itertools
    d = dt.date
    # Made-up periods: nested, identical, touching on one day, disjoint and invalid.
    rows = [("A", d(2020, 1, 1), d(2020, 12, 31), "9820", "48001", 3.45, "2.0TD"),
            ("A", d(2020, 3, 1), d(2020, 3, 31), "9820", "48001", 4.6, "2.0TD"),
            ("A", d(2020, 3, 1), d(2020, 3, 31), "9820", "48001", 5.75, "2.0TD"),
            ("A", d(2020, 12, 31), d(2021, 6, 30), "9820", "48001", 3.45, "3.0TD"),
            ("A", d(2022, 1, 1), d(2022, 2, 1), "9820", "48001", 3.45, "2.0TD"),
            ("A", d(2023, 1, 1), d(2022, 1, 1), "9820", "48001", 3.45, "2.0TD"),
            ("A", None, d(2022, 1, 1), "9820", "48001", 3.45, "2.0TD"),
            ("B", d(2021, 1, 1), d(2021, 1, 1), "9820", None, None, None),
            ("B", d(2021, 1, 1), d(2021, 1, 1), "9820", "01001", None, None)]
    schema = ("id string, start_date date, end_date date, cnae string, postal_code string, "
              "p1_kw double, tarriff string")
    got = sorted(tuple(r) for r in cohort.contract_overlaps(spark.createDataFrame(rows, schema)).collect())

    def order_key(r):
        return tuple((v is None, v if v is not None else 0) for v in r[1:])

    valid = [r for r in rows if r[1] is not None and r[2] is not None and r[1] <= r[2]]
    want = []
    for x, y in itertools.combinations(valid, 2):
        if x[0] != y[0]:
            continue
        a, b = sorted([x, y], key=order_key)
        lo, hi = max(a[1], b[1]), min(a[2], b[2])
        if lo <= hi:
            want.append((a[0], a[1], a[2], a[6], b[1], b[2], b[6], (hi - lo).days + 1))
    assert got == sorted(want)


def test_top_k_per_group_with_a_hot_group(spark):
    from wattgrid.operators.topk import top_k_per_group
    rng = random.Random(11)
    # Made-up totals: group "hot" holds most rows, others are small; ties included.
    rows = [("hot", f"m{i:04d}", float(rng.randint(0, 50))) for i in range(3000)]
    rows += [(f"g{g}", f"m{g}{i}", float(rng.randint(0, 5))) for g in range(5) for i in range(7)]
    df = spark.createDataFrame(rows, "grp string, id string, total double")
    got = top_k_per_group(df, ["grp"], [F.col("total").desc(), F.col("id").asc()], 10,
                          spread_col="id", buckets=16)
    got = sorted((r.grp, r.rank, r.id) for r in got.collect())
    want = []
    for grp in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == grp), key=lambda r: (-r[2], r[1]))[:10]
        want += [(grp, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def _rules_by_hand(entries):
    """The source-priority rules written out plainly: (kWh, rule) for one slot whose
    entries are (type, energy_in, dcm) in slot order."""
    if len(entries) == 1:
        return entries[0][1], "unique"

    def of(t):
        return [e for e in entries if e[0] == t]

    def mean(group):
        values = [e[1] for e in group]
        return (None if any(v is None for v in values) else sum(values) / len(values))

    def ranked(group, prefix):
        if len(group) == 1:
            return group[0][1], f"{prefix}_wins"
        usable = [e for e in group if e[2] is not None]
        if not usable:
            return None, "error"
        best = min(e[2] for e in usable)
        v = next(e[1] for e in usable if e[2] == best)
        if v is None:
            return None, "error"
        equal = sum(1 for e in group if e[1] == v)
        return v, f"{prefix}_min" if equal == 1 else f"{prefix}_mean"

    if of("P5D"):
        g = of("P5D")
        return (g[0][1], "p5d_wins") if len(g) == 1 else (mean(g), "p5d_mean")
    if of("F5D"):
        return ranked(of("F5D"), "f5d")
    if of("P1D"):
        return ranked(of("P1D"), "p1d")
    if of("A5D"):
        g = of("A5D")
        return (g[0][1], "a5d_wins") if len(g) == 1 else (mean(g), "a5d_mean")
    values = [e[1] for e in entries]
    if all(v is not None for v in values) and all(v == values[0] for v in values):
        return values[0], "equal_in"
    return None, "skipped"


def test_reconciliation_matches_rules_written_out(spark):
    rng = random.Random(5)
    types = ["A5D", "B5D", "F5D", "P5D", "RF5D", "F1", "P1", "P1D"]
    slots, rows = {}, []
    for s in range(400):
        n = rng.choice([1, 1, 2, 2, 3, 4, 6])
        entries = []
        for pos in range(n):
            typ = rng.choice(types)
            kwh = rng.choice([None, 0.25, 0.5, 0.5, 0.75, 1.0])
            dcm = None if typ == "P5D" else rng.choice([None, 1.0, 1.0, 2.0, 3.0])
            entries.append((typ, kwh, dcm))
            rows.append((f"S{s:03d}", T(2021, 1, 1), 0, typ, kwh, 0.0, dcm, f"f{pos:02d}", 1))
        slots[f"S{s:03d}"] = entries
    schema = ("id string, dt timestamp_ntz, fl int, type string, energy_in double, "
              "energy_out double, dcm double, first_file string, first_line int")
    decided = reconcile.decide_slots(reconcile.collect_slots(spark.createDataFrame(rows, schema)))
    got = {r.id: (r.kWh, r.rule) for r in decided.collect()}
    for sid, entries in slots.items():
        kwh, rule = _rules_by_hand(entries)
        assert got[sid][1] == rule, (sid, entries)
        if rule not in ("error", "skipped"):
            assert (got[sid][0] is None and kwh is None) or got[sid][0] == pytest.approx(kwh), sid


def _impute_by_hand(rows):
    """Imputation rules written out plainly for one meter: rows are (dt, fl, kWh)."""
    import numpy as np
    by_dt = {}
    for t, _, v in rows:
        by_dt.setdefault(t, []).append(v)
    survivors = {}
    for t, values in by_dt.items():
        distinct = {v for v in values if v is not None}
        if len(distinct) <= 1:
            survivors[t] = next(iter(distinct)) if distinct else None
    if not survivors:
        return {}
    lo, hi = min(survivors), max(survivors)
    grid = []
    t = lo
    while t <= hi:
        grid.append(t)
        t += dt.timedelta(hours=1)
    observed = {t: v for t, v in survivors.items() if v is not None}
    mean = sum(observed.values()) / len(observed) if observed else None
    week = dt.timedelta(hours=168)
    out = {}
    for t in grid:
        v = survivors.get(t)
        if v is not None:
            out[t] = (v, 0)
            continue
        p = f = None
        k = t - week
        while k >= lo:
            if k in observed:
                p = observed[k]
                break
            k -= week
        k = t + week
        while k <= hi:
            if k in observed:
                f = observed[k]
                break
            k += week
        if p is not None and f is not None:
            value = float(np.round((p + f) / 2, 3))
        elif p is not None or f is not None:
            value = p if p is not None else f
        else:
            value = None if mean is None else float(np.round(mean, 3))
        out[t] = (value, 1)
    return out


def test_imputation_matches_rules_written_out(spark):
    rng = random.Random(9)
    rows, expected = [], {}
    for m in range(6):
        meter = f"M{m}"
        start = T(2021, 1, 4) + dt.timedelta(hours=rng.randint(0, 30))
        mine = []
        for h in range(rng.randint(200, 900)):
            if rng.random() < 0.55:
                continue
            t = start + dt.timedelta(hours=h)
            v = rng.choice([None, 0.001, 0.002, 0.003, 0.1234, 1.5, 2.25])
            mine.append((t, 0, v))
            if rng.random() < 0.05:  # a second report of the same hour with the other flag
                mine.append((t, 1, rng.choice([v, 0.5])))
        rows += [(meter, t, f, v) for t, f, v in mine]
        expected[meter] = _impute_by_hand(mine)
    resolved = spark.createDataFrame(rows, "id string, dt timestamp_ntz, fl int, kWh double")
    got = {}
    for r in impute.impute_series(resolved).collect():
        got.setdefault(r.id, {})[r.dt] = (r.kWh, r.imp)
    for meter, want in expected.items():
        have = got.get(meter, {})
        assert set(have) == set(want), meter
        for t, (value, imp) in want.items():
            assert have[t][1] == imp, (meter, t)
            assert (have[t][0] is None and value is None) or have[t][0] == pytest.approx(value), (meter, t)


LAYOUT_FIELDS = {  # type: (time, flag, in, out, dcm, seconds, Wh)
    "A5D": (1, 2, 3, 4, 9, False, True), "B5D": (1, 2, 3, 4, 9, False, True),
    "F5D": (1, 2, 3, 4, 9, False, True), "RF5D": (1, 2, 3, 4, 9, False, True),
    "P5D": (1, 2, 3, 4, None, False, True), "F1": (2, 3, 4, 5, 12, True, False),
    "P1": (2, 3, 4, 6, 20, True, False), "P1D": (2, 3, 4, 6, 20, True, False)}


def _parse_by_hand(file_type, line):
    """The line rules written out plainly: (reason, dt, fl, energy_in, energy_out, dcm)."""
    import re
    ti, fi, ii, oi, di, sec, wh = LAYOUT_FIELDS[file_type]
    f = line.strip(" \t\r\n\x0b\x0c").split(";")
    if len(f) < oi + 1:
        return ("short",)
    if f[0].strip() == "":
        return ("no_id",)
    shape = r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:[0-5]\d" if sec else r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}"
    try:
        if not re.fullmatch(shape, f[ti]):
            raise ValueError
        wall = dt.datetime.strptime(f[ti][:16], "%Y/%m/%d %H:%M")
    except ValueError:
        return ("bad_time",)
    flag = f[fi].strip()
    if flag not in ("0", "1"):
        return ("bad_flag",)
    number = r"[+-]?(\d+(\.\d*)?|\.\d+)"

    def num(i):
        if i is None or i >= len(f) or f[i].strip() == "":
            return None
        if not re.fullmatch(number, f[i].strip()):
            raise ValueError
        return float(f[i].strip())
    try:
        e_in, e_out, dcm = num(ii), num(oi), num(di)
    except ValueError:
        return ("bad_number",)
    if e_in is not None and wh:
        e_in = e_in / 1000
    stamp = wall - dt.timedelta(hours=1) if flag == "1" else wall
    return (None, stamp, int(flag), e_in, e_out, dcm)


def test_parser_matches_rules_written_out(spark):
    rng = random.Random(13)
    rows, expected = [], {}
    for n in range(600):
        typ = rng.choice(list(LAYOUT_FIELDS))
        ti, fi, ii, oi, di, sec, _ = LAYOUT_FIELDS[typ]
        width = max(oi, di or 0) + 1 + rng.choice([0, 0, 0, 3, 40])
        fields = ["0"] * width
        # Made-up meter lines with assorted damage.
        fields[0] = rng.choice(["ES0001", "ES0002", "", " "])
        day = rng.choice(["2021/03/28", "2021/02/30", "2021-03-28", "2021/10/31"])
        clock = rng.choice(["02:00", "03:00", "24:00", "23:59", "2:00"])
        fields[ti] = f"{day} {clock}" + (rng.choice([":00", ":59", ":60"]) if sec else "")
        fields[fi] = rng.choice(["0", "1", "1", "2", "S", "", " 1"])
        fields[ii] = rng.choice(["250", "1200.0", "", "3,5", ".5", "7."])
        fields[oi] = rng.choice(["0", "", "x"])
        if di is not None and di < width:
            fields[di] = rng.choice(["", "1", "2", "a"])
        if rng.random() < 0.1:
            fields = fields[:rng.randint(1, oi)]
        line = ";".join(fields) + rng.choice(["", "\r", "  "])
        name = f"{typ}_x.{n % 3}"
        rows.append((name, n, line))
        expected[(name, n)] = _parse_by_hand(typ, line)
    classified = ingest.classify_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    for r in classified.collect():
        want = expected[(r.file_name, r.line_no)]
        assert r.reason == want[0], (r.line, want)
        if want[0] is None:
            assert (r.dt, r.fl, r.energy_in, r.energy_out, r.dcm) == want[1:], r.line
