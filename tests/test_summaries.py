"""Contract validity, monthly household sketches and daily load sketches, against plain versions."""

import bisect
import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from wattgrid.operators import cohort as cohort_ops
from wattgrid.operators import summaries, validity
from wattgrid.plans import readings
from wattgrid.plans.inputs import meter_metadata

CONTRACTS = "id string, start_date date, end_date date, cnae string, postal_code string, p1_kw double, tarriff string"


def valid_contract(contracts: list[tuple], day: dt.date) -> tuple:
    """Contract columns of the one to use on a day, and the number of valid ones."""
    valid = [c for c in contracts if (c[1] or dt.date.min) <= day <= (c[2] or dt.date.max)]
    order = lambda c: (-(c[1] or dt.date.min).toordinal(), c[1] is None, -(c[2] or dt.date.max).toordinal(), c[2] is not None,
                       *((v is None, v or 0) for v in c[3:]))
    return (*min(valid, key=order)[1:], len(valid)) if valid else (*[None] * 6, 0)


def assert_valid_contracts(got, readings_rows, contracts):
    by_meter = collections.defaultdict(list)
    for c in set(map(tuple, contracts)):
        by_meter[c[0]].append(c)
    expected = collections.Counter((i, t, k, *valid_contract(by_meter[i], t.date())) for i, t, k in readings_rows)
    assert collections.Counter(map(tuple, got)) == expected


def test_valid_contracts(spark):
    rng = random.Random(11)
    day = lambda: rng.choice([None, dt.date(2021, 1, 1) + dt.timedelta(rng.randrange(30))])
    contracts = {(f"m{rng.randrange(5)}", day(), day(), rng.choice([None, "98"]), rng.choice([None, "a", "b"]),
                  rng.choice([None, 1.0, 2.0]), rng.choice([None, "x"])) for _ in range(60)}
    contracts |= {("m9", dt.date(2021, 1, 5), dt.date(9999, 12, 31), "98", None, None, None)}
    rows = [(f"m{rng.randrange(11)}", dt.datetime(2020, 12, 30, 23) + dt.timedelta(hours=rng.randrange(900)), rng.choice([None, 1.5]))
            for _ in range(900)]
    rows += rows[:20]
    got = validity.with_valid_contract(spark.createDataFrame(rows, "id string, timestamp timestamp_ntz, kWh double"),
                                       spark.createDataFrame(list(contracts), CONTRACTS))
    assert_valid_contracts(got.collect(), rows, contracts)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_valid_contracts_of_the_tables(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = readings.archive_readings(spark, tables).select("id", "timestamp", "kWh").collect()
    contracts = cohort_ops.standardize_contracts(meter_metadata(spark, tables)).collect()
    assert_valid_contracts(readings.readings_with_valid_contract(spark, tables).collect(), rows, contracts)


@pytest.mark.parametrize("households", [400, 60_000])
def test_month_overlaps(spark, households):
    # Made-up households that are present in some months only; null readings don't count.
    months = spark.range(5).withColumnRenamed("id", "m")
    rows = (spark.range(households).crossJoin(months).withColumn("h", F.pmod(F.xxhash64("id", "m"), F.lit(10)))
            .selectExpr("concat('h', id) AS id", "add_months(DATE'2022-01-01', CAST(m AS INT)) AS month",
                        "IF(m = 4 AND id > 0, NULL, IF(h < 2 + m, 1D, NULL)) AS kWh")
            .withColumn("timestamp", F.col("month").cast("timestamp_ntz")))
    present = collections.defaultdict(set)
    for r in rows.filter("kWh IS NOT NULL").collect():
        present[r.month].add(r.id)
    got = {(r.month_a, r.month_b): r.approx_households for r in
           summaries.month_overlaps(summaries.monthly_households(rows.union(rows))).collect()}
    assert set(got) == {(a, b) for a in present for b in present if a <= b}
    for (a, b), n in got.items():
        either = len(present[a] | present[b])
        assert abs(n - len(present[a] & present[b])) <= (0 if either <= 1_000 else 0.05 * either)


def test_load_percentiles(spark):
    rng = random.Random(12)
    start = dt.datetime(2021, 12, 20)
    rows = [(start + dt.timedelta(hours=rng.randrange(24 * 20)), rng.choice([None, 0.0, round(rng.lognormvariate(0, 2), 3)]))
            for _ in range(60_000)] + [(dt.datetime(2023, 5, 5), 2.5), (dt.datetime(2023, 5, 5), 1.0), (dt.datetime(2024, 5, 5), None)]
    daily = summaries.daily_loads(spark.createDataFrame(rows, "timestamp timestamp_ntz, kWh double")).cache()
    months = {(r.first_day, r.last_day) for r in summaries.calendar_periods(daily).collect()}
    assert months == {(dt.date(y, m, 1), dt.date(y, n, 31)) for y, m, n in
                      [(2021, 12, 12), (2021, 1, 12), (2022, 1, 1), (2022, 1, 12), (2023, 5, 5), (2023, 1, 12)]}
    asked = [*months, (dt.date(2021, 12, 31), dt.date(2022, 1, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    got = summaries.load_percentiles(daily, spark.createDataFrame(asked + asked, "first_day date, last_day date")).collect()
    assert len(got) == len(asked)
    for r in got:
        values = sorted(k for t, k in rows if k is not None and r.first_day <= t.date() <= r.last_day)
        assert r.readings == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not values:
                assert value is None
                continue
            target, slack = math.ceil(q * len(values)), max(0.01 * len(values), 1)
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= high and low - slack <= target <= high + slack
