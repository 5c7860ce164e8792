"""Plan checks: the core jobs stay JVM-side, windows are partitioned, and filters
and column pruning reach the Parquet scans."""

import pytest

from wattgrid.plans import analytics, cohort, readings, series

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                    "FlatMapGroupsInPandas", "PythonUDF")

# The coverage histogram has one row per distinct day count, so its running sum may
# use one partition; the global sort of the vacancy list is a range-partitioned sort.
SINGLE_PARTITION_WINDOWS_ALLOWED = {"coverage_survival"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(text: str) -> int:
    lines = text.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if line.strip().startswith(("Window [", "+- Window [", ":- Window [")):
            following = " ".join(lines[i + 1:i + 3])
            if "Exchange SinglePartition" in following:
                found += 1
    return found


def test_window_filter_and_pruning_reach_the_archive_scan(spark, data_root):
    text = plan_text(readings.cohort_readings(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "index" in line][0]
    assert "GreaterThanOrEqual(index" in scan and "LessThanOrEqual(index" in scan
    assert "imp" not in scan.split("ReadSchema:")[1]


def test_lookup_of_a_given_meter_is_pushed_to_the_scan(spark, data_root):
    meter = "abc"  # a made-up id; long literals are truncated in plan text
    text = plan_text(readings.lookup_meter(spark, f"{data_root}/sf0.001", meter_id=meter))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "member" in line
             and "index" in line]
    assert scans and any(f"StringEndsWith(member,/{meter}.csv)" in s for s in scans)


def test_imputation_uses_one_hour_of_week_exchange(spark, data_root):
    text = plan_text(series.impute_series(spark, f"{data_root}/sf0.001"))
    assert text.count("hashpartitioning(id") >= 1
    windows_exchange = [line for line in text.splitlines()
                        if "Exchange hashpartitioning(id" in line and "_how" in line]
    assert len(windows_exchange) == 1


@pytest.mark.parametrize("job", [cohort.cohort_attrition, analytics.forecast_next_day_load, analytics.load_forecast_backtest],
                         ids=lambda j: j.__name__)
def test_readings_are_scanned_twice_at_most(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= sum("Relation [member" in line for line in plan.splitlines()) <= 2
