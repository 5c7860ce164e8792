"""The inbox streams over files as they may really arrive."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from wattgrid.operators import impute, ingest, reconcile
from wattgrid.sources.exchange_files import read_exchange_files
from wattgrid.streaming import inbox as streams

# Made-up readings; the last line of a file has no line feed.
LINE = "ES000000000000000{}AB;2021/03/{:02} {:02}:00;0;{};0;0;0;0;0;1;1"


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """A query keeps its number of state partitions; a few rows need no more than two."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def expected_slots(spark, inbox):
    entries = ingest.parse_exchange_entries(read_exchange_files(spark, inbox))
    return reconcile.reconcile_slots(reconcile.decide_slots(reconcile.collect_slots(ingest.dedupe_entries(entries))))


def test_ingest_with_odd_files(spark, scratch_dir):
    inbox, table, progress = (f"{scratch_dir}/{d}" for d in ("inbox", "lines", "progress"))
    files = [("notes.txt", "not an exchange file"), ("F5D_1_2_20210301.0", ""),
             ("F5D_1_2_20210302.0", LINE.format(1, 1, 1, 100) + "\n" + LINE.format(1, 1, 2, 200)),
             ("F5D_1_2_20210302.1", LINE.format(1, 1, 2, 250)), ("A5D_1_2_20210303.0", "broken line\n")]
    for n, (name, text) in enumerate(files):
        land(inbox, name, text)
        if n == 3:  # delivered late, with its old date
            os.utime(f"{inbox}/{name}", (1_600_000_000, 1_600_000_000))
        if n != 1:
            streams.start_ingest(spark, inbox, table, progress, files_per_batch=1).awaitTermination()
    entries = ingest.parse_exchange_entries(read_exchange_files(spark, inbox))
    assert entries.count() == 3
    assert normalized(streams.ingested_entries(spark, table).select(entries.columns).collect()) == normalized(entries.collect())
    assert [r.reason for r in streams.quarantined_lines(spark, table).collect()] == ["short"]


@pytest.mark.parametrize("stored", [None, "daily", "series"])
def test_late_and_conflicting_files(spark, scratch_dir, stored):
    inbox, table, progress = (f"{scratch_dir}/{d}" for d in ("inbox", "table", "progress"))
    # The second file contradicts the only hour of meter 2, which then has no value; the
    # third reports an earlier day of meter 1, and the last repeats the first.
    first = "\n".join([LINE.format(1, 9, 1, 100), LINE.format(1, 9, 2, ""), LINE.format(2, 9, 1, 300)])
    files = [("B5D_1_2_20210310.0", first), ("B5D_1_2_20210311.0", LINE.format(2, 9, 1, 400)),
             ("F5D_1_2_20210312.0", LINE.format(1, 2, 1, 500)), ("B5D_1_2_20210310.1", first)]
    for name, text in files:
        land(inbox, name, text)
        streams.start_refresh(spark, inbox, progress, files_per_batch=1,
                              **({stored: table} if stored else {})).awaitTermination()
        slots = expected_slots(spark, inbox)
        assert normalized(streams.current_slots(spark, progress).collect()) == normalized(slots.collect())
        if stored == "daily":
            assert normalized(streams.current_daily(spark, table).collect()) == normalized(streams.daily_totals(slots).collect())
        if stored == "series":
            assert normalized(streams.current_series(spark, table).collect()) == normalized(impute.impute_series(slots).collect())
    assert slots.select("id").distinct().count() == 1
    if stored == "series":  # the third file reports one meter only
        written = spark.read.parquet(table).filter("batch = 2").select("id").distinct()
        assert written.collect() == [(slots.first().id,)]


@pytest.mark.parametrize("stored", ["daily", "series"])
def test_refresh_keeps_each_report_once_without_python(spark, scratch_dir, stored, capsys):
    inbox, table, progress = (f"{scratch_dir}/{d}" for d in ("inbox", "table", "progress"))
    for version in range(2):  # the second file repeats the first
        land(inbox, f"B5D_1_2_20210310.{version}", LINE.format(1, 9, 1, 100) + "\n" + LINE.format(1, 9, 2, 200))
    query = streams.start_refresh(spark, inbox, progress, **{stored: table})
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan and "InPySpark" not in plan
    assert spark.read.format("statestore").load(progress).count() == 2


def test_grid_hours_of_meters_are_generated_in_several_tasks(spark):
    slots = spark.range(40).selectExpr("cast(id % 20 AS string) AS id", "0 AS fl", "1.0D AS kWh",
                                       "timestamp_ntz'2021-03-01 00:00:00' + make_dt_interval(id) AS dt")
    hours = impute._explode_hours(impute._grid_bounds(impute.surviving_hours(slots)))
    assert hours.select(F.spark_partition_id()).distinct().count() == 2
    assert hours.count() == 20 * (20 * 24 + 1)
