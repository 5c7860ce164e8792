"""Household analytics over the feature table and the cohort readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.operators import cohort as cohort_ops
from wattgrid.operators import readings as ops
from wattgrid.operators.clustering import kmeans_profiles
from wattgrid.operators.forecast import forecast_backtest, forecast_next_day
from wattgrid.operators.topk import top_k_per_group
from wattgrid.plans.cohort import cohort_table
from wattgrid.plans.inputs import meter_metadata
from wattgrid.plans.readings import archive_readings


class _Inputs:
    """The lazily built tables the analytics share: cohort, cohort readings, daily
    totals, zero-run meters and the feature meters."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.cohort = cohort_table(spark, tables_dir)
        meters = cohort_ops.cohort_meters(self.cohort)
        self.readings = ops.gather_cohort_readings(archive_readings(spark, tables_dir), meters)
        self.daily = ops.daily_totals(self.readings)
        self.runs = ops.zero_day_runs(self.daily)
        # Feature meters: cohort meters with readings and no zero-day run.
        flagged = ops.meters_with_zero_runs(self.runs).select("id")
        self.feature_readings = self.readings.join(flagged, "id", "left_anti")
        self.feature_daily = self.daily.join(flagged, "id", "left_anti")

    def meter_attribute(self, column: str, keep_null: bool) -> DataFrame:
        """Distinct (id, attribute) pairs of the cohort; an inner join with readings or
        totals leaves those of the feature meters."""
        rows = self.cohort
        if not keep_null:
            rows = rows.filter(F.col(column).isNotNull())
        return rows.select("id", column).distinct()


def vacancy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more zero days of every cohort meter, longest first, with
    their share of the meter's days."""
    t = _Inputs(spark, tables_dir)
    days = t.daily.groupBy("id").agg(F.count(F.lit(1)).alias("_days"))
    runs = t.runs.filter(F.col("run_len") >= 2).join(days, "id")
    return (runs.select("id", "run_start", "run_end", "run_len",
                        (F.col("run_len") / F.col("_days")).alias("share"))
            .orderBy(F.col("run_len").desc(), "id", "run_start"))


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical week per household: mean kWh per weekday and hour over distinct readings."""
    t = _Inputs(spark, tables_dir)
    distinct = t.feature_readings.select("id", "timestamp", "kWh").distinct()
    return (distinct.filter(F.col("kWh").isNotNull())
            .groupBy("id", F.weekday("timestamp").alias("weekday"),
                     F.hour("timestamp").alias("hour"))
            .agg(F.avg("kWh").alias("mean_kwh"), F.count(F.lit(1)).alias("n")))


def postal_area_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily households and kWh per postal code of the feature households.

    Readings are first reduced to one row per meter and day, so only days (not
    hours) meet the meter-to-postal-code pairs.
    """
    t = _Inputs(spark, tables_dir)
    per_day = (t.feature_readings
               .groupBy("id", F.col("timestamp").cast("date").alias("date"))
               .agg(F.sum("kWh").alias("_kwh")))
    codes = t.meter_attribute("postal_code", keep_null=False)
    return (per_day.join(codes, "id")
            .groupBy("postal_code", "date")
            .agg(F.count(F.lit(1)).alias("households"), F.sum("_kwh").alias("kwh")))


def tariff_consumption_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households, meter-days and mean daily kWh per access tariff."""
    t = _Inputs(spark, tables_dir)
    daily = t.feature_daily
    tariffs = t.meter_attribute("tarriff", keep_null=True)
    return (daily.join(tariffs, "id")
            .groupBy("tarriff")
            .agg(F.count_distinct("id").alias("households"),
                 F.count(F.lit(1)).alias("days"),
                 F.avg("kwh_day").alias("mean_daily_kwh")))


def power_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household and contracted power: hours, peak kWh, peak ratio and hours
    above the contracted power."""
    t = _Inputs(spark, tables_dir)
    powers = (t.meter_attribute("p1_kw", keep_null=False).filter(F.col("p1_kw") > 0))
    distinct = (t.feature_readings.filter(F.col("kWh").isNotNull())
                .select("id", "timestamp", "kWh").distinct())
    per = (distinct.join(powers, "id")
           .groupBy("id", "p1_kw")
           .agg(F.count(F.lit(1)).alias("hours"), F.max("kWh").alias("max_kwh"),
                F.count_if(F.col("kWh") > F.col("p1_kw")).alias("hours_over")))
    return per.select("id", "p1_kw", "hours", "max_kwh",
                      (F.col("max_kwh") / F.col("p1_kw")).alias("peak_ratio"), "hours_over")


def base_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest hourly reading per household and day."""
    t = _Inputs(spark, tables_dir)
    return (t.feature_readings.filter(F.col("kWh").isNotNull())
            .groupBy("id", F.col("timestamp").cast("date").alias("date"))
            .agg(F.min("kWh").alias("min_kwh"), F.count(F.lit(1)).alias("n")))


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of highest consumption per household and day (ties to the earliest)."""
    t = _Inputs(spark, tables_dir)
    order = F.struct((-F.col("kWh")).alias("k"), F.col("timestamp").alias("t"))
    return (t.feature_readings.filter(F.col("kWh").isNotNull())
            .groupBy("id", F.col("timestamp").cast("date").alias("date"))
            .agg(F.min_by("timestamp", order).alias("peak_ts"), F.max("kWh").alias("peak_kwh")))


def top_consumers_per_postal_code(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` feature households with the highest total kWh in each postal code."""
    t = _Inputs(spark, tables_dir)
    totals = t.feature_readings.groupBy("id").agg(F.sum("kWh").alias("total_kwh"))
    codes = t.meter_attribute("postal_code", keep_null=False)
    ranked = top_k_per_group(totals.join(codes, "id"), ["postal_code"],
                             [F.col("total_kwh").desc_nulls_last(), F.col("id").asc()], k,
                             spread_col="id")
    return ranked.select("postal_code", "rank", "id", "total_kwh")


def readings_outside_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort meter with readings: readings outside every contract period."""
    t = _Inputs(spark, tables_dir)
    return ops.readings_outside_periods(t.readings, t.cohort)


def rolling_7day_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven calendar-day rolling kWh per feature household and day."""
    t = _Inputs(spark, tables_dir)
    daily = t.feature_daily
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("id", "date", F.sum("kwh_day").over(w).alias("kwh_7d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_present"))


def cluster_daily_profiles(spark: SparkSession, tables_dir: str, k: int = 4,
                           max_rounds: int = 50) -> DataFrame:
    """Four load-shape clusters of the feature households' normalized daily profiles."""
    t = _Inputs(spark, tables_dir)
    distinct = (t.feature_readings.select("id", "timestamp", "kWh").distinct()
                .filter(F.col("kWh").isNotNull()))
    means = (distinct.groupBy("id", F.hour("timestamp").alias("hour"))
             .agg(F.avg("kWh").alias("mean")))
    return kmeans_profiles(means, k=k, max_rounds=max_rounds)


def forecast_next_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly forecast per feature household (see
    :func:`wattgrid.operators.forecast.forecast_next_day`)."""
    t = _Inputs(spark, tables_dir)
    distinct = (t.feature_readings.select("id", "timestamp", "kWh").distinct()
                .filter(F.col("kWh").isNotNull()))
    return forecast_next_day(distinct)


def load_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a trained day-ahead forecast of each cohort household beats repeating last week
    (see :func:`wattgrid.operators.forecast.forecast_backtest`).  Imputed hours copy other
    weeks, even later ones, and are left out."""
    observed = archive_readings(spark, tables_dir).filter(F.col("imp") == 0)
    meters = cohort_ops.cohort_meters(cohort_table(spark, tables_dir))
    return forecast_backtest(ops.cohort_archive_rows(observed, meters))


def tariff_change_impact(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Daily consumption before and after each change of tariff or contracted power.

    A change is a meter's contract profile (ordered by start date, then end date,
    tariff and power) whose tariff or power differs from the previous profile's; the
    change date is its start.  For each change, the meter's archived daily totals in
    the ``window_days`` days before the change and the ``window_days`` days from it
    on give the days with readings and the mean daily kWh on each side.  Each change
    expands to its own window days and meets the daily totals on (meter, day), so no
    day is paired with every change of its meter.
    """
    contracts = cohort_ops.standardize_contracts(meter_metadata(spark, tables_dir))
    rows = contracts.filter(F.col("start_date").isNotNull())
    w = Window.partitionBy("id").orderBy(
        "start_date", F.col("end_date").asc_nulls_last(), F.col("tarriff").asc_nulls_last(),
        F.col("p1_kw").asc_nulls_last(), F.col("cnae").asc_nulls_last(),
        F.col("postal_code").asc_nulls_last())
    prev_tariff = F.lag("tarriff").over(w)
    prev_power = F.lag("p1_kw").over(w)
    has_prev = F.lag("start_date").over(w).isNotNull()
    changes = (rows.select("id", F.col("start_date").alias("change_date"),
                           prev_tariff.alias("tariff_before"), F.col("tarriff").alias("tariff_after"),
                           prev_power.alias("p1_before"), F.col("p1_kw").alias("p1_after"),
                           has_prev.alias("_has_prev"))
               .filter(F.col("_has_prev")
                       & (~F.col("tariff_before").eqNullSafe(F.col("tariff_after"))
                          | ~F.col("p1_before").eqNullSafe(F.col("p1_after"))))
               .drop("_has_prev").distinct())
    offsets = F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
    windows = changes.select("*", offsets.alias("_offset")).withColumn(
        "date", F.date_add(F.col("change_date"), F.col("_offset")))
    daily = (archive_readings(spark, tables_dir)
             .filter(F.col("kWh").isNotNull())  # a day of nulls isn't a day without consumption
             .groupBy("id", F.col("timestamp").cast("date").alias("date"))
             .agg(F.sum("kWh").alias("_kwh")))
    joined = windows.join(daily, ["id", "date"], "left")
    before = F.col("_offset") < 0
    seen = F.col("_kwh").isNotNull()
    key = ["id", "change_date", "tariff_before", "tariff_after", "p1_before", "p1_after"]
    return (joined.groupBy(*key)
            .agg(F.count_if(before & seen).alias("days_before"),
                 F.avg(F.when(before, F.col("_kwh"))).alias("mean_daily_before"),
                 F.count_if(~before & seen).alias("days_after"),
                 F.avg(F.when(~before, F.col("_kwh"))).alias("mean_daily_after")))


def consumption_by_tariff_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly hours and kWh of each cohort household in the peak, flat and valley hours of
    the 2.0TD tariff, by the Madrid clock, with each period's share of the month."""
    readings = (_Inputs(spark, tables_dir).readings.filter(F.col("kWh").isNotNull())
                .select("id", "timestamp", "kWh").distinct())
    local = F.convert_timezone(F.lit("UTC"), F.lit("Europe/Madrid"), F.col("timestamp") - F.expr("INTERVAL 1 HOUR"))
    hour = F.hour("local")
    period = (F.when((F.weekday("local") >= 5) | (hour < 8), "valley")
              .when(hour.between(10, 13) | hour.between(18, 21), "peak").otherwise("flat"))
    totals = (readings.withColumn("local", local)
              .groupBy("id", F.trunc(F.col("local").cast("date"), "month").alias("month"), period.alias("period"))
              .agg(F.count(F.lit(1)).alias("hours"), F.sum("kWh").alias("kwh")))
    of_month = F.sum("kwh").over(Window.partitionBy("id", "month"))
    return totals.withColumn("share", F.when(of_month != 0, F.col("kwh") / of_month))
