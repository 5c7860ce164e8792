"""Seasonal-naive next-day load forecast per meter.

For each meter the target day is the day after its last full day (24 hours with a
reading).  Each target hour is forecast, in order of preference, by the mean of the
same hour on the same weekday in the previous four weeks, by the mean of that hour
over the last seven days, or by the meter's mean for that hour over all days.  All
steps are aggregates and equi-joins on the meter id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAME_WEEKDAY_WEEKS = 4
TEST_DAYS = 28
TRAINING_DAYS = 56  # before a day, whose errors choose its forecast


def forecast_next_day(readings: DataFrame) -> DataFrame:
    """(id, timestamp, kWh) non-null readings -> 24 forecast rows per meter with a full day.

    Output: id, target_date, hour, forecast_ts, forecast_kwh, basis, n_obs.
    """
    hourly = (readings.groupBy("id", F.col("timestamp").cast("date").alias("date"),
                               F.hour("timestamp").alias("hour"))
              .agg(F.avg("kWh").alias("kwh")))
    # A day has at most 24 hours, so days travel whole and the readings are read once.
    days = hourly.groupBy("id", "date").agg(F.collect_list(F.struct("hour", "kwh")).alias("hours"))
    last_full = F.max(F.when(F.size("hours") == 24, F.col("date"))).over(Window.partitionBy("id"))
    h = (days.withColumn("target_date", F.date_add(last_full, 1)).filter(F.col("target_date").isNotNull())
         .select("id", "date", "target_date", F.inline("hours")))
    lag_days = F.datediff(F.col("target_date"), F.col("date"))
    same_weekday = (lag_days % 7 == 0) & (lag_days >= 7) & (lag_days <= 7 * SAME_WEEKDAY_WEEKS)
    last_week = (lag_days >= 1) & (lag_days <= 7)
    past = lag_days >= 1
    # The last full day has every hour, so every hour of the target day has a forecast.
    out = (h.groupBy("id", "target_date", "hour")
           .agg(F.avg(F.when(same_weekday, F.col("kwh"))).alias("_sw"),
                F.count(F.when(same_weekday, 1)).alias("_nsw"),
                F.avg(F.when(last_week, F.col("kwh"))).alias("_lw"),
                F.count(F.when(last_week, 1)).alias("_nlw"),
                F.avg(F.when(past, F.col("kwh"))).alias("_all"),
                F.count(F.when(past, 1)).alias("_nall")))
    forecast = F.coalesce(F.col("_sw"), F.col("_lw"), F.col("_all"))
    basis = (F.when(F.col("_sw").isNotNull(), F.lit("same_weekday"))
             .when(F.col("_lw").isNotNull(), F.lit("last_week"))
             .when(F.col("_all").isNotNull(), F.lit("all_days")))
    n_obs = (F.when(F.col("_sw").isNotNull(), F.col("_nsw"))
             .when(F.col("_lw").isNotNull(), F.col("_nlw"))
             .otherwise(F.coalesce(F.col("_nall"), F.lit(0))))
    ts = F.make_timestamp_ntz(F.year("target_date"), F.month("target_date"),
                              F.dayofmonth("target_date"), F.col("hour"), F.lit(0), F.lit(0))
    return out.select("id", "target_date", F.col("hour").cast("int").alias("hour"),
                      ts.alias("forecast_ts"), forecast.alias("forecast_kwh"), basis.alias("basis"),
                      n_obs.cast("long").alias("n_obs"))


def forecast_backtest(readings: DataFrame) -> DataFrame:
    """How a trained day-ahead forecast and last week's load compare with each household's load.

    The model learns for each household which of several averages of earlier days suits it:
    a day is forecast by the one with the least absolute error over the days before.  Nothing
    from the day itself or later is used.  ``readings`` are observed (id, timestamp, kWh); an
    hour with different values counts as missing.  Tested are the hours with a value a week
    earlier of each household's last 28 days with all 24 hours.

    Output: id, hours, kwh, naive_mae, model_mae.
    """
    on_the_hour = F.col("timestamp") == F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
    hours = (readings.filter(F.col("kWh").isNotNull() & on_the_hour).groupBy("id", "timestamp")
             .agg(F.min("kWh").alias("x"), F.max("kWh").alias("_max")).filter(F.col("x") == F.col("_max"))
             .select("id", F.unix_date(F.col("timestamp").cast("date")).alias("day"), F.hour("timestamp").alias("hour"), "x"))
    same_hour = Window.partitionBy("id", "hour").orderBy("day")

    def mean_of(first: int, last: int) -> Column:
        return F.avg("x").over(same_hour.rangeBetween(-first, -last))

    weeks = [mean_of(7 * k, 7 * k) for k in range(1, SAME_WEEKDAY_WEEKS + 1)]
    present = F.filter(F.array(*weeks), lambda v: v.isNotNull())
    same_weekday = F.aggregate(present, F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(present), F.lit(0))
    week, month = mean_of(7, 1), mean_of(28, 1)
    # Last week's load comes first: it is the one to beat, and the choice on a first day.
    forecasts = [weeks[0], same_weekday, week, month, (same_weekday + week) / 2, (same_weekday + month) / 2]
    forecast = hours.select("id", "day", "x", *[f.alias(f"_f{i}") for i, f in enumerate(forecasts)])
    tested = F.col("_f0").isNotNull()
    days = forecast.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(tested).alias("hours"), F.sum(F.when(tested, F.col("x"))).alias("kwh"),
        *[F.sum(F.when(tested, F.abs(F.col("x") - F.col(f"_f{i}")))).alias(f"_e{i}") for i in range(len(forecasts))])

    before = Window.partitionBy("id").orderBy("day").rangeBetween(-TRAINING_DAYS, -1)
    errors = [F.coalesce(F.sum(f"_e{i}").over(before), F.lit(0.0)) for i in range(len(forecasts))]
    best = F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(i).alias("i")) for i, e in enumerate(errors)]))["i"]
    full = F.col("n") == 24
    from_last = F.count_if(full).over(Window.partitionBy("id").orderBy(F.col("day").desc()))
    judged = days.select("id", "hours", "kwh", "_e0", F.get(F.array(*[f"_e{i}" for i in range(len(forecasts))]), best).alias("_e"),
                         full.alias("full"), from_last.alias("from_last"))
    return (judged.filter(F.col("full") & (F.col("from_last") <= TEST_DAYS) & (F.col("hours") > 0)).groupBy("id")
            .agg(F.sum("hours").alias("hours"), F.sum("kwh").alias("kwh"),
                 (F.sum("_e0") / F.sum("hours")).alias("naive_mae"), (F.sum("_e") / F.sum("hours")).alias("model_mae")))
