"""Small mergeable summaries of readings, stored once and asked often.

Each day or month has a summary of its own, so new readings change only the summaries of their
own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.times import month_start

# Sketch of at most 2**14 households (128 KB) a month: exact up to that number, beyond it the
# error of an overlap is below 1% of the households in either month two times out of three.
HOUSEHOLD_SKETCH = 14
# Size of a day's quantile sketch (about 30 KB); ranks are off by 0.4% at most 99 times in 100.
LOAD_SKETCH = 1_000


def monthly_households(readings: DataFrame) -> DataFrame:
    """Per month with a non-null reading: month and a sketch of the households that have one."""
    return (readings.filter("kWh IS NOT NULL").groupBy(month_start(F.col("timestamp")).alias("month"))
            .agg(F.theta_sketch_agg("id", HOUSEHOLD_SKETCH).alias("households")))


def month_overlaps(summaries: DataFrame) -> DataFrame:
    """Households present in both months of every pair: month_a <= month_b, approx_households.

    The summaries are few and small, one for each month of the calendar, and all pairs are asked for.
    """
    a, b = (summaries.select(F.col("month").alias(f"month_{x}"), F.col("households").alias(x)) for x in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (a.join(F.broadcast(b), F.col("month_a") <= F.col("month_b"))
            .select("month_a", "month_b", both.cast("bigint").alias("approx_households")))


def daily_loads(readings: DataFrame) -> DataFrame:
    """Per day with a non-null reading: day, number of readings and a sketch of their kWh."""
    return (readings.filter("kWh IS NOT NULL").groupBy(F.col("timestamp").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("kWh", LOAD_SKETCH).alias("loads")))


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year that has a summarized day: first_day, last_day."""
    month, year = F.trunc("day", "month"), F.trunc("day", "year")
    return summaries.select(F.explode(F.array(
        F.struct(month.alias("first_day"), F.last_day("day").alias("last_day")),
        F.struct(year.alias("first_day"), F.date_sub(F.add_months(year, 12), 1).alias("last_day")))).alias("p")).select("p.*").distinct()


def load_percentiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: its readings and the 50th, 90th and 99th percentile of their kWh, from the
    daily summaries alone.  Periods may overlap; one without readings has 0 and nulls."""
    inside = F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = (periods.distinct().join(summaries, inside, "left").groupBy("first_day", "last_day")
              .agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
                   F.kll_merge_agg_double("loads", LOAD_SKETCH).alias("loads")))
    percentiles = [F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("loads", F.lit(q))).alias(name)
                   for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("first_day", "last_day", "readings", *percentiles)
