"""Regularize reconciled series onto an hourly grid and fill the gaps.

A gap takes the nearest observed values a whole number of weeks earlier and later.
On a gap-free grid those are simply the previous and next non-null values among the
rows of the same meter, weekday and hour, so the search is two running windows
partitioned by (id, hour of week): 168 partitions per meter, never one per meter.
The meter mean used as a last resort travels with the generated grid hours, so no
join back to a per-meter table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.numbers import round_half_even
from wattgrid.functions.times import hour_of_week, summer_flag
from wattgrid.session import shuffle_partitions


def times_by_hour(resolved: DataFrame) -> DataFrame:
    """Per (id, dt) of the reconciled rows: copies, distinct values and the extremes.

    Reconciled rows are unique per (id, dt, summer flag) and the flag is 0 or 1, so an
    hour holds at most two rows and its distinct non-null values follow from the
    minimum and maximum; this keeps the aggregate a single partial hash aggregate
    instead of a two-shuffle distinct count.
    """
    per = (resolved.groupBy("id", "dt")
           .agg(F.count(F.lit(1)).alias("copies"),
                F.min("kWh").alias("min_kwh"),
                F.max("kWh").alias("max_kwh")))
    n_values = (F.when(F.col("min_kwh").isNull(), F.lit(0))
                .when(F.col("min_kwh") == F.col("max_kwh"), F.lit(1)).otherwise(F.lit(2)))
    return per.withColumn("n_values", n_values.cast("long"))


def count_repeated_times(resolved: DataFrame) -> DataFrame:
    """Per meter: rows whose time occurs more than once (every copy counted) and
    hours with more than one distinct non-null value."""
    per_dt = times_by_hour(resolved)
    return (per_dt.groupBy("id")
            .agg(F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0))
                 .cast("long").alias("rep"),
                 F.count_if(F.col("n_values") > 1).alias("conflicts")))


def conflicting_times(resolved: DataFrame) -> DataFrame:
    """Meter hours whose reconciled values disagree (nulls do not conflict)."""
    return (times_by_hour(resolved).filter(F.col("n_values") > 1)
            .select("id", "dt", F.col("n_values").cast("long").alias("n_values"),
                    "min_kwh", "max_kwh"))


def surviving_hours(resolved: DataFrame) -> DataFrame:
    """One row per non-conflicting (id, dt), keeping the non-null value if any."""
    return (times_by_hour(resolved).filter(F.col("n_values") <= 1)
            .select("id", "dt", F.col("max_kwh").alias("kWh")))


def _on_the_hour(dt) -> "F.Column":
    return (F.minute(dt) == 0) & (F.second(dt) == 0)


def _grid_bounds(survivors: DataFrame) -> DataFrame:
    on_grid = _on_the_hour(F.col("dt"))
    return (survivors.groupBy("id")
            .agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"),
                 F.sum(F.when(on_grid, F.col("kWh"))).alias("_sum"),
                 F.count(F.when(on_grid, F.col("kWh"))).alias("_n")))


def _explode_hours(bounds: DataFrame) -> DataFrame:
    """Every whole hour from lo to hi per meter, generated day by day so a stray
    far-future time cannot build one giant array.  Meters are dealt out first, as each of
    these few rows becomes thousands."""
    bounds = bounds.repartition(shuffle_partitions(bounds.sparkSession))
    day = F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date")))
    days = bounds.select("*", day.alias("_day"))
    hour = F.explode(F.sequence(F.lit(0), F.lit(23)))
    hours = days.select("*", hour.alias("_h"))
    dt = F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
                              F.col("_h"), F.lit(0), F.lit(0))
    return (hours.select("id", dt.alias("dt"), "_sum", "_n", "lo", "hi")
            .filter((F.col("dt") >= F.col("lo")) & (F.col("dt") <= F.col("hi")))
            .drop("lo", "hi"))


def hourly_grid(resolved: DataFrame) -> DataFrame:
    """Grid rows (id, dt, kWh, _how, _mean, _n, _p, _f), one per meter and grid hour.

    Generated grid hours and observed hours are unioned rather than joined, and every
    later step is a window over (id, hour of week), so the whole regularization and
    the neighbour search share a single shuffle.  Within a partition rows are ordered
    by (dt, kind) with observations before generated hours; a generated hour right
    after an observation of the same time is a duplicate and is dropped.  ``_p`` and
    ``_f`` are the nearest non-null observed values a whole number of weeks earlier
    and later; ``_mean`` the meter's mean of non-null grid values and ``_n`` their number.
    """
    survivors = surviving_hours(resolved)
    bounds = _grid_bounds(survivors)
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    generated = _explode_hours(bounds).select(
        "id", "dt", F.lit(None).cast("double").alias("kWh"), F.lit(1).alias("_kind"),
        mean.alias("_mean"), "_n", F.lit(True).alias("_keep"))
    # Off-grid observations are masked, not filtered: a filter here would be pushed
    # below the shared aggregates and stop Spark from reusing them for both branches.
    on_grid = _on_the_hour(F.col("dt"))
    observed = survivors.select(
        "id", "dt", F.when(on_grid, F.col("kWh")).alias("kWh"), F.lit(0).alias("_kind"),
        F.lit(None).cast("double").alias("_mean"), F.lit(None).cast("long").alias("_n"),
        on_grid.alias("_keep"))
    rows = generated.unionByName(observed).withColumn("_how", hour_of_week(F.col("dt")))
    part = Window.partitionBy("id", "_how")
    asc = part.orderBy("dt", "_kind")
    desc = part.orderBy(F.col("dt").desc(), F.col("_kind").desc())
    before = asc.rowsBetween(Window.unboundedPreceding, -1)
    after = desc.rowsBetween(Window.unboundedPreceding, -1)
    whole = asc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = rows.select(
        "id", "dt", "kWh", "_how", "_kind", "_keep",
        F.max("_mean").over(whole).alias("_mean"), F.max("_n").over(whole).alias("_n"),
        F.coalesce(F.lag("dt").over(asc) == F.col("dt"), F.lit(False)).alias("_dup"),
        F.last("kWh", ignorenulls=True).over(before).alias("_p"),
        F.last("kWh", ignorenulls=True).over(after).alias("_f"))
    return (flagged.filter(F.col("_keep") & ~(F.col("_dup") & (F.col("_kind") == 1)))
            .drop("_dup", "_kind", "_keep"))


def complete_hourly_grid(resolved: DataFrame) -> DataFrame:
    """Every whole hour between a meter's first and last usable time, with its value."""
    return hourly_grid(resolved).select("id", "dt", "kWh")


def impute_series(resolved: DataFrame) -> DataFrame:
    """Gap-free hourly series with gaps filled from neighbouring weeks.

    Observed values are kept (imp=0).  A gap (imp=1) takes p and f, the nearest
    observed values k*168 hours earlier and later: both -> their mean rounded half to
    even to 3 decimals; one -> that value unrounded; neither -> the meter mean rounded
    to 3 decimals.  Imputed values never feed other gaps.
    """
    grid = hourly_grid(resolved)
    filled = (F.when(F.col("kWh").isNotNull(), F.col("kWh"))
              .when(F.col("_p").isNotNull() & F.col("_f").isNotNull(),
                    round_half_even((F.col("_p") + F.col("_f")) / 2, 3))
              .when(F.col("_p").isNotNull(), F.col("_p"))
              .when(F.col("_f").isNotNull(), F.col("_f"))
              .otherwise(round_half_even(F.col("_mean"), 3)))
    return grid.select("id", "dt", summer_flag(F.col("dt")).alias("fl"),
                       filled.alias("kWh"),
                       F.col("kWh").isNull().cast("int").alias("imp"))


def imputation_backtest(resolved: DataFrame) -> DataFrame:
    """How well gap filling reproduces the known hours of each meter.

    Every observed hour is estimated as if it alone were missing, by the rule of
    ``impute_series`` without rounding.  Counts the hours estimated from two neighbours,
    from one, and from the mean of the other hours, and compares the energies.  A meter's
    only observed hour has no estimate.
    """
    x, p, f, n = (F.col(c) for c in ("kWh", "_p", "_f", "_n"))
    known = x.isNotNull()
    sides = F.when(known, p.isNotNull().cast("int") + f.isNotNull().cast("int"))
    others = F.when(n > 1, (F.col("_mean") * n - x) / F.nullif(n - 1, F.lit(0)))
    estimate = F.when(known, F.when(sides == 2, (p + f) / 2).otherwise(F.coalesce(p, f, others)))
    hours = hourly_grid(resolved).select("id", x, sides.alias("sides"), estimate.alias("estimate"))
    estimated = F.col("estimate").isNotNull()
    mae = F.avg(F.abs(x - F.col("estimate")))
    return hours.groupBy("id").agg(
        F.count("kWh").alias("hours"), F.count_if(F.col("sides") == 2).alias("both"),
        F.count_if(F.col("sides") == 1).alias("one_side"),
        F.count_if((F.col("sides") == 0) & estimated).alias("mean_only"),
        F.sum(F.when(estimated, x)).alias("actual_kwh"), F.sum("estimate").alias("estimated_kwh"),
        F.when(mae < 0.000001, 0.0).otherwise(mae).alias("mae"))


def imputation_stats(resolved: DataFrame, imputed: DataFrame) -> DataFrame:
    """Per meter: repeated times, grid size and imputed hours.

    A meter without a grid (every time conflicting) gets rep=-1, samples=0, imp=0.
    """
    rep = count_repeated_times(resolved).select("id", "rep")
    sizes = (imputed.groupBy("id")
             .agg(F.count(F.lit(1)).alias("samples"), F.sum("imp").cast("long").alias("imp")))
    joined = rep.join(sizes, "id", "left")
    has_grid = F.col("samples").isNotNull()
    return joined.select(
        "id",
        F.when(has_grid, F.col("rep")).otherwise(F.lit(-1)).cast("long").alias("rep"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce(F.col("imp"), F.lit(0)).cast("long").alias("imp"))
