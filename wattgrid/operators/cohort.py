"""Contract metadata: typed contracts, household cohort and coverage diagnostics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.contracts import (
    null_if_missing, pad_postal_code, parse_mixed_date, parse_power)
from wattgrid.schemas import COHORT_COLUMNS, CONTRACT_COLUMNS

# Analysis start: coverage is counted from this day on.
CUTOFF = _dt.date(2021, 6, 1)
# Latest contract end still taken as a real end (later ones are placeholders).
MAX_END = _dt.date(3020, 3, 1)
# Household activity codes lie strictly between these two, compared as text.
HOUSEHOLD_CNAE_LOW = "9699"
HOUSEHOLD_CNAE_HIGH = "9900"
MIN_COVERAGE_DAYS = 365

PROFILE_KEY = ["id", "cnae", "postal_code", "p1_kw", "tarriff"]


def standardize_contracts(raw: DataFrame) -> DataFrame:
    """Typed contract rows, one per distinct profile (nulls compare equal)."""
    return raw.select(
        F.col("cups").alias("id"),
        parse_mixed_date(F.col("fecha_alta")).alias("start_date"),
        parse_mixed_date(F.col("fecha_baja")).alias("end_date"),
        null_if_missing(F.col("cnae")).alias("cnae"),
        null_if_missing(F.col("codigo_postal")).alias("postal_code"),
        parse_power(F.col("p1_kw")).alias("p1_kw"),
        null_if_missing(F.col("tarifa_atr")).alias("tarriff"),
    ).distinct()


def household_filter(cutoff: _dt.date = CUTOFF, max_end: _dt.date = MAX_END) -> Column:
    """Contract still running on the cutoff and an activity code of a household."""
    return (F.col("end_date").between(F.lit(cutoff), F.lit(max_end))
            & (F.col("cnae") > F.lit(HOUSEHOLD_CNAE_LOW))
            & (F.col("cnae") < F.lit(HOUSEHOLD_CNAE_HIGH)))


def coverage_days(cutoff: _dt.date = CUTOFF) -> Column:
    """Days from the later of start and cutoff to the end (null start -> cutoff)."""
    ref = F.greatest(F.col("start_date"), F.lit(cutoff))
    return F.datediff(F.col("end_date"), ref)


def household_contracts(contracts: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Household rows running on the cutoff, with their coverage in days."""
    return (contracts.filter(household_filter(cutoff))
            .withColumn("days_from_ref_to_end", coverage_days(cutoff)))


def select_cohort(contracts: DataFrame, cutoff: _dt.date = CUTOFF,
                  min_days: int = MIN_COVERAGE_DAYS) -> DataFrame:
    """Household profiles with at least ``min_days`` of coverage after the cutoff.

    Starts before the cutoff are raised to it (a null start stays null).  Per
    profile (id, cnae, postal_code, p1_kw, tarriff) the longest coverage is kept,
    ties to the smallest start, then end (nulls last).  An id may keep several rows.
    """
    rows = household_contracts(contracts, cutoff).filter(F.col("days_from_ref_to_end") >= min_days)
    start = F.col("start_date")
    rows = rows.withColumn("start_date",
                           F.when(start < F.lit(cutoff), F.lit(cutoff)).otherwise(start))
    w = Window.partitionBy(*PROFILE_KEY).orderBy(
        F.col("days_from_ref_to_end").desc(), F.col("start_date").asc_nulls_last(),
        F.col("end_date").asc_nulls_last())
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*COHORT_COLUMNS))


def coverage_histogram(contracts: DataFrame, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Household contract rows per coverage length, before the one-year filter."""
    return (household_contracts(contracts, cutoff)
            .groupBy("days_from_ref_to_end").agg(F.count(F.lit(1)).alias("count")))


def coverage_survival(histogram: DataFrame) -> DataFrame:
    """For each coverage length, rows with at least that many days.

    The window has no partition key, which is safe here: the histogram has one row
    per distinct day count, a few hundred thousand at most whatever the data size.
    """
    w = (Window.orderBy(F.col("days_from_ref_to_end").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return histogram.withColumn("count_at_least_this_many_days", F.sum("count").over(w))


def duplicate_profiles(cohort: DataFrame) -> DataFrame:
    """(id, cnae, tarriff) groups of the cohort with more than one row."""
    return (cohort.groupBy("id", "cnae", "tarriff").agg(F.count(F.lit(1)).alias("len"))
            .filter(F.col("len") > 1))


def rows_of_duplicate_profiles(cohort: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Cohort rows of meters with duplicate profiles, once per duplicate group."""
    return cohort.join(duplicates.select("id"), "id", "inner").select(*COHORT_COLUMNS)


def one_contract_per_meter(cohort: DataFrame, keep: str = "shortest") -> DataFrame:
    """One cohort row per meter: the shortest (default) or longest coverage.

    Ties go to the smallest start, end, cnae, postal code, power and tariff, nulls last.
    """
    if keep not in ("shortest", "longest"):
        raise ValueError("keep must be 'shortest' or 'longest'")
    days = F.col("days_from_ref_to_end")
    order = [days.asc_nulls_last() if keep == "shortest" else days.desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in
              ("start_date", "end_date", "cnae", "postal_code", "p1_kw", "tarriff")]
    w = Window.partitionBy("id").orderBy(*order)
    return (cohort.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*COHORT_COLUMNS))


def cohort_meters(cohort: DataFrame) -> DataFrame:
    """Distinct meter ids of the cohort."""
    return cohort.select("id").distinct()


def preview_contracts(cohort: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` cohort rows in the profile sort order (a top-k, so the limit is the
    feature; Spark plans it as a distributed top-k, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in PROFILE_KEY]
    order += [F.col("days_from_ref_to_end").desc_nulls_first(),
              F.col("start_date").asc_nulls_last(), F.col("end_date").asc_nulls_last()]
    return cohort.orderBy(*order).limit(n)


def pad_postal_codes(contracts: DataFrame) -> DataFrame:
    """Distinct non-null postal codes with a lost leading zero restored."""
    codes = contracts.filter(F.col("postal_code").isNotNull()).select("postal_code").distinct()
    return codes.select("postal_code", pad_postal_code(F.col("postal_code")).alias("padded"))


def contract_overlaps(contracts: DataFrame) -> DataFrame:
    """Pairs of one meter's contract rows whose closed date ranges share a day.

    Output-sensitive sweep instead of a self-join over all pairs: rows of a meter are
    ranked by (start, end, cnae, postal code, power, tariff); row a overlaps exactly
    the later-ranked rows whose start is not after a's end, i.e. ranks r+1 .. m where
    m counts the meter's starts on or before a's end.  Only those pairs are generated.
    """
    order_cols = ["start_date", "end_date", "cnae", "postal_code", "p1_kw", "tarriff"]
    valid = contracts.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                             & (F.col("start_date") <= F.col("end_date")))
    rank_w = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    ranked = valid.withColumn("_rank", F.row_number().over(rank_w))
    # Count, for each row, the meter's starts on or before its end: merge start events
    # and end queries in date order; a start on the same day as an end counts.
    starts = ranked.select("id", F.col("start_date").alias("_d"), F.lit(0).alias("_kind"),
                           F.lit(None).cast("long").alias("_rank"))
    ends = ranked.select("id", F.col("end_date").alias("_d"), F.lit(1).alias("_kind"),
                         F.col("_rank").cast("long").alias("_rank"))
    sweep_w = (Window.partitionBy("id").orderBy("_d", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = starts.unionByName(ends).withColumn(
        "_m", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(sweep_w))
    reach = events.filter(F.col("_kind") == 1).select("id", "_rank", "_m")
    a = ranked.join(reach, ["id", "_rank"])
    pairs = (a.filter(F.col("_m") > F.col("_rank"))
             .select(F.col("id"), F.col("start_date").alias("a_start"),
                     F.col("end_date").alias("a_end"), F.col("tarriff").alias("a_tarriff"),
                     F.explode(F.sequence(F.col("_rank") + 1, F.col("_m"))).alias("_brank")))
    b = ranked.select("id", F.col("_rank").alias("_brank"), F.col("start_date").alias("b_start"),
                      F.col("end_date").alias("b_end"), F.col("tarriff").alias("b_tarriff"))
    out = pairs.join(b, ["id", "_brank"])
    overlap = F.datediff(F.least("a_end", "b_end"), F.greatest("a_start", "b_start")) + 1
    return out.select("id", "a_start", "a_end", "a_tarriff", "b_start", "b_end", "b_tarriff",
                      overlap.cast("int").alias("overlap_days"))


__all__ = [
    "CUTOFF", "CONTRACT_COLUMNS", "standardize_contracts", "select_cohort",
    "coverage_histogram", "coverage_survival", "duplicate_profiles",
    "rows_of_duplicate_profiles", "one_contract_per_meter", "cohort_meters",
    "preview_contracts", "pad_postal_codes", "contract_overlaps", "household_contracts",
]
