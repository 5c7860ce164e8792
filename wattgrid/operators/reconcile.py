"""Reconciliation: choose one kWh value per meter slot among competing reports.

A slot is one meter, hour and input summer flag.  Its distinct entries are gathered
in arrival order (first file name, then line number) and one CASE over array
functions applies the source priority rules, so the decision stays JVM-side and
per slot; nothing is keyed on the meter alone, so a hot meter spreads over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.times import month_start
from wattgrid.operators.layouts import LAYOUTS
from wattgrid.schemas import RULES

SLOT_KEY = ["id", "dt", "fl"]


def collect_slots(distinct_entries: DataFrame, keep_raw: bool = False,
                  key: list[str] = SLOT_KEY) -> DataFrame:
    """One row per (id, dt, fl): entry count and entries in arrival order.

    Input is :func:`wattgrid.operators.ingest.dedupe_entries` output.  There is no
    limit on the number of entries in a slot.
    """
    fields = ["type", "energy_in", "energy_out", "dcm"]
    if keep_raw:
        fields.append("energy_in_raw")
    ordered = F.array_sort(F.collect_list(F.struct(
        "first_file", "first_line", *[F.col(c) for c in fields])))
    entries = F.transform(ordered, lambda e: F.struct(*[e[c].alias(c) for c in fields]))
    return (distinct_entries.groupBy(*key)
            .agg(F.count(F.lit(1)).cast("int").alias("n"), entries.alias("entries")))


def _mean_in(arr: Column) -> Column:
    """Sum in slot order divided by the count; any null value makes it null."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + e["energy_in"])
    return total / F.size(arr)


def _ranked_value(arr: Column) -> Column:
    """Value of the first entry with the lowest non-null quality rank (null if none)."""
    ranked = F.filter(arr, lambda e: e["dcm"].isNotNull())
    best = F.array_min(F.transform(ranked, lambda e: e["dcm"]))
    return F.get(F.filter(ranked, lambda e: e["dcm"] == best), 0)["energy_in"]


def _ranked_rule(size: Column, v: Column, n_equal: Column, prefix: str) -> Column:
    """Rule for a type decided by the lowest quality rank: one entry wins; else one
    entry equal to v gives '_min' and several '_mean'; a null v gives 'error'."""
    return (F.when(size == 1, F.lit(f"{prefix}_wins"))
            .when(v.isNull(), F.lit("error"))
            .when(n_equal == 1, F.lit(f"{prefix}_min"))
            .otherwise(F.lit(f"{prefix}_mean")))


def decide_slots(slots: DataFrame, key: list[str] = SLOT_KEY) -> DataFrame:
    """Every slot with its chosen value and rule, dropped slots included.

    ``key`` names the columns that tell the slots apart; they are returned first.

    Rules, first match wins: a lone entry ('unique', even if null); any P5D (one wins,
    several averaged); else F5D, else P1D by lowest quality rank; else A5D like P5D;
    else all values equal and non-null ('equal_in'); otherwise 'skipped'.  Slots
    whose ranked type has no usable rank get rule 'error'.  The decision is staged
    (entries per type, then per-type picks, then one CASE) to keep the generated
    code small.
    """
    e = F.col("entries")

    def of_type(t: str) -> Column:
        return F.filter(e, lambda x: x["type"] == t)

    # Most slots hold a single report; the array work only runs for contested ones.
    contested = F.col("n") > 1
    typed = slots.select(*key, "n", e.alias("entries"),
                         *[F.when(contested, of_type(t)).alias(a) for t, a in
                           (("P5D", "_p5"), ("F5D", "_f5"), ("P1D", "_p1"), ("A5D", "_a5"))])
    first_in = F.get(e, 0)["energy_in"]
    # A pick is made only where no rule before its own decides the slot.
    no_p5, no_f5, no_p1, no_a5 = (F.size(a) == 0 for a in ("_p5", "_f5", "_p1", "_a5"))
    picks = typed.select(
        *key, "n", "_p5", "_f5", "_p1", "_a5",
        F.size("_p5").alias("_np5"), F.size("_f5").alias("_nf5"),
        F.size("_p1").alias("_np1"), F.size("_a5").alias("_na5"),
        first_in.alias("_first"),
        F.when(no_p5 & no_f5 & no_p1 & no_a5, (F.size(F.filter(e, lambda x: x["energy_in"].isNull())) == 0)
               & (F.size(F.filter(e, lambda x: x["energy_in"] != first_in)) == 0)).alias("_equal"),
        F.when(no_p5 & (F.size("_f5") > 1), _ranked_value(F.col("_f5"))).alias("_vf5"),
        F.when(no_p5 & no_f5 & (F.size("_p1") > 1), _ranked_value(F.col("_p1"))).alias("_vp1"))
    picks = picks.select(
        "*",
        F.when(F.col("_vf5").isNotNull(), F.size(F.filter("_f5", lambda x: x["energy_in"] == F.col("_vf5"))))
        .alias("_ef5"),
        F.when(F.col("_vp1").isNotNull(), F.size(F.filter("_p1", lambda x: x["energy_in"] == F.col("_vp1"))))
        .alias("_ep1"))
    c = F.col
    value = (F.when(c("n") == 1, c("_first"))
             .when(c("_np5") == 1, F.get(c("_p5"), 0)["energy_in"])
             .when(c("_np5") > 1, _mean_in(c("_p5")))
             .when(c("_nf5") == 1, F.get(c("_f5"), 0)["energy_in"])
             .when(c("_nf5") > 1, c("_vf5"))
             .when(c("_np1") == 1, F.get(c("_p1"), 0)["energy_in"])
             .when(c("_np1") > 1, c("_vp1"))
             .when(c("_na5") == 1, F.get(c("_a5"), 0)["energy_in"])
             .when(c("_na5") > 1, _mean_in(c("_a5")))
             .when(c("_equal"), c("_first")))
    rule = (F.when(c("n") == 1, F.lit("unique"))
            .when(c("_np5") == 1, F.lit("p5d_wins"))
            .when(c("_np5") > 1, F.lit("p5d_mean"))
            .when(c("_nf5") > 0, _ranked_rule(c("_nf5"), c("_vf5"), c("_ef5"), "f5d"))
            .when(c("_np1") > 0, _ranked_rule(c("_np1"), c("_vp1"), c("_ep1"), "p1d"))
            .when(c("_na5") == 1, F.lit("a5d_wins"))
            .when(c("_na5") > 1, F.lit("a5d_mean"))
            .when(c("_equal"), F.lit("equal_in"))
            .otherwise(F.lit("skipped")))
    return picks.select(*key, "n", value.alias("kWh"), rule.alias("rule"))


def reconcile_slots(decided: DataFrame) -> DataFrame:
    """One row per kept slot: id, dt, fl, kWh, rule."""
    return (decided.filter(~F.col("rule").isin("skipped", "error"))
            .select(*SLOT_KEY, "kWh", "rule"))


def reconciliation_stats(decided: DataFrame) -> DataFrame:
    """Per meter: largest slot, slot count and one counter per rule.

    Slots dropped for lack of a usable rank count in ``rows`` only.
    """
    aggs = [F.max("n").cast("int").alias("max_entries"),
            F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col("rule") == r).alias(r) for r in RULES]
    return decided.groupBy("id").agg(*aggs)


def source_mix_by_month(resolved: DataFrame) -> DataFrame:
    """Per meter, month and rule: how many hours that rule decided."""
    return (resolved.groupBy("id", F.trunc(F.col("dt").cast("date"), "month").alias("month"),
                             "rule")
            .agg(F.count(F.lit(1)).alias("slots")))


def monthly_restatements(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Monthly energy of each meter as it was known after each month of deliveries.

    A slot is decided anew only for the months in which a file reported it; its value holds
    until the next such month.  These versions are summed per meter and month first, so
    that the months of deliveries meet a few sums and not the slots.
    """
    received = files.groupBy("file_name").agg(month_start(F.min("received_at")).alias("known_month"))
    dated = entries.join(received, "file_name")
    # All reports of a slot meet in one group, in arrival order.  Nothing is gathered before the
    # shuffle: slots hardly repeat within one part of the input, which would only be sorted whole.
    reports = ["type", "energy_in", "energy_out", "dcm"]
    report = F.struct("file_name", "line_no", "known_month", *reports)
    gathered = (dated.select(*SLOT_KEY, report.alias("report")).repartition(*SLOT_KEY)
                .groupBy(*SLOT_KEY).agg(F.array_sort(F.collect_list("report")).alias("reports")))
    months = F.array_distinct(F.transform("reports", lambda r: r["known_month"]))

    def known_by(month: Column) -> Column:
        """The distinct reports received up to a month, each at the place of its earliest copy."""
        received = F.filter("reports", lambda r: r["known_month"] <= month)
        return F.array_distinct(F.transform(received, lambda r: F.struct(*[r[c].alias(c) for c in reports])))

    version = F.transform("months", lambda m: F.struct(
        m.alias("since"), F.array_min(F.filter("months", lambda later: later > m)).alias("until"), known_by(m).alias("entries")))
    key = [*SLOT_KEY, "since", "until"]
    versions = (gathered.withColumn("months", months).select(*SLOT_KEY, F.inline(version))
                .select(*key, F.size("entries").alias("n"), "entries"))
    kept = decide_slots(versions, key).filter(~F.col("rule").isin("skipped", "error"))
    sums = (kept.groupBy("id", month_start(F.col("dt")).alias("month"), "since", "until")
            .agg(F.sum("kWh").alias("kwh"), F.count(F.lit(1)).alias("slots")))

    reported = (dated.select("id", month_start(F.col("dt")).alias("month"), "known_month", "file_name").distinct()
                .groupBy("id", "month", "known_month").agg(F.count(F.lit(1)).alias("files")))
    known = reported.alias("r").join(sums.alias("s"), (F.col("r.id") == F.col("s.id")) & (F.col("r.month") == F.col("s.month"))
                                     & (F.col("since") <= F.col("known_month"))
                                     & (F.col("until").isNull() | (F.col("known_month") < F.col("until"))), "left")
    return known.groupBy("r.id", "r.month", "known_month", "files").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"), F.coalesce(F.sum("slots"), F.lit(0)).alias("slots")
    ).select("id", "month", "known_month", "files", "kwh", "slots")


def monthly_surplus(slots: DataFrame) -> DataFrame:
    """Energy taken from and fed into the grid per meter and month.

    The rules of :func:`decide_slots` choose a slot's exported value too, with the energy fed
    into the grid in place of the energy drawn.  The entries hold that energy as written, so it
    is brought to kWh first.  Both directions of a slot are decided in one pass and one shuffle.
    """
    in_wh = [name for name, layout in LAYOUTS.items() if layout.in_unit_per_kwh == 1000]
    exported = F.transform("entries", lambda e: F.struct(
        e["type"].alias("type"),
        F.when(e["type"].isin(in_wh), e["energy_out"] / 1000).otherwise(e["energy_out"]).alias("energy_in"),
        e["dcm"].alias("dcm")))
    imported = F.transform("entries", lambda e: F.struct(
        e["type"].alias("type"), e["energy_in"].alias("energy_in"), e["dcm"].alias("dcm")))
    directions = F.array(F.struct(F.lit(False).alias("out"), imported.alias("entries")),
                         F.struct(F.lit(True).alias("out"), exported.alias("entries")))
    decided = decide_slots(slots.select(*SLOT_KEY, "n", F.inline(directions)), [*SLOT_KEY, "out"])
    kept = F.when(~F.col("rule").isin("skipped", "error"), F.col("kWh"))

    def total(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, kept)), F.lit(0.0))

    return decided.groupBy("id", month_start(F.col("dt")).alias("month")).agg(
        total(~F.col("out")).alias("imported_kwh"), total(F.col("out")).alias("exported_kwh"),
        F.count_if(F.col("out") & (kept > 0)).alias("export_hours"))
