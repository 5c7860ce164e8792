"""Lloyd's k-means over 24-hour load profiles.

Profiles stay distributed; only the k centres (k x 24 numbers) travel to the Spark
driver between rounds, as in any distributed k-means.  The profile table is
checkpointed once so every round scans it instead of recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = 24


def daily_profiles(hour_means: DataFrame) -> DataFrame:
    """(id, hour, mean) -> (id, profile) with the 24 means scaled to sum 1.

    Meters lacking an hour or with a zero sum are left out.  Each meter contributes
    at most 24 rows, so the per-meter array is bounded.
    """
    grouped = (hour_means.groupBy("id")
               .agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("_hm")))
    total = F.aggregate(F.col("_hm"), F.lit(0.0), lambda acc, x: acc + x["mean"])
    full = grouped.filter(F.size("_hm") == HOURS).withColumn("_sum", total)
    full = full.filter(F.col("_sum") != 0)
    return full.select("id", F.transform("_hm", lambda x: x["mean"] / F.col("_sum")).alias("profile"))


def _sq_dist(profile: Column, centre: list[float]) -> Column:
    terms = [(profile[i] - F.lit(float(c))) * (profile[i] - F.lit(float(c)))
             for i, c in enumerate(centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _assign(profile: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    return F.array_min(F.array(*[F.struct(_sq_dist(profile, c).alias("distance"), F.lit(i).alias("at"))
                                 for i, c in enumerate(centres)]))["at"]


def kmeans_profiles(hour_means: DataFrame, k: int = 4, max_rounds: int = 50) -> DataFrame:
    """Cluster meters by profile: initial centres are the profiles of the k smallest
    ids; stop when no assignment changes or after ``max_rounds`` rounds.

    Returns (id, cluster, distance) with the squared distance to the final centre.
    """
    profiles = daily_profiles(hour_means).checkpoint(eager=True)
    n = profiles.count()
    k = min(k, n)
    if k == 0:
        return profiles.select("id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    init = profiles.orderBy("id").limit(k).select("profile").collect()
    centres = [list(r["profile"]) for r in init]
    previous: list[list[float]] | None = None
    p = F.col("profile")
    for round_no in range(1, max_rounds + 1):
        current = _assign(p, centres)
        before = _assign(p, previous) if previous is not None else F.lit(-1)
        rows = (profiles.select(current.alias("_c"), before.alias("_b"), "profile")
                .groupBy("_c")
                .agg(F.array(*[F.avg(F.col("profile")[i]) for i in range(HOURS)]).alias("_mean"),
                     F.count_if(F.col("_c") != F.col("_b")).alias("_changed"))
                .collect())
        changed = sum(r["_changed"] for r in rows)
        moved = [list(c) for c in centres]
        for r in rows:
            moved[r["_c"]] = list(r["_mean"])
        previous, centres = centres, moved
        if round_no > 1 and changed == 0:
            break
    cluster = _assign(p, previous)
    dist = F.lit(0.0)
    for i, c in enumerate(centres):
        dist = F.when(cluster == i, _sq_dist(p, c)).otherwise(dist)
    return profiles.select("id", cluster.cast("int").alias("cluster"), dist.alias("distance"))
