"""Top-k per group that stays distributed when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    spread_col: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    Ranking happens twice: first inside (group, hash bucket of ``spread_col``) and then
    over the at most ``k * buckets`` bucket winners of each group.  Every global top-k
    row is a top-k row of its bucket, so the result is exact, and no task ever ranks a
    whole hot group.
    """
    bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    local = (df.withColumn("_bucket", bucket)
             .withColumn("_local", F.row_number().over(
                 Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
             .filter(F.col("_local") <= k).drop("_bucket", "_local"))
    ranked = local.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order)).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)
