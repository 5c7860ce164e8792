"""The one contract that is valid on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.schemas import CONTRACT_COLUMNS

ATTRIBUTES = [c for c in CONTRACT_COLUMNS if c != "id"]


def contract_spans(contracts: DataFrame) -> DataFrame:
    """Per meter, spans of days on which the same contracts are valid: id, first_day, last_day
    (null where open), the columns of the one contract to use, and how many are valid.

    A null start is open to the past, a null end to the future.  Among several contracts the
    latest start wins, then the latest end, then the smallest values of the other columns.
    Spans of a meter never overlap; days without a contract are in none.
    """
    # Valid contracts change only where one starts or the day after one ends.
    first = F.lit("0001-01-01").cast("date")
    changes = contracts.select("id", F.explode(F.array(
        F.coalesce("start_date", first), F.date_add("end_date", 1))).alias("first_day")).filter("first_day IS NOT NULL").distinct()
    following = F.lead("first_day").over(Window.partitionBy("id").orderBy("first_day"))
    spans = changes.withColumn("last_day", F.date_sub(following, 1))
    valid = ((F.coalesce("start_date", first) <= F.col("first_day"))
             & F.coalesce(F.col("end_date") >= F.col("first_day"), F.lit(True)))
    rank = F.struct(F.col("start_date").isNull(), -F.unix_date("start_date"), F.col("end_date").isNotNull(),
                    -F.unix_date("end_date"), *(part for c in ("cnae", "postal_code", "p1_kw", "tarriff")
                                                for part in (F.col(c).isNull(), F.col(c))))
    return (spans.join(contracts, "id").filter(valid).groupBy("id", "first_day", "last_day")
            .agg(F.min_by(F.struct(*ATTRIBUTES), rank).alias("_best"), F.count(F.lit(1)).alias("contracts"))
            .select("id", "first_day", "last_day", "_best.*", "contracts"))


def with_valid_contract(readings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every reading once, with the columns of the contract valid on its day and the number of
    valid ones; nulls and 0 where there is none.

    A reading meets only the few spans of its own meter, and at most one of them holds it, so a
    meter with very many readings can be split over tasks.
    """
    spans = contract_spans(contracts).withColumnRenamed("id", "_id")
    day = F.col("timestamp").cast("date")
    held = ((F.col("id") == F.col("_id")) & (day >= F.col("first_day"))
            & F.coalesce(day <= F.col("last_day"), F.lit(True)))
    return readings.join(spans, held, "left").select(
        "id", "timestamp", "kWh", *ATTRIBUTES, F.coalesce("contracts", F.lit(0).cast("bigint")).alias("contracts"))
