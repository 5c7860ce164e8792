"""The legacy wide slot text format.

One row per slot: 'yyyy/MM/dd HH:mm' of the time, the input summer flag, the entry
count n, then type, energy in (in the file's original unit), energy out and quality
rank for each entry, all ';'-separated with blanks for nulls.  Rows shorter than 50
fields are padded with empty fields; longer rows are never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.text import format_number, split_fields
from wattgrid.functions.times import format_minutes, parse_wall_clock

PADDED_FIELDS = 50


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def slots_to_wide(slots: DataFrame) -> DataFrame:
    """(id, dt, fl, n, entries with energy_in_raw) -> (id, dt, fl, row)."""
    per_entry = F.transform(F.col("entries"), lambda e: F.array(
        _text(e["type"]), _text(format_number(e["energy_in_raw"])),
        _text(format_number(e["energy_out"])), _text(format_number(e["dcm"]))))
    head = F.array(format_minutes(F.col("dt")), F.col("fl").cast("string"),
                   F.col("n").cast("string"))
    fields = F.concat(head, F.flatten(per_entry))
    pad = F.array_repeat(F.lit(""), F.greatest(F.lit(PADDED_FIELDS) - F.size(fields), F.lit(0)))
    row = F.array_join(F.concat(fields, pad), ";")
    return slots.select("id", "dt", "fl", row.alias("row"))


def write_wide_slots(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text folder per meter (``id=<id>``), rows in time order.

    Rows are clustered by meter and sorted by time inside each task; the writer's
    own ordering requirement (the meter) is a prefix of that order, so it keeps it.
    """
    (rows.repartition("id").sortWithinPartitions("id", "dt", "fl")
     .select("id", "row").write.mode(mode).partitionBy("id").text(path))


def read_wide_text(spark, path: str) -> DataFrame:
    """Rows written by :func:`write_wide_slots` as (id, row)."""
    return (spark.read.schema("value string, id string").text(path)
            .select("id", F.col("value").alias("row")))


def wide_to_entries(rows: DataFrame) -> DataFrame:
    """(id, row) -> one row per entry group: id, dt, fl, pos, type, energy_in,
    energy_out, dcm.  Padding is ignored whatever the row width; blanks are null."""
    f = split_fields(F.col("row"))
    n = F.get(f, 2).try_cast("int")

    def blank_null(c: Column) -> Column:
        return F.when(c != "", c)

    groups = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.struct(i.alias("pos"),
                           blank_null(F.get(f, i * 4 + 3)).alias("type"),
                           blank_null(F.get(f, i * 4 + 4)).try_cast("double").alias("energy_in"),
                           blank_null(F.get(f, i * 4 + 5)).try_cast("double").alias("energy_out"),
                           blank_null(F.get(f, i * 4 + 6)).try_cast("double").alias("dcm")))
    parsed = rows.select("id", parse_wall_clock(F.get(f, 0), F.lit(False)).alias("dt"),
                         F.get(f, 1).try_cast("int").alias("fl"), n.alias("_n"),
                         groups.alias("_g"))
    return (parsed.filter(F.col("_n") > 0)
            .select("id", "dt", "fl", F.explode("_g").alias("_e"))
            .select("id", "dt", "fl", F.col("_e.pos").cast("int").alias("pos"), "_e.type",
                    "_e.energy_in", "_e.energy_out", "_e.dcm"))
