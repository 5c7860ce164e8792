"""Per-meter CSV folders of imputed series (header index,fl,kWh,imp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattgrid.schemas import SERIES_CSV

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_by_meter(series: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (id, dt, fl, kWh, imp) as one CSV folder per meter, rows in time order.

    ``mode`` is 'overwrite' by default so a rerun leaves the same files; 'append'
    adds rows only when asked.
    """
    rows = (series.repartition("id").sortWithinPartitions("id", "dt")
            .select("id", series["dt"].alias("index"), "fl", "kWh", "imp"))
    (rows.write.mode(mode).partitionBy("id").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIME_FORMAT).csv(path))


def read_meter_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-meter folders back with the meter id as a column.

    Headers are checked against the declared schema by column name.
    """
    # A new schema: StructType.add would change the shared declaration in place.
    schema = T.StructType(SERIES_CSV.fields + [T.StructField("id", T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("timestampNTZFormat", TIME_FORMAT).csv(path))
