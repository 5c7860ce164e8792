"""Reading the input tables with their declared schemas, and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid import schemas
from wattgrid.session import new_run_dir, table_path

_SCHEMAS = {
    "exchange_files": schemas.EXCHANGE_FILES,
    "exchange_lines": schemas.EXCHANGE_LINES,
    "archive_rows": schemas.ARCHIVE_ROWS,
    "meter_metadata": schemas.METER_METADATA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table stored as Parquet at ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def exchange_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exchange_files")


def exchange_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exchange_lines")


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_rows")


def meter_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_metadata")


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The caller's output folder, or a fresh run folder below the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None,
                  cluster_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return it read back (which also cuts lineage).

    ``cluster_by`` hash-partitions the rows so each key lands in one file group;
    ``sort_by`` orders rows inside each file so readers can skip by min/max stats.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
