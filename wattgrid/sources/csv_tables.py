"""Header CSV tables: contract metadata, per-meter series files and CSV exports.

Quoted values may hold commas, quotes (doubled) and line breaks.  An unquoted blank is null, a
quoted one is empty text.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.text import base_name
from wattgrid.operators.readings import is_series_member, member_meter_id
from wattgrid.schemas import METER_METADATA, SERIES_CSV

SERIES_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Nothing is written as this text, so that only unquoted blanks are read as null.
NULL_TEXT = "\u0000"
READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": NULL_TEXT,
                "timestampNTZFormat": SERIES_TIME_FORMAT}


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV read with every column as text, then selected by name.

    Column order in the file does not matter and extra columns are ignored; a
    missing column is an error.  Values are kept as text so that markers such as
    'NA' or decimal commas reach the cleaning rules untouched.
    """
    # Files of a folder whose header differs from the first one's are refused, not misread.
    raw = spark.read.options(**READ_OPTIONS, enforceSchema=False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_contract_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Contract metadata CSV (all text) with the columns the cohort rules use."""
    return read_typed_csv(spark, path, METER_METADATA)


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First record of each file; null where it is no UTF-8 text.  A storage error fails the task."""
    for batch in batches:
        names = []
        for path in batch.column("file").to_pylist():
            fs, inner = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
            with fs.open_input_file(inner) as stream, io.TextIOWrapper(stream, "utf-8-sig", newline="") as text:
                try:
                    names.append(next(csv.reader(text), []))
                except (UnicodeDecodeError, csv.Error):
                    names.append(None)
        yield pa.record_batch({"file": batch.column("file"), "names": pa.array(names, pa.list_(pa.string()))})


def list_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-meter series file ``<id>.csv`` below ``folder``: file, id, names (its header) and
    reason, which is null for files that can be read.

    Only the beginning of each file is read.  Files of other names and empty files are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select(F.col("path").alias("file")).filter(is_series_member(F.col("file"))))
    lacking = F.array_except(F.array(*map(F.lit, SERIES_CSV.names)), "names")
    reason = (F.when(F.col("names").isNull(), "unreadable")
              .when((F.size("names") > 0) & (F.size(lacking) > 0), F.concat(F.lit("missing "), F.array_join(lacking, ", "))))
    return (files.mapInArrow(_headers, "file string, names array<string>")
            .select("file", member_meter_id(F.col("file")).alias("id"), "names", reason.alias("reason")))


def read_series_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Rows (member, index, fl, kWh, imp) of the readable ones among ``files``, a selection from
    ``list_series_files``.

    Files whose columns stand in the same order are read by one scan.  The list of their names
    goes through Spark's driver, which holds the names of all files to be read anyway.
    """
    layouts = defaultdict(list)
    for file, names in files.filter("reason IS NULL AND size(names) > 0").select("file", "names").collect():
        layouts[len(names), *map(names.index, SERIES_CSV.names)].append(file)
    rows = spark.createDataFrame([], T.StructType([T.StructField("member", T.StringType()), *SERIES_CSV]))
    for (width, *places), paths in layouts.items():
        fields = [T.StructField(f"_{i}", T.StringType()) for i in range(width)]
        for field, place in zip(SERIES_CSV, places):
            fields[place] = field
        scan = spark.read.schema(T.StructType(fields)).options(**READ_OPTIONS).csv(paths)
        rows = rows.unionByName(scan.select(F.col("_metadata.file_name").alias("member"), *SERIES_CSV.names))
    return rows


def read_meter_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """All readable per-meter series files below ``folder`` as one table with an ``id`` column."""
    rows = read_series_files(spark, list_series_files(spark, folder))
    return rows.select(member_meter_id(base_name(F.col("member"))).alias("id"), *SERIES_CSV.names)


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as header CSV (timestamps as 'yyyy-MM-dd HH:mm:ss').

    Leading and trailing spaces are kept: Spark's CSV writer trims them by default,
    which would change values such as tariff codes.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", SERIES_TIME_FORMAT).csv(path))
