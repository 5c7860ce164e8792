"""Reading delivered exchange files from storage.

Files are read whole (``wholetext``), so each line keeps its 1-based number inside
its file and the file name comes from the scan's own metadata; lines of different
layouts never pass through a CSV parser with one fixed width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lines_of_files(files: DataFrame) -> DataFrame:
    """(file_name, value) rows, one per whole file -> (file_name, line_no, line).

    A last line without a line feed counts like any other; an empty file has no lines.
    """
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.slice(parts, 1, F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0))
    return (files.select("file_name", F.posexplode(lines).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def read_exchange_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Lines of every file in ``folder`` as (file_name, line_no, line).

    ``pattern`` is an optional glob on file names (for example ``"*_*.[0-9]*"``); the
    exchange-name rule itself is applied by the parser, so stray files are read but
    never parsed.
    """
    reader = spark.read.format("text").option("wholetext", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")
    return lines_of_files(files)
