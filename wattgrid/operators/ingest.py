"""Exchange-file ingest: pick exchange files, parse their lines, quarantine bad lines.

Every line of a selected file ends up either as one typed entry or as one quarantine
row with the first failing reason, so ``entries + quarantined = lines`` per file.
Lines are parsed once from their original text with JVM-side expressions; the record
type comes from the file name carried on each line, so the line table is never joined
to the file list (at scale that join would shuffle every line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.text import (
    blank_or_number, field_at, is_blank, parse_number, prefix_before, split_fields, strip_ws)
from wattgrid.functions.times import parse_wall_clock, to_standard_time
from wattgrid.operators.layouts import EXCHANGE_FILE_PATTERN, layout_table
from wattgrid.schemas import ENTRY_COLUMNS

def is_exchange_file(name_col):
    return F.coalesce(name_col.rlike(EXCHANGE_FILE_PATTERN), F.lit(False))


def file_type(name_col):
    return prefix_before(name_col, "_")


def file_version(name_col):
    """Numeric version suffix: digits after the last dot."""
    return F.regexp_extract(name_col, r"\.([0-9]+)$", 1).try_cast("int")


def select_exchange_files(files: DataFrame) -> DataFrame:
    """Delivered files whose names follow the exchange pattern, with their record type."""
    return (files.filter(is_exchange_file(F.col("file_name")))
            .select("file_name", file_type(F.col("file_name")).alias("file_type"),
                    "received_at"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines of exchange files with their parsed values and a rejection reason.

    ``reason`` is null for accepted lines.  Input columns: file_name, line_no, line.
    The layout of each line comes from a broadcast lookup on its record type, and
    the work is staged (raw fields, then parsed values) to keep generated code small.
    """
    typ = file_type(F.col("file_name"))
    staged = (lines.filter(is_exchange_file(F.col("file_name")))
              .select("file_name", "line_no", "line", typ.alias("type"),
                      split_fields(strip_ws(F.col("line"))).alias("_f")))
    # The layout table has one row per record type, so broadcasting it is always safe.
    staged = staged.join(F.broadcast(layout_table(lines.sparkSession)), "type", "inner")
    f = F.col("_f")
    staged = staged.select(
        "file_name", "line_no", "line", "type", "_sec", "_unit",
        (F.size(f) < F.col("_oi") + 1).alias("_short"),
        field_at(f, 0).alias("_id"),
        field_at(f, F.col("_ti")).alias("_time"),
        strip_ws(field_at(f, F.col("_fi"))).alias("_flag"),
        field_at(f, F.col("_ii")).alias("_in"),
        field_at(f, F.col("_oi")).alias("_out"),
        F.when(F.col("_di").isNotNull(), field_at(f, F.col("_di"))).alias("_dcm"))
    staged = staged.select(
        "*", parse_wall_clock(F.col("_time"), F.col("_sec")).alias("_wall"),
        parse_number(F.col("_in")).alias("_in_num"))
    numbers_ok = (blank_or_number(F.col("_in")) & blank_or_number(F.col("_out"))
                  & blank_or_number(F.col("_dcm")))
    reason = (F.when(F.col("_short"), F.lit("short"))
              .when(is_blank(F.col("_id")), F.lit("no_id"))
              .when(F.col("_wall").isNull(), F.lit("bad_time"))
              .when(~F.coalesce(F.col("_flag").isin("0", "1"), F.lit(False)), F.lit("bad_flag"))
              .when(~numbers_ok, F.lit("bad_number")))
    flag = F.col("_flag").try_cast("int")
    return staged.select(
        "file_name", "line_no", "line",
        strip_ws(F.col("_id")).alias("id"),
        to_standard_time(F.col("_wall"), flag).alias("dt"),
        flag.alias("fl"),
        "type",
        (F.col("_in_num") / F.col("_unit")).alias("energy_in"),
        parse_number(F.col("_out")).alias("energy_out"),
        parse_number(F.col("_dcm")).alias("dcm"),
        F.col("_in_num").alias("energy_in_raw"),
        reason.alias("reason"),
    )


ENTRY_OUTPUT = ENTRY_COLUMNS


def parse_exchange_entries(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed entry in standard time per accepted line; repeats are kept.

    With ``keep_raw`` the energy as written (Wh for the *5D types) is kept as
    ``energy_in_raw`` for the legacy wide export.
    """
    cols = ENTRY_OUTPUT + (["energy_in_raw"] if keep_raw else [])
    return classify_lines(lines).filter(F.col("reason").isNull()).select(*cols)


def quarantine_exchange_lines(lines: DataFrame) -> DataFrame:
    """Every line of a selected file that cannot become an entry, with its reason."""
    return (classify_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def file_load_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per selected file: lines read, accepted and quarantined, and a status word.

    The per-line counts are aggregated before the join, so only one row per file
    meets the file list.
    """
    counts = (classify_lines(lines).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("reason").isNull()).alias("accepted"),
                   F.count_if(F.col("reason").isNotNull()).alias("rejected")))
    return load_status(files, counts)


def load_status(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Status of each selected file from its counts of lines, accepted and rejected."""
    joined = select_exchange_files(files).join(counts, "file_name", "left")
    lines_c = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    acc = F.coalesce(F.col("accepted"), F.lit(0)).cast("long")
    rej = F.coalesce(F.col("rejected"), F.lit(0)).cast("long")
    status = (F.when(lines_c == 0, F.lit("empty"))
              .when(rej == 0, F.lit("ok"))
              .when((acc > 0) & (rej > 0), F.lit("partial"))
              .otherwise(F.lit("failed")))
    return joined.select("file_name", "file_type", lines_c.alias("lines"),
                         acc.alias("accepted"), rej.alias("rejected"), status.alias("status"))


def strict_meter_entries(lines: DataFrame) -> DataFrame:
    """Entries of meters that have no line with an unreadable time or flag.

    This mode reproduces the legacy behaviour in which one bad time or flag discards
    the whole meter across every file; short lines and lines without an id remove
    nothing.
    """
    classified = classify_lines(lines)
    tainted = (classified.filter(F.col("reason").isin("bad_time", "bad_flag"))
               .select("id").distinct())
    entries = classified.filter(F.col("reason").isNull()).select(*ENTRY_OUTPUT)
    return entries.join(tainted, "id", "left_anti").select(*ENTRY_OUTPUT)


ENTRY_KEY = ["id", "dt", "fl", "type", "energy_in", "energy_out", "dcm"]


def dedupe_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct entry of a meter, however many files or lines repeat it.

    The source file is not part of the key, so re-delivered identical lines collapse.
    ``first_file``/``first_line`` name the earliest copy by (file name, line number)
    and ``copies`` counts the lines.  The aggregate is partial on the map side, so a
    hot meter re-sent in many deliveries is collapsed before the shuffle.
    """
    aggs = [F.min(F.struct("file_name", "line_no")).alias("_first"),
            F.count(F.lit(1)).alias("copies")]
    if "energy_in_raw" in entries.columns:
        aggs.append(F.min("energy_in_raw").alias("energy_in_raw"))
    grouped = entries.groupBy(*ENTRY_KEY).agg(*aggs)
    extra = ["energy_in_raw"] if "energy_in_raw" in entries.columns else []
    return grouped.select(*ENTRY_KEY, F.col("_first.file_name").alias("first_file"),
                          F.col("_first.line_no").alias("first_line"), "copies", *extra)


def earliest_reports(distinct_entries: DataFrame) -> DataFrame:
    """One row per distinct entry of several :func:`dedupe_entries` results, with its earliest copy."""
    first = F.min(F.struct("first_file", "first_line")).alias("_first")
    return distinct_entries.groupBy(*ENTRY_KEY).agg(first).select(*ENTRY_KEY, "_first.*")
