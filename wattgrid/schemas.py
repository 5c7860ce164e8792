"""Declared schemas of the input and output tables (nothing is ever inferred)."""

from pyspark.sql import types as T

EXCHANGE_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("sender", T.StringType()),
])

EXCHANGE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ARCHIVE_ROWS = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("index", T.TimestampNTZType()),
    T.StructField("fl", T.IntegerType()),
    T.StructField("kWh", T.DoubleType()),
    T.StructField("imp", T.IntegerType()),
])

METER_METADATA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "cups", "fecha_alta", "fecha_baja", "cnae", "codigo_postal", "municipio",
        "tarifa_atr", "p1_kw", "p2_kw", "p3_kw", "p4_kw", "p5_kw", "p6_kw")])

# Header of the per-meter series CSV files (time column, summer flag, energy, imputed).
SERIES_CSV = T.StructType([
    T.StructField("index", T.TimestampNTZType()),
    T.StructField("fl", T.IntegerType()),
    T.StructField("kWh", T.DoubleType()),
    T.StructField("imp", T.IntegerType()),
])

ENTRY_COLUMNS = ["file_name", "line_no", "id", "dt", "fl", "type",
                 "energy_in", "energy_out", "dcm"]

CONTRACT_COLUMNS = ["id", "start_date", "end_date", "cnae", "postal_code", "p1_kw", "tarriff"]
COHORT_COLUMNS = CONTRACT_COLUMNS + ["days_from_ref_to_end"]
FEATURE_COLUMNS = ["id", "timestamp", "kWh", "start_date", "end_date", "cnae",
                   "postal_code", "p1_kw", "tarriff"]

# Reconciliation rules in the order of the per-meter audit columns.
RULES = ["unique", "p5d_wins", "p5d_mean", "f5d_wins", "f5d_min", "f5d_mean",
         "p1d_wins", "p1d_min", "p1d_mean", "a5d_wins", "a5d_mean", "equal_in", "skipped"]
