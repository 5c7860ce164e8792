"""Round trips through the file formats: data is written with Spark to a fresh
folder and read back with the source under test."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import normalized
from wattgrid.plans.inputs import archive_rows, exchange_lines, meter_metadata
from wattgrid.schemas import METER_METADATA
from wattgrid.sources.csv_tables import list_series_files, read_contract_metadata, read_meter_csvs, write_csv_table
from wattgrid.sources.exchange_files import read_exchange_files


def test_exchange_files_round_trip(spark, data_root, scratch_dir):
    lines = exchange_lines(spark, f"{data_root}/odd")
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(folder)

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        name = pdf.file_name.iloc[0]
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in pdf.sort_values("line_no").line))
        return pdf.head(0)[["file_name"]]

    lines.groupBy("file_name").applyInPandas(write, "file_name string").collect()
    back = read_exchange_files(spark, folder)
    assert normalized(back.collect()) == normalized(lines.collect())


def test_contract_metadata_csv_round_trip(spark, data_root, scratch_dir):
    table = meter_metadata(spark, f"{data_root}/odd")
    # Columns written in another order: the reader selects them by name.
    write_csv_table(table.select(*reversed(table.columns)).na.fill(""), f"{scratch_dir}/meta")
    back = read_contract_metadata(spark, f"{scratch_dir}/meta")
    want = table.na.fill("")
    assert normalized(back.na.fill("").collect()) == normalized(want.collect())


def test_meter_csvs_merge(spark, data_root, scratch_dir):
    rows = archive_rows(spark, f"{data_root}/sf0.001")
    series = (rows.filter(F.col("member").endswith(".csv"))
              .select(F.regexp_extract("member", r"([^/]+)\.csv$", 1).alias("id"),
                      "index", "fl", F.when(~F.isnan("kWh"), F.col("kWh")).alias("kWh"), "imp"))
    folder = os.path.join(scratch_dir, "series")
    os.makedirs(folder)
    for meter, g in series.toPandas().groupby("id"):
        g[["index", "fl", "kWh", "imp"]].to_csv(os.path.join(folder, f"{meter}.csv"), index=False,
                                                 date_format="%Y-%m-%d %H:%M:%S")
    open(os.path.join(folder, "empty.csv"), "w").close()
    back = read_meter_csvs(spark, folder)
    assert normalized(back.collect()) == normalized(series.collect())


def test_features_from_files_match_tables(spark, data_root, scratch_dir):
    from wattgrid.plans import readings
    d = f"{data_root}/sf0.01"
    folder = os.path.join(scratch_dir, "series")
    os.makedirs(f"{folder}/older")
    for i, (meter, g) in enumerate(readings.archive_readings(spark, d).toPandas().groupby("id")):
        # Columns in several orders, and some more that only a few files have.
        g = g.rename(columns={"timestamp": "index"}).drop(columns="id").assign(note='a "b",\nc')
        g = g[[*g.columns[i % 5:], *g.columns[:i % 5]]] if i % 3 else g.drop(columns="note")
        g.to_csv(f"{folder}/{'older/' * (i % 2)}{meter}.csv", index=False, date_format="%Y-%m-%d %H:%M:%S")
    write_csv_table(meter_metadata(spark, d), f"{scratch_dir}/meta")
    got = readings.features_from_csv_files(spark, folder, f"{scratch_dir}/meta", f"{scratch_dir}/out")
    assert got.count() > 100
    assert normalized(got.collect()) == normalized(readings.features_table(spark, d).collect())


def test_series_files_that_cannot_be_read(spark, scratch_dir):
    texts = {  # made-up files
        "good.csv": 'imp,"kWh","two ""words""",fl,index\r\n0,1.5,"x ""y"",\n",1,2021-01-01 00:00:00\r\n,,,,\r\n1,NaN,,0,2021-01-01 01:00:00\r\n',
        "no energy.csv": "index,fl,imp\n2021-01-01 00:00:00,0,0\n", "empty.csv": "", "only_header.csv": "index,fl,kWh,imp\n",
        "old.csv.bak": "index,fl,kWh,imp\n2021-01-01 00:00:00,0,1,0\n", "notes.txt": "-"}
    for name, text in texts.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with open(f"{scratch_dir}/binary.csv", "wb") as f:
        f.write(b"index,fl\xff\xfe")
    files = list_series_files(spark, scratch_dir)
    assert {r.id: r.reason for r in files.collect()} == {
        "good": None, "only_header": None, "no energy": "missing kWh", "binary": "unreadable"}
    rows = [(r.id, r["index"] and r["index"].hour, r.fl, str(r.kWh), r.imp) for r in read_meter_csvs(spark, scratch_dir).collect()]
    assert sorted(rows, key=str) == sorted(
        [("good", 0, 1, "1.5", 0), ("good", None, None, "None", None), ("good", 1, 0, "nan", 1)], key=str)


def test_quoted_values_of_contract_metadata(spark, scratch_dir):
    with open(f"{scratch_dir}/meta.csv", "w", encoding="utf-8", newline="") as f:
        # Made up: line breaks, quotes and blanks in place names, and a further column.
        f.write("municipio,extra," + ",".join(c for c in METER_METADATA.names if c != "municipio") + "\n"
                + '"San ""Juan"",\nel Viejo",x, a ,1/2/2021,,9820,"",2.0TD' + "," * 6 + "\n")
    row = read_contract_metadata(spark, f"{scratch_dir}/meta.csv").first()
    assert row.municipio == 'San "Juan",\nel Viejo'
    assert (row.cups, row.fecha_baja, row.codigo_postal, row.p1_kw) == (" a ", None, "", None)
