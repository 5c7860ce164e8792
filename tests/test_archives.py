"""Compressed archives: what is written is read back, and what can't be read is named."""

import collections
import io
import re
import tarfile

import pyarrow.fs as pafs
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.compare import normalized
from wattgrid.plans import readings, release
from wattgrid.sources import archives


def pack(path: str, members: dict[str, bytes], link: str | None = None) -> None:
    with open(path, "wb") as out, zstandard.ZstdCompressor().stream_writer(out) as packed, \
            tarfile.open(fileobj=packed, mode="w|") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
        if link:
            info = tarfile.TarInfo(link)
            info.type, info.linkname = tarfile.SYMTYPE, "/etc/hosts"
            tar.addfile(info)


def test_long_member_stays_whole_and_is_read_in_small_batches(spark, scratch_dir):
    rows = spark.range(60_000).selectExpr(
        "CASE WHEN id < 50000 THEN 'series/a.csv' ELSE concat('series/b', id % 7, '.csv') END AS member",
        "CASE WHEN id % 1000 > 0 THEN TIMESTAMP_NTZ'2021-01-01 00:00:00' + make_dt_interval(0, CAST(id AS INT)) END AS index",
        "CAST(id % 2 AS INT) AS fl", "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id / 7e5 END AS kWh",
        "CAST(NULL AS INT) AS imp")
    archives.write_archives(rows.repartition(5), f"file://{scratch_dir}", archive_rows=20_000)
    lines = archives.read_archive_members(spark, scratch_dir).cache()
    homes = lines.groupBy("member").agg(F.count_distinct("archive").alias("n"), F.count_if(F.col("line_no") == 1).alias("headers"))
    assert {(r.n, r.headers) for r in homes.collect()} == {(1, 1)}
    assert normalized(archives.members_to_rows(lines).collect()) == normalized(rows.collect())
    times = [r.line[:19] for r in lines.filter("member = 'series/b1.csv' AND line_no > 1").orderBy("line_no").collect()]
    assert times == sorted(times)
    assert not [f.path for f in pafs.LocalFileSystem().get_file_info(pafs.FileSelector(scratch_dir)) if "attempt" in f.path]
    biggest = max(batch.num_rows for f in pafs.LocalFileSystem().get_file_info(pafs.FileSelector(scratch_dir))
                  for batch in archives._archive_lines(f"file://{f.path}"))
    assert biggest <= archives.BATCH_ROWS
    with pytest.raises(FileExistsError):
        archives.write_archives(rows, f"file://{scratch_dir}")


def test_what_cannot_be_read_is_named(spark, scratch_dir):
    row = b"2021-01-01 00:00:00,0,0.5,0\n"
    # Made-up members: hostile names, other column orders, missing columns, broken text late in a member.
    pack(f"{scratch_dir}/a.tar.zst", {
        "series/good.csv": b"index,fl,kWh,imp\n" + row, "/etc/x.csv": b"index,fl,kWh,imp\n" + row,
        "series/../../up.csv": b"index,fl,kWh,imp\n" + row, "series/short.csv": b"index,fl,kWh\n" + row,
        "series/turned.csv": b"kWh,imp,index,fl\n0.5,0,2021-01-01 00:00:00,0\n",
        "series/late.csv": b"index,fl,kWh,imp\n" + row * 9_000 + b"\xff\xfe\n" + row, "series/none.csv": b""}, link="series/link.csv")
    with open(f"{scratch_dir}/broken.tar.zst", "wb") as f:
        f.write(b"not an archive")
    lines = archives.read_archive_members(spark, scratch_dir)
    rejected = {(r.member, r.reason) for r in archives.rejected_members(lines).collect()}
    assert rejected == {("/etc/x.csv", "absolute_path"), ("series/../../up.csv", "parent_reference"),
                        ("series/link.csv", "not_regular"), ("series/short.csv", "missing_columns"),
                        ("series/late.csv", "unreadable"), (None, "unreadable_archive")}
    got = readings.read_compressed_archives(spark, scratch_dir).collect()
    assert {(r.member, str(r["index"]), r.fl, r.kWh, r.imp) for r in got} == {
        (f"series/{name}.csv", "2021-01-01 00:00:00", 0, 0.5, 0) for name in ("good", "turned")} and len(got) == 2


def test_release_hides_codes_and_keeps_rows(spark, scratch_dir):
    secret = b"made up for this test"
    codes = [f"ES{i:016d}AB" for i in range(12)]
    series = spark.range(12 * 50).selectExpr(
        "concat('ES', lpad(id % 12, 16, '0'), 'AB') AS id",
        "TIMESTAMP_NTZ'2021-03-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(id DIV 12 AS INT)) AS dt",
        "0 AS fl", "IF(id % 5 = 0, NULL, id / 8D) AS kWh", "CAST(id % 2 AS INT) AS imp")
    got = release.publish_series_release(series, f"file://{scratch_dir}/out", secret).collect()
    back = readings.read_compressed_archives(spark, f"{scratch_dir}/out")
    ids = {r.id for r in got}
    assert len(ids) == 12 and all(re.fullmatch("[0-9a-f]{64}", i) for i in ids)
    assert ids == {r.id for r in release.publish_series_release(series, f"file://{scratch_dir}/again", secret).collect()}
    assert not ids & {r.id for r in release.publish_series_release(series, f"file://{scratch_dir}/other", b"another").collect()}
    rows = lambda df: collections.Counter(map(tuple, df.select("dt", "fl", "kWh", "imp").collect()))
    assert rows(back.withColumnRenamed("index", "dt")) == rows(series)
    per_meter = back.groupBy("member").agg(F.count("*").alias("hours"), F.sum("kWh").alias("kwh")).collect()
    assert {(r.member, r.hours, r.kwh) for r in per_meter} == {(f"series/{r.id}.csv", r.hours, r.kwh) for r in got}
    files = pafs.LocalFileSystem().get_file_info(pafs.FileSelector(f"{scratch_dir}/out", recursive=True))
    for f in files:
        with open(f.path, "rb") as packed:
            content = f.path.encode() + zstandard.ZstdDecompressor().stream_reader(packed).read()
        assert secret not in content and not any(code.encode() in content for code in codes)
