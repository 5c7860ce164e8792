"""Reading and writing published .tar.zst archives of per-meter CSV members.

Archives do not split, so the unit of parallelism is the archive: a DataFrame holds
one row per archive path, each task streams its archive (zstd frame -> tar stream)
straight from storage through ``pyarrow.fs`` and emits member lines in Arrow
batches.  Nothing is unpacked to local disk, and neither an archive nor a member is held
in memory.  Members with unsafe names (absolute paths, '..' parts), that are not regular
files or that are not valid UTF-8 text are not read; they come out as one row with a
rejection reason, as does an archive whose stream is corrupt (its members read so far
are kept).  An error of the storage is none of these: it fails the task, so that Spark
reads the archive again.
"""

from __future__ import annotations

import io
import math
import posixpath
import tarfile
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.functions.times import format_seconds

MEMBER_LINES = pa.schema([("archive", pa.string()), ("member", pa.string()),
                          ("line_no", pa.int64()), ("line", pa.string()),
                          ("header", pa.string()), ("reason", pa.string())])
SPARK_SCHEMA = ("archive string, member string, line_no long, line string, header string, "
                "reason string")
# Columns every series member must name in its header (in any order).
SERIES_COLUMNS = ["index", "fl", "kWh", "imp"]
BATCH_ROWS = 8192


def member_rejection(info: tarfile.TarInfo) -> str | None:
    """Why a member must not be read, or None when it is a safe regular file."""
    name = info.name
    if not info.isfile():
        return "not_regular"
    if name.startswith("/") or posixpath.isabs(name):
        return "absolute_path"
    if ".." in name.replace("\\", "/").split("/"):
        return "parent_reference"
    return None


def _open(path: str):
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_stream(inner, compression=None)


def _archive_lines(path: str) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in MEMBER_LINES.names}

    def add(member, line_no, line, header, reason):
        for k, v in (("archive", path), ("member", member), ("line_no", line_no),
                     ("line", line), ("header", header), ("reason", reason)):
            cols[k].append(v)

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=MEMBER_LINES)
        for v in cols.values():
            v.clear()
        return batch

    try:
        with _open(path) as raw:
            reader = zstandard.ZstdDecompressor().stream_reader(raw)
            with tarfile.open(fileobj=reader, mode="r|") as tar:
                for info in tar:
                    reason = member_rejection(info)
                    if reason is not None:
                        add(info.name, None, None, None, reason)
                        continue
                    handle = tar.extractfile(info)
                    if handle is None:
                        continue
                    # A member that turns out unreadable keeps the lines before that place here;
                    # members_to_rows leaves them out.
                    header = None
                    for no, data in enumerate(handle, start=1):
                        try:
                            text = data.decode("utf-8").rstrip("\r\n")
                        except UnicodeDecodeError:
                            add(info.name, None, None, None, "unreadable")
                            break
                        header = text if no == 1 else header
                        add(info.name, no, text, header, None)
                        if len(cols["line"]) >= BATCH_ROWS:
                            yield flush()
                    if len(cols["line"]) >= BATCH_ROWS:
                        yield flush()
    except (tarfile.TarError, zstandard.ZstdError, EOFError):
        add(None, None, None, None, "unreadable_archive")
    if cols["archive"]:
        yield flush()


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            yield from _archive_lines(path)


def read_archive_members(spark: SparkSession, location: str,
                         pattern: str = "*.tar.zst") -> DataFrame:
    """Member lines (archive, member, line_no, line, reason) of every archive in
    ``location``; ``reason`` is set only on rows of rejected members."""
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .load(location).select("path"))
    # A number of its own: adaptive execution would merge the short list of paths into one task.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = paths.repartition(tasks, "path")
    return spread.mapInArrow(_read_partition, SPARK_SCHEMA)


def _has_series_columns() -> Column:
    names = F.split(F.col("header"), ",", -1)
    return F.forall(F.array(*map(F.lit, SERIES_COLUMNS)), lambda name: F.array_contains(names, name))


def rejected_members(lines: DataFrame) -> DataFrame:
    """What could not be read, with a reason: corrupt archives (member is null), unsafe or
    unreadable members, and members without the needed columns."""
    bad_header = (F.col("line_no") == 1) & ~F.coalesce(_has_series_columns(), F.lit(False))
    return (lines.filter(F.col("reason").isNotNull() | bad_header)
            .select("archive", "member", F.coalesce("reason", F.lit("missing_columns")).alias("reason")))


def members_to_rows(lines: DataFrame) -> DataFrame:
    """Parse member lines into archive rows (member, index, fl, kWh, imp).

    Each member's first line is its header; fields are picked by column name, so the
    column order inside a member does not matter.  Members whose header lacks one of
    index, fl, kWh and imp, and rejected members, contribute no rows.  ``lines`` is read
    twice; where it comes from archives, store it first.
    """
    names = F.split(F.col("header"), ",", -1)
    unreadable = lines.filter("reason = 'unreadable'").select("archive", "member")
    data = lines.join(unreadable, ["archive", "member"], "left_anti").filter(F.col("reason").isNull() & (F.col("line_no") > 1) & _has_series_columns())
    f = F.split(F.col("line"), ",", -1)

    def field(name: str):
        value = F.get(f, F.array_position(names, name).cast("int") - 1)
        return F.when(value != "", value)

    # Spark may test a later filter on the time before the one on line numbers.
    time = F.when(F.col("line_no") > 1, F.to_timestamp_ntz(field("index"), F.lit("yyyy-MM-dd HH:mm:ss")))
    return data.select(
        F.col("member"),
        time.alias("index"),
        field("fl").try_cast("int").alias("fl"),
        field("kWh").try_cast("double").alias("kWh"),
        field("imp").try_cast("int").alias("imp"))


class _Lines(io.RawIOBase):
    """Text lines as a readable file."""

    def __init__(self, lines: Iterator[str]):
        self.lines, self.rest = lines, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.rest and (line := next(self.lines, None)) is not None:
            self.rest = line.encode("utf-8") + b"\n"
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _write_attempt(folder: str, header: str):
    """Packs the lines of a partition, sorted by member, into an archive of this attempt's own."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first := next(rows, None)) is None:
            return
        context = TaskContext.get()
        name = f"series_{context.partitionId():06d}.tar.zst"
        fs, root = pafs.FileSystem.from_uri(folder)
        path = f"{root}/{context.taskAttemptId()}_{name}"
        with (fs.open_output_stream(path, compression=None) as out,
              zstandard.ZstdCompressor().stream_writer(out, closefd=False) as packed,
              tarfile.open(fileobj=packed, mode="w|") as tar):
            for (member, size), lines in groupby(chain([first], rows), key=itemgetter("member", "size")):
                info = tarfile.TarInfo(member)
                info.size = size + len(header) + 1
                tar.addfile(info, io.BufferedReader(_Lines(chain([header], map(itemgetter("line"), lines)))))
        yield pa.RecordBatch.from_pydict({"path": [path], "name": [name]})
    return write


def write_archives(rows: DataFrame, folder: str, archive_rows: int = 1_000_000, fewest: int = 1) -> None:
    """Write archive rows (member, index, fl, kWh, imp) as .tar.zst archives in ``folder``, a URI:
    each member is one CSV file in one archive, in time order.

    An archive takes about ``archive_rows`` rows, or one longer member.  Tasks write below a
    folder of their own; only the archives of tasks that succeeded are moved to ``folder``, so a
    repeated task leaves neither partial nor double archives.  ``folder`` must not hold archives.
    """
    fs, root = pafs.FileSystem.from_uri(folder)
    if any(f.path.endswith(".tar.zst") for f in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))):
        raise FileExistsError(f"{folder} holds archives already")
    attempts = f"_attempts_{uuid.uuid4().hex}"
    fs.create_dir(f"{root}/{attempts}", recursive=True)
    time = F.when(F.col("index").isNull(), "").otherwise(format_seconds(F.col("index")))
    number = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    line = F.concat_ws(",", time, number("fl"), number("kWh"), number("imp"))
    # A member's size stands before its text.
    size = F.sum(F.octet_length("line") + 1).over(Window.partitionBy("member"))
    archives = max(fewest, math.ceil(rows.count() / archive_rows))
    done = (rows.select("member", "index", line.alias("line")).repartition(archives, "member")
            .withColumn("size", size).sortWithinPartitions("member", "index").select("member", "size", "line")
            .mapInArrow(_write_attempt(f"{folder.rstrip('/')}/{attempts}", ",".join(SERIES_COLUMNS)), "path string, name string"))
    for path, name in done.collect():  # one row for each archive
        fs.move(path, f"{root}/{name}")
    fs.delete_dir(f"{root}/{attempts}")
