"""Structured Streaming over an inbox of exchange files.

Files are read whole (``wholetext``) so every line keeps its 1-based line number; the
file source's checkpoint records which files each micro-batch took, so a stop and
restart resumes where it left off and a path already seen is never read again.

Two kinds of streams read an inbox:

* :func:`start_ingest` appends the classified lines to a table with Spark's own file sink,
  which takes the rows of every micro-batch exactly once;
* :func:`start_refresh` removes repeated reports by a streaming aggregate, whose keyed state thus
  holds each distinct report once, with the place where it was first read.  A report sent
  again adds nothing.  Reconciled slots are read from that state
  (:func:`current_slots`); a slot that no longer yields a value is not among them.

A refresh can also store results that follow from the slots: the totals of each changed day,
or the imputed series of each changed meter.  A micro-batch writes them to a folder of its
own, which a replay after a failure writes anew, and readers take the newest of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattgrid.operators import impute, ingest, reconcile
from wattgrid.plans.inputs import write_parquet
from wattgrid.schemas import EXCHANGE_LINES
from wattgrid.session import new_run_dir, shuffle_partitions
from wattgrid.sources.exchange_files import lines_of_files

# Files are read however old they are: re-deliveries keep their dates for months.
ANY_AGE = "36500d"
# This kind of state store keeps reports on disk, not in memory.  Counting its rows would cost a
# look-up for each report.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
DAILY = "id string, date date, kwh double, slots long, batch int"
SERIES = "id string, dt timestamp_ntz, fl int, kWh double, imp int, batch int"


def read_inbox_lines(spark: SparkSession, inbox: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (file_name, line_no, line) rows of the files landing in ``inbox``."""
    reader = (spark.readStream.format("text").option("wholetext", True).option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines_of_files(reader.load(inbox).select(F.col("_metadata.file_name").alias("file_name"), "value"))


def start_ingest(spark: SparkSession, inbox: str, table: str, progress: str,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Append the lines of all landed files to ``table``, then stop.

    ``progress`` is the folder from which a later call resumes.
    """
    lines = ingest.classify_lines(read_inbox_lines(spark, inbox, files_per_batch))
    return (lines.writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", progress).trigger(availableNow=True).start())


def _ingested(spark: SparkSession, table: str) -> DataFrame:
    schema = ingest.classify_lines(spark.createDataFrame([], EXCHANGE_LINES)).schema
    return spark.read.schema(schema).parquet(table)


def ingested_entries(spark: SparkSession, table: str) -> DataFrame:
    """The accepted lines that :func:`start_ingest` stored."""
    return _ingested(spark, table).filter(F.col("reason").isNull()).select(*ingest.ENTRY_OUTPUT)


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines that :func:`start_ingest` stored, each with its reason."""
    return (_ingested(spark, table).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def _slots(reports: DataFrame) -> DataFrame:
    """Reconciled slots of distinct reports."""
    return reconcile.reconcile_slots(reconcile.decide_slots(reconcile.collect_slots(reports)))


def _stored_reports(spark: SparkSession, progress: str, batch: int | None = None) -> DataFrame:
    """All reports in the state of a refresh, as of a micro-batch or of the last one."""
    reader = spark.read.format("statestore")
    if batch is not None:
        reader = reader.option("batchId", batch)
    first = F.col("value.min")
    return reader.load(progress).select("key.*", first["file_name"].alias("first_file"),
                                        first["line_no"].alias("first_line"))


def current_slots(spark: SparkSession, progress: str) -> DataFrame:
    """Reconciled slots of all files that a refresh with this ``progress`` has taken."""
    return _slots(_stored_reports(spark, progress))


def _with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", F.col("dt").cast("date"))


def daily_totals(slots: DataFrame) -> DataFrame:
    """Energy and number of slots of each meter and day."""
    return (slots.groupBy("id", F.col("dt").cast("date").alias("date"))
            .agg(F.coalesce(F.sum("kWh"), F.lit(0.0)).alias("kwh"), F.count(F.lit(1)).alias("slots")))


def _known_reports(reports: DataFrame, changed: DataFrame, progress: str, batch: int) -> DataFrame:
    """All distinct reports of the changed keys, once a micro-batch has brought ``reports``."""
    if batch == 0:
        return reports
    # The state as the previous micro-batch left it: a replay after a failure reads the same.
    before = _with_date(_stored_reports(reports.sparkSession, progress, batch - 1))
    known = reports.unionByName(before.join(changed, changed.columns, "left_semi"))
    # Dealt by slot, so that the reports need no second shuffle to be gathered by slot.
    return ingest.earliest_reports(known.repartition(shuffle_partitions(known.sparkSession), *reconcile.SLOT_KEY))


def _writer(spark: SparkSession, result: Callable[[DataFrame], DataFrame], key: list[str], table: str,
            progress: str) -> Callable[[DataFrame, int], None]:
    """Stores the ``result`` of the slots for each ``key`` that a micro-batch changes."""
    def write(arrived: DataFrame, batch: int) -> None:
        # Stored first, as each further use of ``arrived`` would run the micro-batch again.
        stored = new_run_dir(spark, "arrived_reports")
        _with_date(arrived.drop("copies")).write.parquet(stored)
        reports = spark.read.parquet(stored)
        # Stored keys let Spark see how few they are, so that it need not shuffle the state to find their reports.
        changed = write_parquet(reports.select(*key).distinct(), new_run_dir(spark, "changed_keys"))
        slots = write_parquet(_slots(_known_reports(reports, changed, progress, batch)), new_run_dir(spark, "changed_slots"))
        path = f"{table}/batch={batch}"
        results = write_parquet(result(slots), path)
        # A key that lost its slots gets a row of nulls, which replaces its earlier result.
        changed.join(results.select(*key).distinct(), key, "left_anti").write.mode("append").parquet(path)
    return write


def start_refresh(spark: SparkSession, inbox: str, progress: str, daily: str | None = None,
                  series: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Bring the slots up to date with all landed files, then stop.

    ``progress`` holds the state, and a later call resumes from it.  With a path for ``daily``
    or for ``series`` (one of them for each ``progress``), the totals of changed days or the
    series of changed meters are stored there.  ``files_per_batch=1`` applies one file at a time.
    """
    if daily and series:
        raise ValueError("a refresh stores either daily totals or series")
    reports = ingest.dedupe_entries(ingest.parse_exchange_entries(read_inbox_lines(spark, inbox, files_per_batch)))
    writer = (reports.writeStream.outputMode("update").option("checkpointLocation", progress)
              .trigger(availableNow=True))
    if daily:
        writer = writer.foreachBatch(_writer(spark, daily_totals, ["id", "date"], daily, progress))
    elif series:
        writer = writer.foreachBatch(_writer(spark, impute.impute_series, ["id"], series, progress))
    else:
        writer = writer.format("noop")
    # The running query keeps the settings that it starts with.
    before = {setting: spark.conf.get(setting, None) for setting in STATE_STORE}
    for setting, value in STATE_STORE.items():
        spark.conf.set(setting, value)
    try:
        return writer.start()
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.join(rows.groupBy(*key).agg(F.max("batch").alias("batch")), [*key, "batch"])


def current_daily(spark: SparkSession, table: str) -> DataFrame:
    """The totals of each meter and day that has slots."""
    rows = _newest(spark.read.schema(DAILY).parquet(table), ["id", "date"])
    return rows.filter("slots > 0").select("id", "date", "kwh", "slots")


def current_series(spark: SparkSession, table: str) -> DataFrame:
    """The imputed series of each meter."""
    rows = _newest(spark.read.schema(SERIES).parquet(table), ["id"])
    return rows.filter("dt IS NOT NULL").select("id", "dt", "fl", "kWh", "imp")
