"""Session helpers and working-folder conventions.

Jobs that must cut lineage or persist intermediate tables write below the folder named
by the cluster's ``spark.checkpoint.dir`` setting, which is shared by every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: ANSI arithmetic stays on, runtime re-planning
# (AQE) coalesces shuffle output, splits skewed partitions and turns joins with a
# small measured side into broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Shuffle partitions are coalesced towards this size after each stage.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Python workers talk to Spark through files of their machine and not through ports.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wattgrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder below which jobs store working tables.

    It is the cluster's ``spark.checkpoint.dir``; where that is not set, a folder of the
    SQL warehouse, which every executor can reach too.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_working_tables")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/wattgrid/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    Spark merges the partitions of a small shuffle, which leaves too few tasks where each row
    means much work; it keeps those of a repartition to a given number.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def table_path(tables_dir: str, name: str) -> str:
    """Location of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
