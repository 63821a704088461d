"""Spark session settings and shared-folder helpers.

Every job in the package runs on a plain ``SparkSession``. ``get_session`` gives
one with the settings the jobs are tuned for (adaptive execution, skew-join
splitting, UTC timestamps, Arrow transfer, streaming state on disk, no web UI). On a cluster the caller's
own session works just as well; the helpers below only read its settings.

Lineage is cut with reliable checkpoints, and jobs that write intermediate folders
(sinks that are read back, streaming progress) put them under the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage and is
set by whoever launches the job; only a local session gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def get_session(app_name: str = "tessera", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the package's jobs.

    Settings already present on an active session are left alone, except the
    few adaptive-execution switches the jobs rely on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``. When it is unset, a local
    session gets a fresh temporary folder; a cluster session raises, because a
    folder on one machine's disk is invisible to the executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs")
        path = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once under the checkpoint folder and read back, so that later plans start from there."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
