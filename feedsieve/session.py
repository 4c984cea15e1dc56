"""SparkSession setup, shared scratch storage, and concurrent execution of independent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# None of these three groups of settings affects results. The first cannot change after startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# In local mode the data is small, so query planning and task startup dominate the runtime.
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

SHUFFLE_TASK_SETTING = "spark.feedsieve.fileBytesPerShuffleTask"

_FILE_BYTES_PER_SHUFFLE_TASK = 16 * 2**20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AUTO_INITIAL_PARTITIONS = "spark.feedsieve.initialPartitionNum"

_checkpoint_setup = threading.Lock()
_partition_setup = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("feedsieve")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (
        _DEFAULTS | (_LOCAL_DEFAULTS if _is_local(spark) else {})
    ).items():
        set_if_unset(spark, key, value)
    return spark


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap scan partitions at 32 MB unless a size is already configured.

    Deduplication, grouping and date-partitioned writes buffer all of a task's input rows, which
    are about ten times larger in memory than in a compressed file.
    """
    set_if_unset(spark, "spark.sql.files.maxPartitionBytes", "32m")


def limit_shuffle_partition_size(spark: SparkSession, *file_scans: DataFrame) -> None:
    """Use at least one shuffle partition per 16 MB of input to the given plain file scans.

    With a fixed partition count, the data each task sorts or groups grows with the input until it
    spills. AQE coalesces the partitions of smaller shuffles. The count is never lowered, since
    earlier scans may not have run yet, and a user-configured count is left unchanged.
    """
    plans = (scan._jdf.queryExecution().optimizedPlan() for scan in file_scans)
    input_bytes = sum(int(str(plan.stats().sizeInBytes())) for plan in plans)
    bytes_per_task = int(
        spark.conf.get(SHUFFLE_TASK_SETTING, str(_FILE_BYTES_PER_SHUFFLE_TASK))
    )
    required = ceil(input_bytes / bytes_per_task)
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _partition_setup:
        current = spark.conf.get(_INITIAL_PARTITIONS, None)
        if current and current != spark.conf.get(_AUTO_INITIAL_PARTITIONS, None):
            return
        if current or required > default:
            for key in (_INITIAL_PARTITIONS, _AUTO_INITIAL_PARTITIONS):
                spark.conf.set(key, str(max(required, default, int(current or 0))))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large tables: the configured one, or zstd by default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup:
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedsieve-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so reading it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_shuffle(rows: DataFrame) -> DataFrame:
    """Run the DataFrame's shuffles eagerly so later actions read only the final shuffle output.

    No data is copied and lineage is preserved, so a lost executor's output is recomputed.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    result_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(result_jdf, spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
