"""Collect I/O and shuffle metrics from the stages of Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    shuffled: int = 0
    written: int = 0
    shuffled_rows: int = 0
    rows_per_scan_task: float = 0
    """Highest mean number of input rows per task in any stage."""

    rows_per_shuffle_task: float = 0
    """Highest mean number of shuffle rows read per task in any stage."""


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield a ``TaskMetrics`` that is populated when the block exits. Sizes are in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    task_metrics = TaskMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield task_metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            task_metrics.shuffled += stage.shuffleWriteBytes()
            task_metrics.written += stage.outputBytes()
            task_metrics.shuffled_rows += stage.shuffleWriteRecords()
            rows_per_task = stage.inputRecords() / max(stage.numTasks(), 1)
            task_metrics.rows_per_scan_task = max(
                task_metrics.rows_per_scan_task, rows_per_task
            )
            rows_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
            task_metrics.rows_per_shuffle_task = max(
                task_metrics.rows_per_shuffle_task, rows_per_task
            )
