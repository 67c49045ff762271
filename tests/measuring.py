"""Collect Spark shuffle, output and memory metrics for a block of test code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Total shuffle and output bytes, and the highest peak execution memory of any stage.

    ``gathered`` is the maximum number of shuffle records read by a single task.
    """

    shuffled: int = 0
    written: int = 0
    memory: int = 0
    gathered: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield a ``StageMetrics`` that is populated when the ``with`` block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    metrics = StageMetrics()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage.shuffleWriteBytes()
            metrics.written += stage.outputBytes()
            metrics.memory = max(metrics.memory, stage.peakExecutionMemory())
            if stage.shuffleReadRecords() > metrics.gathered:
                tasks = jvm_context.statusStore().taskList(
                    stage_id, stage.attemptId(), 1 << 20
                )
                for task in map(tasks.apply, range(tasks.size())):
                    shuffle_read = task.taskMetrics().get().shuffleReadMetrics()
                    metrics.gathered = max(metrics.gathered, shuffle_read.recordsRead())
