"""Collect shuffle write metrics for the Spark jobs run in a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle records and bytes written across all stages, populated when the block exits."""

    rows: int = 0
    size: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first; they have no shuffle writes.
        if tracker.getStageInfo(stage_id):
            stage_metrics = scala_context.statusStore().lastStageAttempt(stage_id)
            totals.rows += stage_metrics.shuffleWriteRecords()
            totals.size += stage_metrics.shuffleWriteBytes()
