"""Collect Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Row counts summed over stages, plus the highest mean shuffle read per task of any stage.

    `fetched` counts shuffle rows read; it exceeds `shuffled` (rows written) if a stage is rerun.
    """

    scanned: int = 0
    shuffled: int = 0
    fetched: int = 0
    written: int = 0
    read_per_task: float = 0


@contextmanager
def effort(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield metrics for the jobs run in the block. Values are populated when the block exits."""
    sc, metrics = spark.sparkContext, StageMetrics()
    tracker = sc.statusTracker()

    def get_job_ids() -> set[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    yield metrics
    for stage_id in {
        sid
        for job_id in get_job_ids() - prior_job_ids
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.scanned += stage.inputRecords()
            metrics.shuffled += stage.shuffleWriteRecords()
            metrics.fetched += stage.shuffleReadRecords()
            metrics.written += stage.outputRecords()
            rows_per_task = stage.shuffleReadRecords() / stage_info.numCompletedTasks
            metrics.read_per_task = max(metrics.read_per_task, rows_per_task)
