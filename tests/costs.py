"""Collect shuffle and output metrics from Spark jobs."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_sent: int
    rows_received: int
    bytes_written: int
    bytes_sent: int


def new_session_with_conf(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    """Create a separate session with the given configuration overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the task, shuffle and output metrics for each stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured work")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = (
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.shuffleWriteRecords(),
            stage.shuffleReadRecords(),
            stage.outputBytes(),
            stage.shuffleWriteBytes(),
        )
        for stage in stages
        if stage.numCompleteTasks()
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written."""
    return sum(stage.rows_sent for stage in collect_stage_metrics(spark, action))


def measure_max_rows_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> float:
    """Run ``action`` and return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.rows_received / stage.tasks
        for stage in collect_stage_metrics(spark, action)
    )
