"""Test helper for counting the rows a Spark action shuffles."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")


def count_shuffled_rows(
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run the action and return its result and the total number of shuffle records written."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Long-running sessions evict skipped stages immediately; they ran no tasks, so ignoring them is safe.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    attempts = map(jvm_context.statusStore().lastStageAttempt, stage_ids)
    return result, sum(attempt.shuffleWriteRecords() for attempt in attempts)
