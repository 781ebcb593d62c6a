"""Helpers for collecting Spark shuffle write metrics."""

from uuid import uuid4

from pyspark.sql import SparkSession


def measure_shuffle_rows(spark: SparkSession, action) -> int:
    """Return the total shuffle records written across all stages of ``action()``."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action) -> int:
    """Return the total compressed shuffle bytes written across all stages of ``action()``."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action) -> list:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # PySpark's status tracker lists stages but not their metrics, so read those from the JVM status store.
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
