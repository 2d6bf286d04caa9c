"""Helpers for counting a job's input and shuffled rows from Spark stage metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _get_stages(spark, job))


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteRecords() for stage in _get_stages(spark, job))


def _get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    jvm_context.addJobTag(tag)
    try:
        job()
    finally:
        jvm_context.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    job_infos = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    return list(
        map(
            jvm_context.statusStore().lastStageAttempt,
            {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
        )
    )
