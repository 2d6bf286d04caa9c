"""Freshness checks for blobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    utc_now,
    seconds_between,
)
from orderloom.settings import EXTRACTED_AT
from orderloom.sources.listing import describe_files
from orderloom.sources.tables import load_table


def check_freshness(checks: DataFrame, blobs: DataFrame, now: datetime) -> DataFrame:
    """Flag each check as stale if the blob at ``path`` is missing or strictly older than ``max_age_hours``."""
    age_hours = (
        seconds_between(F.col("modified_at"), timestamp_literal(now)) / SECONDS_PER_HOUR
    )
    return (
        checks.join(blobs.select("path", "modified_at"), "path", "left")
        .withColumn("age_hours", age_hours)
        .withColumn("is_stale", F.expr("coalesce(age_hours > max_age_hours, true)"))
    )


def check_store_freshness(
    checks: DataFrame, store_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run ``check_freshness`` on the actual files under ``store_dir``. ``now`` defaults to the current UTC time."""
    return check_freshness(checks, describe_files(checks, store_dir), now or utc_now())


def stale_files(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report whether each monitored blob is missing or exceeds its maximum age."""
    checks, blobs = (
        load_table(spark, data_dir, name)
        for name in ("freshness_checks", "blob_listing")
    )
    results = check_freshness(checks, blobs, now or utc_now())
    return results.select("check_id", "path", "modified_at", "age_hours", "is_stale")


# DuckDB reference queries, used only by tests to verify the Spark results.

STALE_FILES_SQL = f"""
SELECT check_id, path, modified_at, epoch(TIMESTAMP '{EXTRACTED_AT}' - modified_at) / 3600 AS age_hours,
       modified_at IS NULL OR age_hours > max_age_hours AS is_stale
FROM freshness_checks LEFT JOIN blob_listing USING (path)
"""
