"""Time-dependent jobs pinned to the data directory's extraction timestamp.

These jobs default to the current time. Pinning it keeps their results reproducible as an extract ages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import deliveries, freshness
from orderloom.plans import daily_reports
from orderloom.reports import calendars
from orderloom.rfm import monthly
from orderloom.settings import EXTRACTED_AT


def stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag blobs that were missing or stale at extraction time."""
    return freshness.stale_files(spark, data_dir, now=EXTRACTED_AT)


def refresh_stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily reports that were stale at extraction time."""
    return daily_reports.refresh_stale_tables(spark, data_dir, now=EXTRACTED_AT)


def missing_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps through the last full day before extraction."""
    return deliveries.missing_export_days(
        spark, data_dir, EXTRACTED_AT.date() - timedelta(days=1)
    )


def country_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's calendar through the extraction date."""
    return calendars.country_calendar(spark, data_dir, end=EXTRACTED_AT.date())


def rfm_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run RFM segmentation for the extraction month."""
    return monthly.rfm_monthly_run(
        spark, data_dir, month=EXTRACTED_AT.date().replace(day=1)
    )
