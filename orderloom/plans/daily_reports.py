"""Per-shop daily reports, rebuilt only when their last successful write is missing or stale."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.audits.freshness import check_freshness
from orderloom.functions.dates import truncate_to_day, utc_now
from orderloom.operators.columns import union_by_name
from orderloom.session import map_concurrently
from orderloom.settings import EXTRACTED_AT
from orderloom.sources.sinks import read_table, replace_table
from orderloom.sources.tables import (
    ORDER_LINES_SQL,
    create_literal_df,
    load_table,
    order_table_paths,
)
from orderloom.sources.workspace import new_temp_path

_REPORT_SCHEMA = "country string, day date, n_orders bigint, n_rows bigint"


def report_folder(country: str) -> str:
    """Return the path of a shop's report, relative to the storage root."""
    return f"reports/{country.lower()}_daily"


def build_daily_report(shop_table: DataFrame, country: str) -> DataFrame:
    """Count orders and order lines per day for one shop."""
    return shop_table.groupBy(
        F.lit(country).alias("country"), truncate_to_day("created_at").alias("day")
    ).agg(
        F.count_distinct("increment_id").alias("n_orders"), F.count("*").alias("n_rows")
    )


def refresh_reports(
    blobs: DataFrame,
    source_paths: Mapping[str, str],
    store: str,
    now: datetime,
    max_age_hours: float = 24,
) -> DataFrame:
    """Rebuild the stale reports in ``store`` and return their rows; ``blobs`` is the store's file listing.

    A report's age comes from its ``_SUCCESS`` marker, which is committed together with the complete
    folder. Source tables of fresh reports are never opened.
    """
    spark = blobs.sparkSession
    country_by_marker = {
        f"{report_folder(country)}/_SUCCESS": country for country in source_paths
    }
    checks = create_literal_df(
        spark,
        [(path, max_age_hours) for path in country_by_marker],
        "path string, max_age_hours double",
    )
    freshness = check_freshness(
        checks, blobs.where(F.col("path").isin(list(country_by_marker))), now
    )
    stale_countries = [
        country_by_marker[row.path] for row in freshness.where("is_stale").collect()
    ]

    def rebuild_report(country: str) -> DataFrame:
        report = build_daily_report(read_table(spark, source_paths[country]), country)
        return replace_table(report, f"{store}/{report_folder(country)}")

    return (
        union_by_name(map_concurrently(spark, rebuild_report, stale_countries))
        if stale_countries
        else create_literal_df(spark, [], _REPORT_SCHEMA)
    )


def refresh_stale_tables(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    max_age_hours: float = 24,
    store: str | None = None,
) -> DataFrame:
    """Rebuild only the daily shop reports whose last successful write is missing or stale."""
    blobs = load_table(spark, data_dir, "blob_listing")
    now = now or utc_now()
    return refresh_reports(
        blobs,
        order_table_paths(data_dir),
        store or new_temp_path(spark, "store"),
        now,
        max_age_hours,
    )


# DuckDB reference queries, used only by tests to verify the code above.

STALE_DAILY_REPORTS_SQL = f"""
SELECT country, CAST(created_at AS DATE) AS day, count(DISTINCT increment_id) AS n_orders, count(*) AS n_rows
FROM ({ORDER_LINES_SQL})
WHERE 'reports/' || lower(country) || '_daily/_SUCCESS' NOT IN (
    SELECT path FROM blob_listing WHERE modified_at >= TIMESTAMP '{EXTRACTED_AT}' - INTERVAL 24 HOUR
)
GROUP BY ALL
"""
