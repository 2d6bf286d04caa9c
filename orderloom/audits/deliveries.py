"""Audits of export file deliveries, arrival times and load status."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    truncate_to_month,
    utc_now,
    seconds_between,
)
from orderloom.functions.paths import ancestor_folders, to_storage_url
from orderloom.operators.columns import union_by_name
from orderloom.operators.distributions import percentile, with_cumulative_counts
from orderloom.settings import EXTRACTED_AT, STORE_URL
from orderloom.sources.tables import ORDER_LINES_SQL, load_table, order_lines

EXPORT_FOLDERS = ("raw", "archive")

# Delays have microsecond precision. This width limits both values per bucket and buckets per year to the millions.
_DELAY_BUCKET_SECONDS = 16


def match_blobs_to_prefixes(blobs: DataFrame, shops: DataFrame) -> DataFrame:
    """Return one row per shop, ``raw_prefixes`` entry (numbered from 1) and blob under that prefix."""
    prefixes = shops.select(
        "country", F.posexplode("raw_prefixes").alias("index", "prefix")
    )
    return (
        blobs.withColumn("prefix", F.explode(ancestor_folders()))
        .join(prefixes, "prefix")
        .selectExpr("country", "index + 1 AS prefix_no", "prefix", *blobs.columns)
    )


def get_shop_files(blobs: DataFrame, shops: DataFrame) -> DataFrame:
    """Return one row per shop and raw file. ``blobs`` may be a streaming DataFrame.

    Prefixes nested under another prefix of the same shop are dropped first, so no blob
    matches twice and no deduplication is needed.
    """
    top_level_prefixes = F.filter(
        F.array_distinct("raw_prefixes"),
        lambda prefix: ~F.exists(
            "raw_prefixes", lambda other: prefix.startswith(F.concat(other, F.lit("/")))
        ),
    )
    return match_blobs_to_prefixes(
        blobs, shops.withColumn("raw_prefixes", top_level_prefixes)
    ).drop("prefix_no", "prefix")


def count_rows_per_file(lines: DataFrame) -> DataFrame:
    """Count order lines per shop and source file."""
    return lines.groupBy("country", "filenm").agg(F.count("*").alias("n_rows"))


def find_unloaded_files(
    blobs: DataFrame, shops: DataFrame, lines: DataFrame, store_url: str = STORE_URL
) -> DataFrame:
    """Return raw files not referenced by any of their shop's order lines."""
    return (
        get_shop_files(blobs, shops)
        .withColumn("filenm", to_storage_url(store_url))
        .join(
            lines.select("country", "filenm").distinct(),
            ["country", "filenm"],
            "left_anti",
        )
        .drop("filenm")
    )


def reconcile_files(
    blobs: DataFrame,
    lines: DataFrame,
    staged_records: DataFrame,
    store_url: str = STORE_URL,
) -> DataFrame:
    """Return the load state of every export file found in ``blobs``, ``lines`` or ``staged_records``."""
    is_export = F.arrays_overlap(ancestor_folders(), F.lit(list(EXPORT_FOLDERS)))
    file_references = union_by_name(
        [
            lines.selectExpr("filenm", "1 AS stored", "true AS is_export"),
            staged_records.selectExpr("filenm", "1 AS staged", "true AS is_export"),
            blobs.select(
                to_storage_url(store_url).alias("filenm"),
                "size_bytes",
                is_export.alias("is_export"),
            ),
        ]
    )
    file_state = F.expr(
        """CASE WHEN size_bytes IS NULL THEN 'gone' WHEN stored_rows > 0 THEN 'loaded'
                WHEN staged_rows > 0 THEN 'staged' ELSE 'unread' END"""
    )
    return (
        file_references.groupBy("filenm")
        .agg(
            F.count("stored").alias("stored_rows"),
            F.count("staged").alias("staged_rows"),
            F.max("size_bytes").alias("size_bytes"),
            F.bool_or("is_export").alias("is_export"),
        )
        .where("is_export")
        .select(
            "filenm",
            "stored_rows",
            "staged_rows",
            "size_bytes",
            file_state.alias("file_state"),
        )
    )


def find_delivery_gaps(blobs: DataFrame, shops: DataFrame, last_day: date) -> DataFrame:
    """Return date ranges with no raw files between each shop's ``start_date`` and ``last_day``."""
    delivery_days = get_shop_files(blobs, shops).select(
        "country", truncate_to_day("modified_at").alias("day")
    )
    # Add a sentinel delivery on the day after ``last_day`` so that trailing gaps are detected.
    sentinel_days = shops.select(
        "country", F.lit(last_day + timedelta(days=1)).alias("day")
    )
    days = (
        delivery_days.where(F.col("day") <= last_day)
        .unionByName(sentinel_days)
        .distinct()
    )
    day_after_previous = F.date_add(
        F.lag("day").over(Window.partitionBy("country").orderBy("day")), 1
    )
    return (
        days.join(shops.select("country", "start_date"), "country")
        .select(
            "country",
            F.greatest(day_after_previous, "start_date").alias("first_day"),
            F.date_sub("day", 1).alias("last_day"),
        )
        .withColumn("n_days", F.datediff("last_day", "first_day") + 1)
        .where("n_days > 0")
    )


def compute_arrival_delays(
    lines: DataFrame,
    blobs: DataFrame,
    late_hours: float = 24,
    store_url: str = STORE_URL,
) -> DataFrame:
    """Compute exact percentiles of the delay from order update to first arrival, per shop and update month."""
    versions = (
        lines.where("updated_at IS NOT NULL")
        .select("country", "increment_id", "updated_at", "filenm")
        .distinct()
        .join(
            blobs.select(to_storage_url(store_url).alias("filenm"), "modified_at"),
            "filenm",
        )
        .groupBy("country", "increment_id", "updated_at")
        .agg(F.min("modified_at").alias("arrived_at"))
    )
    delay_seconds = seconds_between(F.col("updated_at"), F.col("arrived_at"))
    histogram = versions.groupBy(
        "country",
        truncate_to_month("updated_at").alias("month"),
        delay_seconds.alias("value"),
    ).agg(F.count("*").alias("n"))
    is_late = F.col("value") > late_hours * SECONDS_PER_HOUR
    return (
        with_cumulative_counts(
            histogram, ["country", "month"], band_width=_DELAY_BUCKET_SECONDS
        )
        .groupBy("country", "month")
        .agg(
            F.sum("n").alias("n_versions"),
            F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("n_late"),
            percentile(50).alias("median_seconds"),
            percentile(99).alias("p99_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def list_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blobs under each shop's raw prefixes."""
    return match_blobs_to_prefixes(*_load_blobs_and_shops(spark, data_dir))


def stored_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files already loaded into each shop's table, with row counts."""
    return count_rows_per_file(order_lines(spark, data_dir))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that have not been loaded yet."""
    return find_unloaded_files(
        *_load_blobs_and_shops(spark, data_dir), order_lines(spark, data_dir)
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the blob listing with staged and loaded rows to flag unread or missing source files."""
    blobs, staged_records = (
        load_table(spark, data_dir, name) for name in ("blob_listing", "raw_orders")
    )
    return reconcile_files(blobs, order_lines(spark, data_dir), staged_records)


def missing_export_days(
    spark: SparkSession, data_dir: str, last_day: date | None = None
) -> DataFrame:
    """Find date ranges in which a shop delivered no export files."""
    last_day = last_day or utc_now().date() - timedelta(days=1)
    return find_delivery_gaps(*_load_blobs_and_shops(spark, data_dir), last_day)


def export_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of order versions to estimate when a month's data is complete."""
    return compute_arrival_delays(
        order_lines(spark, data_dir), load_table(spark, data_dir, "blob_listing")
    )


def _load_blobs_and_shops(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "blob_listing"), load_table(
        spark, data_dir, "shops"
    )


# DuckDB reference queries, used only by tests to verify the Spark results.

RAW_FILES_SQL = """
SELECT country, CAST(prefix_no AS INTEGER) AS prefix_no, prefix, path, modified_at, size_bytes
FROM (SELECT country, unnest(raw_prefixes) AS prefix, generate_subscripts(raw_prefixes, 1) AS prefix_no FROM shops)
JOIN blob_listing ON starts_with(path, prefix || '/')
"""

SHOP_FILES_SQL = (
    f"SELECT DISTINCT country, path, modified_at, size_bytes FROM ({RAW_FILES_SQL})"
)

STORED_FILE_COUNTS_SQL = (
    f"SELECT country, filenm, count(*) AS n_rows FROM ({ORDER_LINES_SQL}) GROUP BY ALL"
)

NEW_FILES_SQL = f"""
SELECT f.* FROM ({SHOP_FILES_SQL}) f
ANTI JOIN ({ORDER_LINES_SQL}) l ON l.country = f.country AND l.filenm = '{STORE_URL}' || f.path
"""

FILE_RECONCILIATION_SQL = f"""
WITH loaded AS (SELECT filenm, count(*) AS n FROM ({ORDER_LINES_SQL}) GROUP BY ALL),
staged AS (SELECT filenm, count(*) AS n FROM raw_orders GROUP BY ALL),
blobs AS (SELECT '{STORE_URL}' || path AS filenm, * FROM blob_listing),
known AS (
    SELECT filenm FROM loaded UNION SELECT filenm FROM staged
    UNION SELECT filenm FROM blobs WHERE starts_with(path, 'raw/') OR starts_with(path, 'archive/')
)
SELECT filenm, coalesce(loaded.n, 0) AS stored_rows, coalesce(staged.n, 0) AS staged_rows, size_bytes,
       CASE WHEN path IS NULL THEN 'gone' WHEN loaded.n > 0 THEN 'loaded'
            WHEN staged.n > 0 THEN 'staged' ELSE 'unread' END AS file_state
FROM known LEFT JOIN loaded USING (filenm) LEFT JOIN staged USING (filenm) LEFT JOIN blobs USING (filenm)
"""

MISSING_EXPORT_DAYS_SQL = f"""
WITH missing AS (
    SELECT country, unnest(generate_series(start_date, DATE '{EXTRACTED_AT.date()}' - 1, INTERVAL 1 DAY))::DATE AS day
    FROM shops
    EXCEPT SELECT country, CAST(modified_at AS DATE) FROM ({SHOP_FILES_SQL})
)
SELECT country, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY country ORDER BY day) AS INTEGER) AS run FROM missing)
GROUP BY country, run
"""

EXPORT_DELAY_SQL = f"""
WITH delays AS (
    SELECT country, CAST(date_trunc('month', updated_at) AS DATE) AS month,
           epoch(min(modified_at) - updated_at) AS delay
    FROM ({ORDER_LINES_SQL}) JOIN blob_listing ON filenm = '{STORE_URL}' || path
    WHERE updated_at IS NOT NULL GROUP BY country, increment_id, updated_at
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY country, month ORDER BY delay) AS at_most,
           count(*) OVER (PARTITION BY country, month) AS n
    FROM delays
)
SELECT country, month, count(*) AS n_versions, count(*) FILTER (delay > 86400) AS n_late,
       min(delay) FILTER (at_most * 100 >= 50 * n) AS median_seconds,
       min(delay) FILTER (at_most * 100 >= 99 * n) AS p99_seconds, max(delay) AS max_seconds
FROM ranked GROUP BY ALL
"""
