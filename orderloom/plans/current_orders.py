"""Maintain the current version of each order by upserting staged records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import is_non_empty, parse_decimal, parse_timestamp
from orderloom.plans.validation import TYPED_RECORDS_SQL
from orderloom.schema import ORDER_KEY
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.sinks import replace_table
from orderloom.sources.tables import ORDER_LINES_SQL, load_table, order_lines
from orderloom.sources.workspace import new_temp_path, scratch

# The latest version has the greatest values, compared in this order with nulls lowest.
VERSION_COLUMNS = ("updated_at", "state", "status", "total_paid")


def is_valid_version() -> Column:
    """Check that a raw record has an order number and a parseable update timestamp."""
    return is_non_empty("increment_id") & parse_timestamp("updated_at").isNotNull()


def parse_versions(records: DataFrame) -> DataFrame:
    """Return the order key and typed version columns of the valid raw records."""
    parsed_columns = {
        "updated_at": parse_timestamp("updated_at"),
        "total_paid": parse_decimal("total_paid"),
    }
    return (
        records.where(is_valid_version())
        .withColumns(parsed_columns)
        .select(*ORDER_KEY, *VERSION_COLUMNS)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest version and its record count, ``n_records``. Supports streaming input."""
    return (
        versions.groupBy("increment_id", "country")
        .agg(
            F.max(F.struct(*VERSION_COLUMNS)).alias("best"),
            F.count("*").alias("n_records"),
        )
        .select(*ORDER_KEY, "best.*", "n_records")
    )


def create_current_orders(lines: DataFrame, target: str) -> DataFrame:
    """Initialize the current orders table from loaded order lines."""
    current_orders = (
        get_latest_versions(lines).drop("n_records").withColumn("action", F.lit("kept"))
    )
    return KeyedTable(lines.sparkSession, target, ORDER_KEY).create(current_orders)


def merge_records(records: DataFrame, target: str, quarantine_path: str) -> DataFrame:
    """Upsert raw records into the table and return it. Updates require a strictly later ``updated_at``.

    ``action`` records the last change a merge made to an order: 'inserted', 'updated', or 'kept' if
    no merge has changed it. Merging the same records again writes nothing to the table. Invalid
    records overwrite the table at ``quarantine_path``.
    """
    spark = records.sparkSession
    table = KeyedTable(spark, target, ORDER_KEY)
    replace_table(records.where(~is_valid_version()), quarantine_path)

    incoming = get_latest_versions(parse_versions(records)).drop("n_records")
    existing = table.read(incoming.schema).selectExpr(
        *ORDER_KEY, "updated_at AS stored_at", "'updated' AS action"
    )
    upserts = (
        incoming.join(existing, list(ORDER_KEY), "left")
        .where("stored_at IS NULL OR updated_at > stored_at")
        .selectExpr(*incoming.columns, "coalesce(action, 'inserted') AS action")
    )
    with scratch(spark) as materialize_temp:
        changes = materialize_temp(upserts)
        return table.replace_keys(changes, changes)


def upsert_current_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create the current orders table and upsert the staged records, ignoring stale versions."""
    folder = folder or new_temp_path(spark, "current-orders")
    create_current_orders(order_lines(spark, data_dir), f"{folder}/orders")
    return merge_records(
        load_table(spark, data_dir, "raw_orders"),
        f"{folder}/orders",
        f"{folder}/quarantine",
    )


# DuckDB reference queries, used only by tests to verify the code above.

STAGED_VERSIONS_SQL = f"""
SELECT country, increment_id, typed_updated_at AS updated_at, state, status, typed_total_paid AS total_paid
FROM ({TYPED_RECORDS_SQL}) WHERE increment_id <> '' AND typed_updated_at IS NOT NULL
"""

IS_LATEST_VERSION_SQL = f"""
row_number() OVER (
    PARTITION BY country, increment_id ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in VERSION_COLUMNS)}
) = 1
"""

MERGED_CURRENT_ORDERS_SQL = f"""
WITH loaded AS (
    SELECT country, increment_id, {", ".join(VERSION_COLUMNS)} FROM ({ORDER_LINES_SQL}) QUALIFY {IS_LATEST_VERSION_SQL}
), incoming AS (
    SELECT * FROM ({STAGED_VERSIONS_SQL}) QUALIFY {IS_LATEST_VERSION_SQL}
), changes AS (
    SELECT i.*, CASE WHEN l.increment_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM incoming i LEFT JOIN loaded l ON i.country = l.country AND i.increment_id = l.increment_id
    WHERE l.updated_at IS NULL OR i.updated_at > l.updated_at
)
SELECT * FROM changes
UNION ALL SELECT *, 'kept' FROM loaded ANTI JOIN changes USING (country, increment_id)
"""
