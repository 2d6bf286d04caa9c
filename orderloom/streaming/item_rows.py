"""Streaming jobs that incrementally update tables from the shops' order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.cleaning import registration_status
from orderloom.functions.dates import truncate_to_day
from orderloom.functions.values import is_non_empty
from orderloom.operators.columns import union_by_name
from orderloom.plans.master_data import clean_headers, collapse_headers
from orderloom.schema import CUSTOMER_KEY, HEADER_COLUMNS
from orderloom.streaming.copies import deduplicate_stream
from orderloom.streaming.runner import StreamSettings
from orderloom.streaming.tables import UpsertTable

_DAY_KEY = ("country", "day", "is_registered_order")
_CUSTOMER_AGGREGATIONS = {
    "n_orders": F.sum,
    "first_order_at": F.min,
    "last_order_at": F.max,
    "paid": F.sum,
}


def header_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for ``start_order_headers``."""
    return UpsertTable(spark, path, ["header_id"])


def daily_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for ``start_daily_orders``."""
    return UpsertTable(spark, path, _DAY_KEY)


def customer_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for ``start_customer_totals``."""
    return UpsertTable(spark, path, CUSTOMER_KEY, merge=_CUSTOMER_AGGREGATIONS)


def start_order_headers(
    lines: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert cleaned headers (the master data without sequence numbers) into ``header_table(target)``.

    Cleaning can make distinct headers identical, so rows are keyed by a hash of the raw columns.
    """
    table = header_table(lines.sparkSession, target)
    settings.require_own(table)
    raw_columns_sql = ", ".join(
        f"string({name})" for name in ("country", *HEADER_COLUMNS)
    )
    headers = collapse_headers(lines).withColumn(
        "header_id", F.expr(f"unhex(sha2(to_json(array({raw_columns_sql})), 256))")
    )
    return settings.start(clean_headers(headers, "header_id"), "update", table.write)


def start_daily_orders(
    lines: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain exact order and row counts per shop, day and registration status in ``daily_table(target)``."""
    table = daily_table(lines.sparkSession, target)
    settings.require_own(table)
    daily_lines = lines.where("created_at IS NOT NULL").select(
        "country",
        truncate_to_day("created_at").alias("day"),
        registration_status().alias("is_registered_order"),
        "increment_id",
    )
    # Streaming does not support distinct counts, so union the deduplicated orders with all rows and count each side.
    counts = (
        union_by_name(
            [
                deduplicate_stream(daily_lines).withColumn("new_order", F.lit(1)),
                daily_lines.withColumn("new_row", F.lit(1)),
            ]
        )
        .groupBy(*_DAY_KEY)
        .agg(F.count("new_order").alias("n_orders"), F.count("new_row").alias("n_rows"))
    )
    return settings.start(counts, "update", table.write)


def start_customer_totals(
    lines: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain each customer's order count, first and last order time and spend in ``customer_table(target)``.

    Each order contributes its maximum ``total_paid``, which a later row can increase. The streaming state
    stores each order's amounts with their batch timestamps, so a batch can compute per-customer deltas
    without reading any table, and no state entry grows with a customer's order count.
    """
    table = customer_table(lines.sparkSession, target)
    settings.require_own(table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = [
            agg_func(name).alias(name)
            for name, agg_func in _CUSTOMER_AGGREGATIONS.items()
        ]
        table.write(batch_df.groupBy(*CUSTOMER_KEY).agg(*aggregations), batch_id)

    # In a streaming query, current_timestamp() is the batch timestamp, which is unchanged on replay.
    orders = (
        lines.where(is_non_empty("customer_email"))
        .withColumn(
            "sighting",
            F.struct(F.current_timestamp().alias("batch_time"), "total_paid"),
        )
        .groupBy(*CUSTOMER_KEY, "increment_id")
        .agg(
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            F.collect_set("sighting").alias("seen"),
        )
        .withColumn(
            "earlier",
            F.filter(
                "seen", lambda entry: entry["batch_time"] != F.current_timestamp()
            ),
        )
    )
    delta_columns = {
        "n_orders": F.expr("if(size(earlier) = 0, 1L, 0L)"),
        "paid": F.expr(
            "coalesce(array_max(seen.total_paid), 0D) - coalesce(array_max(earlier.total_paid), 0D)"
        ),
    }
    return settings.start(
        orders.withColumns(delta_columns).drop("seen", "earlier"), "update", write_batch
    )
