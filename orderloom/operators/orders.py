"""Deduplicate order lines across exported versions into one row per order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.values import is_non_empty
from orderloom.sources.tables import ORDER_LINES_SQL

# These totals never decrease between versions, so the maximum is the latest value.
_CUMULATIVE_COLUMNS = ("total_paid", "total_canceled")


def deduplicate_orders(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per country and order number, with a single value for each of ``columns``.

    Conflicts resolve to the maximum for paid and canceled totals and to the minimum for all other
    columns. Nulls are ignored, and duplicate rows don't affect the result.
    """
    aggs = [
        (F.max if name in _CUMULATIVE_COLUMNS else F.min)(name).alias(name)
        for name in columns
    ]
    return (
        order_lines.groupBy("increment_id", "country")
        .agg(*aggs)
        .select("country", "increment_id", *columns)
    )


def is_attributable() -> Column:
    """Return a predicate for orders with both a timestamp and an email, as required for customer history."""
    return F.col("created_at").isNotNull() & is_non_empty("customer_email")


def get_customer_orders(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated, attributable orders with ``customer_email``, ``created_at`` and ``columns``."""
    return deduplicate_orders(
        order_lines, "customer_email", "created_at", *columns
    ).where(is_attributable())


# DuckDB reference queries, run only by tests to verify the functions above.

DISTINCT_ORDERS_SQL = f"""
SELECT country, increment_id, min(created_at) AS created_at, min(customer_email) AS customer_email,
       min(customer_is_guest) AS customer_is_guest, min(payment_method) AS payment_method,
       min(shipping_method) AS shipping_method, min(order_type) AS order_type,
       max(total_paid) AS total_paid, max(total_canceled) AS total_canceled
FROM ({ORDER_LINES_SQL}) GROUP BY country, increment_id
"""

CUSTOMER_ORDERS_SQL = f"SELECT * FROM ({DISTINCT_ORDERS_SQL}) WHERE created_at IS NOT NULL AND customer_email <> ''"
