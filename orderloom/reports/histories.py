"""Customer order histories and the reports derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.cleaning import is_registered, nullify_junk
from orderloom.functions.dates import truncate_to_day, truncate_to_month
from orderloom.functions.values import empty_to_null, is_non_empty, total
from orderloom.operators.joins import detect_skewed_keys, with_group_aggregates
from orderloom.operators.orders import (
    CUSTOMER_ORDERS_SQL,
    DISTINCT_ORDERS_SQL,
    get_customer_orders,
    deduplicate_orders,
    is_attributable,
)
from orderloom.operators.running import OrderedGroups
from orderloom.plans.master_data import (
    HISTORY_ORDER,
    MASTER_DATA_SQL,
    clean_headers,
    collapse_headers,
)
from orderloom.schema import CUSTOMER_KEY
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines
from orderloom.sources.workspace import materialize


def build_order_histories(lines: DataFrame) -> DataFrame:
    """Return each distinct order with aggregates over its customer's strictly earlier orders.

    Orders missing a creation time or an email get null history columns and are excluded from other orders' histories.
    """
    attributable = is_attributable()
    orders = deduplicate_orders(lines, "customer_email", "created_at", "total_paid")
    skewed_keys = detect_skewed_keys(
        lines.where(is_non_empty("customer_email")), CUSTOMER_KEY
    )
    if skewed_keys is not None:
        # Skewed and non-skewed customers are scanned separately; materialize to avoid recomputing the orders each time.
        orders = materialize(orders, "orders")
    keyed_orders = orders.withColumn(
        "alone", F.when(~attributable, F.col("increment_id"))
    )

    # Orders tied on created_at don't count each other: they all use the totals preceding the first tied order.
    totals_if_first = F.when(
        ~F.col("latest").eqNullSafe(F.col("created_at")),
        F.struct("n", "paid", "latest"),
    )
    return (
        OrderedGroups(
            keyed_orders,
            ["country", "alone", "customer_email"],
            ["created_at", "increment_id"],
        )
        .sliced(skewed_keys)
        .preceding(
            n=(F.sum, F.lit(1)),
            paid=(F.sum, "total_paid"),
            latest=(F.max, "created_at"),
        )
        .preceding(earlier_totals=(F.max, totals_if_first))
        .result()
        .withColumn("totals", F.coalesce(totals_if_first, "earlier_totals"))
        .select(
            *orders.columns,
            F.when(attributable, F.coalesce("totals.n", F.lit(0))).alias(
                "n_previous_orders"
            ),
            F.when(attributable, F.coalesce("totals.paid", F.lit(0))).alias(
                "previous_paid"
            ),
            F.col("totals.latest").alias("previous_created_at"),
        )
    )


def conversions(lines: DataFrame) -> DataFrame:
    """Return customers who first ordered as guests, with the time of their first registered order, if any."""
    registered_at = F.when(is_registered(), F.col("created_at"))
    customers = (
        _with_customer_min(
            get_customer_orders(lines, "customer_is_guest"),
            "registered_at",
            registered_at,
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.min("created_at").alias("first_order_at"),
            F.min("registered_at").alias("first_registered_at"),
            F.expr(
                "count_if(registered_at IS NULL OR created_at < registered_at) AS n_guest_orders"
            ),
        )
    )
    days_to_register = F.datediff(
        truncate_to_day("first_registered_at"), truncate_to_day("first_order_at")
    )
    return customers.where("n_guest_orders > 0").withColumn(
        "days_to_register", days_to_register
    )


def summarize_coupon_usage(lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, first orders, discounts and payments per coupon, ignoring junk and empty codes."""
    cleaned = lines.withColumn(
        "coupon_code", F.when(is_non_empty("coupon_code"), nullify_junk("coupon_code"))
    )
    orders = deduplicate_orders(
        cleaned,
        "customer_email",
        "created_at",
        "total_paid",
        "coupon_code",
        "discount_amount",
    )
    return (
        _with_customer_min(orders, "first_order_at", F.col("created_at"))
        .where("coupon_code IS NOT NULL")
        .groupBy("country", "coupon_code")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct(empty_to_null("customer_email")).alias("n_customers"),
            F.count_if(is_attributable() & F.expr("created_at = first_order_at")).alias(
                "n_first_orders"
            ),
            total("discount_amount").alias("discount"),
            total("total_paid").alias("paid"),
        )
    )


def buyer_kinds(lines: DataFrame) -> DataFrame:
    """Aggregate master data by shop, month, registration status and buyer kind (new, returning or unknown)."""
    sort_key = F.struct(*HISTORY_ORDER)
    headers = _with_customer_min(collapse_headers(lines), "first_place", sort_key)
    master_data = clean_headers(
        headers.withColumn("is_first", sort_key == F.col("first_place")), "is_first"
    )
    buyer_kind = (
        F.when(~is_non_empty("customer_email"), "unknown")
        .when(F.col("is_first"), "new")
        .otherwise("returning")
    )
    buyer_kind = buyer_kind.alias("buyer_kind")
    return master_data.groupBy(
        "country",
        truncate_to_month("created_at").alias("month"),
        "is_registered_order",
        buyer_kind,
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("increment_id").alias("n_orders"),
        F.avg("total_paid").alias("mean_paid"),
    )


def distinct_previous_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer history to each order, deduplicating orders that were exported more than once."""
    return build_order_histories(order_lines(spark, data_dir)).drop("total_paid")


def guest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when guest customers went on to place a registered order."""
    return conversions(order_lines(spark, data_dir))


def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage, discount cost and revenue of each coupon."""
    return summarize_coupon_usage(order_lines(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's master data into first and repeat purchases."""
    return buyer_kinds(order_lines(spark, data_dir))


def _with_customer_min(df: DataFrame, output_column: str, value: Column) -> DataFrame:
    """Add the per-customer minimum of ``value`` to each row without sorting customer histories."""
    materialized = materialize(df, "customer-rows")
    return with_group_aggregates(
        materialized,
        CUSTOMER_KEY,
        ["increment_id"],
        {output_column: (F.min, value)},
        materialized.count(),
    )


# DuckDB reference queries, used only by tests to verify the code above.

PREVIOUS_ORDERS_SQL = f"""
WITH known AS (
    SELECT country, increment_id, count(*) OVER earlier AS n_previous_orders,
           coalesce(sum(total_paid) OVER earlier, 0) AS previous_paid,
           max(created_at) OVER earlier AS previous_created_at
    FROM ({CUSTOMER_ORDERS_SQL})
    WINDOW earlier AS (
        PARTITION BY country, customer_email ORDER BY created_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
)
SELECT country, increment_id, customer_email, created_at, n_previous_orders, previous_paid, previous_created_at
FROM ({DISTINCT_ORDERS_SQL}) LEFT JOIN known USING (country, increment_id)
"""

GUEST_CONVERSION_SQL = f"""
SELECT country, customer_email, min(created_at) AS first_order_at, first_registered_at,
       count(*) FILTER (first_registered_at IS NULL OR created_at < first_registered_at) AS n_guest_orders,
       CAST(CAST(first_registered_at AS DATE) - CAST(min(created_at) AS DATE) AS INTEGER) AS days_to_register
FROM (
    SELECT *, min(created_at) FILTER (customer_is_guest <> 1) OVER (PARTITION BY country, customer_email)
              AS first_registered_at
    FROM ({CUSTOMER_ORDERS_SQL})
)
GROUP BY country, customer_email, first_registered_at HAVING first_registered_at IS DISTINCT FROM min(created_at)
"""

COUPON_USAGE_SQL = f"""
WITH coupon_orders AS (
    SELECT country, min(created_at) AS created_at, nullif(min(customer_email), '') AS address,
           min(coupon_code) FILTER (NOT regexp_matches(coupon_code, '(?s)^$|Default Stock|shipping.assignments'))
               AS coupon,
           min(discount_amount) AS discount_amount, max(total_paid) AS total_paid
    FROM ({ORDER_LINES_SQL}) GROUP BY country, increment_id
)
SELECT country, coupon AS coupon_code, count(*) AS n_orders, count(DISTINCT address) AS n_customers,
       count(address) FILTER (created_at = first_at) AS n_first_orders,
       coalesce(sum(discount_amount), 0) AS discount, coalesce(sum(total_paid), 0) AS paid
FROM (SELECT *, min(created_at) OVER (PARTITION BY country, address) AS first_at FROM coupon_orders)
WHERE coupon IS NOT NULL GROUP BY ALL
"""

NEW_VS_RETURNING_SQL = f"""
SELECT country, CAST(date_trunc('month', created_at) AS DATE) AS month, is_registered_order,
       CASE WHEN coalesce(customer_email, '') = '' THEN 'unknown'
            WHEN n_previous_orders = 0 THEN 'new' ELSE 'returning' END AS buyer_kind,
       count(*) AS n_rows, count(DISTINCT increment_id) AS n_orders, avg(total_paid) AS mean_paid
FROM ({MASTER_DATA_SQL}) GROUP BY ALL
"""
