"""Revenue reports by day, by payment and shipping method, and by customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_day
from orderloom.functions.values import hundredths, is_non_empty, total
from orderloom.operators.orders import DISTINCT_ORDERS_SQL, deduplicate_orders
from orderloom.reports.calendars import trading_days
from orderloom.schema import CUSTOMER_KEY
from orderloom.settings import LAST_LOADED_DAY
from orderloom.sources.tables import load_table, order_lines

_MIX_COLUMNS = ("payment_method", "shipping_method", "order_type")


def compute_daily_sales(
    lines: DataFrame, shops: DataFrame, last_day: date, trailing_days: int = 28
) -> DataFrame:
    """Compute orders, revenue, trailing revenue and exact trailing distinct customers per shop and calendar day.

    A purchase keeps its customer in the trailing count until their next purchase or for
    ``trailing_days``, whichever ends first. A customer's spans never overlap, so the distinct count is a
    running sum of span starts (+1) and ends (-1). This avoids exploding each span into one row per day.
    """
    customer_days = (
        deduplicate_orders(lines, "created_at", "customer_email", "total_paid")
        .groupBy(*CUSTOMER_KEY, truncate_to_day("created_at").alias("day"))
        .agg(F.count("*").alias("n_orders"), total("total_paid").alias("paid"))
        .join(shops.select("country", "start_date"), "country")
        .where(F.col("day").between(F.col("start_date"), last_day))
    )
    next_purchase = F.lead("day").over(
        Window.partitionBy("customer_email", "country").orderBy("day")
    )
    span_events_sql = "stack(2, day, n_orders, paid, spans, closes, 0L, 0D, -spans) AS (day, n_orders, paid, spans)"
    deltas = (
        customer_days.withColumn(
            "closes", F.least(next_purchase, F.date_add("day", trailing_days))
        )
        .withColumn("spans", is_non_empty("customer_email").cast("int"))
        .selectExpr("country", span_events_sql)
    )
    calendar = shops.select("country", F.explode(trading_days(last_day)).alias("day"))

    shop_window = Window.partitionBy("country").orderBy("day")
    return (
        deltas.where(F.col("day") <= last_day)
        .unionByName(
            calendar.selectExpr("*", "0L AS n_orders", "0D AS paid", "0 AS spans")
        )
        .groupBy("country", "day")
        .agg(*[F.sum(name).alias(name) for name in ("n_orders", "paid", "spans")])
        .select(
            "country",
            "day",
            "n_orders",
            "paid",
            F.sum("paid")
            .over(shop_window.rowsBetween(1 - trailing_days, 0))
            .alias(f"paid_{trailing_days}d"),
            F.sum("spans").over(shop_window).alias(f"customers_{trailing_days}d"),
        )
    )


def compute_order_mix(lines: DataFrame) -> DataFrame:
    """Aggregate orders per shop over a cube of payment method, shipping method and order type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes
    a subtotal's null from a missing value.
    """
    # Pre-aggregate at the finest grain so the cube doesn't expand every order into eight rows.
    base_aggregates = (
        deduplicate_orders(lines, *_MIX_COLUMNS, "total_paid", "total_canceled")
        .groupBy("country", *_MIX_COLUMNS)
        .agg(
            F.count("*").alias("orders"),
            total("total_paid").alias("paid"),
            F.count_if(F.col("total_canceled") > 0).alias("canceled"),
        )
    )
    return (
        base_aggregates.cube("country", *_MIX_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("n_orders"),
            F.sum("paid").alias("paid"),
            (F.sum("canceled") / F.sum("orders")).alias("canceled_share"),
        )
        .where("country IS NOT NULL")
        .select(
            "country", "rolled_up", *_MIX_COLUMNS, "n_orders", "paid", "canceled_share"
        )
    )


def get_top_customers(lines: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each shop's ``top_n`` customers by amount paid, with their cumulative share of its customer revenue."""
    customers = (
        deduplicate_orders(lines, "customer_email", "total_paid")
        .where(is_non_empty("customer_email"))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(hundredths("total_paid")).alias("hundredths"),
        )
    )
    shop_totals = customers.groupBy("country").agg(
        F.sum("hundredths").alias("shop_hundredths")
    )
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("hundredths"), "customer_email"
    )
    # Spark applies row_number limits of up to 1000 per task before the shuffle, so only the top rows are shuffled.
    top_ranked = customers.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= top_n)
    return (
        top_ranked.withColumn("running", F.sum("hundredths").over(rank_window))
        .join(shop_totals, "country")
        .selectExpr(
            "country",
            "position",
            "customer_email",
            "n_orders",
            "hundredths / 100 AS paid",
            "try_divide(running, shop_hundredths) AS running_share",
        )
    )


def daily_sales_calendar(
    spark: SparkSession, data_dir: str, last_day: date = LAST_LOADED_DAY
) -> DataFrame:
    """Report daily sales for each shop, including days with no orders."""
    return compute_daily_sales(
        order_lines(spark, data_dir), load_table(spark, data_dir, "shops"), last_day
    )


def payment_shipping_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down orders by payment method, shipping method and order type, with subtotals and cancellation rates."""
    return compute_order_mix(order_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's top 100 customers by amount paid."""
    return get_top_customers(order_lines(spark, data_dir))


# DuckDB reference queries, used only by tests to validate the Spark results.

DAILY_SALES_SQL = f"""
WITH calendar AS (
    SELECT country, CAST(unnest(generate_series(start_date, DATE '{LAST_LOADED_DAY}', INTERVAL 1 DAY)) AS DATE) AS day
    FROM shops
), placed AS (
    SELECT * FROM (SELECT *, CAST(created_at AS DATE) AS day FROM ({DISTINCT_ORDERS_SQL}))
    JOIN calendar USING (country, day)
)
SELECT c.country, c.day, count(*) FILTER (p.day = c.day) AS n_orders,
       coalesce(sum(total_paid) FILTER (p.day = c.day), 0) AS paid, coalesce(sum(total_paid), 0) AS paid_28d,
       count(DISTINCT nullif(customer_email, '')) AS customers_28d
FROM calendar c LEFT JOIN placed p ON p.country = c.country AND p.day BETWEEN c.day - 27 AND c.day
GROUP BY c.country, c.day
"""

ORDER_MIX_SQL = f"""
SELECT country, CAST(grouping({", ".join(_MIX_COLUMNS)}) AS INTEGER) AS rolled_up, {", ".join(_MIX_COLUMNS)},
       count(*) AS n_orders, coalesce(sum(total_paid), 0) AS paid,
       count(*) FILTER (total_canceled > 0) / count(*) AS canceled_share
FROM ({DISTINCT_ORDERS_SQL}) GROUP BY country, CUBE ({", ".join(_MIX_COLUMNS)})
"""

TOP_CUSTOMERS_SQL = f"""
SELECT country, CAST(row_number() OVER ranking AS INTEGER) AS position, customer_email, n_orders, cents / 100 AS paid,
       sum(cents) OVER ranking / nullif(sum(cents) OVER (PARTITION BY country), 0) AS running_share
FROM (
    SELECT country, customer_email, count(*) AS n_orders, coalesce(sum(round(total_paid * 100)), 0) AS cents
    FROM ({DISTINCT_ORDERS_SQL}) WHERE customer_email <> '' GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY country ORDER BY cents DESC, customer_email)
QUALIFY row_number() OVER ranking <= 100
"""
