"""Product reports per shop: ABC revenue classification and reorder cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_day
from orderloom.functions.values import hundredths, is_non_empty
from orderloom.operators.joins import detect_skewed_keys
from orderloom.operators.orders import is_attributable
from orderloom.operators.running import OrderedGroups
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines
from orderloom.sources.workspace import materialize

# The best sellers that make up the first 80% of a shop's revenue are class A, those up to 95% class B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate order line counts and revenue in ``hundredths`` per shop and product.

    Order lines are deduplicated first, keeping the maximum ``row_total``.
    """
    return (
        lines.where(is_non_empty("sku"))
        .groupBy("increment_id", "item_id", "sku", "country")
        .agg(F.max("row_total").alias("row_total"))
        .groupBy("country", "sku")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(hundredths("row_total")).alias("hundredths"),
        )
    )


def classify_products_by_revenue(lines: DataFrame) -> DataFrame:
    """Return each product's revenue rank (``position``), cumulative revenue share and ABC class within its shop."""
    products = materialize(
        aggregate_product_sales(lines).withColumn("best_first", -F.col("hundredths")),
        "products",
    )
    shop_totals = products.groupBy("country").agg(
        F.sum("hundredths").alias("shop_total")
    )
    ranked = (
        OrderedGroups(products, ["country"], ["best_first", "sku"])
        .sliced(detect_skewed_keys(products, ["country"]))
        .preceding(n_better=(F.sum, F.lit(1)), better_total=(F.sum, "hundredths"))
        .result()
        .fillna(0, ["n_better", "better_total"])
    )
    return ranked.join(shop_totals, "country").selectExpr(
        "country",
        "sku",
        "n_better + 1 AS position",
        "n_lines",
        "hundredths / 100 AS revenue",
        "try_divide(better_total + hundredths, shop_total) AS running_share",
        f"""CASE WHEN better_total * 100 < {CLASS_A_PERCENT} * shop_total THEN 'A'
                 WHEN better_total * 100 < {CLASS_B_PERCENT} * shop_total THEN 'B' ELSE 'C' END AS revenue_class""",
    )


def compute_reorder_cycles(lines: DataFrame) -> DataFrame:
    """Compute customer counts, repeat customer counts and mean days between purchases per shop and product.

    Only a purchase on a later day counts as a reorder. A customer's gaps sum to the time between their
    first and last purchase, so no sort is needed.
    """
    return (
        lines.where(is_non_empty("sku") & is_attributable())
        .select(
            "customer_email",
            "sku",
            "country",
            truncate_to_day("created_at").alias("day"),
        )
        .distinct()
        .groupBy("customer_email", "sku", "country")
        .agg(
            F.expr("count(*) - 1 AS reorders"),
            F.expr("datediff(max(day), min(day)) AS days"),
        )
        .groupBy("country", "sku")
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("reorders") > 0).alias("n_returned"),
            F.sum("reorders").alias("n_reorders"),
            F.try_divide(F.sum("days"), F.sum("reorders")).alias("mean_gap_days"),
        )
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each shop's products by revenue and classify them as A, B or C."""
    return classify_products_by_revenue(order_lines(spark, data_dir))


def product_reorder_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products customers reorder and at what interval, to help schedule reminders."""
    return compute_reorder_cycles(order_lines(spark, data_dir))


# DuckDB reference queries, used only by tests to verify the code above.

REVENUE_CLASSES_SQL = f"""
WITH products AS (
    SELECT country, sku, count(*) AS n_lines, coalesce(sum(round(row_total * 100)), 0) AS cents
    FROM (
        SELECT country, increment_id, item_id, sku, max(row_total) AS row_total
        FROM ({ORDER_LINES_SQL}) WHERE sku <> '' GROUP BY ALL
    ) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(cents) OVER ranking AS running,
           sum(cents) OVER (PARTITION BY country) AS whole
    FROM products WINDOW ranking AS (PARTITION BY country ORDER BY cents DESC, sku)
)
SELECT country, sku, position, n_lines, cents / 100 AS revenue, running / nullif(whole, 0) AS running_share,
       CASE WHEN (running - cents) * 100 < {CLASS_A_PERCENT} * whole THEN 'A'
            WHEN (running - cents) * 100 < {CLASS_B_PERCENT} * whole THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""

REORDER_CYCLES_SQL = f"""
WITH purchases AS (
    SELECT DISTINCT country, sku, customer_email, CAST(created_at AS DATE) AS day
    FROM ({ORDER_LINES_SQL}) WHERE sku <> '' AND customer_email <> '' AND created_at IS NOT NULL
)
SELECT country, sku, count(DISTINCT customer_email) AS n_customers,
       count(DISTINCT customer_email) FILTER (gap > 0) AS n_returned, count(gap) AS n_reorders,
       avg(gap) AS mean_gap_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY country, sku, customer_email ORDER BY day) AS gap FROM purchases)
GROUP BY ALL
"""
