"""Restatements of monthly metrics caused by updates after month end."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_month
from orderloom.functions.values import hundredths
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines


def compute_restatements(lines: DataFrame) -> DataFrame:
    """Compute each shop's monthly order count and payments as of ``months_later``, for every month with updates.

    A row takes effect at the later of ``created_at`` and ``updated_at``; rows missing either are excluded.
    ``paid_share`` is the ratio of the payments at that point to the latest known total.
    """
    month_window = Window.partitionBy("country", "month")
    running_window = month_window.orderBy("months_later")
    return (
        _compute_monthly_deltas(lines)
        .groupBy(
            "country",
            "month",
            F.months_between("known_in", "month").cast("int").alias("months_later"),
        )
        .agg(F.count_if("is_new").alias("new_orders"), F.sum("added").alias("added"))
        .select(
            "country",
            "month",
            "months_later",
            F.sum("new_orders").over(running_window).alias("n_orders"),
            (F.sum("added").over(running_window) / 100).alias("paid"),
            F.try_divide(
                F.sum("added").over(running_window), F.sum("added").over(month_window)
            ).alias("paid_share"),
        )
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving updates restate each month, to show how long its metrics remain provisional."""
    return compute_restatements(order_lines(spark, data_dir))


def _compute_monthly_deltas(lines: DataFrame) -> DataFrame:
    """Return an ``is_new`` flag and the payment delta in hundredths (``added``) per order and update month."""
    order_window = Window.partitionBy("increment_id", "country")
    running_window = order_window.orderBy("known_in")
    return (
        lines.where("created_at IS NOT NULL AND updated_at IS NOT NULL")
        .withColumn(
            "known_in",
            F.greatest(
                truncate_to_month("created_at"), truncate_to_month("updated_at")
            ),
        )
        .groupBy("increment_id", "country", "known_in")
        .agg(
            F.min(truncate_to_month("created_at")).alias("month"),
            F.max("total_paid").alias("paid"),
        )
        .withColumns(
            {
                "month": F.min("month").over(order_window),
                "paid": F.max("paid").over(running_window),
            }
        )
        .withColumns(
            {
                "is_new": F.row_number().over(running_window) == 1,
                "paid_before": F.lag("paid").over(running_window),
            }
        )
        .withColumn("added", hundredths("paid") - hundredths("paid_before"))
    )


# DuckDB reference queries, used only by tests to verify the code above.

RESTATEMENTS_SQL = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('month', greatest(created_at, updated_at)) AS DATE) AS known_in,
           CAST(date_trunc('month', min(created_at) OVER (PARTITION BY country, increment_id)) AS DATE) AS month
    FROM ({ORDER_LINES_SQL}) WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
), known AS (
    SELECT country, month, as_of, increment_id, coalesce(round(max(total_paid) * 100), 0) AS cents
    FROM (SELECT DISTINCT country, month, known_in AS as_of FROM dated) JOIN dated USING (country, month)
    WHERE known_in <= as_of GROUP BY ALL
)
SELECT country, month, CAST(date_diff('month', month, as_of) AS INTEGER) AS months_later, count(*) AS n_orders,
       sum(cents) / 100 AS paid,
       sum(cents) / nullif(first(sum(cents)) OVER (PARTITION BY country, month ORDER BY as_of DESC), 0) AS paid_share
FROM known GROUP BY country, month, as_of
"""
