"""Approximate distinct customers per period, using sketches that can be merged without rescanning orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_month
from orderloom.operators.orders import is_attributable
from orderloom.sources.sinks import replace_table
from orderloom.sources.tables import order_lines
from orderloom.sources.workspace import new_temp_path

ALL_SHOPS = "ALL"
PERIODS = ("month", "quarter", "year")

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer emails per shop and month."""
    return (
        lines.where(is_attributable())
        .groupBy("country", truncate_to_month("created_at").alias("month"))
        .agg(F.hll_sketch_agg("customer_email", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct customer estimates by month, quarter and year, per shop and overall."""
    period_starts_sql = ", ".join(
        f"'{period}', trunc(month, '{period}')" for period in PERIODS
    )
    return (
        sketches.withColumn("country", F.explode(F.array("country", F.lit(ALL_SHOPS))))
        .selectExpr(
            "country",
            f"stack({len(PERIODS)}, {period_starts_sql}) AS (period, period_start)",
            "sketch",
        )
        .groupBy("country", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_customers"))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_table: str | None = None
) -> DataFrame:
    """Write the monthly sketches for ``data_dir`` and estimate distinct customers from the written table."""
    sketches = build_monthly_sketches(order_lines(spark, data_dir))
    return estimate_customers_by_period(
        replace_table(sketches, sketch_table or new_temp_path(spark, "buyer-sketches"))
    )
