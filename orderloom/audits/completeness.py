"""Completeness checks for orders and line items missing from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import hundredths
from orderloom.operators.running import OrderedGroups
from orderloom.schema import ORDER_KEY
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines

# An edited order keeps its number and gains a suffix such as '-1'.
_ORDER_NUMBER = r"^(\d+)(-\d+)?\z"

_CHARGES = ("shipping_amount", "discount_amount")
_SETTLEMENTS = ("total_paid", "total_due", "total_canceled")


def number_gaps(lines: DataFrame) -> DataFrame:
    """Return ranges of missing numbers between each shop's minimum and maximum order number."""
    order_numbers = (
        lines.select(
            "country",
            F.regexp_extract("increment_id", _ORDER_NUMBER, 1)
            .try_cast("bigint")
            .alias("number"),
        )
        .distinct()
        .where("number IS NOT NULL")
    )
    ordered_groups = OrderedGroups(
        order_numbers, ["country"], ["number"]
    ).stored_and_sliced()
    return (
        ordered_groups.preceding(previous=(F.max, "number"))
        .result()
        .selectExpr(
            "country", "previous + 1 AS first_missing", "number - 1 AS last_missing"
        )
        .withColumn("n_missing", F.expr("last_missing - first_missing + 1"))
        .where("n_missing > 0")
    )


def find_total_mismatches(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return orders whose latest version's charge differs from the sum of its paid, due and canceled totals.

    The charge is the item total plus shipping and the (negative) discount. Redelivered items are
    deduplicated, and conflicting values resolve to the maximum. Orders whose latest version has
    nulls for all three totals cannot be reconciled and are excluded.
    """
    amount_columns = (*_CHARGES, *_SETTLEMENTS)
    max_amounts = [F.max(name).alias(name) for name in amount_columns]
    versions = (
        lines.groupBy(*ORDER_KEY, "updated_at", "item_id")
        .agg(F.max("row_total").alias("row_total"), *max_amounts)
        .groupBy(*ORDER_KEY, "updated_at")
        .agg(F.sum(hundredths("row_total")).alias("item_hundredths"), *max_amounts)
    )
    charged = sum(map(hundredths, _CHARGES), F.col("item_hundredths")).alias("charged")
    settled = F.when(
        F.coalesce(*_SETTLEMENTS).isNotNull(), sum(map(hundredths, _SETTLEMENTS))
    ).alias("settled")
    return (
        versions.groupBy("increment_id", "country")
        .agg(F.max(F.struct("updated_at", charged, settled)).alias("latest"))
        .select(*ORDER_KEY, "latest.*")
        .withColumn("difference", F.expr("settled - charged"))
        .where(F.abs("difference") > round(tolerance * 100))
        .withColumns(
            {name: F.col(name) / 100 for name in ("charged", "settled", "difference")}
        )
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored order number sequence. Large gaps suggest a missing export."""
    return number_gaps(order_lines(spark, data_dir))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose line items don't reconcile with their totals, e.g. because rows are missing."""
    return find_total_mismatches(order_lines(spark, data_dir))


# DuckDB reference queries, used only by tests to verify the Spark results.

ORDER_NUMBER_GAPS_SQL = rf"""
SELECT country, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY country ORDER BY number) - 1 AS last_missing,
       last_missing - number AS n_missing
FROM (
    SELECT DISTINCT country, TRY_CAST(split_part(increment_id, '-', 1) AS BIGINT) AS number FROM ({ORDER_LINES_SQL})
    WHERE regexp_full_match(increment_id, '\d+(-\d+)?')
) QUALIFY n_missing > 0
"""

TOTAL_MISMATCHES_SQL = f"""
WITH latest AS (
    SELECT * FROM ({ORDER_LINES_SQL})
    QUALIFY rank() OVER (PARTITION BY country, increment_id ORDER BY updated_at DESC NULLS LAST) = 1
), item_values AS (
    SELECT country, increment_id, coalesce(sum(cents), 0) AS cents
    FROM (SELECT country, increment_id, item_id, round(max(row_total) * 100) AS cents FROM latest GROUP BY ALL)
    GROUP BY ALL
), sums AS (
    SELECT country, increment_id, updated_at,
           min(cents) + {" + ".join(f"coalesce(round(max({name}) * 100), 0)" for name in _CHARGES)} AS owed,
           {" + ".join(f"coalesce(round(max({name}) * 100), 0)" for name in _SETTLEMENTS)} AS shown
    FROM latest JOIN item_values USING (country, increment_id)
    GROUP BY ALL HAVING count(coalesce({", ".join(_SETTLEMENTS)})) > 0
)
SELECT country, increment_id, updated_at, owed / 100 AS charged, shown / 100 AS settled,
       (shown - owed) / 100 AS difference
FROM sums WHERE abs(shown - owed) > 1
"""
