"""Customer purchase outcomes after each snapshot, used to check whether segments are predictive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_day
from orderloom.functions.values import hundredths
from orderloom.operators.orders import get_customer_orders
from orderloom.rfm.features import FEATURE_KEY, in_snapshots, materialize_features
from orderloom.rfm.segmentation import train_segmentation
from orderloom.settings import EVAL_DATES, TRAIN_DATES
from orderloom.sources.tables import order_lines


def with_outcomes(
    features: DataFrame, lines: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Filter features to ``snapshots`` and add ``next_orders`` and ``next_paid`` for the month starting at each."""
    order_date = truncate_to_day("created_at")
    matching_snapshots = F.filter(
        F.lit(sorted(set(snapshots))),
        lambda start: (start <= order_date) & (order_date < F.add_months(start, 1)),
    )
    order_totals = (
        get_customer_orders(lines, "total_paid")
        .withColumn("snapshot_date", F.explode(matching_snapshots))
        .groupBy(*FEATURE_KEY)
        .agg(
            F.count("*").alias("next_orders"),
            (F.sum(hundredths("total_paid")) / 100).alias("next_paid"),
        )
    )
    snapshot_features = features.where(in_snapshots(snapshots))
    return snapshot_features.join(order_totals, list(FEATURE_KEY), "left").fillna(
        0, ["next_orders", "next_paid"]
    )


def summarize_segment_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate subsequent buyers, orders and payments by snapshot, shop and segment.

    ``lift`` is the segment's purchase rate divided by the shop's overall rate, or null if the shop had no buyers.
    """
    shop_window = Window.partitionBy("snapshot_date", "country")
    shop_purchase_rate = F.sum("n_buyers").over(shop_window) / F.sum(
        "n_customers"
    ).over(shop_window)
    return (
        outcomes.groupBy("snapshot_date", "country", "segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("next_orders") > 0).alias("n_buyers"),
            F.sum("next_orders").alias("n_orders"),
            (F.sum(hundredths("next_paid")) / 100).alias("paid"),
        )
        .withColumn(
            "lift",
            F.try_divide(F.col("n_buyers") / F.col("n_customers"), shop_purchase_rate),
        )
    )


def rfm_segment_outcomes(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = EVAL_DATES
) -> DataFrame:
    """Summarize each k-means segment's purchases in the month after each evaluation date."""
    features = materialize_features(spark, data_dir, [*TRAIN_DATES, *snapshots])
    assignments = train_segmentation(features).assign(features)
    return summarize_segment_outcomes(
        with_outcomes(assignments, order_lines(spark, data_dir), snapshots)
    )
