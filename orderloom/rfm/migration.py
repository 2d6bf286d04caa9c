"""Customer segment migration between consecutive snapshots."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.values import sql_nested_literal
from orderloom.rfm.features import in_snapshots, materialize_features
from orderloom.rfm.segmentation import train_segmentation
from orderloom.settings import EVAL_DATES, TRAIN_DATES


def compute_segment_migration(
    assignments: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Count customers by shop, previous segment and current segment for each snapshot after the first.

    ``from_segment`` is null for customers absent from the previous snapshot. ``share`` is
    relative to all customers with the same snapshot, shop and ``from_segment``.
    """
    snapshots = sorted(set(snapshots))
    previous_snapshot_map = sql_nested_literal(
        {str(day): str(previous_day) for previous_day, day in pairwise(snapshots)},
        "map<string, date>",
    )
    customer_window = Window.partitionBy("customer_email", "country").orderBy(
        "snapshot_date"
    )
    in_previous_snapshot = F.lag("snapshot_date").over(customer_window) == F.expr(
        f"{previous_snapshot_map}[string(snapshot_date)]"
    )
    from_segment_key = ["snapshot_date", "country", "from_segment"]
    return (
        assignments.where(in_snapshots(snapshots))
        .withColumn(
            "from_segment",
            F.when(in_previous_snapshot, F.lag("segment").over(customer_window)),
        )
        .where(F.col("snapshot_date") > snapshots[0])
        .groupBy(*from_segment_key, F.col("segment").alias("to_segment"))
        .agg(F.count("*").alias("n_customers"))
        .withColumn(
            "share",
            F.col("n_customers")
            / F.sum("n_customers").over(Window.partitionBy(*from_segment_key)),
        )
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a segmentation model and count segment transitions between consecutive evaluation dates."""
    features = materialize_features(spark, data_dir, [*TRAIN_DATES, *EVAL_DATES])
    return compute_segment_migration(
        train_segmentation(features).assign(features), EVAL_DATES
    )
