"""RFM features per resolved customer identity rather than per raw email address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import hundredths
from orderloom.reports.identities import (
    IDENTITY_GROUPS_SQL,
    NORMALIZED_EMAIL_SQL,
    build_identity_groups,
    normalize_email,
)
from orderloom.rfm.features import FEATURES_SQL, customer_features
from orderloom.settings import REPORT_DATES
from orderloom.sources.tables import order_lines


def merge_features(features: DataFrame, identity_groups: DataFrame) -> DataFrame:
    """Aggregate features by identity group; ``n_addresses`` counts the group's raw email variants.

    The features can be re-aggregated, so there is no need to recompute them from the orders.
    """
    return (
        features.withColumn("address", normalize_email())
        .join(identity_groups, ["country", "address"])
        .groupBy("snapshot_date", "country", "group_address")
        .agg(
            F.count("*").alias("n_addresses"),
            F.min("recency_days").alias("recency_days"),
            F.sum("frequency").alias("frequency"),
            (F.sum(hundredths("monetary")) / 100).alias("monetary"),
        )
    )


def rfm_identity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per identity group at the reporting snapshots, so an email change isn't mistaken for churn."""
    lines = order_lines(spark, data_dir)
    return merge_features(
        customer_features(lines, REPORT_DATES), build_identity_groups(lines)
    )


# DuckDB reference query, used only by tests to validate the Spark results.

IDENTITY_FEATURES_SQL = f"""
SELECT snapshot_date, country, group_address, count(*) AS n_addresses, min(recency_days) AS recency_days,
       CAST(sum(frequency) AS BIGINT) AS frequency, sum(monetary) AS monetary
FROM (SELECT *, {NORMALIZED_EMAIL_SQL} AS address FROM ({FEATURES_SQL}))
JOIN ({IDENTITY_GROUPS_SQL}) USING (country, address)
WHERE snapshot_date >= DATE '{REPORT_DATES[0]}' GROUP BY ALL
"""
