"""Segmentations that need no training: quintile scores and rule-based segments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.distributions import with_cumulative_counts
from orderloom.operators.silhouette import with_silhouette
from orderloom.rfm.features import (
    FEATURES,
    FEATURES_SQL,
    FEATURE_KEY,
    customer_features,
    in_snapshots,
    materialize_features,
    materialize_feature_values,
    features_as_integers,
)
from orderloom.rfm.scaling import SCALED_FEATURES, SCALED_FEATURES_SQL, Scaling
from orderloom.settings import REPORT_DATES, SNAPSHOT_DATES, TRAIN_DATES
from orderloom.sources.tables import order_lines

ACTIVE_DAYS = 90
QUINTILE_PERCENTS = (20, 40, 60, 80)

_SCORES = dict(zip(FEATURES, ("r_score", "f_score", "m_score")))
_POPULATION_KEY = ["snapshot_date", "country"]


def compute_quintile_scores(features: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 per feature by the fraction of the shop's customers ranked strictly lower.

    Ties get the same score. To avoid sorting customers, the minimum value for each score is derived
    from exact counts of distinct values, and customers are compared against these thresholds.
    """
    ranking_exprs = features_as_integers()
    ranking_exprs["recency_days"] = -ranking_exprs["recency_days"]
    ranking_df = features.withColumns(ranking_exprs)
    histogram = ranking_df.unpivot(
        _POPULATION_KEY, list(FEATURES), "feature", "value"
    ).groupBy(*_POPULATION_KEY, "feature", "value")
    feature_quintiles = [
        (name, quintile) for name in FEATURES for quintile in range(1, 5)
    ]
    thresholds = (
        with_cumulative_counts(
            histogram.agg(F.count("*").alias("n")), [*_POPULATION_KEY, "feature"]
        )
        .groupBy(*_POPULATION_KEY)
        .agg(
            *[
                F.expr(
                    f"min(if(feature = '{name}' AND 5 * n_below >= {quintile} * n_total, value, NULL)) AS {name}_{quintile}"
                )
                for name, quintile in feature_quintiles
            ]
        )
    )
    score_exprs = [
        f"1 + {' + '.join(f'if({name} >= {name}_{quintile}, 1, 0)' for quintile in range(1, 5))} AS {score}"
        for name, score in _SCORES.items()
    ]
    # Safe to broadcast: there is one row of thresholds per snapshot and shop, regardless of customer count.
    return (
        ranking_df.join(F.broadcast(thresholds), _POPULATION_KEY)
        .selectExpr(*FEATURE_KEY, *score_exprs)
        .withColumn("rfm_cell", F.concat(*_SCORES.values()))
    )


def estimate_quintile_boundaries(
    features: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quintile boundaries per snapshot, shop and feature using mergeable quantile sketches."""
    quantiles = [percent / 100 for percent in QUINTILE_PERCENTS]
    accuracy = int(1 / rank_error)
    estimates = [
        F.percentile_approx(F.col(name).cast("double"), quantiles, accuracy).alias(name)
        for name in FEATURES
    ]
    boundaries_by_percent = F.map_from_arrays(
        F.lit(list(QUINTILE_PERCENTS)), "boundaries"
    )
    return (
        features.groupBy(*_POPULATION_KEY)
        .agg(F.count("*").alias("n_customers"), *estimates)
        .unpivot(
            [*_POPULATION_KEY, "n_customers"], list(FEATURES), "feature", "boundaries"
        )
        .select("*", F.explode(boundaries_by_percent).alias("percent", "boundary"))
        .select(*_POPULATION_KEY, "feature", "percent", "n_customers", "boundary")
    )


def rule_segment() -> Column:
    """Return the segment label: 'active' or 'lapsed' by recency, suffixed with '_repeat' or '_once' by frequency."""
    return F.expr(
        f"if(recency_days <= {ACTIVE_DAYS}, 'active', 'lapsed') || if(frequency >= 2, '_repeat', '_once')"
    )


def compute_rule_silhouettes(scaled_features: DataFrame) -> DataFrame:
    """Compute the size and mean silhouette of each shop's rule-based segments for a single snapshot."""
    return (
        with_silhouette(
            scaled_features.withColumn("segment", rule_segment()),
            SCALED_FEATURES,
            "country",
        )
        .groupBy("country", "segment")
        .agg(F.count("*").alias("n_customers"), F.avg("silhouette").alias("silhouette"))
    )


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = REPORT_DATES
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value within their shop."""
    return compute_quintile_scores(materialize_features(spark, data_dir, snapshots))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile boundaries for every shop and snapshot."""
    return estimate_quintile_boundaries(customer_features(order_lines(spark, data_dir)))


def rfm_silhouette(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT_DATES[-1]
) -> DataFrame:
    """Compute silhouette scores for the rule-based segments as a baseline for trained models."""
    features = materialize_feature_values(spark, data_dir, [*TRAIN_DATES, snapshot])
    scaling = Scaling.fit(features.where(in_snapshots(TRAIN_DATES)))
    return compute_rule_silhouettes(
        scaling.apply(features.where(in_snapshots([snapshot])))
    )


# DuckDB reference queries, used only by tests to verify the Spark implementation above.

QUINTILE_SCORES_SQL = f"""
SELECT *, concat(r_score, f_score, m_score) AS rfm_cell FROM (
    SELECT snapshot_date, country, customer_email,
           CAST(1 + 5 * (rank() OVER (shop ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
           CAST(1 + 5 * (rank() OVER (shop ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
           CAST(1 + 5 * (rank() OVER (shop ORDER BY monetary) - 1) // n AS INTEGER) AS m_score
    FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, country) AS n FROM ({FEATURES_SQL}))
    WHERE snapshot_date >= DATE '{REPORT_DATES[0]}'
    WINDOW shop AS (PARTITION BY snapshot_date, country)
)
"""

# Compares every pair of customers, so it is only suitable for small tables.
RULE_SILHOUETTES_SQL = f"""
WITH points AS (
    SELECT *, CASE WHEN recency_days <= {ACTIVE_DAYS} THEN 'active' ELSE 'lapsed' END
              || CASE WHEN frequency >= 2 THEN '_repeat' ELSE '_once' END AS segment
    FROM ({FEATURES_SQL}) JOIN ({SCALED_FEATURES_SQL}) USING (snapshot_date, country, customer_email)
    WHERE snapshot_date = DATE '{SNAPSHOT_DATES[-1]}'
), distances AS (
    SELECT country, p.customer_email, p.segment, q.segment AS other,
           avg({" + ".join(f"pow(p.{name} - q.{name}, 2)" for name in SCALED_FEATURES)})
               FILTER (p.customer_email <> q.customer_email) AS distance
    FROM points p JOIN points q USING (country) GROUP BY ALL
), sides AS (
    SELECT country, customer_email, segment, min(distance) FILTER (other = segment) AS a,
           min(distance) FILTER (other <> segment) AS b
    FROM distances GROUP BY ALL
)
SELECT country, segment, count(*) AS n_customers,
       avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END) AS silhouette
FROM sides GROUP BY ALL
"""
