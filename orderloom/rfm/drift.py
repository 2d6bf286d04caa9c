"""Feature drift relative to the training data, used to decide when to retrain."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.distributions import with_cumulative_counts
from orderloom.rfm.features import (
    FEATURES,
    FEATURES_SQL,
    customer_features,
    in_snapshots,
    features_as_integers,
)
from orderloom.rfm.scaling import IS_TRAINING_SQL
from orderloom.settings import EVAL_DATES, TRAIN_DATES
from orderloom.sources.tables import order_lines
from orderloom.sources.workspace import materialize


def compute_feature_drift(
    features: DataFrame, train_dates: Sequence[date], eval_dates: Sequence[date]
) -> DataFrame:
    """Compare each feature's distribution with the pooled training data, per evaluation snapshot and shop.

    ``distance`` is the exact Kolmogorov-Smirnov statistic, and ``n_outside`` counts values outside
    the training range. All snapshots share one histogram, with a count column per sample.
    """
    samples = {f"n{day:%Y%m%d}": day for day in eval_dates}
    histogram = (
        features.where(in_snapshots([*train_dates, *eval_dates]))
        .withColumns(features_as_integers())
        .unpivot(["snapshot_date", "country"], list(FEATURES), "feature", "value")
        .groupBy("country", "feature", "value")
        .agg(
            F.count_if(in_snapshots(train_dates)).alias("train"),
            *[
                F.count_if(in_snapshots([day])).alias(sample_col)
                for sample_col, day in samples.items()
            ],
        )
    )
    return (
        with_cumulative_counts(
            materialize(histogram, "histogram"),
            ["country", "feature"],
            ["train", *samples],
        )
        .where("train_total > 0")
        .groupBy("country", "feature")
        .agg(
            F.expr(
                f"array({', '.join(_drift_metrics_sql(*sample) for sample in samples.items())}) AS comparisons"
            )
        )
        .selectExpr("country", "feature", "inline(comparisons)")
        .where("n_customers > 0")
        .select(
            "snapshot_date",
            "country",
            "feature",
            "n_customers",
            "mean_value",
            "n_outside",
            "distance",
        )
    )


def rfm_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each evaluation snapshot's drift from the training snapshots, to decide when to retrain."""
    return compute_feature_drift(
        customer_features(order_lines(spark, data_dir)), TRAIN_DATES, EVAL_DATES
    )


def _drift_metrics_sql(sample_col: str, snapshot_date: date) -> str:
    def ecdf_sql(count_col: str) -> str:
        return f"try_divide({count_col}_below + {count_col}, {count_col}_total)"

    return f"""struct(
        DATE '{snapshot_date}' AS snapshot_date,
        sum({sample_col}) AS n_customers,
        try_divide(sum({sample_col} * value), sum({sample_col})) / if(feature = 'monetary', 100, 1) AS mean_value,
        sum(if(train_below + train = 0 OR train_below = train_total, {sample_col}, 0)) AS n_outside,
        max(abs({ecdf_sql(sample_col)} - {ecdf_sql("train")})) AS distance
    )"""


# DuckDB reference query, used only by tests to validate the Spark results.

FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT snapshot_date, country, feature, value
    FROM (SELECT * REPLACE (1e0 * recency_days AS recency_days, 1e0 * frequency AS frequency) FROM ({FEATURES_SQL}))
    UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
), training AS (
    SELECT country, feature, value FROM cells WHERE {IS_TRAINING_SQL}
), evaluated AS (
    SELECT * FROM cells WHERE snapshot_date >= DATE '{EVAL_DATES[0]}' AND country IN (SELECT country FROM training)
), pooled AS (
    SELECT *, true AS is_new FROM evaluated
    UNION ALL SELECT snapshot_date, country, feature, value, false
    FROM training JOIN (SELECT DISTINCT snapshot_date, country FROM evaluated) USING (country)
), shares AS (
    SELECT *, count(*) FILTER (is_new) OVER (pool ORDER BY value) / count(*) FILTER (is_new) OVER pool
              - count(*) FILTER (NOT is_new) OVER (pool ORDER BY value) / count(*) FILTER (NOT is_new) OVER pool AS gap,
           value NOT BETWEEN min(value) FILTER (NOT is_new) OVER pool
                     AND max(value) FILTER (NOT is_new) OVER pool AS outside
    FROM pooled WINDOW pool AS (PARTITION BY snapshot_date, country, feature)
)
SELECT snapshot_date, country, feature, count(*) FILTER (is_new) AS n_customers,
       avg(value) FILTER (is_new) AS mean_value, count(*) FILTER (outside) AS n_outside, max(abs(gap)) AS distance
FROM shares GROUP BY ALL
"""
