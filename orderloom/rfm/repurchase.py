"""Predict which customers will order within a month from recency, frequency and monetary value."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.distributions import with_cumulative_counts
from orderloom.rfm.features import in_snapshots, point_in_time_features
from orderloom.rfm.outcomes import with_outcomes
from orderloom.rfm.scaling import Scaling
from orderloom.settings import SNAPSHOT_DATES, TRAIN_DATES
from orderloom.sources.sinks import write_model
from orderloom.sources.tables import order_lines
from orderloom.sources.workspace import materialize, new_temp_path

# Log-transform recency and frequency so that outliers, such as a shared email with a million orders, don't dominate.
_PREDICTORS_SQL = "SELECT *, log1p(recency_days) AS log_recency, log(frequency) AS log_frequency FROM __THIS__"


def train_repurchase_model(outcomes: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression pipeline that predicts repurchase from raw features, then save and reload it.

    Reloading drops the training summary, which would cause the Spark session to be serialized into every scoring task.
    """
    stages = [
        SQLTransformer(
            statement=Scaling.fit(outcomes)
            .require_ranges()
            .query_sql(f"({_PREDICTORS_SQL})")
        ),
        VectorAssembler(
            inputCols=["log_recency", "log_frequency", "monetary_scaled"],
            outputCol="predictors",
        ),
        LogisticRegression(featuresCol="predictors", labelCol="bought", regParam=0.001),
    ]
    training_df = outcomes.withColumn("bought", F.expr("double(next_orders > 0)"))
    write_model(outcomes.sparkSession, path, Pipeline(stages=stages).fit(training_df))
    return PipelineModel.load(path)


def with_repurchase_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``chance``, the probability of ordering within a month. Shops not seen in training are dropped."""
    return model.transform(features).select(
        *features.columns, (1 - vector_to_array("probability")[0]).alias("chance")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute actual buyers, expected buyers and ROC AUC per snapshot.

    ``auc`` is the probability that a buyer scores higher than a non-buyer (0.5 for random predictions).
    It is null unless both classes are present.
    """
    histogram = predictions.groupBy(
        "snapshot_date", F.col("chance").alias("value")
    ).agg(
        F.expr("count_if(next_orders > 0) AS buyers"),
        F.expr("count_if(next_orders = 0) AS others"),
    )
    return (
        with_cumulative_counts(
            materialize(histogram, "chances"),
            ["snapshot_date"],
            ["others"],
            band_width=2**-16,
        )
        .withColumn("others_beaten", F.expr("others_below + others / 2"))
        .groupBy("snapshot_date")
        .agg(
            F.expr("sum(buyers + others) AS n_customers"),
            F.expr("sum(buyers) AS n_buyers"),
            F.expr("sum(value * (buyers + others)) AS expected_buyers"),
            F.expr(
                "try_divide(sum(buyers * others_beaten), double(sum(buyers)) * sum(others)) AS auc"
            ),
        )
    )


def rfm_repurchase_model(
    spark: SparkSession,
    data_dir: str,
    train_dates: Sequence[date] = TRAIN_DATES,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the one-month repurchase model, then evaluate it on snapshots after the training period."""
    lines = order_lines(spark, data_dir)
    snapshots = [*SNAPSHOT_DATES, *train_dates]
    # Use point-in-time features to avoid data leakage from payments made after the snapshot.
    outcomes = with_outcomes(point_in_time_features(lines, snapshots), lines, snapshots)
    outcomes = materialize(outcomes.drop("customer_email"), "outcomes")
    model = train_repurchase_model(
        outcomes.where(in_snapshots(train_dates)),
        model_path or new_temp_path(spark, "repurchase"),
    )
    return evaluate_predictions(
        with_repurchase_probability(
            model, outcomes.where(F.col("snapshot_date") > max(train_dates))
        )
    )
