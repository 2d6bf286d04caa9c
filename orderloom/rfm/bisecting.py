"""Hierarchical customer segmentation using bisecting k-means from ``pyspark.ml``."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import sql_nested_literal
from orderloom.rfm.features import materialize_features
from orderloom.rfm.scaling import SCALED_FEATURES, Scaling
from orderloom.rfm.segmentation import (
    ASSIGNMENT_COLUMNS,
    SEED,
    DEFAULT_SEGMENT_COUNT,
    center_columns_sql,
)
from orderloom.settings import TRAIN_DATES
from orderloom.sources.sinks import write_model
from orderloom.sources.workspace import new_temp_path, scratch


def train_bisecting_kmeans(
    train_df: DataFrame, segments: int = DEFAULT_SEGMENT_COUNT, seed: int = SEED
) -> PipelineModel:
    """Train a pipeline model that scales raw features and adds the predicted ``segment`` and its center.

    Training uses all points, with duplicates collapsed into one point weighted by their count.
    The pipeline contains only built-in Spark ML stages, so ``PipelineModel.load`` can load it without
    this package.
    """
    scaling = Scaling.fit(train_df).require_ranges()
    scaler = SQLTransformer(statement=scaling.query_sql("__THIS__"))
    assembler = VectorAssembler(inputCols=list(SCALED_FEATURES), outputCol="point")
    estimator = BisectingKMeans(
        k=segments,
        seed=seed,
        featuresCol="point",
        weightCol="n",
        predictionCol="segment",
        minDivisibleClusterSize=2,
    )
    points = (
        scaling.apply(train_df).groupBy(*SCALED_FEATURES).agg(F.count("*").alias("n"))
    )
    with scratch(train_df.sparkSession) as materialize_temp:
        kmeans_model = estimator.fit(assembler.transform(materialize_temp(points)))

    centers = sql_nested_literal(
        [center.tolist() for center in kmeans_model.clusterCenters()],
        "array<array<double>>",
    )
    center_columns = ", ".join(center_columns_sql(f"{centers}[segment]"))
    center_lookup = SQLTransformer(
        statement=f"SELECT * EXCEPT (point), {center_columns} FROM __THIS__"
    )
    return PipelineModel([scaler, assembler, kmeans_model, center_lookup])


def rfm_bisecting_segments(
    spark: SparkSession,
    data_dir: str,
    train_dates: Sequence[date] = TRAIN_DATES,
    segments: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a bisecting k-means model, and return the leaf segment assigned to each training row."""
    features = materialize_features(spark, data_dir, train_dates)
    model = train_bisecting_kmeans(features, segments, seed)
    write_model(spark, model_path or new_temp_path(spark, "hierarchy"), model)
    return model.transform(features).select(*ASSIGNMENT_COLUMNS)
