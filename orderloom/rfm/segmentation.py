"""Train, save and apply k-means segmentation models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import hundredths
from orderloom.operators import kmeans
from orderloom.rfm.features import (
    FEATURE_KEY,
    in_snapshots,
    write_snapshots,
    materialize_features,
    materialize_feature_values,
)
from orderloom.rfm.scaling import SCALED_FEATURES, Scaling
from orderloom.settings import EVAL_DATES, REPORT_DATES, TRAIN_DATES
from orderloom.sources.sinks import read_document, write_document
from orderloom.sources.tables import create_literal_df
from orderloom.sources.workspace import new_temp_path

DEFAULT_SEGMENT_COUNT = 5
SEED = 42
CENTER_COLUMNS = ("center_recency", "center_frequency", "center_monetary")
ASSIGNMENT_COLUMNS = (*FEATURE_KEY, *SCALED_FEATURES, "segment", *CENTER_COLUMNS)

# Scaled centers of the baseline segments: loyal, recent, at risk and churned.
BASELINE_CENTERS = (
    (0.05, 0.2, 0.2),
    (0.1, 0.01, 0.01),
    (0.4, 0.02, 0.01),
    (0.8, 0.0, 0.0),
)

ALL_SHOPS = "all"


@dataclass(frozen=True)
class Segmentation:
    """A fitted scaler and the cluster centers trained on its output. Segment labels are indices into ``centers``."""

    scaling: Scaling
    centers: kmeans.Centers
    train_dates: tuple[date, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``."""
        document = read_document(spark, path)
        return cls(
            Scaling(document["ranges"]),
            document["centers"],
            tuple(map(date.fromisoformat, document["train_dates"])),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and centers in one document so that they cannot get out of sync."""
        dates = [day.isoformat() for day in self.train_dates]
        write_document(
            spark,
            path,
            {
                "ranges": self.scaling.ranges,
                "centers": self.centers,
                "train_dates": dates,
            },
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the scaled features, the nearest ``segment`` and its center, without a shuffle."""
        assignments = kmeans.assign(
            as_points(features, self.scaling),
            SCALED_FEATURES,
            [(ALL_SHOPS, self.centers)],
        )
        return assignments.selectExpr(
            *features.columns,
            *SCALED_FEATURES,
            "segment",
            *center_columns_sql("center"),
        )


def as_points(
    features: DataFrame, scaling: Scaling, group: Column | None = None
) -> DataFrame:
    """Scale the features and add the k-means ``group`` column. By default, all rows share one group."""
    return scaling.apply(features).withColumn(
        "group", F.lit(ALL_SHOPS) if group is None else group.cast("string")
    )


def center_columns_sql(center_col: str) -> list[str]:
    """Return SQL expressions that unpack the array ``center_col`` into ``CENTER_COLUMNS``."""
    return [
        f"{center_col}[{axis}] AS {name}" for axis, name in enumerate(CENTER_COLUMNS)
    ]


def train_segmentation(
    features: DataFrame,
    train_dates: Sequence[date] = TRAIN_DATES,
    segments: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> Segmentation:
    """Train one model across all shops, with segments ordered from most to least recent buyers."""
    training_df = features.where(in_snapshots(train_dates))
    scaling = Scaling.fit(training_df)
    results = kmeans.fit(
        as_points(training_df, scaling), SCALED_FEATURES, [segments], seed
    )
    return Segmentation(
        scaling,
        results[ALL_SHOPS, segments].centers if results else [],
        tuple(train_dates),
    )


def score_snapshots(
    features: DataFrame, model_path: str, snapshots: Sequence[date], output_path: str
) -> DataFrame:
    """Assign segments with a saved model, overwrite the partitions for ``snapshots`` and return the written rows."""
    assignments = Segmentation.load(features.sparkSession, model_path).assign(
        features.where(in_snapshots(snapshots))
    )
    return write_snapshots(
        assignments.select(*ASSIGNMENT_COLUMNS), output_path, snapshots
    )


def refine_centers(
    training_df: DataFrame,
    initial_centers: Sequence[Sequence[float]] = BASELINE_CENTERS,
    max_iterations: int = 20,
) -> DataFrame:
    """Run k-means per shop from fixed initial centers so that segments keep their labels and meaning."""
    scaling = Scaling.fit(training_df)
    centers_by_country = dict.fromkeys(
        scaling.ranges, [list(center) for center in initial_centers]
    )
    results = kmeans.run_kmeans(
        as_points(training_df, scaling, F.col("country")),
        SCALED_FEATURES,
        centers_by_country,
        max_iterations,
    )
    rows = [
        (country, segment, size, *mean)
        for country, result in results.items()
        for segment, (size, mean) in enumerate(zip(result.sizes, result.means))
    ]
    centers_ddl = ", ".join(f"{name} double" for name in CENTER_COLUMNS)
    return create_literal_df(
        training_df.sparkSession,
        rows,
        f"country string, segment int, n_points bigint, {centers_ddl}",
    )


def segment_each_shop(
    features: DataFrame,
    snapshots: Sequence[date],
    folder: str,
    segments: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Train one model per shop, with segments numbered by descending spend, and return segment profiles.

    Models are saved to ``folder/models/<country>`` and segment assignments to ``folder/assignments``.
    """
    features = features.where(in_snapshots(snapshots))
    scaling = Scaling.fit(features)
    points = as_points(features, scaling, F.col("country"))
    results = kmeans.fit(points, SCALED_FEATURES, [segments], seed)
    models = [
        (country, _sort_centers_by_spending(result))
        for (country, _), result in results.items()
    ]
    for country, centers in models:
        model = Segmentation(
            Scaling({country: scaling.ranges[country]}), centers, tuple(snapshots)
        )
        model.save(features.sparkSession, f"{folder}/models/{country}")

    columns = [*features.columns, "segment", *center_columns_sql("center")]
    assignments = kmeans.assign(points, SCALED_FEATURES, models).selectExpr(*columns)
    return (
        write_snapshots(assignments, f"{folder}/assignments", snapshots)
        .groupBy("country", "segment")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("recency_days").alias("mean_recency_days"),
            F.avg("frequency").alias("mean_frequency"),
            (F.avg(hundredths("monetary")) / 100).alias("mean_monetary"),
            *[F.min(name).alias(name) for name in CENTER_COLUMNS],
        )
    )


def rfm_kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    train_dates: Sequence[date] = TRAIN_DATES,
    segments: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a k-means segmentation model, and return each training row's segment."""
    features = materialize_features(spark, data_dir, train_dates)
    model = train_segmentation(features, train_dates, segments, seed)
    model.save(spark, model_path or new_temp_path(spark, "segmentation"))
    return model.assign(features).select(*ASSIGNMENT_COLUMNS)


def rfm_score_eval_dates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a segmentation model on the training snapshots, then score every evaluation snapshot."""
    folder = folder or new_temp_path(spark, "segments")
    features = materialize_features(spark, data_dir, [*TRAIN_DATES, *EVAL_DATES])
    train_segmentation(features).save(spark, f"{folder}/model")
    return score_snapshots(
        features, f"{folder}/model", EVAL_DATES, f"{folder}/assignments"
    )


def rfm_kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the baseline centers per shop so that segment labels stay stable across retraining."""
    return refine_centers(materialize_feature_values(spark, data_dir, TRAIN_DATES))


def rfm_country_segment_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Segment each shop on the reporting snapshots and profile the segments by their unscaled RFM means."""
    features = materialize_features(spark, data_dir, REPORT_DATES)
    return segment_each_shop(
        features, REPORT_DATES, folder or new_temp_path(spark, "shop-segments")
    )


def _sort_centers_by_spending(result: kmeans.ClusteringResult) -> kmeans.Centers:
    sort_keys = [
        (-round(monetary, 12), recency) for recency, _, monetary in result.means
    ]
    return [center for _, center in sorted(zip(sort_keys, result.centers))]
