"""Segmentation model evaluation: segment count selection, backtesting and stability across retraining."""

from collections.abc import Sequence
from datetime import date
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import kmeans
from orderloom.operators.silhouette import with_silhouette
from orderloom.rfm.features import in_snapshots, materialize_feature_values
from orderloom.rfm.scaling import SCALED_FEATURES, Scaling
from orderloom.rfm.segmentation import (
    ALL_SHOPS,
    SEED,
    DEFAULT_SEGMENT_COUNT,
    Segmentation,
    as_points,
)
from orderloom.settings import SNAPSHOT_DATES, TRAIN_DATES
from orderloom.sources.tables import create_literal_df
from orderloom.sources.workspace import new_temp_path

CANDIDATE_SEGMENT_COUNTS = range(2, 9)

_METRICS_SCHEMA = (
    "n_points bigint, centers array<array<double>>, cost double, silhouette double"
)


def evaluate_models(
    points: DataFrame, models: Sequence[kmeans.Model]
) -> dict[int, Row]:
    """Compute ``n_points``, ``cost`` and ``silhouette`` by model index in two scans, omitting models with no points."""
    metrics = (
        with_silhouette(
            kmeans.assign(points, SCALED_FEATURES, models), SCALED_FEATURES, "model"
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("distance").alias("cost"),
            F.avg("silhouette").alias("silhouette"),
        )
    )
    return {row.model: row for row in sorted(metrics.collect())}


def select_segment_count(
    features: DataFrame,
    model_path: str,
    train_dates: Sequence[date] = TRAIN_DATES,
    candidates: Sequence[int] = CANDIDATE_SEGMENT_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate a model for each candidate segment count and save the one with the highest silhouette score."""
    spark = features.sparkSession
    train_df = features.where(in_snapshots(train_dates))
    scaling = Scaling.fit(train_df)
    points = as_points(train_df, scaling)
    fit_results = kmeans.fit(points, SCALED_FEATURES, sorted(candidates), seed)
    centers = [
        fit.centers for (_, k), fit in fit_results.items() if len(fit.centers) == k > 1
    ]
    metrics = evaluate_models(points, [(ALL_SHOPS, model) for model in centers])
    best_index = max(metrics, key=lambda index: metrics[index].silhouette, default=None)
    if best_index is not None:
        Segmentation(scaling, centers[best_index], tuple(train_dates)).save(
            spark, model_path
        )
    rows = [
        (len(centers[i]), r.n_points, centers[i], r.cost, r.silhouette, i == best_index)
        for i, r in metrics.items()
    ]
    return create_literal_df(spark, rows, f"k int, {_METRICS_SCHEMA}, is_best boolean")


def backtest(
    features: DataFrame,
    train_dates: Sequence[date] = TRAIN_DATES,
    eval_dates: Sequence[date] = SNAPSHOT_DATES,
    segments: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Train one model per training date and evaluate it on every evaluation date on or after that date."""
    points, centers = _train_model_per_date(features, train_dates, segments, seed)
    date_pairs = [
        (train_date, eval_date)
        for train_date in centers
        for eval_date in map(str, eval_dates)
        if eval_date >= train_date
    ]
    metrics = evaluate_models(
        points,
        [(eval_date, centers[train_date]) for train_date, eval_date in date_pairs],
    )
    rows = [
        (*date_pairs[i], r.n_points, centers[date_pairs[i][0]], r.cost, r.silhouette)
        for i, r in metrics.items()
    ]
    return create_literal_df(
        features.sparkSession,
        rows,
        f"train_date date, eval_date date, {_METRICS_SCHEMA}",
    )


def evaluate_stability(
    features: DataFrame,
    train_dates: Sequence[date] = TRAIN_DATES,
    segments: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Match each training date's segments to the previous date's, maximizing customer overlap."""
    points, centers = _train_model_per_date(features, train_dates, segments, seed)
    previous_centers = {
        day: centers[previous_day] for previous_day, day in pairwise(centers)
    }
    rows = []
    for day, overlap in _compute_overlap_matrices(
        points, centers, previous_centers
    ).items():
        for segment, match in enumerate(find_optimal_assignment(overlap)):
            previous_center, n_shared = (
                (None, 0)
                if match is None
                else (previous_centers[day][match], overlap[segment][match])
            )
            rows.append(
                (
                    day,
                    segment,
                    match,
                    centers[day][segment],
                    previous_center,
                    sum(overlap[segment]),
                    n_shared,
                )
            )
    schema = """train_date date, segment int, previous_segment int, center array<double>,
                previous_center array<double>, n_points bigint, n_shared bigint"""
    return create_literal_df(features.sparkSession, rows, schema)


def _compute_overlap_matrices(
    points: DataFrame,
    current: dict[str, kmeans.Centers],
    previous: dict[str, kmeans.Centers],
) -> dict[str, list[list[int]]]:
    """Return a matrix of point counts by current and previous segment for each group in ``previous``."""
    previous_assignments = kmeans.assign(
        points, SCALED_FEATURES, list(previous.items())
    ).selectExpr("group", *SCALED_FEATURES, "segment AS previous")
    pair_counts = (
        kmeans.assign(previous_assignments, SCALED_FEATURES, list(current.items()))
        .groupBy("group", "segment", "previous")
        .count()
    )
    overlaps = {
        group: [[0] * len(centers) for _ in current[group]]
        for group, centers in previous.items()
    }
    for group, segment, previous_segment, count in pair_counts.collect():
        overlaps[group][segment][previous_segment] = count
    return overlaps


def find_optimal_assignment(overlap: Sequence[Sequence[int]]) -> list[int | None]:
    """Assign each row a distinct column to maximize total overlap; surplus rows get None."""
    n_columns = len(overlap[0]) if overlap else 0

    @cache
    def solve(
        row: int, free_columns: frozenset[int]
    ) -> tuple[int, tuple[int | None, ...]]:
        if row == len(overlap):
            return 0, ()
        candidates = [
            *sorted(free_columns),
            *([None] if len(overlap) - row > len(free_columns) else []),
        ]
        solutions = []
        for column in candidates:
            total, rest = solve(row + 1, free_columns - {column})
            solutions.append(
                (
                    total + (0 if column is None else overlap[row][column]),
                    (column, *rest),
                )
            )
        return max(solutions, key=lambda solution: solution[0])

    return list(solve(0, frozenset(range(n_columns)))[1])


def rfm_choose_k(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare models with two to eight segments by silhouette score and save the best."""
    features = materialize_feature_values(spark, data_dir, TRAIN_DATES)
    return select_segment_count(
        features, model_path or new_temp_path(spark, "segmentation")
    )


def rfm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each training date's model on later snapshots to measure model decay."""
    return backtest(materialize_feature_values(spark, data_dir, SNAPSHOT_DATES))


def rfm_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each month's segments to the previous month's to measure how many customers retraining reassigns."""
    return evaluate_stability(materialize_feature_values(spark, data_dir, TRAIN_DATES))


def _train_model_per_date(
    features: DataFrame, train_dates: Sequence[date], segments: int, seed: int
) -> tuple[DataFrame, dict[str, kmeans.Centers]]:
    """Return points grouped by snapshot with shared scaling, and each training date's fitted centers in date order."""
    points = as_points(
        features,
        Scaling.fit(features.where(in_snapshots(train_dates))),
        F.col("snapshot_date"),
    )
    fit_results = kmeans.fit(
        points.where(in_snapshots(train_dates)), SCALED_FEATURES, [segments], seed
    )
    return points, {day: fit_results[day, k].centers for day, k in sorted(fit_results)}
