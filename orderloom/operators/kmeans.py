"""Fit multiple k-means models at once using DataFrame aggregations.

Segmentation needs a model per shop, per date or per number of segments, sometimes from given initial
centers, with results that are independent of input partitioning. ``pyspark.ml`` fits one model per
run, and its initialization depends on the partitioning. Here a single scan of the points updates
all models, and only per-segment aggregates are collected to the driver.

Points are rows with a string column ``group`` and coordinate columns scaled to roughly 0..1. Each
model belongs to one group, and a group can have several models.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.values import sql_nested_literal
from orderloom.operators.seeding import summarize_grid_cells, choose_initial_centers
from orderloom.schema import to_ddl

Centers = list[list[float]]
Model = tuple[str, Centers]

# Squared distances below this are floating-point noise.
DISTANCE_EPSILON = 1e-20

# Floating-point summation order can change the mean of the same points by this much.
_CONVERGENCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ClusteringResult:
    """Centers and cluster statistics from one assignment step. An empty segment's mean is its center."""

    centers: Centers
    sizes: list[int]
    means: Centers
    cost: float

    @property
    def movement(self) -> float:
        """The maximum distance any center would shift in the next iteration."""
        return max(map(math.dist, self.centers, self.means))


def flatten_centers(centers: Centers) -> dict[str, float]:
    """Flatten centers into a mapping of column name to value, with one entry per center and axis.

    Arithmetic on scalar columns generates far less code than array indexing, and the JVM does not
    JIT-compile methods that are too large.
    """
    return {
        f"_at_{index}_{axis}": value
        for index, center in enumerate(centers)
        for axis, value in enumerate(center)
    }


def squared_distance_sql(coordinates: Sequence[str], index: int) -> str:
    """Build SQL for a row's squared distance to center ``index`` of ``flatten_centers``; null if the center is null."""
    deltas = [f"({name} - _at_{index}_{axis})" for axis, name in enumerate(coordinates)]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def centers_schema(coordinates: Sequence[str], n_centers: int) -> str:
    """Return the DDL schema of the ``flatten_centers`` output for ``n_centers`` centers."""
    return to_ddl(
        dict.fromkeys(flatten_centers([[0.0] * len(coordinates)] * n_centers), "double")
    )


def assign(
    points: DataFrame, coordinates: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Assign each point to its nearest center in every model of its group, without a shuffle.

    Returns one row per point and model, adding ``model`` (its index), ``segment`` (the nearest center's
    index, lowest on ties), that ``center`` and the squared ``distance`` to it.
    """
    by_group = defaultdict(list)
    for index, (group, centers) in enumerate(models):
        by_group[group].append(
            {"model": index, "centers": centers, **flatten_centers(centers)}
        )
    max_k = max((len(centers) for _, centers in models), default=0) or 1
    fields = (
        f"model int, centers array<array<double>>, {centers_schema(coordinates, max_k)}"
    )
    distances = {
        f"_to_{index}": squared_distance_sql(coordinates, index)
        for index in range(max_k)
    }
    cases = " ".join(
        f"WHEN {name} THEN {index}" for index, name in enumerate(distances)
    )
    return (
        points.selectExpr(
            "*",
            f"inline({sql_nested_literal(by_group, f'map<string, array<struct<{fields}>>>')}[group])",
        )
        .selectExpr(
            "*", *[f"{distance} AS {name}" for name, distance in distances.items()]
        )
        .selectExpr(
            "*",
            f"least(NULL, {', '.join(distances)}) AS distance",
            f"CASE distance {cases} END AS segment",
        )
        .selectExpr(
            *points.columns,
            "model",
            "segment",
            "get(centers, segment) AS center",
            "distance",
        )
    )


def compute_cluster_stats(
    points: DataFrame, coordinates: Sequence[str], models: Sequence[Model]
) -> list[ClusteringResult]:
    """Compute cluster sizes, means and cost for every model in one scan, collecting one row per non-empty cluster."""
    stats = (
        assign(points, coordinates, models)
        .groupBy("model", "segment")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("sum(distance) AS cost"),
            F.expr(
                f"array({', '.join(f'avg({name})' for name in coordinates)}) AS mean"
            ),
        )
    )
    stats_by_segment = {(row.model, row.segment): row for row in stats.collect()}
    results = []
    for model_index, (_, centers) in enumerate(models):
        rows = [
            stats_by_segment.get((model_index, segment))
            for segment in range(len(centers))
        ]
        means = [row.mean if row else center for row, center in zip(rows, centers)]
        sizes = [row.size if row else 0 for row in rows]
        results.append(
            ClusteringResult(
                centers, sizes, means, sum(row.cost for row in rows if row)
            )
        )
    return results


def run_kmeans(
    points: DataFrame,
    coordinates: Sequence[str],
    initial_centers: Mapping[str, Centers],
    passes: int,
) -> dict[str, ClusteringResult]:
    """Run up to ``passes`` k-means iterations per group. Each result's ``means`` are the final centers."""
    active, results = dict(initial_centers), {}
    for _ in range(passes):
        if not active:
            break
        results.update(
            zip(
                active, compute_cluster_stats(points, coordinates, list(active.items()))
            )
        )
        active = {
            group: results[group].means
            for group in active
            if results[group].movement > _CONVERGENCE_TOLERANCE
        }
    return results


def fit(
    points: DataFrame,
    coordinates: Sequence[str],
    k_values: Iterable[int],
    seed: int,
    tolerance: float = 1e-4,
    max_passes: int = 300,
) -> dict[tuple[str, int], ClusteringResult]:
    """Fit a model for every group and k, with centers in ascending order and no empty segments.

    A model has fewer than k centers only if its group has fewer than k distinct points. Centers are
    means over the full data, and another iteration would shift none by more than ``tolerance``. A model
    that has not converged after ``max_passes`` is returned as is, with a warning.
    """
    k_values = list(k_values)
    if min(k_values) < 1:
        raise ValueError("a model needs at least one segment")
    grids = summarize_grid_cells(points, coordinates)
    active = {
        (group, k): choose_initial_centers(grid, k, seed)
        for group, grid in grids.items()
        for k in k_values
    }
    results = {}
    for iteration in range(max_passes):
        if not active:
            break
        models = [
            (group, _canonicalize_centers(centers))
            for (group, _), centers in active.items()
        ]
        results.update(zip(active, compute_cluster_stats(points, coordinates, models)))
        nonempty = {
            key: [
                mean
                for mean, size in zip(results[key].means, results[key].sizes)
                if size
            ]
            for key in active
        }
        incomplete_models = {
            key: centers for key, centers in nonempty.items() if len(centers) < key[1]
        }
        new_centers = _find_farthest_points(points, coordinates, incomplete_models)
        active = {
            key: centers + new_centers.get(key, [])
            for key, centers in nonempty.items()
            if not iteration
            or key in new_centers
            or 0 in results[key].sizes
            or results[key].movement > tolerance
        }
    if active:
        warnings.warn(
            f"k-means has not settled after {max_passes} passes for {sorted(active)}",
            stacklevel=2,
        )
    return results


def _canonicalize_centers(centers: Centers) -> Centers:
    """Round centers to 12 decimals and sort them, so results don't depend on summation order."""
    return sorted([round(value, 12) for value in center] for center in centers)


def _find_farthest_points(
    points: DataFrame,
    coordinates: Sequence[str],
    models: Mapping[tuple[str, int], Centers],
) -> dict[tuple[str, int], Centers]:
    """Find the point farthest from each model's centers, omitting models where every point lies on a center."""
    if not models:
        return {}
    keys = list(models)
    farthest = (
        assign(
            points,
            coordinates,
            [(group, centers) for (group, _), centers in models.items()],
        )
        .where(F.col("distance") > DISTANCE_EPSILON)
        .groupBy("model")
        .agg(F.max(F.array("distance", *coordinates)).alias("farthest"))
    )
    return {keys[row.model]: [row.farthest[1:]] for row in farthest.collect()}
