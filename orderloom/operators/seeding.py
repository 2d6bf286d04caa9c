"""Initialize k-means centers from a bounded-size summary of the data.

Like k-means|| (Bahmani et al., VLDB 2012), this reduces the data to a small set of weighted points and
runs k-means++ on them. The summary is a grid, so it is independent of input partitioning. It is used
only for initialization; the k-means iterations run on the full data.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_CELLS = 32**3
_RESTARTS = 8
_MAX_STEPS = 100


def summarize_grid_cells(
    points: DataFrame, coordinates: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the point count and mean of each non-empty grid cell, at most 32,768 rows per group."""
    n_bins = max(1, int(_MAX_CELLS ** (1 / len(coordinates)) + 1e-9))
    bin_indices = [
        F.expr(f"least(greatest(floor({name} * {n_bins}), 0), {n_bins - 1})")
        for name in coordinates
    ]
    cells = points.groupBy("group", *bin_indices).agg(
        F.count("*"), *map(F.avg, coordinates)
    )
    summaries = defaultdict(list)
    for row in sorted(cells.collect()):
        summaries[row[0]].append(row[1 + len(coordinates) :])
    return {group: np.array(rows) for group, rows in summaries.items()}


def choose_initial_centers(summary: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """Return the lowest-cost initial centers, at most one per grid cell.

    Candidates come from several seeded random restarts and from equal-width bands along the first axis.
    """
    weights, cells = summary[:, 0], summary[:, 1:]
    rng = np.random.default_rng([seed, k])
    band_centers = _weighted_means(
        cells, weights, np.clip((cells[:, 0] * k).astype(int), 0, k - 1)
    )
    inits = [
        band_centers,
        *cells[rng.choice(len(cells), (_RESTARTS, 1), p=weights / weights.sum())],
    ]
    candidates = [
        _run_weighted_kmeans(
            cells, weights, _init_kmeans_plus_plus(cells, weights, init, k, rng)
        )
        for init in inits
    ]
    return min(
        candidates,
        key=lambda centers: weights @ _squared_distances(cells, centers).min(axis=1),
    ).tolist()


def _squared_distances(cells: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(cells[:, None] - centers).sum(axis=2)


def _weighted_means(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    membership = (labels == np.unique(labels)[:, None]) * weights
    return membership @ cells / membership.sum(axis=1, keepdims=True)


def _init_kmeans_plus_plus(
    cells: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    while len(centers) < min(k, len(cells)):
        sampling_weights = weights * _squared_distances(cells, centers).min(axis=1)
        centers = np.vstack(
            [
                centers,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    return centers


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_STEPS):
        previous = centers
        centers = _weighted_means(
            cells, weights, _squared_distances(cells, centers).argmin(axis=1)
        )
        if np.array_equal(previous, centers):
            break
    return centers
