"""Exact silhouette scores under squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to a segment's members equals its squared distance to their mean
plus their variance. One aggregation and one scan can therefore score every point in many segmentations,
whereas the ``pyspark.ml`` evaluator returns only the mean score of a single segmentation.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.values import sql_nested_literal
from orderloom.operators.bounded import collect_at_most
from orderloom.operators.kmeans import (
    DISTANCE_EPSILON,
    flatten_centers,
    centers_schema,
    squared_distance_sql,
)

_MAX_SEGMENTS = 10_000


def with_silhouette(
    points: DataFrame, coordinates: Sequence[str], group_column: str
) -> DataFrame:
    """Add a ``silhouette`` score for each point, based on the ``segment`` labels within its group.

    The score is 0 for a point in a singleton segment and null if the group has only one segment.
    """
    segment_stats = _collect_segment_stats(points, coordinates, group_column)
    dtypes = dict(points.dtypes)
    max_k = max(map(len, segment_stats.values()), default=1)
    fields = f"""labels array<{dtypes["segment"]}>, sizes array<bigint>, variances array<double>,
                 {centers_schema(coordinates, max_k)}"""
    entries = [
        {"key": key, "value": [_flatten_segment_stats(rows)]}
        for key, rows in segment_stats.items()
    ]
    stats_sql = sql_nested_literal(
        entries,
        f"array<struct<key {dtypes[group_column]}, value array<struct<{fields}>>>>",
    )

    distances = [
        f"{squared_distance_sql(coordinates, n)} + get(variances, {n}) AS _to_{n}"
        for n in range(max_k)
    ]
    intra_cluster_cases = " ".join(f"WHEN {n} THEN _to_{n}" for n in range(max_k))
    inter_cluster_distances = ", ".join(
        f"if(own = {n}, NULL, _to_{n})" for n in range(max_k)
    )
    return (
        points.selectExpr("*", f"inline(map_from_entries({stats_sql})[{group_column}])")
        .selectExpr("*", *distances, "int(array_position(labels, segment)) - 1 AS own")
        .selectExpr(
            "*",
            f"CASE own {intra_cluster_cases} END * try_divide(sizes[own], sizes[own] - 1) AS within",
            f"least(NULL, {inter_cluster_distances}) AS outside",
        )
        .selectExpr(
            *points.columns,
            f"""CASE WHEN outside IS NULL THEN NULL
                     WHEN within IS NULL OR greatest(within, outside) < {DISTANCE_EPSILON} THEN 0D
                     ELSE (outside - within) / greatest(within, outside) END AS silhouette""",
        )
    )


def _collect_segment_stats(
    points: DataFrame, coordinates: Sequence[str], group_column: str
) -> dict[object, list[Row]]:
    segment_stats = points.groupBy(group_column, "segment").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, coordinates)).alias("mean"),
        F.expr(" + ".join(f"var_pop({name})" for name in coordinates)).alias(
            "variance"
        ),
    )
    stats_by_group = defaultdict(list)
    for row in collect_at_most(segment_stats, _MAX_SEGMENTS, "segments"):
        stats_by_group[row[group_column]].append(row)
    return stats_by_group


def _flatten_segment_stats(segment_stats: Sequence[Row]) -> dict[str, object]:
    return {
        "labels": [row.segment for row in segment_stats],
        "sizes": [row.size for row in segment_stats],
        "variances": [row.variance for row in segment_stats],
        **flatten_centers([row.mean for row in segment_stats]),
    }
