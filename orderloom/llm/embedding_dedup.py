"""Find near-duplicate embeddings by exact cosine similarity, computed in tiles along principal axes.

Unit vectors are rotated so that the highest-energy axes come first. Each tile of pairs accumulates
dot products a few axes at a time. By the Cauchy-Schwarz inequality, the remaining axes contribute at
most the product of the two suffix norms, so a pair is pruned once its upper bound falls below the
threshold. The rotation affects only how early pairs are pruned, never which pairs are linked.

Identical vectors are deduplicated before comparison. Each tile emits a link count and a local root per
vector instead of pairs, so its output stays linear in its size even for large near-duplicate clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import union_components, to_matrix
from orderloom.llm.batches import arrow_schema
from orderloom.llm.tables import (
    find_exact_duplicates,
    fingerprint,
    join_lookup,
    deduplicate_by_id,
    stages,
    with_original_id,
)
from orderloom.llm.tiles import TILE_KEY, replicate_to_tiles, assign_slice
from orderloom.llm.vectors import is_finite_nonzero
from orderloom.operators.components import connected_components
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize

_TILE_LINKS_SCHEMA = "vec_id bigint, n_links bigint, root bigint"

# Each task compares pairs in square blocks with this side length, so the dot products stay in the CPU cache.
_BLOCK_SIZE = 512
# Dot products are accumulated over the axes in this many steps.
_PRUNING_STEPS = 4
# Switch from matrix multiplication to per-pair products when less than this fraction of a block's pairs remains.
_SPARSE_FRACTION = 0.02
# Exceeds the rounding error of rotation and summation. Pairs this close to the threshold are rechecked unrotated.
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    slice_rows: int = 4096,
    slice_values: int = 1 << 21,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (the minimum
    id in the connected component) and ``kept`` (true for that minimum id).

    Each task holds two slices of a label. A slice has about ``slice_rows`` vectors, or more once all tasks
    are busy, but never much more than ``slice_values`` elements in total. Neither setting affects the result.

    A vector has no links if it or its label is null, or if it is empty, zero or contains a null or
    non-finite element. Vectors of different dimensions never link, and identical ones always do. Rows
    are deduplicated by id, and rows with a null id are dropped. Other columns are ignored, and empty
    input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "label"
    ).where("vec_id IS NOT NULL")
    vectors = deduplicate_by_id(vectors, "vec_id")
    valid = vectors.where(F.col("label").isNotNull() & is_finite_nonzero("embedding"))
    with stages(vectors.sparkSession) as store:
        duplicates = find_exact_duplicates(
            valid.withColumn("fingerprint", fingerprint(["label", "embedding"])),
            "vec_id",
            store,
        )
        distinct = with_original_id(valid, duplicates, "vec_id").where(
            "vec_id = original"
        )
        group_key = F.struct("label", F.size("embedding").alias("n_axes")).alias(
            "group"
        )
        distinct = store(distinct.select("vec_id", "embedding", "n_copies", group_key))

        n_slices = required_slice_count(
            slice_rows, slice_values, shuffle_partitions(vectors.sparkSession)
        )
        links = store(
            _compute_tile_links(
                distinct, threshold, store(distinct.groupBy("group").agg(n_slices))
            )
        )
        roots = connected_components(
            links.selectExpr("vec_id AS node", "root AS other")
        )
        link_counts = links.groupBy(F.col("vec_id").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        linked = store(
            link_counts.join(roots, "node", "left").withColumnRenamed(
                "node", "original"
            )
        )

        joined = join_lookup(
            with_original_id(vectors.select("vec_id"), duplicates, "vec_id"),
            linked,
            "original",
            "left",
            "vec_id",
        )
        result = joined.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "coalesce(root, original) AS component_id",
        )
        return materialize(
            result.withColumn("kept", F.expr("vec_id = component_id")),
            "vector-components",
        )


def required_slice_count(slice_rows: int, slice_values: int, n_tasks: int) -> Column:
    """Return an aggregate expression for a group's ``n_slices``.

    Each vector is shuffled once per slice, so fewer slices are better.
    """
    # This many slices produce about four tiles per task.
    parallelism_cap = F.lit(math.isqrt(8 * n_tasks))
    slices_for_parallelism = F.least(F.ceil(F.count("*") / slice_rows), parallelism_cap)
    slices_for_memory = F.ceil(F.sum(F.size("embedding")) / slice_values)
    return F.greatest(slices_for_parallelism, slices_for_memory).alias("n_slices")


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors with the most common dimension, as columns by descending energy."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("n_axes")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "n_axes").first()
    if most_common is None:
        return np.eye(0)
    n_axes = most_common.n_axes

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (
            _normalize_rows(to_matrix(batch["embedding"])) for batch in batches
        )
        if np.ndim(total := sum(matrix.T @ matrix for matrix in normalized)):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "moment": total.ravel()}
            )

    embeddings = vectors.where(F.size("embedding") == n_axes).select("embedding")
    moments = (
        embeddings.mapInArrow(compute_second_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    return np.linalg.eigh(
        moments.sort_by("cell")[1].to_numpy().reshape(n_axes, n_axes)
    ).eigenvectors[:, ::-1]


@dataclass(frozen=True)
class RotatedVectors:
    """The original vectors, their rotated unit vectors split by pruning step, and the suffix norms after each step."""

    given: np.ndarray
    steps: list[np.ndarray]
    norms_left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> Self:
        """Normalize the vectors and rotate them onto ``axes``, skipping the rotation if the dimensions differ."""
        rotated = (
            _normalize_rows(vectors) @ axes
            if vectors.shape[1] == len(axes)
            else _normalize_rows(vectors)
        )
        steps = [
            np.ascontiguousarray(step)
            for step in np.array_split(rotated, _PRUNING_STEPS, axis=1)
        ]
        ends = np.cumsum([step.shape[1] for step in steps])
        return cls(
            vectors,
            steps,
            np.array([np.linalg.norm(rotated[:, end:], axis=1) for end in ends]),
        )

    def close_pairs(
        self, other: Self, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in ``self`` and ``other`` of all pairs with cosine similarity >= ``threshold``."""
        cutoff = threshold - _ROUNDING_TOLERANCE
        products = 0
        for step in range(_PRUNING_STEPS):
            products = products + self.steps[step] @ other.steps[step].T
            is_candidate = (
                products + np.outer(self.norms_left[step], other.norms_left[step])
                >= cutoff
            )
            if np.count_nonzero(is_candidate) < _SPARSE_FRACTION * is_candidate.size:
                break
        left, right = np.divmod(np.flatnonzero(is_candidate), len(other.given))
        products = products[left, right]
        for step in range(step + 1, _PRUNING_STEPS):
            products += np.einsum(
                "ij,ij->i", self.steps[step][left], other.steps[step][right]
            )
            is_candidate = (
                products + self.norms_left[step][left] * other.norms_left[step][right]
                >= cutoff
            )
            left = left[is_candidate]
            right = right[is_candidate]
            products = products[is_candidate]

        if (products < threshold + _ROUNDING_TOLERANCE).any():
            is_linked = (
                _cosine_similarities(self.given, other.given)[left, right] >= threshold
            )
            left, right = left[is_linked], right[is_linked]
        return left, right


def _compute_tile_links(
    distinct: DataFrame, threshold: float, slice_counts: DataFrame
) -> DataFrame:
    """Return each tile's linked vectors with their link count and the minimum id reachable within the tile."""
    axes = principal_axes(distinct)
    schema = arrow_schema(_TILE_LINKS_SCHEMA)

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        vectors = to_matrix(tile["embedding"])

        def split_into_blocks(
            slice_col: str,
        ) -> list[tuple[np.ndarray, RotatedVectors]]:
            rows = np.flatnonzero(
                tile["slice"].to_numpy() == tile[slice_col].to_numpy()
            )
            blocks = (
                rows[start : start + _BLOCK_SIZE]
                for start in range(0, len(rows), _BLOCK_SIZE)
            )
            return [
                (block, RotatedVectors.of(vectors[block], axes)) for block in blocks
            ]

        is_diagonal, (left_blocks, right_blocks) = tile[TILE_KEY[0]][0] == tile[
            TILE_KEY[1]
        ][0], map(split_into_blocks, TILE_KEY)
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for block_idx, (left_rows, left_vectors) in enumerate(left_blocks):
            for right_rows, right_vectors in right_blocks[
                block_idx if is_diagonal else 0 :
            ]:
                left, right = left_vectors.close_pairs(right_vectors, threshold)
                left, right = left_rows[left], right_rows[right]
                if is_diagonal:
                    left, right = left[left < right], right[left < right]
                np.add.at(n_links, left, n_copies[right])
                np.add.at(n_links, right, n_copies[left])
                roots = union_components(roots, left, right)
        return pa.table([ids, n_links, ids[roots]], schema).filter(n_links > 0)

    n_slices = F.col("n_slices")
    sliced = join_lookup(
        distinct, slice_counts, "group", spread_by="vec_id"
    ).withColumn("slice", assign_slice("vec_id", n_slices))
    return (
        replicate_to_tiles(sliced, n_slices)
        .groupBy("group", *TILE_KEY)
        .applyInArrow(compare_tile, _TILE_LINKS_SCHEMA)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to keep its squares in range without losing precision."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
