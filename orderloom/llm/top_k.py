"""Exact top-k search by inner product, with block-max pruning.

See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).
Consecutive rows form small blocks, and the index stores each term's minimum and maximum weight per
block. These give an upper bound on any score in the block. A query visits blocks in descending order
of bound, scores their rows using the block's forward index, and stops once the bound falls below its
k-th best score.

Bounds are tight only if a block's rows are similar, so rows are reordered by recursive bisection
unless id order gives tighter bounds.

The index is partitioned into segments and the queries into batches, and a task holds one of each.
Both sides can therefore be of any size, and neither is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import is_run_start, to_matrix
from orderloom.llm.batches import arrow_schema
from orderloom.llm.tables import deduplicate_by_id
from orderloom.llm.tiles import assign_slice
from orderloom.llm.vectors import is_finite

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min
_QUERY_CHUNK_SIZE = 1024
# Bisection needs only an approximate principal direction, so a few power iterations are enough.
_POWER_ITERATIONS = 3

# Keeping squared norms below this limit ensures that no inner product overflows 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``weights``, quantizing each component x of ``embedding`` to floor(scale * x).

    Drops rows with a null id, vectors that are null or contain a null or non-finite component, and
    vectors whose norm is so large that a score could overflow 64 bits. Rows are deduplicated by id.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_SQUARED_LENGTH
    )
    rows = deduplicate_by_id(
        embeddings.select("vec_id", "embedding").where("vec_id IS NOT NULL"), "vec_id"
    )
    return rows.where(is_finite("embedding") & fits_int64).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    block_rows: int = 32,
    segment_rows: int = 16_384,
    batch_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding its own id: query_id, rank, vec_id, score.

    Both inputs must come from ``quantize``; extra columns are ignored. Ties go to the lower ``vec_id``.
    A query with fewer than ``k`` candidates returns them all, and the result is empty if either input
    is empty. Shorter vectors are padded with zeros.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_segments = corpus.count() // segment_rows + 1
    n_batches = queries.count() // batch_queries + 1
    schema = arrow_schema(_HITS_SCHEMA)

    def group_by_tile(
        df: DataFrame,
        slice_column: str,
        n_slices: int,
        replica_column: str,
        n_replicas: int,
    ) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        vectors = df.selectExpr("vec_id AS vec_id", "weights AS weights")
        sliced = vectors.withColumn(
            slice_column, assign_slice("vec_id", F.lit(n_slices))
        )
        return sliced.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ).groupBy("segment", "batch")

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        if not len(batch) or not len(segment):
            return schema.empty_table()
        index = BlockIndex(segment, block_rows)
        chunks = (
            batch.slice(start, _QUERY_CHUNK_SIZE)
            for start in range(0, len(batch), _QUERY_CHUNK_SIZE)
        )
        return pa.concat_tables(
            pa.table(index.search(chunk, k), schema) for chunk in chunks
        )

    batches = group_by_tile(queries, "batch", n_batches, "segment", n_segments)
    hits = batches.cogroup(
        group_by_tile(corpus, "segment", n_segments, "batch", n_batches)
    ).applyInArrow(search_segment, _HITS_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class BlockIndex:
    """Block-max index of one segment: each block's forward index and its maximum and minimum weight per term."""

    def __init__(self, segment: pa.Table, block_rows: int):
        segment = segment.sort_by("vec_id")
        weights, starts = to_matrix(segment["weights"]), np.arange(
            0, len(segment), block_rows
        )

        def sum_block_ranges(order: np.ndarray) -> int:
            return (
                np.maximum.reduceat(weights[order], starts)
                - np.minimum.reduceat(weights[order], starts)
            ).sum()

        order = min(
            np.arange(len(segment)),
            _bisection_order(weights, block_rows),
            key=sum_block_ranges,
        )
        weights = weights[order]
        self.ids = np.split(segment["vec_id"].to_numpy()[order], starts[1:])
        self.forward = np.split(weights, starts[1:])
        self.highest = np.maximum.reduceat(weights, starts)
        self.lowest = np.minimum.reduceat(weights, starts)
        self.blocks_scored = 0

    def search(self, queries: pa.Table, k: int) -> dict[str, np.ndarray]:
        """Return the segment's top ``k`` rows for each query, as the columns of ``_HITS_SCHEMA``.

        Queries are processed together in rounds that each cover about four times as many blocks, so all
        queries that need a block in the same round are scored with one matrix multiplication.
        """
        n_terms = self.highest.shape[1]
        query_ids = queries["vec_id"].to_numpy()
        weights = to_matrix(queries["weights"], n_terms)[:, :n_terms]
        bounds, is_exact_in_floats = self._bounds(weights.astype(np.float64))
        weights = weights.astype(np.float64) if is_exact_in_floats else weights
        block_order = np.argsort(-bounds, axis=1, kind="stable")

        top_k, n_visited = _Best(len(queries), k), 0
        while n_visited < len(self.ids):
            round_blocks = block_order[:, n_visited : 4 * n_visited + 1]
            query_idx, offset = np.nonzero(
                np.take_along_axis(bounds, round_blocks, axis=1) >= top_k.scores[:, -1:]
            )
            if not len(query_idx):
                break
            top_k.merge(
                *self._score(
                    query_idx,
                    round_blocks[query_idx, offset],
                    weights,
                    query_ids,
                    top_k,
                )
            )
            n_visited += round_blocks.shape[1]

        query_idx, rank = np.nonzero(top_k.scores != _NO_SCORE)
        return {
            "query_id": query_ids[query_idx],
            "vec_id": top_k.ids[query_idx, rank],
            "score": top_k.scores[query_idx, rank],
        }

    def _bounds(self, weights: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return the score upper bound per query and block, and whether float64 scoring is exact.

        A negative query weight contributes the most when paired with the block's minimum weight.
        """
        bounds = (
            np.maximum(weights, 0) @ self.highest.T
            + np.minimum(weights, 0) @ self.lowest.T
        )
        max_abs_sum = (
            np.abs(weights) @ np.maximum(self.highest, -self.lowest).max(axis=0)
        ).max()
        # Doubles lose integer precision beyond 2**53, so bounds get a margin and scores are computed in integers.
        is_exact = max_abs_sum < 2.0**53
        return (bounds if is_exact else bounds + max_abs_sum * 1e-9), is_exact

    def _score(
        self,
        query_idx: np.ndarray,
        block_idx: np.ndarray,
        weights: np.ndarray,
        query_ids: np.ndarray,
        top_k: "_Best",
    ) -> list[np.ndarray]:
        """Score (query, block) pairs and return the query index, id and score of rows that beat the k-th best."""
        by_block = np.argsort(block_idx, kind="stable")
        run_starts = np.flatnonzero(is_run_start(block_idx[by_block]))
        hits = []
        for block, queries in zip(
            block_idx[by_block[run_starts]],
            np.split(query_idx[by_block], run_starts[1:]),
        ):
            ids = self.ids[block]
            scores = (weights[queries] @ self.forward[block].T).astype(np.int64)
            query_pos, row = np.nonzero(
                top_k.is_beaten_by(queries, ids, scores)
                & (ids != query_ids[queries, None])
            )
            hits.append((queries[query_pos], ids[row], scores[query_pos, row]))
        self.blocks_scored += len(block_idx)
        return [np.concatenate(column) for column in zip(*hits)]


def _bisection_order(weights: np.ndarray, block_rows: int) -> np.ndarray:
    """Order rows by recursive bisection along the direction of greatest variance, splitting at block boundaries."""
    rng = np.random.default_rng(0)

    def bisect_rows(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= block_rows:
            return rows
        centered = weights[rows] - weights[rows].mean(axis=0)
        direction = rng.normal(size=weights.shape[1])
        for _ in range(_POWER_ITERATIONS):
            direction = centered.T @ (centered @ direction)
        rows = rows[np.argsort(centered @ direction, kind="stable")]
        middle = math.ceil(len(rows) / block_rows / 2) * block_rows
        return np.concatenate([bisect_rows(rows[:middle]), bisect_rows(rows[middle:])])

    return bisect_rows(np.arange(len(weights)))


class _Best:
    """Tracks the running top ``k`` ids and scores for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int):
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), _NO_SCORE)

    def is_beaten_by(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        kth_id = self.ids[query_idx, -1:]
        kth_score = self.scores[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def merge(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        n_queries, k = self.ids.shape
        query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.ids, self.scores = ids[top_idx], scores[top_idx]
