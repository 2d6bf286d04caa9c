import math

import numpy as np
import pyarrow as pa

from orderloom.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from orderloom.llm.top_k import BlockIndex, quantize, search_top_k
from tests.building import create_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import EMBEDDING_SCHEMA, add_conflicting_columns

WEIGHTS_SCHEMA = "vec_id bigint, weights array<bigint>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )


def test_segmented_batched_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(-2, 3, size=(400, 4))
    weights[::3] = weights[0]
    rows = list(zip((rng.permutation(400) - 50).tolist(), weights.tolist()))
    queries_df = create_df(spark, WEIGHTS_SCHEMA, rows[:60])
    corpus_df = create_df(spark, WEIGHTS_SCHEMA, rows)
    actual_df = search_top_k(
        queries_df, corpus_df, k=7, block_rows=3, segment_rows=150, batch_queries=25
    )
    assert_same_rows(actual_df, brute_force_top_k(rows[:60], rows, 7))


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(2)
    topics = np.repeat(np.arange(50), 40)
    weights = np.eye(50, dtype=int)[topics] * 200 + rng.integers(-3, 4, size=(2000, 50))
    rows = list(enumerate(weights.tolist()))
    table = pa.table({"vec_id": np.arange(2000), "weights": weights.tolist()})
    index = BlockIndex(table, block_rows=8)
    actual = index.search(table.take(np.arange(0, 2000, 100)), k=5)
    assert list(zip(*actual.values())) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[::100], rows, 5)
    ]
    assert index.blocks_scored <= 20 * 5


def test_prunes_blocks_when_ids_are_uncorrelated_with_topics():
    rng = np.random.default_rng(3)
    weights = rng.integers(-99, 100, size=(20, 16))[
        rng.integers(20, size=2000)
    ] + rng.integers(-3, 4, (2000, 16))
    rows = list(enumerate(weights.tolist()))
    table = pa.table({"vec_id": np.arange(2000), "weights": weights.tolist()})
    index = BlockIndex(table, block_rows=8)
    actual = index.search(table.take(np.arange(0, 2000, 100)), k=5)
    assert list(zip(*actual.values())) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[::100], rows, 5)
    ]
    assert index.blocks_scored <= 20 * len(index.ids) / 5


def test_handles_edge_case_and_invalid_embeddings(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0, 9.0]),
        (4, [4194303.75, 0.25]),
        (5, [4194303.25]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = create_df(
        spark,
        EMBEDDING_SCHEMA,
        [(*row, None) for row in (*valid_rows, valid_rows[1], *invalid_rows)],
    )
    quantized_df = quantize(add_conflicting_columns(embeddings_df, "weights"))
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    actual_df = search_top_k(
        add_conflicting_columns(quantized_df, "segment", "score"),
        add_conflicting_columns(quantized_df, "batch", "rank"),
        k=9,
    )
    assert_same_rows(actual_df, brute_force_top_k(quantized_rows, quantized_rows, 9))


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = quantize(create_df(spark, EMBEDDING_SCHEMA, []))
    single_row_df = create_df(spark, WEIGHTS_SCHEMA, [(1, [1])])
    assert [
        search_top_k(*inputs, k=5).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        nearest_embeddings(spark, data_dir), NEAREST_EMBEDDINGS_SQL, data_dir
    )
