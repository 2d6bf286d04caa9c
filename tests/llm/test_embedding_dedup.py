import itertools
import math

import numpy as np
import pytest

from orderloom.llm.embedding_dedup import (
    RotatedVectors,
    find_near_duplicate_vectors,
    principal_axes,
    required_slice_count,
)
from orderloom.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from tests.building import create_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import (
    EMBEDDING_SCHEMA,
    as_if_large,
    find_connected_components,
    add_conflicting_columns,
)


def generate_clustered_embeddings(n_rows: int) -> list[tuple]:
    """Generate noisy clusters with many cosine similarities near the threshold, plus one heavily duplicated vector."""
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(8, 10))[rng.integers(8, size=n_rows)]
        + rng.normal(size=(n_rows, 10)) * 0.4
    )
    vectors[::3] = vectors[0]
    labels = rng.choice([1, 1, 1, 2], size=n_rows).tolist()
    return list(
        zip(
            rng.permutation(n_rows).tolist(),
            vectors.astype(np.float32).tolist(),
            labels,
        )
    )


def cosine_similarity(a, b) -> float:
    return math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)


@pytest.mark.parametrize("sizes", [{"slice_rows": 40}, {"slice_values": 150}])
def test_tiled_search_matches_brute_force(spark, sizes):
    rows = generate_clustered_embeddings(300)
    edges = [
        (a, b)
        for (a, u, x), (b, v, y) in itertools.permutations(rows, 2)
        if x == y and cosine_similarity(u, v) >= 0.9
    ]
    roots = find_connected_components(range(len(rows)), edges)
    expected = [
        (node, sum(a == node for a, _ in edges), root, node == root)
        for node, root in roots.items()
    ]
    with as_if_large(spark):
        assert_same_rows(
            find_near_duplicate_vectors(
                create_df(spark, EMBEDDING_SCHEMA, rows), 0.9, **sizes
            ),
            expected,
        )


@pytest.mark.parametrize(
    ("n_rows", "n_axes", "expected"),
    [(5, 2, 1), (30, 2, 3), (900, 2, 4), (900, 20, 18)],
)
def test_slice_size_grows_to_memory_limit_once_tasks_are_saturated(
    spark, n_rows, n_axes, expected
):
    group_df = spark.range(n_rows).selectExpr(
        f"array_repeat(1F, {n_axes}) AS embedding"
    )
    assert (
        group_df.agg(required_slice_count(slice_rows=10, slice_values=1000, n_tasks=2))
        .first()
        .n_slices
        == expected
    )


@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.93])
@pytest.mark.parametrize("n_axes", [1, 3, 48])
def test_pruning_preserves_all_similar_pairs(threshold, n_axes):
    rng = np.random.default_rng(n_axes)
    left = rng.normal(size=(150, n_axes))
    right = left + rng.normal(size=left.shape) * 0.39
    axes = np.linalg.qr(rng.normal(size=(n_axes, n_axes))).Q
    actual = RotatedVectors.of(left, axes).close_pairs(
        RotatedVectors.of(right, axes), threshold
    )
    similarities = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    np.testing.assert_array_equal(actual, np.nonzero(similarities >= threshold))


def test_principal_axes_are_sorted_by_descending_energy(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 3)) * [1, 20, 4]
    axes = principal_axes(
        create_df(
            spark, "embedding array<double>", [(row,) for row in vectors.tolist()]
        ).repartition(3)
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + i, vector, "x") for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], "x"),
        (33, [1.0, 0.0], "y"),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    # The cosine similarity of vectors 1 and 2 equals the threshold. Squaring vectors 3 and 4 overflows or underflows a double.
    rows += [
        (1, [1.0, 0.0], "x"),
        (2, [4.0, 3.0], "x"),
        (2, [4.0, 3.0], "x"),
        (None, [1.0, 0.0], "x"),
    ]
    rows += [(3, [3e200, 4e200], "x"), (4, [3e-200, 4e-200], "x")]
    embeddings_df = add_conflicting_columns(
        create_df(spark, "vec_id int, embedding array<double>, label string", rows),
        "n_links",
        "slice",
    )
    expected_cluster = [
        (1, 1, 1, True),
        (2, 3, 1, False),
        (3, 2, 1, False),
        (4, 2, 1, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, 0.8),
        expected_singletons + expected_cluster,
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            create_df(spark, EMBEDDING_SCHEMA, []), 0.9
        ).collect()
        == []
    )


def test_job_matches_sql(spark, tmp_path):
    rows = [
        *generate_clustered_embeddings(200),
        (200, None, 1),
        (201, [0.0] * 10, 1),
        (202, [1.0] * 10, None),
    ]
    create_df(spark, EMBEDDING_SCHEMA, rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_matches_sql(
        embedding_duplicates(spark, str(tmp_path)),
        EMBEDDING_DUPLICATES_SQL,
        str(tmp_path),
    )
