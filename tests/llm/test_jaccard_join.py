import itertools
import random
from fractions import Fraction

import pytest

from orderloom.llm.jaccard_join import JaccardJoin, choose_size_boundary
from orderloom.llm.queries import DOCUMENT_DUPLICATES_SQL, document_duplicates
from tests.building import create_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    as_if_large,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    generate_text,
    add_conflicting_columns,
)


def generate_corpus() -> list[str]:
    """Generate near-duplicate clusters of varying text length, one large cluster, shared boilerplate and tiny-vocabulary texts."""
    rng, texts = random.Random(1), []
    boilerplate = generate_text(rng, 12)
    for n_words in (1, 2, 3, 5, 8, 13, 21, 30, 34, 40, 55, 89, 144, 400):
        cluster = [generate_text(rng, n_words) + rng.choice(["", " " + boilerplate])]
        for _ in range(8):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + n_words // 40)
                )
            )
        texts += cluster
    base_text = generate_text(rng, 100)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple]:
    pairs = (
        (b, a, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
    )
    return [
        (b, a, float(jaccard))
        for b, a, jaccard in pairs
        if jaccard >= Fraction(str(threshold))
    ]


def test_components_of_large_blocks_match_brute_force(spark):
    shingle_sets = [shingles(text, 3) for text in generate_corpus()]
    roots = find_connected_components(
        range(len(shingle_sets)),
        [pair[:2] for pair in brute_force_similar_pairs(shingle_sets, 0.85)],
    )
    with as_if_large(spark):
        result_df = JaccardJoin(3, 0.85, slice_shingles=1500).components(
            create_documents_df(spark, generate_corpus())
        )
    assert_same_rows(
        result_df,
        [(doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()],
    )


def test_star_shaped_cluster_skips_cross_slice_tiles(spark, monkeypatch):
    original = [f"w{n}" for n in range(200)]
    near_duplicates = [[*original[:i], *original[i + 1 :]] for i in range(4, 196, 3)]
    open_tiles = JaccardJoin._open_tiles
    row_counts = []

    def open_tiles_spy(*args):
        tiles_df = open_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(JaccardJoin, "_open_tiles", open_tiles_spy)
    result_df = JaccardJoin(3, 0.97, slice_shingles=2000).components(
        create_documents_df(spark, map(" ".join, [*near_duplicates, original]))
    )
    assert {row.component_id for row in result_df.collect()} == {0} and row_counts == [
        0
    ]


@pytest.mark.parametrize(
    ("n_words", "threshold", "boundary"), [(5, 0.8, 0), (3, 0.8, 31), (2, 0.5, 1000)]
)
def test_finds_all_links_regardless_of_size_boundary(
    spark, n_words, threshold, boundary
):
    shingle_sets = [shingles(text, n_words) for text in generate_corpus()]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = [
        (b, a, jaccard)
        for b, a, jaccard in brute_force_similar_pairs(shingle_sets, threshold)
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    join = JaccardJoin(n_words, threshold, boundary, slice_shingles=10_000)
    assert_same_rows(
        join.links(create_documents_df(spark, generate_corpus())), expected
    )


def test_size_boundary_minimizes_estimated_cost(spark):
    def build_prefix_rows(n_shingles, prefix_length, frequency, shared_prefix):
        first_shingles = [0] * 50 if shared_prefix else range(0, 50_000, 1000)
        return [
            (
                n_shingles,
                [(frequency, first + offset) for offset in range(prefix_length)],
            )
            for first in first_shingles
        ]

    def compute_boundary(*groups):
        schema = "n_shingles bigint, prefix array<struct<frequency: bigint, shingle: bigint>>"
        return choose_size_boundary(
            create_df(
                spark,
                schema,
                [row for group in groups for row in build_prefix_rows(*group)],
            )
        )

    # Subset enumeration is cheaper for small sets of frequent shingles, unless those sets also share the subsets.
    assert (
        compute_boundary((10, 4, 500, False), (30, 8, 500, False), (900, 180, 3, False))
        == 30
    )
    assert compute_boundary((10, 4, 50, True), (900, 180, 3, False)) == 0


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        "Start " + long_text[:-1000],
        long_text[:500_000],
    ]
    # Sharing four of five shingles is exactly at the threshold. Only ASCII letters are lowercased.
    texts += ["a b c d e f g h", "A  B\tc d e f g h i", "é b", "É b"]
    duplicate_id_rows = [
        {"doc_id": doc_id, "text": "x"} for doc_id in (3, None, None)
    ] + [{"doc_id": 19, "text": None}]
    result_df = JaccardJoin().components(
        add_conflicting_columns(
            create_documents_df(spark, texts + duplicate_id_rows),
            "n_shingles",
            "component_id",
        )
    )
    roots = {**{8 + doc_id: doc_id for doc_id in range(3, 8)}, 17: 16, 20: 19}
    assert_same_rows(
        result_df,
        [(n, len(shingles(text, 5)), roots.get(n, n)) for n, text in enumerate(texts)],
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        document_duplicates(spark, data_dir), DOCUMENT_DUPLICATES_SQL, data_dir
    )
