import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_sources,
    expand_mixed_rows,
    sainte_lague,
    sample_mix,
    word_count,
)
from orderloom.llm.queries import rotating_weights, source_mix
from tests.building import create_df, override_conf
from tests.comparing import fetch_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    add_conflicting_columns,
)

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
ALLOCATION_INPUTS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 30)), max_size=6
)


@settings(deadline=None, database=None, max_examples=400)
@given(ALLOCATION_INPUTS_STRATEGY, st.integers(0, 100))
def test_sainte_lague_matches_sequential_allocation(parties, n_seats):
    seats = [0] * len(parties)
    for _ in range(n_seats):
        quotients = [
            Fraction(votes, 2 * allocated + 1) if allocated < cap else 0
            for (votes, cap), allocated in zip(parties, seats)
        ]
        if any(quotients):
            seats[quotients.index(max(quotients))] += 1
    assert (
        sainte_lague(
            [votes for votes, _ in parties], [cap for _, cap in parties], n_seats
        )
        == seats
    )


def test_redistributes_excess_until_all_targets_are_within_caps():
    assert allocate_capped_targets([1, 2, 3, 0], [100, 24, 6, 50], Fraction(60)) == [
        30,
        24,
        6,
        0,
    ]
    assert allocate_capped_targets([1, 1], [1, 2], Fraction(9)) == [1, 2]


def test_blocks_have_equal_size_and_shards_meet_quotas(spark):
    rng = random.Random(1)
    docs = create_df(
        spark,
        DOCUMENT_SIZE_SCHEMA,
        [(n, "aaaaaaabbc"[n % 10], rng.randint(1, 150)) for n in range(1000)],
    )
    recipe = MixConfig({"a": 1, "b": 2, "c": 3}, block_size=16, n_shards=5)
    rows_by_id = collect_by_id(mix_sources(docs, recipe))
    sizes, targets = (
        {row.source: row[name] for row in rows_by_id.values()}
        for name in ("source_size", "target")
    )
    assert targets["c"] == 3 * sizes["c"] and targets["b"] == pytest.approx(
        2 * targets["a"]
    )

    block_sizes = Counter()
    for row in rows_by_id.values():
        for piece in row.pieces:
            assert (
                0 <= piece.first_token < piece.first_token + piece.n_tokens <= row.size
            )
            block_sizes[row.source, piece.shard, piece.block] += piece.n_tokens
    assert [(block[0], size) for block, size in block_sizes.items() if size != 16] == [
        ("c", targets["c"] % 16)
    ]
    block_counts = Counter((source, shard) for source, shard, _ in block_sizes)
    assert block_counts == {
        (source, n): pytest.approx(targets[source] / 80, abs=1.5)
        for source in "abc"
        for n in range(5)
    }
    assert all(row.taken <= 3 * row.size for row in rows_by_id.values())
    assert sum(row.taken % row.size > 0 for row in rows_by_id.values()) <= 3

    with override_conf(spark, "spark.sql.shuffle.partitions", 3):
        assert collect_by_id(mix_sources(docs.repartition(7), recipe)) == rows_by_id
    reseeded = collect_by_id(
        mix_sources(docs, MixConfig(recipe.weights, block_size=16, n_shards=5, seed=1))
    )
    assert any(
        reseeded[doc_id].taken != row.taken for doc_id, row in rows_by_id.items()
    )


def test_source_smaller_than_one_block_meets_target(spark):
    docs = create_df(
        spark,
        DOCUMENT_SIZE_SCHEMA,
        [(0, None, 4), *((n, "ab"[n % 2], 100_000) for n in range(1, 100))],
    )
    sampled_totals = (
        mix_sources(docs, MixConfig(rotating_weights))
        .groupBy("target")
        .sum("taken")
        .collect()
    )
    assert len(sampled_totals) == 3 and all(
        n_words == pytest.approx(target, rel=0.001)
        for target, n_words in sampled_totals
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "b", 10),
        (1, "b", 10),
        (None, "b", 10),
        (2, "", 10),
        (3, None, 20),
        (4, "B", 0),
        (5, "b", None),
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SIZE_SCHEMA, rows),
        "taken",
        "target",
        "_offset",
        "_seats",
    )
    mixed_df = mix_sources(docs, MixConfig(rotating_weights))
    sampled_totals = (
        mixed_df.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert set(sampled_totals) == {
        ("", 10, 12, 12),
        ("B", 0, 0, 0),
        ("b", 30, 36, 36),
        (None, 20, 12, 12),
    }
    assert mixed_df.count() == len(rows)
    assert Counter(row.source for row in expand_mixed_rows(mixed_df).collect()) == {
        "": 1,
        "b": 4,
        None: 1,
    }


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig(rotating_weights),
        MixConfig({"a": 1, None: 5}, 0.3),
        MixConfig({"b": 1}, 9),
    ],
)
def test_sample_mix_matches_expanded_mixed_rows(spark, recipe):
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["a", "a", "a", "b", "", None]), rng.randint(0, 90))
        for n in range(600)
    ]
    rows += [
        *rows[:50],
        *[(None, "a", 30)] * 300,
        (600, "b", None),
        (601, "b", -4),
        (602, "empty", 0),
    ]
    docs = create_df(spark, DOCUMENT_SIZE_SCHEMA, rows).repartition(3)
    expected = Counter(
        expand_mixed_rows(mix_sources(docs, recipe)).select(*docs.columns).collect()
    )
    sampled_df = sample_mix(
        add_conflicting_columns(
            docs, "taken", "target", "_cut", "_cut_cell", "_part", "_passes"
        ),
        recipe,
    )
    assert (
        expected
        and Counter(sampled_df.where("taken = 'clash'").select(*docs.columns).collect())
        == expected
    )


def test_word_counts(spark):
    counts = collect_by_id(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, "w " * 1_000_000]).select(
            "doc_id", word_count()
        )
    )
    assert [counts[doc_id][1] for doc_id in sorted(counts)] == [
        0,
        0,
        0,
        1,
        3,
        2,
        4,
        1,
        1_000_000,
    ]


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            create_df(spark, DOCUMENT_SIZE_SCHEMA, []), MixConfig(rotating_weights)
        ).collect()
        == []
    )
    assert (
        sample_mix(
            create_df(spark, DOCUMENT_SIZE_SCHEMA, []), MixConfig(rotating_weights)
        ).collect()
        == []
    )


def test_job_meets_source_targets(spark, data_dir):
    rows_by_id = collect_by_id(source_mix(spark, data_dir))
    sampled_totals = Counter()
    targets = {}
    for doc in fetch_rows(data_dir, "FROM documents"):
        row = rows_by_id[doc["doc_id"]]
        assert (
            row.size == len(doc["text"].encode().split()) and row.taken <= 3 * row.size
        )
        sampled_totals[doc["source"]] += row.taken
        targets[doc["source"]] = row.target
    weights = rotating_weights(sorted(targets))
    total_size = sum(row.size for row in rows_by_id.values())
    assert targets == pytest.approx(
        {
            name: total_size * weight / sum(weights.values())
            for name, weight in weights.items()
        }
    )
    assert sampled_totals == pytest.approx(targets, rel=0.002)
