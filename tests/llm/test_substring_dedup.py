import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import substring_dedup
from orderloom.llm.chaining import (
    GAP_COST,
    build_collinear_chains,
    edit_distance,
    merge_anchors,
)
from orderloom.llm.queries import documents_without_repeats
from orderloom.llm.seeds import SeedSelector, occurrences
from orderloom.llm.substring_dedup import SubstringDedup
from orderloom.llm.tables import join_counted, stages
from tests.comparing import fetch_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    as_if_large,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)

RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 150), st.integers(0, 150), st.integers(1, 20)),
    min_size=1,
    max_size=25,
)
WORDS_STRATEGY = st.lists(st.integers(0, 2), max_size=12)


def reference_edit_distance(left: list, right: list) -> int:
    steps = np.arange(len(right) + 1)
    right = np.array(right, object)
    row = steps
    for done, word in enumerate(left, start=1):
        row = np.append(done, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - steps) + steps
    return row[-1]


def assert_sound_and_complete(found: dict, texts: dict[int, str], min_words: int):
    """Every run that an earlier text has is gone, every passage is a real one, and nothing else is gone."""
    words = {doc_id: text.lower().split() for doc_id, text in sorted(texts.items())}
    seen = set()
    assert set(found) == set(texts)
    for doc_id, own in words.items():
        runs, gone = [
            tuple(own[start : start + min_words])
            for start in range(len(own) - min_words + 1)
        ], set()
        for start, end, source_id, source_start, source_end, n_edits in found[
            doc_id
        ].passages:
            copy = own[start:end]
            source = words[source_id][source_start:source_end]
            assert (
                source_id < doc_id
                and len(copy) == end - start >= min_words
                and n_edits <= 0.2 * len(copy)
            )
            assert copy == source or reference_edit_distance(copy, source) <= n_edits
            gone.update(range(start, end))
        cut_runs = {
            run
            for start, run in enumerate(runs)
            if gone.issuperset(range(start, start + min_words))
        }
        assert seen.intersection(runs) <= cut_runs
        gone.update(
            start + n
            for start, run in enumerate(runs)
            if run in cut_runs
            for n in range(min_words)
        )
        assert found[doc_id].text.split() == [
            word for at, word in enumerate(texts[doc_id].split()) if at not in gone
        ]
        assert found[doc_id].n_removed_words == len(gone) and (
            gone or found[doc_id].text == texts[doc_id]
        )
        seen.update(runs)


@settings(deadline=None, database=None, max_examples=300)
@given(RUNS_STRATEGY)
def test_first_chain_is_the_best_and_every_run_is_used_once(runs):
    def gap(a, b):
        skipped = (b[0] - a[0] - a[2], b[1] - a[1] - a[2])
        return GAP_COST * sum(skipped) if min(skipped) >= 0 else np.inf

    best = {}
    for run in sorted(runs):
        best[run] = run[2] + max(
            [0, *(score - gap(earlier, run) for earlier, score in best.items())]
        )
    chains = build_collinear_chains(runs)
    scores = [
        sum(run[2] for run in chain)
        - sum(itertools.starmap(gap, itertools.pairwise(chain)))
        for chain in chains
    ]
    assert scores[0] == max(best.values()) and min(scores) > -np.inf
    assert sorted(itertools.chain(*chains)) == sorted(runs)


@settings(deadline=None, database=None, max_examples=300)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_edit_distance(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, most=5) == (distance if distance <= 5 else None)


def test_anchors_merge_along_their_diagonal():
    anchors = np.array(
        [(20, 25, 8), (0, 5, 8), (8, 13, 8), (2, 7, 3), (4, 0, 8)], np.int32
    )
    assert merge_anchors(*anchors.T) == [(4, 0, 8), (0, 5, 16), (20, 25, 8)]


def test_mosaics_of_common_scraps_hide_no_repeat(spark):
    draw = random.Random(1)
    scraps = [generate_text(draw, draw.randint(2, 14)) for _ in range(14)] + [
        "la " * 9,
        "la " * 30,
        "di da " * 12,
    ]
    texts = [" ".join(draw.choices(scraps, k=draw.randint(1, 7))) for _ in range(200)]
    texts = [apply_random_edits(draw, text, draw.randint(0, 2)) for text in texts]
    with as_if_large(spark):
        found = collect_by_id(
            SubstringDedup(min_words=16, seed_words=3, window=4).remove(
                create_documents_df(spark, texts)
            )
        )
    assert_sound_and_complete(found, dict(enumerate(texts)), 16)


def test_edited_passages_and_odd_rows(spark):
    draw = random.Random(2)
    passage = [f"p{n}" for n in range(120)]
    own = generate_text(draw, 60)
    long_text = generate_text(draw, 200_000)
    fuzzy = [
        *passage[:25],
        "swapped",
        *passage[26:55],
        "new",
        "words",
        *passage[55:80],
        *passage[83:],
    ]
    kept = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(passage),
        f"{own} {own}",
        "only " + " ".join(passage[:49]),
        long_text,
    ]
    cut = {
        "Before\t" + " ".join(fuzzy) + "\n after.": "Before\tafter.",
        " é\n" + "\n".join(passage[10:60]).upper(): " é\n",
        " ".join([*passage, "between", *passage]): "between ",
        "The end only:"
        + long_text[long_text.index(" ", 1_000_000) :]: "The end only: ",
        long_text: "",
    }
    repeated = [
        {"doc_id": doc_id, "text": " ".join(passage)} for doc_id in (16, None, None)
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*kept, *cut, *repeated]),
        "passages",
        "n_removed_words",
        "_rest",
        "start",
    )
    rows = SubstringDedup().remove(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [" ".join(passage)] * 2 + kept + list(
        cut.values()
    )
    assert rows[2 + len(kept)].passages == [(1, 120, 16, 0, 120, 6)] and rows[
        0
    ].extra == {"k": 1}


def mutate_words_at(passage: list[str], places) -> list[str]:
    return [f"{word}x" if at in places else word for at, word in enumerate(passage)]


def generate_edited_pairs(n_pairs: int) -> list[tuple[list[str], list[str]]]:
    """Made-up passages of 50 to 100 words and their sources, with 2 to 20% edits between equal ends."""
    draw, pairs = random.Random(3), []
    for number in range(n_pairs):
        copy = [f"p{number}w{n}" for n in range(draw.randint(50, 100))]
        source = list(copy)
        n_edits = len(copy) * (number % 10 + 1) // 50
        for at in sorted(draw.sample(range(1, len(copy) - 1), n_edits), reverse=True):
            source[at : at + 1] = draw.choice(
                [[f"{copy[at]}x"], [f"{copy[at]}x", copy[at]], []]
            )
        pairs.append((source, copy))
    return pairs


def find_missed_duplicates(
    spark, pairs: list[tuple[list[str], list[str]]]
) -> list[int]:
    """The pairs whose copy stays, although the full edit table shows it to be a passage."""
    assert all(
        reference_edit_distance(copy, source) <= 0.2 * len(copy)
        for source, copy in pairs
    )
    texts = [" ".join(text) for pair in pairs for text in pair]
    found = collect_by_id(SubstringDedup().remove(create_documents_df(spark, texts)))
    assert_sound_and_complete(found, dict(enumerate(texts)), 50)
    return [
        number
        for number in range(len(pairs))
        if found[2 * number + 1].n_removed_words < 50
    ]


def test_passages_are_found_up_to_the_full_edit_share(spark):
    pairs = generate_edited_pairs(500)
    for step in (5, 8, 10):
        source = [f"s{step}w{n}" for n in range(64)]
        pairs.append((source, mutate_words_at(source, range(step - 1, 63, step))))
    assert len(find_missed_duplicates(spark, pairs)) == 0


def test_passages_whose_seeds_lie_in_one_short_run(spark):
    sources = [[f"p{number}w{n}" for n in range(50)] for number in range(3)]
    places = [range(10, 50, 4), range(3, 40, 4), [3, 7, 11, 15, 38, 42, 46]]
    assert (
        find_missed_duplicates(
            spark,
            [
                (source, mutate_words_at(source, at))
                for source, at in zip(sources, places)
            ],
        )
        == []
    )


def test_scraps_in_earlier_documents_hide_no_edited_passage(spark):
    passage, other = ([f"{letter}{n}" for n in range(80)] for letter in "pq")
    halves = [
        passage[:45] + ["a"] * 10,
        ["b"] * 10 + passage[35:],
        passage,
        mutate_words_at(passage, [40]),
    ]
    # The first of these has every seed of the passage, but in scraps that are out of order.
    shuffled = [
        other[50:] + other[25:55] + other[:30],
        other,
        mutate_words_at(other, [40]),
    ]
    twice = [*mutate_words_at(other, [30]), *["c"] * 20, *mutate_words_at(other, [45])]
    texts = [" ".join(text) for text in [*halves, *shuffled, twice]]
    found = collect_by_id(SubstringDedup().remove(create_documents_df(spark, texts)))
    assert [found[doc_id].n_removed_words for doc_id in range(8)] == [
        0,
        0,
        0,
        80,
        0,
        0,
        80,
        160,
    ]
    assert found[3].passages == [(0, 80, 2, 0, 80, 1)] and found[6].passages == [
        (0, 80, 5, 0, 80, 1)
    ]


def test_common_lines_pair_no_crowd_and_hide_no_passage(spark):
    header, footer = ([f"{letter}{n}" for n in range(12)] for letter in "hf")
    pages = [
        [*header, *(f"d{number}w{n}" for n in range(36)), *footer]
        for number in range(150)
    ]
    # No seed is left between header and footer, so only the key that all pages have leads to the source.
    copies = [
        mutate_words_at(pages[number], range(12, 48, 4)) for number in (1, 77, 149)
    ]
    texts = [" ".join(text) for text in pages + copies]
    n_pairs = []
    aligned = SubstringDedup._aligned

    def counted(self, pairs, *others):
        n_pairs.append(pairs.count())
        return aligned(self, pairs, *others)

    small_tiles = patch.dict(
        vars(substring_dedup), _TILE_WORDS=8000, _TILE_SOURCE_WORDS=5000
    )
    with small_tiles, patch.object(SubstringDedup, "_aligned", counted):
        found = SubstringDedup().passages(create_documents_df(spark, texts)).collect()
    assert sorted(found) == [
        (150, 0, 60, 1, 0, 60, 9),
        (151, 0, 60, 77, 0, 60, 9),
        (152, 0, 60, 149, 0, 60, 9),
    ]
    assert sum(n_pairs) < 2 * len(texts)


def test_rows_of_seeds_do_not_multiply_with_the_parts(spark):
    texts = [
        (doc_id, random.Random(doc_id).randbytes(4 * 1003)) for doc_id in range(200)
    ]
    words = spark.createDataFrame(texts, "doc_id bigint, words binary").repartition(4)
    with patch.object(substring_dedup, "_FAN_OUT", 32):
        rows = (
            substring_dedup._shuffle_seeds(words, SeedSelector(4, 1), range(1000))
            .toArrow()
            .sort_by("part")
        )
    assert rows["part"].to_pylist() == list(range(1000))
    assert all(
        (occurrences(rows.slice(part, 1))[0].view(np.uint64) % 1000 == part).all()
        for part in range(1000)
    )
    places = sorted(zip(*occurrences(rows)[1:]))
    assert places == list(itertools.product(range(200), range(1000)))


def test_seeds_dealt_in_several_shuffles_give_the_same_passages(spark):
    docs = create_documents_df(
        spark, [" ".join(text) for pair in generate_edited_pairs(20) for text in pair]
    )
    expected = sorted(SubstringDedup().passages(docs).collect())
    with patch.dict(vars(substring_dedup), _PART_SEEDS=100, _FAN_OUT=4):
        assert (
            sorted(SubstringDedup().passages(docs).collect()) == expected
            and len(expected) >= 20
        )


def test_words_are_joined_where_they_are_stored(spark):
    shuffles = []
    aligned = SubstringDedup._aligned
    tables = spark.catalog.listTables()

    def watched(self, pairs, words, store):
        joined = (
            spark.range(9)
            .withColumnRenamed("id", "doc_id")
            .repartition(2)
            .join(words, "doc_id")
        )
        shuffles.append(
            joined._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )
        return aligned(self, pairs, words, store)

    text = generate_text(random.Random(5), 60)
    with as_if_large(spark), patch.object(SubstringDedup, "_aligned", watched):
        found = (
            SubstringDedup()
            .passages(create_documents_df(spark, [f"{text} end{n}" for n in range(30)]))
            .collect()
        )
    assert sorted(found) == [(doc_id, 0, 60, 0, 0, 60, 0) for doc_id in range(1, 30)]
    assert shuffles == [1, 1] and spark.catalog.listTables() == tables


def test_only_hot_keys_are_joined_to_find_their_first_holder(spark):
    holders = {1: [5], 2: [5, 5], 3: [7, 4, 4], 4: [6] * 8, 5: [9, 8, 3, 3, 7, 6, 5]}
    rows = [
        (doc_id, key, 20 * n, 20 * n + 10)
        for key, ids in holders.items()
        for n, doc_id in enumerate(ids)
    ]
    stretches = spark.createDataFrame(rows, substring_dedup.SPANS_SCHEMA)
    watched = patch.object(substring_dedup, "join_counted", wraps=join_counted)
    with as_if_large(spark), patch.object(
        substring_dedup, "_MAX_GATHERED", 5
    ), watched as join, stages(spark) as store:
        found = substring_dedup._with_first_document(stretches, store).collect()
        assert {row.key for row in join.call_args.args[0].collect()} == {4, 5}
    firsts = {3: (4, 3, [(20, 30), (40, 50)]), 5: (3, 7, [(40, 50), (60, 70)])}
    found = [
        (
            row.doc_id,
            row.key,
            row.start,
            row.end,
            row.first_id,
            row.n,
            sorted(row.firsts),
        )
        for row in found
    ]
    assert sorted(found) == sorted(
        (*row, *firsts[row[1]]) for row in rows if row[1] in firsts
    )


def test_empty_table_and_bad_settings(spark):
    assert SubstringDedup().passages(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two windows"):
        SubstringDedup(min_words=20)


def test_job_agrees_with_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in fetch_rows(data_dir, "FROM documents")
    }
    assert_sound_and_complete(
        collect_by_id(documents_without_repeats(spark, data_dir)), texts, 50
    )
