import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import language_id
from orderloom.llm.language_id import (
    GramCostTable,
    identify_languages,
    text_key,
    train_language_models,
)
from orderloom.llm.queries import document_languages
from tests.building import create_df
from tests.comparing import fetch_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    as_if_large,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

MODEL_ORDER = 3
RNG = random.Random(1)
TRAINING_DOCS = [
    {"text": generate_text(RNG, 60, lang), "lang": lang}
    for lang in ("aa", "bb", "cc") * 8
]
TRAINING_DOCS += [
    TRAINING_DOCS[0],
    {"text": "k", "lang": "aa"},
    {"text": "", "lang": "bb"},
]


@pytest.fixture(scope="module")
def models(spark):
    invalid_docs = [{"text": None, "lang": "zz"}, {"text": "no label", "lang": None}]
    return train_language_models(
        add_conflicting_columns(
            create_documents_df(spark, TRAINING_DOCS + invalid_docs), "gram", "n"
        ),
        MODEL_ORDER,
    )


def reference_code_length(training_texts: list[str], text: str) -> float:
    """Compute the code length of `text` in bits using byte-level PPM with escape method C and exclusion."""

    def iter_contexts(text):
        data = b"\xff" * MODEL_ORDER + text.encode()
        for end in range(MODEL_ORDER, len(data)):
            yield [
                data[start:end] for start in range(end - MODEL_ORDER, end + 1)
            ], data[end]

    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step
        for training_text in training_texts
        for step in iter_contexts(training_text)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in (
            counts[context] for context in contexts if context in counts
        ):
            total_count = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total_count)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    "sizes", [{}, {"broadcast_prices": 300, "part_grams": 200}, {"broadcast_prices": 0}]
)
def test_code_lengths_match_reference_ppm(spark, models, sizes):
    texts = [
        generate_text(random.Random(2), 30, "bb"),
        *EDGE_CASE_TEXTS,
        "kalo ment schung",
    ]
    training_by_lang = {
        lang: [row["text"] for row in TRAINING_DOCS if row["lang"] == lang]
        for lang in ("aa", "bb", "cc")
    }
    expected = [
        [
            reference_code_length(training_texts, text or "")
            for training_texts in training_by_lang.values()
        ]
        for text in texts
    ]
    docs = create_documents_df(spark, texts).withColumn("text_key", text_key())
    actual = (
        docs.join(replace(models, **sizes).code_lengths(docs), "text_key")
        .orderBy("doc_id")
        .collect()
    )
    assert models.languages == list(training_by_lang)
    np.testing.assert_allclose([row.bits for row in actual], expected, rtol=1e-9)


@pytest.mark.parametrize("task_grams", [1, 2500])
def test_counts_are_independent_of_per_task_ngram_limit(
    spark, models, monkeypatch, task_grams
):
    monkeypatch.setattr(language_id, "_TASK_GRAMS", task_grams)
    monkeypatch.setattr(language_id, "_WINDOW_BYTES", 100)
    counts_df = train_language_models(
        create_documents_df(spark, TRAINING_DOCS).coalesce(1), MODEL_ORDER
    ).counts
    assert sorted(counts_df.collect()) == sorted(models.counts.collect())


@pytest.mark.parametrize("window_bytes", [7, 1 << 20])
def test_cost_table_sums_known_costs_and_returns_unmatched_ngrams(
    monkeypatch, window_bytes
):
    monkeypatch.setattr(language_id, "_WINDOW_BYTES", window_bytes)
    texts = [
        generate_text(random.Random(2), 30, "bb"),
        *EDGE_CASE_TEXTS,
        "kalo ment schung",
    ]
    padded = [b"\xff" * MODEL_ORDER + (text or "").encode() for text in texts]
    grams = [
        [
            int.from_bytes(b"\1" + data[i : i + MODEL_ORDER + 1])
            for i in range(len(data) - MODEL_ORDER)
        ]
        for data in padded
    ]
    odd_grams = np.unique(
        [gram for doc_grams in grams for gram in doc_grams if gram % 2]
    )
    totals, unmatched = GramCostTable(MODEL_ORDER, odd_grams, odd_grams[None]).add_up(
        pa.array(texts)
    )
    assert totals.tolist() == [
        [sum(gram for gram in doc_grams if gram % 2)] for doc_grams in grams
    ]
    assert unmatched.to_pylist() == [
        [gram for gram in doc_grams if not gram % 2] for doc_grams in grams
    ]


def test_probabilities_sum_to_one_with_partitioned_context_trees(spark, models):
    contexts = [
        int.from_bytes(b"\1" + context)
        for context in (b" ka", b"sch", b"\xff\xff\xff", b"???")
    ]
    rows = [(context << 8 | byte, 1) for context in contexts for byte in range(256)]
    grams_df = create_df(spark, "gram bigint, n bigint", rows)
    costs = [
        row.prices
        for row in sorted(replace(models, part_grams=100).prices(grams_df).collect())
    ]
    probabilities = np.exp2(-np.array(costs) * language_id._COST_UNIT).reshape(
        len(contexts), 256, -1
    )
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_results_are_independent_of_broadcast_limit(spark, models):
    rng = random.Random(4)
    docs = create_documents_df(
        spark,
        [generate_text(rng, 3, lang) for lang in ("aa", "bb", "cc") * 10]
        + ["kalo ment"] * 30,
    )
    expected = collect_by_id(identify_languages(docs, models))
    with as_if_large(spark):
        assert (
            collect_by_id(
                identify_languages(
                    docs, replace(models, broadcast_prices=90, part_grams=300)
                )
            )
            == expected
        )


def test_handles_edge_case_rows(spark, models):
    rng = random.Random(3)
    long_text = (
        generate_text(rng, 50_000, "aa") + " " + generate_text(rng, 150_000, "cc")
    )
    duplicate_row = {"doc_id": None, "text": generate_text(rng, 20, "bb"), "lang": "aa"}
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, long_text, duplicate_row, duplicate_row]
        ),
        "score",
        "lang_pred",
    )
    rows = identify_languages(docs, models).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 and row.extra == {"k": 1} for row in rows
    )
    assert {row.doc_id: row.score for row in rows if row.lang_pred == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        4: 0,
    }
    assert (rows_by_id[len(EDGE_CASE_TEXTS)].lang_pred, rows_by_id[None].lang_pred) == (
        "cc",
        "bb",
    )
    assert (
        rows_by_id[0].bits_per_byte is None
        and rows_by_id[None].bits_per_byte < 3 < rows_by_id[6].bits_per_byte
    )


def test_breaks_ties_by_language_order(spark):
    docs = create_documents_df(
        spark, [{"text": "same", "lang": lang} for lang in ("yy", "xx")]
    )
    actual = (
        identify_languages(docs, train_language_models(docs))
        .select("lang_pred", "score")
        .collect()
    )
    assert actual == [("xx", 0.5)] * 2


def test_handles_empty_inputs(spark, models):
    empty_df = create_documents_df(spark, [])
    assert identify_languages(empty_df, models).collect() == []
    assert (
        identify_languages(
            create_documents_df(spark, ["word"]), train_language_models(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    rows_by_id = collect_by_id(document_languages(spark, data_dir))
    docs = fetch_rows(data_dir, "SELECT doc_id, lang FROM documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(rows_by_id) == len(docs) and {doc["doc_id"] for doc in held_out} == {
        i for i in rows_by_id if rows_by_id[i].held_out
    }
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.97
    )
