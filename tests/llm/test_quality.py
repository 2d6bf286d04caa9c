import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.quality import CoTraining
from orderloom.llm.quality_views import with_feature_views
from orderloom.llm.queries import document_quality
from orderloom.sources.workspace import materialize
from tests.building import create_df
from tests.comparing import fetch_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_junk_text(rng: random.Random) -> str:
    """Generate synthetic low-quality text."""
    return "!! ".join(words(rng, 40)).upper()


def test_co_training_learns_unlabelled_spam_source_from_pseudo_labels(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(900):
        # Only the first 300 documents are labelled, and none of them come from the second spam source.
        spam_doc = {
            "text": generate_junk_text(rng),
            "source": "spam" if doc_id < 300 else "more-spam",
        }
        rows.append(
            spam_doc
            if doc_id % 2
            else {"text": generate_text(rng, 52), "source": "news"}
        )
    label = F.when(F.col("doc_id") < 300, 1 - F.col("doc_id") % 2).cast("int")
    features_df = materialize(
        with_feature_views(create_documents_df(spark, rows)).withColumn("label", label),
        "views",
    )

    def get_unlabelled_spam_metadata_score(model):
        return (
            model.score(features_df)
            .where("source = 'more-spam'")
            .agg(F.avg("metadata_score"))
            .first()[0]
        )

    co_trained_model = CoTraining(
        rounds=2, max_labelled=250, pseudo_labels_per_round=200
    ).fit(features_df)
    assert 300 < co_trained_model.n_pseudo_labels["metadata"] < 500
    assert (
        get_unlabelled_spam_metadata_score(co_trained_model)
        < 0.1
        < 0.3
        < get_unlabelled_spam_metadata_score(CoTraining(rounds=0).fit(features_df))
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [
        (
            generate_junk_text(rng)
            if doc_id % 2
            else generate_text(rng, rng.randint(20, 400))
        )
        for doc_id in range(80)
    ]
    duplicate_rows = [
        {"doc_id": doc_id, "text": texts[0], "n_chars": -1}
        for doc_id in (0, 0, None, None)
    ]
    docs = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 200_000), *duplicate_rows]
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] + [
        (0, 1),
        (1, 1),
        (70, None),
        (None, 1),
        (999, 0),
    ]
    rows = CoTraining(rounds=1).classify(
        add_conflicting_columns(docs, "label", "content", "score"),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    rows = rows.collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_TEXTS) + 5 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.kept == (row.doc_id % 2 == 0) for row in rows if row.doc_id in range(80)
    )
    assert len({row.score for row in rows if row.doc_id is None}) == 1


def test_handles_empty_inputs(spark):
    empty_labels_df = create_df(spark, LABEL_SCHEMA, [])
    trainer = CoTraining(rounds=1)
    assert (
        trainer.classify(create_documents_df(spark, []), empty_labels_df).collect()
        == []
    )
    assert trainer.classify(
        create_documents_df(spark, ["text"]), empty_labels_df
    ).collect() == [(0, 0.5, 0.5, 0.5, True)]


def test_held_out_accuracy_and_calibration(spark, data_dir):
    rows_by_id = collect_by_id(document_quality(spark, data_dir))
    labels = [
        label
        for label in fetch_rows(data_dir, "FROM labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    y_true = np.array([label["quality"] for label in labels])
    scores = np.array([rows_by_id[label["doc_id"]].score for label in labels])
    assert len(rows_by_id) == len(fetch_rows(data_dir, "SELECT doc_id FROM documents"))
    assert np.mean((scores >= 0.5) == y_true) >= max(0.93, y_true.mean() + 0.05)
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.06)
