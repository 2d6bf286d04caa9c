import itertools
import random
import re
from fractions import Fraction

import pytest

from orderloom.llm.license_templates import TEMPLATES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.queries import LICENSE_PHRASES_SQL, document_licenses
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def tokens(text: str) -> set:
    return set(itertools.pairwise(re.findall("[a-z0-9]+", text.lower())))


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(1)

    def generate_block() -> str:
        notice = apply_random_edits(rng, rng.choice(TEMPLATES)[1], rng.randint(0, 3))
        return f"{generate_text(rng, rng.randint(0, 5))} {notice} {generate_text(rng, rng.randint(0, 5))}"

    doc_blocks = [[generate_block() for _ in range(3)] for _ in range(150)]
    expected = [
        (doc_id, template_id, float(containment))
        for doc_id, blocks in enumerate(doc_blocks)
        for block, (template_id, (_, template_text)) in itertools.product(
            blocks, enumerate(TEMPLATES)
        )
        if (
            containment := Fraction(
                len(tokens(block) & tokens(template_text)), len(tokens(template_text))
            )
        )
        >= Fraction(threshold)
    ]
    result_df = scan_licenses(
        create_documents_df(spark, map(".\n".join, doc_blocks)),
        threshold=float(threshold),
    )
    notices_df = result_df.selectExpr("doc_id", "inline(notices)")
    assert_same_rows(notices_df.select("doc_id", "template", "containment"), expected)


def test_handles_edge_case_rows(spark):
    labels_by_text = {
        "Permission is hereby granted, free of\r\ncharge, to any person obtaining\na copy of this program": [
            "mit"
        ],
        "All rights.\nReserved seats.\n\nsubmit license, mit licenses, ÉMIT license": [],
        "CC BY-NC 4.0. ALL RIGHTS RESERVED": ["all-rights-reserved", "cc-by-nc"],
        "the mit": [],
        "license to go": [],
        "x " * 700_000
        + "MIT_License.\nApache\n\nLicense mit-license": ["apache", "mit"],
    }
    duplicate_rows = [{"doc_id": None, "text": "General Public License"}] * 2
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*labels_by_text, *EDGE_CASE_TEXTS, *duplicate_rows]
        ),
        "labels",
        "score",
        "n_words",
    )
    rows = (
        scan_licenses(docs.coalesce(1).sortWithinPartitions("doc_id"))
        .drop("text")
        .collect()
    )
    assert [row.labels for row in rows] == [["gpl"]] * 2 + list(
        labels_by_text.values()
    ) + [[]] * len(EDGE_CASE_TEXTS)
    assert [row.score for row in rows[:5]] == [1, 1, 14 / 15, 0, 1]
    assert sorted(rows[7].phrases) == [
        ("apache", 700_002),
        ("mit", 700_000),
        ("mit", 700_004),
    ]
    assert [row.n_words for row in rows[8:]] == [0, 0, 0, 1, 2, 2, 4, 1]


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_documents_df(spark, []), templates=[("mit", "MIT")])


def test_job_matches_sql_and_adds_labels(spark, data_dir):
    result_df = document_licenses(spark, data_dir)
    assert_matches_sql(result_df.drop("labels", "score"), LICENSE_PHRASES_SQL, data_dir)
    rows = result_df.where("labels != ''").collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert {row.labels for row in rows if not row.n_base} == {
        "all-rights-reserved",
        "cc-by-nc",
    }
