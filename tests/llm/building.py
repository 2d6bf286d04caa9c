"""Builders for small test corpora. All texts and vectors created here are synthetic."""

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import tables
from orderloom.operators import joins
from tests.building import create_df, override_conf

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ?!",
    "a\x00b \x00",
    "Žluťoučký KŮŇ 東京 😀\xa0ok",
    "y" * 5000,
)

_SYLLABLES = {
    "aa": "ka lo mi nu pe ra to si",
    "bb": "sch ung ver ein ßt ich äch ge",
    "cc": "eau qué oi ç ment ai le z",
}


def words(rng: random.Random, n: int, lang: str = "aa") -> list[str]:
    syllables = _SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n)]


def generate_text(rng: random.Random, n: int, lang: str = "aa") -> str:
    return " ".join(words(rng, n, lang))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    tokens = text.split()
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(
            max(len(tokens), 1)
        ), rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + n_deleted] = words(rng, n_inserted)
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[str | None | Mapping]
) -> DataFrame:
    """Create a documents DataFrame from texts or partial rows. ``doc_id`` defaults to the zero-based row index."""
    records = [row if isinstance(row, Mapping) else {"text": row} for row in rows]
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": doc_id, **row} for doc_id, row in enumerate(records)],
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with operators' internal column names, plus a non-comparable map column."""
    internal_names = (
        "_computed",
        "_salt",
        "_group",
        "_cell",
        "_start",
        "count",
        "fingerprint",
        "original",
        "row",
        "a.b",
    )
    return df.withColumns(
        {
            **dict.fromkeys((*internal_names, *names), F.lit("clash")),
            "extra": F.expr("map('k', 1)"),
        }
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in ids}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: disable broadcasts and salt keys as if there were thousands of partitions."""
    with (
        override_conf(spark, tables.MAX_BROADCAST_ROWS, -1),
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        patch.object(tables, "_MIN_HOT_ROWS", 10),
        patch.object(joins, "shuffle_partitions", return_value=2000),
    ):
        yield
