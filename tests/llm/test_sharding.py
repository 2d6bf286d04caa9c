import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.llm.queries import document_shards
from orderloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.building import create_df, override_conf
from tests.comparing import fetch_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    add_conflicting_columns,
)


def reference_jump_hash(key: int, n_shards: int) -> int:
    next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 16, 17, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    ]
    keys_df = create_df(spark, "key bigint", [(key,) for key in (*keys, None)])
    rows_by_key = collect_by_id(
        keys_df.select(
            "key", *[jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts]
        )
    )
    assert all(
        rows_by_key[key][1:] == tuple(reference_jump_hash(key, n) for n in shard_counts)
        for key in keys
    )
    assert set(rows_by_key[None]) == {None}


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_counts = (
        find_rows_to_reshard(spark.range(20_000), 16, 20, key="id")
        .groupBy("new_shard")
        .count()
        .collect()
    )
    assert dict(moved_counts) == {
        shard: pytest.approx(1000, rel=0.12) for shard in range(16, 20)
    }


def test_edge_case_row_positions_are_independent_of_partitioning(spark):
    duplicate_id_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (1, None)
        for text in ("a", "a", "b", "c" * 2_000_000)
    ]
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, *duplicate_id_rows, *map(str, range(200))]
        ),
        "shard",
        "slot",
    )

    def collect_assignments(docs):
        assignments_df = assign_shards(docs, 3, key="source").selectExpr(
            "shard", "slot", "doc_id", "hash(text)", "extra"
        )
        return sorted(assignments_df.collect())

    rows = collect_assignments(docs)
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 208
        and len({row.shard for row in rows}) == 1
    )
    assert_contiguous_positions(rows)
    with override_conf(spark, "spark.sql.shuffle.partitions", 3):
        assert collect_assignments(docs.repartition(5)) == rows


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    written_rows = write_shards(
        create_documents_df(spark, map(str, range(60))), f"{tmp_path}/shards", 3
    ).collect()
    assert sorted(int(row.text) for row in written_rows) == list(range(60))
    assert {shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert_contiguous_positions(written_rows)


def test_null_text_is_treated_as_empty(spark, tmp_path):
    create_documents_df(spark, [None]).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shards(spark, str(tmp_path)).select(
        "size", "text_crc32"
    ).collect() == [(1, 0)]


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(create_documents_df(spark, []), 0)


def test_job_returns_metadata_for_all_documents_without_python_udfs(
    spark, data_dir, capsys
):
    result_df = document_shards(spark, data_dir)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows_by_id = collect_by_id(result_df)
    docs = fetch_rows(data_dir, "SELECT doc_id, encode(text) AS data FROM documents")
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in rows_by_id.items()
    } == {
        doc["doc_id"]: (len(doc["data"]) + 1, zlib.crc32(doc["data"])) for doc in docs
    }
    assert {row.shard for row in rows_by_id.values()} == set(range(16))
    assert {
        row.grown_shard for row in rows_by_id.values() if row.grown_shard != row.shard
    } == {16}
    assert_contiguous_positions(rows_by_id.values())
