from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom.operators.columns import ColumnMismatchError
from orderloom.plans.sql_jobs import TransformLoadJob, parquet_at
from orderloom.sources import sinks
from orderloom.sources.filesystem import Store, is_within, qualified
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.tables import load_table, read_shop_tables
from orderloom.sources.workspace import (
    clear_workspace,
    materialize,
    scratch,
    get_workspace_root,
)
from tests.building import list_parquet_files, create_df, override_conf, write_files
from tests.comparing import assert_same_rows
from tests.failing import Stopped, dying_at_move

SCHEMA = "country string, id int"
OLD = [("CZ", 1), ("SK", 2), ("PL", 3)]
NEW = [("CZ", 4), ("SK", 5)]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table.parquet")


def test_replace_table_moves_old_files_to_history(spark, tmp_path, target):
    sinks.replace_table(create_df(spark, SCHEMA, OLD), target, ["country"])
    sinks.replace_table(create_df(spark, SCHEMA, OLD), f"{target}_old")
    files_before = list_parquet_files(target)
    sibling_files = list_parquet_files(f"{target}_old")
    assert_same_rows(sinks.replace_table(create_df(spark, SCHEMA, NEW), target), NEW)
    assert not files_before & list_parquet_files(
        target
    ) and sibling_files == list_parquet_files(f"{target}_old")
    assert {
        file.name for file in list_parquet_files(tmp_path / sinks.HISTORY_FOLDER)
    } == {file.name for file in files_before}


def test_replace_table_can_overwrite_its_own_source(spark, target):
    stored_df = sinks.replace_table(create_df(spark, SCHEMA, OLD), target)
    assert_same_rows(
        sinks.replace_table(stored_df.where("id > 2"), target), [("PL", 3)]
    )


def test_failed_write_preserves_table_and_cleans_up_staging_files(
    spark, tmp_path, target
):
    stored_df = sinks.replace_table(create_df(spark, SCHEMA, OLD), target)
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(
            stored_df.withColumn("id", F.raise_error("broken").cast("int")), target
        )
    assert_same_rows(spark.read.parquet(target), OLD)
    assert not list((tmp_path / sinks.HISTORY_FOLDER).iterdir())


WRITE_CASES = {
    "replace": ([], sinks.replace_table, NEW),
    "append": ([], sinks.append_rows, OLD + NEW),
    "matching": (
        [],
        lambda df, path: sinks.replace_matching(df.select("country"), df, path),
        [*NEW, ("PL", 3)],
    ),
    "partitions": (
        ["country"],
        lambda df, path: sinks.replace_partitions(
            df, path, ["country"], [["CZ"], ["SK"]]
        ),
        [*NEW, ("PL", 3)],
    ),
}


@pytest.mark.parametrize("kind", WRITE_CASES)
@pytest.mark.parametrize("moves_done", range(4))
def test_write_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, target, kind, moves_done
):
    partition_columns, write, committed_rows = WRITE_CASES[kind]
    schema = sinks.replace_table(
        create_df(spark, SCHEMA, OLD), target, partition_columns
    ).schema
    move_counter = count()
    with pytest.raises(Stopped), dying_at_move(
        lambda *_: next(move_counter) == moves_done
    ):
        write(create_df(spark, SCHEMA, NEW), target)
    paths_after_failure = set(tmp_path.rglob("*"))
    shop_df = read_shop_tables(spark, {"CZ": target})["CZ"]
    for actual in (
        sinks.read_table(spark, target, schema),
        load_table(spark, str(tmp_path), "table"),
        shop_df,
    ):
        assert_same_rows(
            actual.select(*schema.names), committed_rows if moves_done else OLD
        )
    direct_read_job = TransformLoadJob(
        f"SELECT country, id FROM {parquet_at(target)}", ""
    )
    if moves_done:
        with pytest.raises(ValueError, match="unfinished write"):
            direct_read_job.transform(spark)
    assert set(tmp_path.rglob("*")) == paths_after_failure

    sinks.recover_pending_write(spark, target)
    assert_same_rows(
        direct_read_job.transform(spark), committed_rows if moves_done else OLD
    )


def test_write_can_read_from_pending_write_it_recovers(spark, target):
    sinks.replace_table(create_df(spark, SCHEMA, OLD), target)
    with pytest.raises(Stopped), dying_at_move(
        lambda _, destination: destination.endswith(target)
    ):
        sinks.replace_table(create_df(spark, SCHEMA, NEW), target)
    assert_same_rows(
        sinks.replace_table(sinks.read_table(spark, target).where("id = 5"), target),
        NEW[1:],
    )


def test_replace_partitions_clears_listed_partitions_without_new_rows(spark, target):
    sinks.replace_table(
        create_df(spark, SCHEMA, [*OLD, ("a/b:c", 9)]), target, ["country"]
    )
    untouched_files = list_parquet_files(f"{target}/country=SK")
    stored_df = sinks.replace_partitions(
        create_df(spark, SCHEMA, NEW[:1]),
        target,
        ["country"],
        [["CZ"], ["PL"], ["a/b:c"]],
    )
    assert_same_rows(stored_df, [("CZ", 4), ("SK", 2)])
    assert untouched_files == list_parquet_files(f"{target}/country=SK")


def test_append_validates_schema_ignoring_column_order(spark, target):
    sinks.append_rows(create_df(spark, SCHEMA, OLD), target)
    assert_same_rows(
        sinks.append_rows(
            create_df(spark, SCHEMA, NEW).select("id", "country"), target
        ),
        NEW,
    )
    with pytest.raises(
        ColumnMismatchError, match="missing .'id int'., extra .'id string'."
    ):
        sinks.append_rows(
            create_df(spark, "country string, id string", [("CZ", "6")]), target
        )
    assert_same_rows(spark.read.parquet(target), OLD + NEW)


def test_empty_append_adds_no_files(spark, target):
    sinks.append_rows(create_df(spark, SCHEMA, OLD), target)
    files_before = list_parquet_files(target)
    assert sinks.append_rows(create_df(spark, SCHEMA, []), target).isEmpty()
    assert list_parquet_files(target) == files_before


def test_replace_keys_writes_only_deltas_until_compaction(spark, target):
    schema = "country string, key string, n int"
    table = KeyedTable(spark, target, ["country", "key"], compact_after=3)
    other_rows = [(country, f"k{n}", n) for country in ("CZ", "SK") for n in range(20)]
    table.create(
        create_df(
            spark,
            schema,
            [*other_rows, ("CZ", None, 1), ("CZ", None, 2), ("CZ", "gone", 3)],
        )
    )
    files_before = list_parquet_files(target)
    keys_df = create_df(
        spark,
        "country string, key string",
        [("CZ", None), ("CZ", "gone"), ("IT", "new")],
    )
    changes = [("CZ", None, 7), ("IT", "new", 8)]
    assert_same_rows(
        table.replace_keys(keys_df, create_df(spark, schema, changes)),
        other_rows + changes,
    )
    assert_same_rows(sinks.read_table(spark, target), other_rows + changes)
    delta_df = spark.read.schema("n int").parquet(
        *map(str, list_parquet_files(target) - files_before)
    )
    assert files_before <= list_parquet_files(
        target
    ) and delta_df.count() == keys_df.count() + len(changes)

    refreshed_df = table.replace_countries(
        ["CZ"], create_df(spark, schema, [("CZ", "k1", 9)])
    )
    assert_same_rows(refreshed_df, [*other_rows[20:], ("CZ", "k1", 9), changes[1]])

    table.replace_keys(keys_df, create_df(spark, schema, []))
    assert sinks.is_plain_parquet(spark, target)
    assert_same_rows(
        spark.read.parquet(target).select("country", "key", "n"),
        [*other_rows[20:], ("CZ", "k1", 9)],
    )


@pytest.mark.parametrize("moves_done", range(2))
def test_interrupted_upsert_preserves_existing_rows_and_can_be_retried(
    spark, target, moves_done
):
    table = KeyedTable(spark, target, ["country"])
    changes_df = create_df(spark, SCHEMA, NEW)
    move_counter = count()
    table.create(create_df(spark, SCHEMA, OLD))
    with pytest.raises(Stopped), dying_at_move(
        lambda *_: next(move_counter) == moves_done
    ):
        table.replace_keys(changes_df, changes_df)
    assert_same_rows(table.read(changes_df.schema), OLD)
    assert_same_rows(table.replace_keys(changes_df, changes_df), [*NEW, ("PL", 3)])


def test_intermediate_results_are_written_to_shared_workspace(spark):
    root = qualified(spark, get_workspace_root(spark))
    materialized_file = materialize(spark.range(3), "numbers").inputFiles()[0]
    with scratch(spark) as materialize_temp:
        temp_file = materialize_temp(spark.range(3)).inputFiles()[0]
    assert all(
        is_within(qualified(spark, file), root)
        for file in (materialized_file, temp_file)
    )
    assert Store(spark, root).exists(materialized_file) and not Store(
        spark, root
    ).exists(temp_file)


def test_clear_workspace_preserves_other_runs(spark, tmp_path):
    with override_conf(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False
    ):
        with override_conf(
            spark,
            "spark.checkpoint.dir",
            write_files(tmp_path, {"orderloom-other/kept": ""}),
        ):
            materialize(spark.range(3), "numbers")
            assert len(list(tmp_path.iterdir())) == 2
            clear_workspace(spark)
    assert [folder.name for folder in tmp_path.iterdir()] == ["orderloom-other"]


def test_workspace_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(cluster_session)
