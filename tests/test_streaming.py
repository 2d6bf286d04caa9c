"""Streaming tests that restart each query between input batches and force it to replay an already written batch."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom.plans.master_data import master_rows
from orderloom.session import MAX_WHOLE_FILE_BYTES_KEY
from orderloom.streaming import item_rows, versions
from orderloom.streaming.landing import start_file_ingest
from orderloom.streaming.runner import StreamSettings
from orderloom.streaming.spells import start_delivery_sessions
from orderloom.streaming.tables import (
    BatchTable,
    UpsertTable,
    stream_order_lines,
    create_file_stream_reader,
)
from tests import brute_force
from tests.building import (
    BLOB_SCHEMA,
    at,
    create_df,
    lines,
    records,
    override_conf,
    shops,
    write_files,
)
from tests.comparing import assert_same_rows
from tests.failing import Stopped

SMALL_SHUFFLE_CONF = {"spark.sql.shuffle.partitions": "2"}


class FailAfterWrite(StreamSettings):
    """Fails the query after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, stream_df, output_mode, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        return super().start(stream_df, output_mode, write_then_fail)


def run_with_restart(start_query, checkpoint):
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query(
            FailAfterWrite(checkpoint, conf=SMALL_SHUFFLE_CONF)
        ).awaitTermination()
    start_query(StreamSettings(checkpoint, conf=SMALL_SHUFFLE_CONF)).awaitTermination()


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def feed(spark, tmp_path):
    """Stream each DataFrame through ``start_query(stream_df, settings)``, failing and replaying the second batch."""

    def run_batches(start_query, *batches):
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        for batch_index, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.parquet(f"{input_dir}/{batch_index}")
            stream_df = create_file_stream_reader(spark, batch_df.schema).parquet(
                input_dir
            )
            if batch_index == 1:
                run_with_restart(
                    lambda settings, stream_df=stream_df: start_query(
                        stream_df, settings
                    ),
                    checkpoint,
                )
            else:
                start_query(
                    stream_df, StreamSettings(checkpoint, conf=SMALL_SHUFFLE_CONF)
                ).awaitTermination()

    return run_batches


def test_ingests_files_exactly_once_regardless_of_age_size_or_schema(
    spark, tmp_path, target
):
    first = {
        "a/new (1).csv": "increment_id~status\n1~new\n1~new\n",
        "empty.csv": "",
        "_b.csv": "increment_id\n3",
    }
    second = {
        "old.csv": "STATUS~wrap\npaid~yes",
        "large.csv": 'increment_id~customer_note\n2~"' + "x\n" * 50 + '"\n',
    }
    landing = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    table = BatchTable(spark, target)
    start_file_ingest(
        write_files(landing, first), table, StreamSettings(checkpoint)
    ).awaitTermination()
    write_files(landing, second)
    os.utime(landing / "old.csv", (1, 1))
    with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, 100):
        run_with_restart(
            lambda settings: start_file_ingest(str(landing), table, settings),
            checkpoint,
        )
    hidden = {".c.csv": "increment_id\n4", "_late/d.csv": "increment_id\n5"}
    for _ in range(2):
        start_file_ingest(
            write_files(landing, hidden), table, StreamSettings(checkpoint)
        ).awaitTermination()
    assert len(table.batches()) == 3
    files = [
        {"path": path, "content": content}
        for path, content in (first | second | hidden).items()
    ]
    assert_same_rows(
        table.read().drop("other_columns"), brute_force.read_exports(files)
    )
    assert_same_rows(
        table.read().selectExpr("inline(other_columns)"), [("wrap", "yes")]
    )


def test_restart_ingests_files_added_during_downtime(spark, tmp_path, target):
    landing = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    table = BatchTable(spark, target)
    write_files(landing, {"a": "status\n1"})
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_file_ingest(
            str(landing), table, FailAfterWrite(checkpoint)
        ).awaitTermination()
    start_file_ingest(
        write_files(landing, {"b": "status\n2"}), table, StreamSettings(checkpoint)
    ).awaitTermination()
    assert_same_rows(table.read().select("filenm", "status"), [("a", "1"), ("b", "2")])


def test_order_headers_match_batch_result(spark, feed, target):
    first = [{"total_paid": 10.0}, {"coupon_code": "Default Stock 1"}]
    second = [
        {"total_paid": 10.0},
        {"coupon_code": "Default Stock 2"},
        {"coupon_code": "null"},
    ]
    third = [{"total_paid": 40.0}, {"created_at": at("2022-01-10 00:00:00.000001")}]
    batches = [lines(spark, *rows) for rows in (first, second, third)]
    feed(
        lambda stream_df, settings: item_rows.start_order_headers(
            stream_df, target, settings
        ),
        *batches,
    )
    expected = master_rows(lines(spark, *first, *second, *third)).drop(
        "n_previous_orders"
    )
    assert_same_rows(
        item_rows.header_table(spark, target).read().drop("header_id"), expected
    )


def test_late_rows_update_earlier_daily_counts(spark, feed, target):
    feed(
        lambda stream_df, settings: item_rows.start_daily_orders(
            stream_df, target, settings
        ),
        lines(spark, {}, {"increment_id": "9", "created_at": at("2023-01-01")}),
        lines(spark, {}, {"increment_id": "2"}, {"created_at": None}),
        lines(spark, {"increment_id": "2"}),
    )
    actual = (
        item_rows.daily_table(spark, target).read().select("day", "n_orders", "n_rows")
    )
    assert_same_rows(
        actual, [(at("2022-01-10").date(), 2, 4), (at("2023-01-01").date(), 1, 1)]
    )


def test_customer_totals_use_max_payment_per_order(spark, feed, target):
    feed(
        lambda stream_df, settings: item_rows.start_customer_totals(
            stream_df, target, settings
        ),
        lines(
            spark,
            {"total_paid": 5.0},
            {"increment_id": "2", "created_at": None},
            {"customer_email": ""},
        ),
        lines(spark, {"total_paid": 8.0}, {"customer_email": "b", "created_at": None}),
        lines(
            spark,
            {"total_paid": 6.0},
            {"increment_id": "2", "total_paid": -1.0, "created_at": at("2021-01-01")},
        ),
    )
    expected = [
        ("CZ", "ann@mail.example", 2, at("2021-01-01"), at("2022-01-10"), 7.0),
        ("CZ", "b", 1, None, None, 0.0),
    ]
    assert_same_rows(item_rows.customer_table(spark, target).read(), expected)


def test_older_version_does_not_overwrite_newer_version(spark, feed, target):
    feed(
        lambda stream_df, settings: versions.start_current_orders(
            stream_df, target, settings
        ),
        records(spark, {"status": "paid", "total_paid": "9"}),
        records(
            spark,
            {"status": "zzz", "updated_at": "2020-01-01 00:00:00"},
            {"updated_at": ""},
        ),
        records(spark, {"status": "paid", "total_paid": "10"}),
    )
    expected = [("CZ", "1", at("2023-01-11"), None, "paid", 10.0, 3)]
    assert_same_rows(versions.current_order_table(spark, target).read(), expected)


def test_quarantines_invalid_records_exactly_once(spark, feed, target):
    table = BatchTable(spark, target)
    feed(
        lambda stream_df, settings: versions.start_quarantine(
            stream_df, table, settings
        ),
        records(spark, {}, {"increment_id": None}),
        records(spark, {"increment_id": "2", "updated_at": None}),
    )
    assert_same_rows(table.read().select("increment_id"), [(None,), ("2",)])


def test_drops_duplicate_and_already_loaded_versions(spark, feed, target):
    table = BatchTable(spark, target)
    loaded_df = lines(spark, {"updated_at": at("2023-01-11")})
    feed(
        lambda stream_df, settings: versions.start_new_versions(
            stream_df, loaded_df, table, settings
        ),
        records(spark, {}, {"status": "a"}, {"status": "a"}),
        records(spark, {"status": "a"}, {"country": "SK"}),
        records(spark, {"country": "SK"}, {"status": ""}),
    )
    assert_same_rows(
        table.read().select("country", "status"),
        [("CZ", "a"), ("SK", None), ("CZ", "")],
    )


def test_late_file_merges_two_sessions(spark, feed, target):
    def create_blobs_df(*timestamps):
        return create_df(
            spark, BLOB_SCHEMA, [(f"raw/cz/{ts}", at(ts), 10) for ts in timestamps]
        )

    feed(
        lambda stream_df, settings: start_delivery_sessions(
            stream_df, shops(spark, {}), target, settings
        ),
        create_blobs_df(
            "2023-01-01 12:00:00", "2023-01-03 12:00:00", "2023-01-04 12:00:01"
        ),
        create_blobs_df("2023-01-02 12:00:00"),
    )
    after_gap = at("2023-01-04 12:00:01")
    expected = [
        ("CZ", at("2023-01-01 12:00:00"), at("2023-01-03 12:00:00"), 3, 30),
        ("CZ", after_gap, after_gap, 1, 10),
    ]
    assert_same_rows(spark.read.parquet(target), expected)


def test_compaction_retains_latest_rows_and_batches_needed_for_replay(spark, target):
    table = UpsertTable(spark, target, ["key"], compact_after=2)
    for batch_id in (0, 1, 2, 2):
        batch_df = create_df(
            spark, "key string, n int", [(None, batch_id), (f"k{batch_id}", batch_id)]
        )
        table.write(batch_df, batch_id)
    assert table.batches() == [1, 2]
    assert_same_rows(table.read(), [(None, 2), ("k0", 0), ("k1", 1), ("k2", 2)])


def test_compaction_does_not_double_count_updates(spark, target):
    table = UpsertTable(spark, target, ["key"], compact_after=2, merge={"n": F.sum})
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            create_df(spark, "key string, n bigint", [(None, 10**batch_id)]), batch_id
        )
    assert_same_rows(table.read(), [(None, 1111)])


def test_stream_restores_session_conf_and_rejects_table_from_another_checkpoint(
    spark, tmp_path, target
):
    lines(spark, {}).drop("country").write.parquet(str(tmp_path / "sk"))
    stream_df = stream_order_lines(spark, {"SK": str(tmp_path / "sk")})
    item_rows.start_daily_orders(
        stream_df,
        target,
        StreamSettings(str(tmp_path / "one"), conf=SMALL_SHUFFLE_CONF),
    ).awaitTermination()
    assert item_rows.daily_table(spark, target).read().first().country == "SK"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with pytest.raises(ValueError, match="whose progress is not in"):
        item_rows.start_daily_orders(
            stream_df, target, StreamSettings(str(tmp_path / "other"))
        )
