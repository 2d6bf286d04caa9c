"""Tests for jobs that modify stored tables. The invalid records are synthetic."""

import random
from datetime import timedelta

import pytest

from orderloom.operators.columns import ColumnMismatchError
from orderloom.plans import current_orders, order_lines, reload
from orderloom.plans.status_history import build_status_periods
from orderloom.plans.validation import validate_records
from orderloom.schema import ORDER_LINE_TYPES
from orderloom.session import MIN_HEAVY_ROWS_KEY
from orderloom.settings import STORE_URL
from orderloom.sources.tables import ORDER_LINES_SQL
from tests import brute_force
from tests.building import (
    at,
    list_parquet_files,
    lines,
    records,
    override_conf,
    create_export_files_df,
)
from tests.comparing import assert_same_rows, fetch_rows
from tests.failing import Stopped, dying_at_move


def test_invalid_records_are_quarantined_with_raw_values(spark, tmp_path):
    records_df = records(
        spark,
        {"total_paid": "1.5", "updated_at": ""},
        {"total_paid": "1,5", "increment_id": ""},
    )
    validated_df = validate_records(records_df, str(tmp_path / "out")).select(
        "total_paid", "faulty_columns", "is_valid"
    )
    assert_same_rows(
        validated_df, [(1.5, [], True), (None, ["increment_id", "total_paid"], False)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/valid")).select("total_paid"), [(1.5,)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select("total_paid"),
        [("1,5",)],
    )


def test_load_order_lines_matches_brute_force(spark, rough_dir):
    item_field_types = {
        "item_id": (int,),
        "sku": (str,),
        "qty_ordered": (int, float),
        "row_total": (int, float),
    }
    pending_query = f"FROM raw_orders ANTI JOIN ({ORDER_LINES_SQL}) USING (country, filenm) WHERE increment_id <> ''"
    expected = []
    for record in fetch_rows(rough_dir, pending_query):
        header = {
            name: brute_force.parse_value(record.get(name), data_type)
            for name, data_type in ORDER_LINE_TYPES.items()
        }
        items = brute_force.load_json(
            brute_force.normalize_json_text("items", record["items"])
        )
        for item in items if isinstance(items, list) and items else [{}]:
            values = {
                name: types[-1](item[name])
                for name, types in item_field_types.items()
                if type(item.get(name)) in types
            }
            expected.append((record["country"], *(header | values).values()))
    assert_same_rows(order_lines.load_order_lines(spark, rough_dir), expected)


def test_load_recovers_from_crash_and_appends_each_file_once(spark, tmp_path):
    tables = {country: str(tmp_path / country) for country in ("CZ", "SK")}
    quarantine = str(tmp_path / "bad")
    for path in tables.values():
        lines(spark, {}).drop("country").write.parquet(path)
    staged_df = records(
        spark,
        {"increment_id": "2", "items": "[{'item_id': 1}, {'item_id': '2'}]"},
        {"increment_id": "3", "country": "SK"},
        {"increment_id": "4", "filenm": "first.csv"},
        {"increment_id": "5", "country": "XX"},
        {"increment_id": ""},
    )
    with pytest.raises(Stopped), dying_at_move(
        lambda _, destination: f"{tables['SK']}/" in destination
    ):
        order_lines.load_records(staged_df, tables, quarantine)
    order_lines.load_records(staged_df, tables, quarantine)
    assert order_lines.load_records(staged_df, tables, quarantine).count() == 0
    stored_df = spark.read.parquet(*tables.values()).select("increment_id", "item_id")
    assert_same_rows(
        stored_df, [("1", None), ("1", None), ("2", 1), ("2", None), ("3", None)]
    )
    assert_same_rows(
        spark.read.parquet(quarantine).select("increment_id"), [("",), ("5",)]
    )


def test_append_rejects_table_with_mismatched_columns(spark, tmp_path):
    lines(spark, {}).drop("country", "sku").write.parquet(str(tmp_path / "CZ"))
    with pytest.raises(ColumnMismatchError, match="sku"):
        order_lines.load_records(
            records(spark, {}), {"CZ": str(tmp_path / "CZ")}, str(tmp_path / "bad")
        )


def test_compaction_keeps_min_filename_and_is_idempotent(spark, tmp_path):
    lines_df = lines(
        spark,
        {"filenm": "b"},
        {"filenm": "a"},
        {"filenm": "b", "sku": "x"},
        {"created_at": None},
    )
    month = at("2022-01-01").date()
    target = str(tmp_path / "once")
    assert_same_rows(
        order_lines.compact_lines(lines_df, target),
        [("CZ", month, 3, 2, 2), ("CZ", None, 1, 1, 1)],
    )
    assert len(list_parquet_files(target)) == 2
    rerun_report_df = order_lines.compact_lines(
        spark.read.parquet(target), str(tmp_path / "twice")
    )
    assert_same_rows(rerun_report_df, [("CZ", month, 2, 2, 2), ("CZ", None, 1, 1, 1)])


def test_upsert_applies_only_strictly_newer_versions_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "current")
    quarantine = str(tmp_path / "bad")
    existing_orders = [
        {"increment_id": increment_id, "status": "old"} for increment_id in "123"
    ]
    existing_orders.append({"increment_id": "4", "updated_at": None})
    current_orders.create_current_orders(lines(spark, *existing_orders), target)
    staged_df = records(
        spark,
        {"increment_id": "1", "status": None},
        {"increment_id": "2", "status": "tied", "updated_at": "2022-01-11 00:00:00"},
        {"increment_id": "3", "status": "unreadable", "updated_at": "31.01.2023 10:15"},
        {"increment_id": "4", "status": "dated", "updated_at": "2001-01-01 00:00:00"},
        {"increment_id": "5", "status": "a"},
        {"increment_id": "5", "status": "b"},
    )
    expected = [
        ("1", None, "updated"),
        ("2", "old", "kept"),
        ("3", "old", "kept"),
        ("4", "dated", "updated"),
    ]
    merged_df = current_orders.merge_records(staged_df, target, quarantine)
    assert_same_rows(
        merged_df.select("increment_id", "status", "action"),
        [*expected, ("5", "b", "inserted")],
    )
    assert_same_rows(spark.read.parquet(quarantine).select("status"), [("unreadable",)])
    files_before = list_parquet_files(target)
    current_orders.merge_records(staged_df, target, quarantine)
    assert files_before == list_parquet_files(target)


def test_reloading_replaces_whole_files(spark, tmp_path):
    target = str(tmp_path / "contents")
    reload.create_file_contents(
        lines(spark, *[{"filenm": STORE_URL + name} for name in "abc"]), target
    )
    exports_df = create_export_files_df(
        spark,
        {
            "a": "increment_id\n7\n7\n",
            "b": "increment_id\n",
            "unknown": "increment_id\n8\n",
        },
    )
    expected = [
        ("CZ", f"{STORE_URL}a", "7", "", True),
        ("CZ", f"{STORE_URL}c", "1", None, False),
    ]
    for _ in range(2):
        assert_same_rows(reload.reload_files(exports_df, target), expected)


def test_reloaded_table_matches_file_by_file_replacement(spark, rough_dir):
    stored_rows = fetch_rows(
        rough_dir,
        f"SELECT DISTINCT country, filenm, increment_id, status FROM ({ORDER_LINES_SQL})",
    )
    expected = {(*row.values(), False) for row in stored_rows}
    for file in fetch_rows(rough_dir, "FROM export_files"):
        key = (file["country"], STORE_URL + file["path"])
        if old_rows := {row for row in expected if row[:2] == key}:
            new_rows = brute_force.read_export(file["path"], file["content"])
            expected = expected - old_rows | {
                (*key, row["increment_id"], row["status"], True) for row in new_rows
            }
    assert any(row[-1] for row in expected)
    assert_same_rows(reload.reload_rewritten_files(spark, rough_dir), expected)


def test_status_periods_of_skewed_order_span_slice_boundaries(spark):
    rng, start = random.Random(8), at("2022-01-01")
    statuses = [
        status
        for _ in range(30)
        for status in [rng.choice("abc")] * rng.randrange(1, 40)
    ]
    lines_df = lines(
        spark,
        *[
            {"updated_at": start + timedelta(hours=n), "status": s}
            for n, s in enumerate(statuses)
        ],
    )
    expected = build_status_periods(lines_df).collect()
    with override_conf(spark, MIN_HEAVY_ROWS_KEY, 1):
        assert_same_rows(build_status_periods(lines_df), expected)
