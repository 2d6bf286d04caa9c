"""Tests for the daily load and customer PII erasure, using synthetic files and customers."""

import os
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.operators.columns import ColumnMismatchError
from orderloom.plans.daily_load import DailyLoad
from orderloom.plans.erasure import erase_expired_pii
from orderloom.plans.master_data import build_master_data
from orderloom.settings import STORE_URL
from orderloom.sources.listing import list_files
from orderloom.sources.sinks import read_table, replace_table
from orderloom.sources.workspace import new_temp_path
from tests.building import at, list_parquet_files, lines, shops, write_files
from tests.comparing import assert_same_rows
from tests.counting import count_input_rows
from tests.failing import Stopped, dying_at_move

COLUMNS = ["increment_id", "customer_note", "total_paid"]
FILES = {
    "_new[1].csv": "increment_id~customer_note~total_paid\n5~at ~6~4\n5~~8\n~no number~1\n",
    "corrected.csv": "increment_id\n6\n",
    "emptied.csv": "increment_id\n",
    "held.csv": "increment_id~Surprise\n7~x\n",
    "twin.csv": "increment_id\n6\n",
    "twin again.csv": "increment_id\n6\n",
}
STORED_FILE_BY_ORDER = {
    "1": "untouched.csv",
    "2": "corrected.csv",
    "3": "emptied.csv",
    "4": "held.csv",
    "0": "twin again.csv",
}


@pytest.fixture
def load(spark, tmp_path):
    for increment_id, filename in STORED_FILE_BY_ORDER.items():
        line_df = lines(
            spark, {"increment_id": increment_id, "filenm": STORE_URL + filename}
        )
        line_df.drop("country").coalesce(1).write.parquet(
            f"{tmp_path}/cz", mode="append"
        )
    landing_dirs = {
        "CZ": write_files(tmp_path / "in/cz", FILES),
        "SK": write_files(tmp_path / "in/sk", {"a": "\nitems"}),
    }
    for filename in FILES:
        os.utime(f"{landing_dirs['CZ']}/{filename}", (0, 0))
    table_paths = {"CZ": f"{tmp_path}/cz", "SK": f"{tmp_path}/sk"}
    return DailyLoad(landing_dirs, table_paths, f"{tmp_path}/master", f"{tmp_path}/log")


def test_each_file_is_loaded_reloaded_held_or_skipped_once_after_crash(spark, load):
    shops_df = shops(spark, {"export_columns": COLUMNS})
    files_before = list_parquet_files(load.tables["CZ"])
    with pytest.raises(Stopped), dying_at_move(
        lambda source, _: source.startswith(f"file:{load.tables['CZ']}/")
    ):
        load.run(shops_df)
    assert sorted(
        row.increment_id for row in read_table(spark, load.tables["CZ"]).collect()
    ) == list("145566")

    master_df = load.run(shops_df).select("increment_id", "total_paid", "n_item_rows")
    assert_same_rows(
        master_df, [("1", None, 1), ("4", None, 1), ("5", 6.0, 2), ("6", None, 2)]
    )
    outcomes = dict(
        spark.read.parquet(f"{load.log}/files").select("path", "outcome").collect()
    )
    assert [outcomes[filename] for filename in FILES] == [
        "loaded",
        "reloaded",
        "reloaded",
        "held",
        "skipped",
        "reloaded",
    ]
    assert_same_rows(
        spark.read.parquet(f"{load.log}/quarantine").select("customer_note"),
        [("no number",)],
    )
    assert len(files_before & list_parquet_files(load.tables["CZ"])) == 2

    updated_master_df = load.run(
        shops(spark, {"export_columns": [*COLUMNS, "surprise"]})
    )
    assert sorted(row.increment_id for row in updated_master_df.collect()) == list(
        "1567"
    )


def test_unchanged_rows_are_read_once_for_load_and_once_for_master_data(spark, load):
    n_rows = 50_000
    history_df = (
        spark.range(n_rows)
        .crossJoin(lines(spark, {"filenm": "old.csv"}))
        .drop("id", "country")
    )
    history_df.write.parquet(load.tables["CZ"], mode="append")
    assert (
        count_input_rows(
            spark, lambda: load.run(shops(spark, {"export_columns": COLUMNS}))
        )
        // n_rows
        == 2
    )


def run_load_for_shops(spark, base_dir, contents):
    """Run the daily load with one export file per country and return the table paths by country."""
    shop_dirs = {country: base_dir / f"shop{i}" for i, country in enumerate(contents)}
    landing_dirs = {
        country: write_files(shop_dir / "in", {"a.csv": contents[country]})
        for country, shop_dir in shop_dirs.items()
    }
    table_paths = {
        country: f"{shop_dir}/table" for country, shop_dir in shop_dirs.items()
    }
    shops_df = shops(
        spark,
        *[{"country": country, "export_columns": COLUMNS} for country in contents],
    )
    DailyLoad(landing_dirs, table_paths, f"{base_dir}/master", f"{base_dir}/log").run(
        shops_df
    )
    return table_paths


def test_shop_load_does_not_scan_new_records_of_other_shops(spark, tmp_path):
    n_records = 5_000
    small_csv = "increment_id~total_paid\n1~1\n~1\n"
    contents = {"CZ": small_csv + "2~1\n" * n_records, "PL": small_csv, "SK": small_csv}
    # One scan each for the quarantine table, the shop's own table and the master data.
    assert (
        count_input_rows(spark, lambda: run_load_for_shops(spark, tmp_path, contents))
        // n_records
        == 3
    )


def test_loads_duplicates_nulls_and_empty_files_per_shop_for_any_country_code(
    spark, tmp_path
):
    header = "increment_id~total_paid\n"
    contents = {
        "": header + "1~\n1~\n~7\n",
        "01": header + "2~3\n",
        "a/b=%": header + "~8\n",
        "SK": "",
    }
    table_paths = run_load_for_shops(spark, tmp_path, contents)
    for country, expected in {
        "": [("1", None)] * 2,
        "01": [("2", 3.0)],
        "a/b=%": [],
        "SK": [],
    }.items():
        assert_same_rows(
            read_table(spark, table_paths[country]).select(
                "increment_id", "total_paid"
            ),
            expected,
        )
    quarantine_df = read_table(spark, f"{tmp_path}/log/quarantine")
    assert quarantine_df.columns[:2] == ["country", "filenm"]
    assert_same_rows(
        quarantine_df.select("country", "total_paid"), [("", "7"), ("a/b=%", "8")]
    )

    run_load_for_shops(spark, tmp_path, dict.fromkeys(contents, header))
    assert all(
        read_table(spark, path).isEmpty()
        for path in [*table_paths.values(), f"{tmp_path}/log/quarantine"]
    )


def test_file_listing_is_read_once_per_shop(spark, load, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def list_files_spy(*args):
        files_df = list_files(*args)
        return files_df.mapInArrow(count_rows, files_df.schema)

    monkeypatch.setattr("orderloom.plans.daily_load.list_files", list_files_spy)
    load.run(shops(spark, {"export_columns": COLUMNS}))
    assert rows_read.value == len(FILES) + 1


def test_reload_covers_all_data_files_and_preserves_nulls_duplicates_and_other_shops(
    spark, tmp_path
):
    stale_row = {"increment_id": "1", "filenm": STORE_URL + "a.csv"}
    null_filename_row = {"increment_id": None, "filenm": None}
    table_paths = {"CZ": f"{tmp_path}/cz", "SK": f"{tmp_path}/sk"}
    for country, rows in [
        ("CZ", [stale_row, null_filename_row, null_filename_row]),
        ("CZ", [stale_row, stale_row]),
        ("SK", [stale_row]),
    ]:
        lines(spark, *rows).drop("country").coalesce(1).write.parquet(
            table_paths[country], mode="append"
        )
    min(list_parquet_files(table_paths["CZ"])).rename(
        f"{table_paths['CZ']}/odd name+%41.parquet"
    )
    landing_dirs = {
        "CZ": write_files(
            tmp_path / "in", {"a.csv": "increment_id\n2\n2\n", "empty.csv": ""}
        )
    }

    master_df = DailyLoad(
        landing_dirs, table_paths, f"{tmp_path}/master", f"{tmp_path}/log"
    ).run(shops(spark, {}))
    expected = [("CZ", None, 2), ("CZ", "2", 2), ("SK", "1", 1)]
    assert_same_rows(
        master_df.select("country", "increment_id", "n_item_rows"), expected
    )


def test_schema_mismatch_raises_and_leaves_table_unchanged(spark, load):
    replace_table(lines(spark, {}).drop("country", "sku"), load.tables["CZ"])
    files_before = list_parquet_files(load.tables["CZ"])
    with pytest.raises(ColumnMismatchError, match="sku"):
        load.run(shops(spark, {"export_columns": COLUMNS}))
    assert list_parquet_files(load.tables["CZ"]) == files_before


def test_daily_load_command_creates_table_and_is_idempotent(spark, tmp_path):
    shops(spark, {}).write.parquet(f"{tmp_path}/shops")
    landing_dir = write_files(
        tmp_path / "store/raw/cz", {"a.csv": "increment_id~status\n1~new\n"}
    )
    command = [
        "daily-load",
        f"CZ={tmp_path}/cz",
        "--landing",
        f"CZ={landing_dir}",
        "--root",
        f"{tmp_path}/store",
    ]
    command += [
        "--shops",
        f"{tmp_path}/shops",
        "--log",
        f"{tmp_path}/log",
        "--target",
        f"{tmp_path}/master",
    ]
    main(command)
    first_run_files = list_parquet_files(tmp_path / "cz")
    main(command)
    assert list_parquet_files(tmp_path / "cz") == first_run_files
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cz").select("filenm"),
        [(f"{STORE_URL}raw/cz/a.csv",)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/master").select("country", "status"),
        [("CZ", "new")],
    )


def create_tables_with_expired_customer(spark, base_dir: str) -> dict[str, str]:
    old_timestamps = {"created_at": at("2021-01-01"), "updated_at": None}
    expired_row = old_timestamps | {"customer_email": "gone", "customer_id": 1}
    lines_df = lines(
        spark, {"customer_id": 1}, old_timestamps | {"customer_id": 2}, expired_row
    )
    table_paths = {"CZ": f"{base_dir}/cz"}
    for _ in range(2):
        replace_table(lines_df.drop("country"), table_paths["CZ"])
    build_master_data(spark, table_paths, f"{base_dir}/master")
    return table_paths


def find_files_with_erased_email(spark, base_dir: str) -> list[str]:
    emails_df = spark.read.schema("customer_email string").parquet(
        *map(str, list_parquet_files(base_dir.removeprefix("file:")))
    )
    return [
        row[0]
        for row in emails_df.where("customer_email = 'gone'")
        .select("_metadata.file_path")
        .collect()
    ]


def test_erasure_recovers_from_crash_and_purges_expired_pii_from_workspace_tables(
    spark,
):
    base_dir = new_temp_path(spark, "erasure")
    args = (
        spark,
        create_tables_with_expired_customer(spark, base_dir),
        f"{base_dir}/master",
        at("2022-01-01"),
    )
    with pytest.raises(Stopped), dying_at_move(
        lambda _, target: target.endswith("/cz")
    ):
        erase_expired_pii(*args)
    assert read_table(spark, f"{base_dir}/cz").count() == 3

    result = erase_expired_pii(*args)
    expected = [("ann@mail.example", 1), ("ann@mail.example", None), (None, 1)]
    assert_same_rows(result.report.select("customer_email", "customer_id"), expected)
    assert not result.leftovers and not find_files_with_erased_email(spark, base_dir)


def test_erasure_reports_old_table_versions_it_does_not_own(spark, tmp_path, capsys):
    table_path = create_tables_with_expired_customer(spark, str(tmp_path))["CZ"]
    main(
        [
            "erase",
            f"CZ={table_path}",
            "--target",
            f"{tmp_path}/master",
            "--cutoff",
            "2022-01-01",
            "--preview",
            "0",
        ]
    )
    reported_paths = [
        line.rpartition("file:")[2] for line in capsys.readouterr().out.splitlines()
    ]
    pii_files = [
        Path(file.removeprefix("file:"))
        for file in find_files_with_erased_email(spark, str(tmp_path))
    ]
    assert len(pii_files) == len(reported_paths) == 3 and all(
        any(map(file.is_relative_to, reported_paths)) for file in pii_files
    )
