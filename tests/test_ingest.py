"""Tests for export file ingestion. The files defined here, including the malformed ones, are synthetic."""

import os
import pickle
import random
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from orderloom.audits import export_files
from orderloom.audits.freshness import check_store_freshness
from orderloom.audits.storage import build_inventory
from orderloom.operators.realign import realign_fields
from orderloom.plans.ingest import ingest_files, ingest_to_master_data, load_new_files
from orderloom.session import MAX_WHOLE_FILE_BYTES_KEY, configured
from orderloom.settings import STORE_URL
from orderloom.sources.exports import fetch_texts, find_exports, parse_records
from orderloom.sources.listing import list_files
from orderloom.sources.stores import create_resolver
from tests import brute_force
from tests.building import (
    at,
    list_parquet_files,
    create_df,
    lines,
    override_conf,
    shops,
    create_export_files_df,
    write_files,
)
from tests.comparing import assert_same_rows, fetch_rows
from tests.counting import count_shuffled_rows
from tests.failing import Stopped, dying_at_move

EDGE_CASE_FILES = {
    "a/plain.csv": "increment_id~status~items\n1~new~[{'name': 'Gift from rule: x'}]\n1~new~\n1~new~",
    "a/b/other order (copy).csv": 'ITEMS~increment_id\r\n"two\n\nlines~ ""q"""~2\r\n\r\n back\\~""\r\n',
    "a/100% [odd]+name.csv": "increment_id~customer_note~status\n3\n4~at ~6~new\n~~\n \n",
    "a=1/extra.csv": "increment_id~Gift.Wrap\n5~yes\n",
    "_b.csv": "increment_id\n6\n",
    ".c.csv": "increment_id\n7\n",
    "_late/.d.crc": "increment_id\n8\n",
    "stray quote.csv": 'increment_id~customer_note\n9~5" nail\n'
    + '9~"two\nlines"\n' * 4,
    "empty.csv": "",
    "header only.csv": "increment_id~status",
}


def expected_records(contents):
    return brute_force.read_exports(
        {"path": path, "content": content} for path, content in contents.items()
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 30])
def test_files_are_merged_by_column_name(spark, tmp_path, whole_file_bytes):
    landing = write_files(tmp_path / "landing", EDGE_CASE_FILES)
    with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, whole_file_bytes):
        ingested_df = ingest_files(
            spark, landing, str(tmp_path / "records"), root=landing
        )
    assert_same_rows(ingested_df.drop("gift.wrap"), expected_records(EDGE_CASE_FILES))
    assert_same_rows(
        ingested_df.select("increment_id", "`gift.wrap`").where(
            "`gift.wrap` IS NOT NULL"
        ),
        [("5", "yes")],
    )


@pytest.mark.parametrize("whole_file_bytes", [1, 7, 100])
def test_splitting_large_file_across_partitions_preserves_records(
    spark, tmp_path, whole_file_bytes
):
    content = "increment_id~customer_note\r\n" + "".join(
        f'{n}~"a\n\n""b""~{n}\nž"\r\n\r\n' for n in range(1, 301)
    )
    landing = write_files(tmp_path, {"large.csv": content})
    with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, whole_file_bytes):
        chunks_df = fetch_texts(find_exports(spark, landing))
    assert chunks_df.select(F.spark_partition_id()).distinct().count() > 1
    actual_df = parse_records(chunks_df).select("record_no", "fields")
    assert_same_rows(
        actual_df, enumerate(brute_force.parse_export_csv(content)[1], start=1)
    )


def test_random_files_parse_correctly_across_split_boundaries(spark, tmp_path):
    rng = random.Random(9)

    def generate_field():
        value = "".join(rng.choices('a~"\nž', k=rng.randrange(6)))
        if rng.random() < 0.3:
            return "5" + '"' * rng.choice([1, 2, 3, 71])
        return value if value.isalpha() else '"' + value.replace('"', '""') + '"'

    def generate_content():
        rows = [
            "a~b",
            *(
                f"{generate_field()}~{generate_field()}"
                for _ in range(rng.randrange(6))
            ),
        ]
        return "".join(
            row + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]) for row in rows
        )

    contents = {
        str(n): rng.choice(["", "\n"]) + generate_content() + rng.choice(["", "x~y"])
        for n in range(30)
    }
    with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, 9):
        actual_df = parse_records(
            fetch_texts(
                find_exports(spark, write_files(tmp_path, contents), str(tmp_path))
            )
        )
    rows_by_path = {
        path: brute_force.parse_export_csv(text)[1] for path, text in contents.items()
    }
    expected = [
        (path, record_no, row)
        for path in rows_by_path
        for record_no, row in enumerate(rows_by_path[path], start=1)
    ]
    assert_same_rows(actual_df.select("path", "record_no", "fields"), expected)


def test_balancing_distributes_single_file_across_partitions(spark):
    single_file_df = create_export_files_df(
        spark, {"huge.csv": "increment_id\n" + "1\n" * 20_000}
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        partition_sizes = (
            parse_records(single_file_df, balance=True)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 20_000
        and max(size for _, size in partition_sizes) < 20_000 / 4
    )


def test_ingesting_real_exports_matches_csv_module(spark, data_dir, tmp_path):
    files = fetch_rows(data_dir, "FROM export_files")
    landing = write_files(
        tmp_path / "landing", {file["path"]: file["content"] for file in files}
    )
    assert_same_rows(
        ingest_files(spark, landing, str(tmp_path / "out"), root=landing),
        brute_force.read_exports(files),
    )


def test_overlapping_input_paths_are_deduplicated(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing",
        EDGE_CASE_FILES | {"marked.csv": "\ufeffincrement_id\n6\n"},
    )
    paths = [
        f"{landing}/{name}"
        for name in ("a/b", "a/b/other order (copy).csv", "a/b/", "marked.csv")
    ]
    ingested_df = ingest_files(
        spark, paths, str(tmp_path / "records"), required=["Channel"]
    )
    assert_same_rows(
        ingested_df.select("increment_id", "Channel"),
        [("2", ""), (None, ""), ("6", "")],
    )
    assert (
        ingested_df.where("increment_id = '6'").first().filenm
        == f"file:{landing}/marked.csv"
    )


def test_file_path_is_not_treated_as_glob_and_must_exist(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing",
        {"o[1].csv": "increment_id\nmeant", "o1.csv": "increment_id\nother"},
    )
    assert (
        ingest_files(spark, f"{landing}/o[1].csv", str(tmp_path / "records"))
        .first()
        .increment_id
        == "meant"
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        ingest_files(spark, f"{landing}/o*.csv", str(tmp_path / "records"))


def test_paths_resolve_through_session_viewfs_mount_table(spark, tmp_path):
    landing = write_files(tmp_path / "landing", EDGE_CASE_FILES)
    with override_conf(
        spark, "fs.viewfs.mounttable.shops.link./store/raw", f"file://{landing}"
    ):
        ingested_df = ingest_files(
            spark,
            "viewfs://shops/store/raw",
            f"{tmp_path}/out",
            root="viewfs://shops/store/raw",
        )
    assert_same_rows(ingested_df.drop("gift.wrap"), expected_records(EDGE_CASE_FILES))


def test_session_credentials_are_passed_to_storage_clients(spark):
    # The credentials and endpoints are fake, and no network requests are made.
    s3_options = {
        "access.key": "general",
        "bucket.lake.access.key": "own",
        "secret.key": "x",
        "endpoint.region": "eu-west-1",
    }
    settings = {f"fs.s3a.{name}": value for name, value in s3_options.items()}
    with configured(
        spark, {**settings, "fs.azure.account.key.shop.blob.example": "a2V5"}
    ):
        resolve = create_resolver(spark)
    s3_location = resolve("s3a://lake/raw/a b.csv")
    azure_location = resolve("wasbs://raw@shop.blob.example/a.csv")
    assert (s3_location[1], azure_location[1]) == ("lake/raw/a b.csv", "raw/a.csv")
    assert b"own" in pickle.dumps(s3_location[0]) and b"a2V5" in pickle.dumps(
        azure_location[0]
    )


def test_rejects_empty_file_list(spark, tmp_path):
    with pytest.raises(ValueError, match="list of files and folders is empty"):
        ingest_files(spark, [], str(tmp_path))


def test_ingests_landing_folder_to_master_data(spark, tmp_path):
    contents = {
        "a.csv": "increment_id~total_paid\n1~10\n1~n/a\n1~20\n",
        "b.csv": "total_paid~country\n5~Mars\n",
    }
    landing = write_files(tmp_path / "landing", contents)
    file_countries_df = create_df(
        spark, "path string, country string", [("a.csv", "CZ"), ("b.csv", "SK")]
    )
    targets = str(tmp_path / "records"), str(tmp_path / "master")
    master_df = ingest_to_master_data(spark, landing, file_countries_df, *targets)
    assert_same_rows(
        master_df.select("country", "total_paid"), [("CZ", 15.0), ("SK", 5.0)]
    )
    assert spark.read.parquet(f"{targets[0]}/country=CZ").count() == 3
    with pytest.raises(Exception, match="no shop is known for the file b.csv"):
        ingest_to_master_data(
            spark, landing, file_countries_df.where("country = 'CZ'"), *targets
        )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 15])
def test_new_files_are_loaded_exactly_once_after_crash(
    spark, tmp_path, whole_file_bytes
):
    contents = {
        "old.csv": "increment_id\n1\n",
        "new.csv": "INCREMENT_ID\n2\n2\n3\n",
        "held.csv": "increment_id~surprise\n4~x\n",
        "empty.csv": "",
    }
    landing = tmp_path / "landing"
    target = str(tmp_path / "records")
    held_path = str(tmp_path / "held")
    write_files(landing, contents)

    def run_load():
        files_df = list_files(spark, str(landing)).withColumn("country", F.lit("CZ"))
        loaded_df = lines(
            spark, {"filenm": f"{STORE_URL}old.csv"}, {"filenm": "new.csv"}
        )
        with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, whole_file_bytes):
            return load_new_files(
                files_df, shops(spark, {}), loaded_df, target, held_path
            ).drop("country")

    expected_report = [
        ("old.csv", "stored", 0, 0),
        ("new.csv", "loaded", 3, 2),
        ("held.csv", "held", 0, 0),
    ]
    expected_report.append(("empty.csv", "loaded", 0, 0))
    assert_same_rows(run_load(), expected_report)
    assert_same_rows(spark.read.parquet(held_path), [("held.csv", "CZ", ["surprise"])])

    write_files(landing, {"later.csv": "status~increment_id\nnew~5\nnew~\n"})
    with pytest.raises(Stopped), dying_at_move(
        lambda _, destination: f"{target}/" in destination
    ):
        run_load()
    assert_same_rows(run_load(), [*expected_report, ("later.csv", "loaded", 2, 1)])
    assert_same_rows(
        spark.read.parquet(target).select("status", "state"),
        [("", None)] * 3 + [("new", None)] * 2,
    )


def load_all_as_new(spark, landing, output_dir):
    files_df = list_files(spark, landing).withColumn("country", F.lit("CZ"))
    shops_df = shops(
        spark, {"export_columns": ["increment_id", "status", "items", "customer_note"]}
    )
    return load_new_files(
        files_df,
        shops_df,
        lines(spark, {"filenm": None}),
        f"{output_dir}/records",
        f"{output_dir}/held",
    )


def test_shuffles_only_large_file_records_among_many_small_files(spark, tmp_path):
    n_files = 2 * spark.sparkContext.defaultParallelism
    contents = {f"{n}.csv": "increment_id\n" + "1\n" * 1000 for n in range(n_files)}
    landing = write_files(
        tmp_path / "landing", contents | {"large.csv": "increment_id\n" + "2\n" * 5000}
    )
    with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, 40_000):
        n_shuffled_rows = count_shuffled_rows(
            spark, lambda: load_all_as_new(spark, landing, tmp_path)
        )
    assert 5000 <= n_shuffled_rows < 5000 + 10 * n_files
    assert spark.read.parquet(f"{tmp_path}/records").count() == 5000 + 1000 * n_files


def test_edge_case_files_load_identically_with_and_without_coalescing(spark, tmp_path):
    n_files = 2 * spark.sparkContext.defaultParallelism
    small_files = {
        f"{n}.csv": "increment_id~status\n" + "1~\n~x\n" * 20 for n in range(n_files)
    }
    large_files = {f"{n} rows.csv": "increment_id\n" + "2\n" * n for n in (500, 2000)}
    landing = write_files(
        tmp_path / "landing", EDGE_CASE_FILES | small_files | large_files
    )
    coalesced_report_df = load_all_as_new(spark, landing, tmp_path / "gathered")
    with override_conf(spark, MAX_WHOLE_FILE_BYTES_KEY, 3200):
        assert_same_rows(
            load_all_as_new(spark, landing, tmp_path / "spread"), coalesced_report_df
        )
    assert_same_rows(
        *[
            spark.read.parquet(f"{tmp_path}/{layout}/records")
            for layout in ("spread", "gathered")
        ]
    )
    assert len(list_parquet_files(tmp_path / "gathered/records")) == 1


@pytest.mark.parametrize("folders_per_task", [1, 256])
def test_lists_files_recursively(spark, tmp_path, folders_per_task):
    landing = write_files(tmp_path, EDGE_CASE_FILES | {"a/.plain.csv.crc": "x"})
    files_df = list_files(
        spark, [landing, f"{landing}/a"], folders_per_task=folders_per_task
    )
    assert_same_rows(
        files_df.select("path", "size_bytes"),
        [(path, len(text)) for path, text in EDGE_CASE_FILES.items()],
    )


def test_inventory_truncates_timestamps_to_seconds_before_selecting_latest_file(
    spark, tmp_path
):
    landing = write_files(
        tmp_path / "in", {"x/b": "ž", "x/a": "", "y/c": "1", "z/unlisted": ""}
    )
    modified_at = at("2023-03-26 02:30:00")
    for name, fraction in (("x/b", 0.9), ("x/a", 0.1), ("y/c", 0.0)):
        os.utime(
            f"{landing}/{name}",
            (0, modified_at.replace(tzinfo=UTC).timestamp() + fraction),
        )
    summary_df = build_inventory(
        spark, [f"{landing}/x", f"{landing}/y"], str(tmp_path / "inventory")
    )
    assert_same_rows(
        summary_df, [("x", 2, 1, 2, modified_at, "a"), ("y", 1, 0, 1, modified_at, "c")]
    )
    assert spark.read.parquet(str(tmp_path / "inventory")).count() == 3


def test_freshness_check_uses_file_modification_times(spark, tmp_path):
    store = write_files(tmp_path, {"a/new (1)": "", "a/old": "x"})
    os.utime(f"{store}/a/old", (0, 0))
    expected_staleness = {
        "a/new (1)": False,
        "a/old": True,
        "a/missing": True,
        "a": True,
        "a/old/below": True,
    }
    checks_df = create_df(
        spark,
        "path string, max_age_hours int",
        [(path, 1) for path in expected_staleness] * 2,
    )
    assert_same_rows(
        check_store_freshness(checks_df, store).select("path", "is_stale"),
        [*expected_staleness.items()] * 2,
    )


def test_malformed_records_are_detected_and_quarantined(spark, data_dir, tmp_path):
    files = {
        file["path"]: file["content"]
        for file in fetch_rows(data_dir, "FROM export_files")
    }
    expected = []
    for path, content in files.items():
        header, rows = brute_force.parse_export_csv(content)
        expected += [
            (path, n, len(row), len(header))
            for n, row in enumerate(rows, 1)
            if len(row) != len(header)
        ]
    assert_same_rows(
        export_files.malformed_export_records(spark, data_dir, str(tmp_path / "bad")),
        expected,
    )
    quarantined = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert quarantined and all(
        f"\n{row.record}" in files[row.path] for row in quarantined
    )


def test_realigns_records_with_unescaped_delimiters_in_multiple_columns(spark):
    header = "increment_id~loyalty_card~customer_note~billing_address~discount_description~state~items~total_paid"
    expected = [
        ["1", "", "Back at ~6", "{'city': 'A'}", "", "new", "[]", "1.5"],
        [
            "2",
            "L7",
            "a~b~c",
            "{'city': 'A'}",
            "10% ~ off",
            "new",
            "[{'name': 'x~y'}]",
            "",
        ],
        ["3", "", "", "{'city': 'A~B'}", "", "new", "[]", "2"],
        ["4", "", "", "", "", "new", "", "2"],
        ["5", ""],
        [
            "6",
            "",
            "Thanks " + "~" * 5000 + " bye",
            "{'city': 'A'}",
            "",
            "new",
            "[]",
            "2",
        ],
        [
            "7",
            "",
            "Thanks " + "~" * 32 + " bye",
            "{'city': 'A'}",
            "Up " + "~" * 8 + " to",
            "new",
            "[]",
            "2",
        ],
        [
            "8",
            "",
            "~".join(["so so", "a", "5"] * 700),
            "{'city': 'A'}",
            "10% ~ off",
            "new",
            "[]",
            "2",
        ],
    ]
    records_df = parse_records(
        create_export_files_df(
            spark, {"a.csv": "\n".join([header, *map("~".join, expected)])}
        )
    )
    assert_same_rows(
        realign_fields(records_df).select("record_no", "fields"),
        enumerate(expected, start=1),
    )


def test_real_shifted_records_are_repaired_without_data_loss(spark, data_dir):
    files = {
        file["path"]: brute_force.parse_export_csv(file["content"])
        for file in fetch_rows(data_dir, "FROM export_files")
    }
    repaired = export_files.repair_shifted_records(spark, data_dir).collect()
    assert (
        len(repaired)
        == sum(
            len(row) > len(header) for header, rows in files.values() for row in rows
        )
        > 0
    )
    for row in repaired:
        header, rows = files[row.path]
        assert "~".join(row[name.lower()] or "" for name in header) == "~".join(
            rows[row.record_no - 1]
        )
        assert "~" in row.customer_note and row.misfits_after < row.misfits_before


def test_column_check_detects_case_mismatches_and_duplicates_but_ignores_order(spark):
    contents = {
        "a": "status~increment_id\r\n",
        "b": "increment_id~status~status",
        "c": "increment_id~STATUS",
        "d": "\nx",
    }
    expected = [
        ("a", True, [], []),
        ("b", False, [], []),
        ("c", False, ["status"], ["STATUS"]),
    ]
    expected.append(("d", False, ["increment_id", "status"], []))
    assert_same_rows(
        export_files.compare_columns(
            create_export_files_df(spark, contents), shops(spark, {})
        ).drop("country"),
        expected,
    )


def test_duplicate_files_require_identical_bytes_and_at_least_one_record(spark):
    contents = {
        "b": "h\nž",
        "a": "h\nž",
        "c": "h\r\nž",
        "d": "h\n\r\n",
        "e": "h\n\r\n",
        "f": "",
        "g": "",
    }
    assert_same_rows(
        export_files.copies(create_export_files_df(spark, contents)),
        [("b", "CZ", "a", 4)],
    )
