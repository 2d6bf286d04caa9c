import pytest

from orderloom.plans import master_data as master
from tests.building import at, list_parquet_files, lines, records
from tests.comparing import assert_same_rows


def write_source_tables(base_dir, df):
    df.write.parquet(str(base_dir), partitionBy="country")
    return {
        partition_dir.name.removeprefix("country="): str(partition_dir)
        for partition_dir in base_dir.glob("country=*")
    }


def test_amounts_are_averaged_over_all_rows_of_an_order_header(spark):
    lines_df = lines(
        spark,
        {"total_paid": 10.0},
        {"total_paid": 10.0},
        {"total_paid": 40.0, "sku": "x"},
        {},
    )
    assert_same_rows(
        master.master_rows(lines_df).select(
            "total_paid", "total_due", "n_previous_orders"
        ),
        [(20.0, None, 0)],
    )


def test_headers_differing_only_in_junk_stay_distinct_and_sort_by_raw_value(spark):
    lines_df = lines(
        spark,
        {"coupon_code": "z Default Stock", "total_paid": 3.0},
        {"coupon_code": "MAY", "total_paid": 2.0},
        {"coupon_code": "Default Stock", "total_paid": 1.0},
    )
    actual_df = master.master_rows(lines_df).select(
        "coupon_code", "total_paid", "n_previous_orders"
    )
    assert_same_rows(actual_df, [(None, 1.0, 0), ("MAY", 2.0, 1), (None, 3.0, 2)])


def test_null_emails_are_one_customer_per_shop_and_null_timestamps_sort_first(spark):
    lines_df = lines(
        spark,
        {"increment_id": "1", "customer_email": None},
        {"increment_id": "2", "customer_email": None, "created_at": None},
        {"increment_id": "3", "customer_email": None, "country": "SK"},
        {"increment_id": "4", "customer_email": ""},
    )
    actual_df = master.master_rows(lines_df).select("increment_id", "n_previous_orders")
    assert_same_rows(actual_df, [("1", 1), ("2", 0), ("3", 0), ("4", 0)])


def test_unparseable_string_columns_do_not_fail_the_job(spark):
    # The unparseable values are synthetic.
    records_df = records(
        spark,
        {"customer_is_guest": "1.0", "total_paid": "12.5"},
        {"customer_is_guest": "1.0", "total_paid": "12,9"},
        {
            "customer_is_guest": "yes",
            "total_paid": "",
            "created_at": "0000-00-00 00:00:00",
        },
    )
    actual_df = master.master_rows(records_df).select(
        "created_at", "is_registered_order", "total_paid"
    )
    assert_same_rows(
        actual_df,
        [(at("2023-01-10"), "unregistered", 12.5), (None, "registered", None)],
    )


def test_sources_may_differ_in_schema_and_partitioning(spark, tmp_path):
    lines_df = lines(spark, {"status": "paid"}).drop("country")
    lines_df.write.parquet(str(tmp_path / "plain"))
    lines_df.drop("sku").write.parquet(
        str(tmp_path / "by_status"), partitionBy="status"
    )
    for names in (("plain", "by_status"), ("plain", "plain")):
        sources = {
            country: str(tmp_path / name) for country, name in zip(("CZ", "SK"), names)
        }
        master_df = master.build_master_data(spark, sources, str(tmp_path / "master"))
        assert_same_rows(
            master_df.select("country", "status"), [("CZ", "paid"), ("SK", "paid")]
        )


def test_sources_may_mix_typed_and_string_tables(spark, tmp_path):
    sources = write_source_tables(
        tmp_path / "typed", lines(spark, {"customer_id": 7, "total_paid": 1.5})
    )
    raw_df = records(spark, {"country": "SK", "customer_id": "", "total_paid": "2"})
    sources |= write_source_tables(tmp_path / "text", raw_df)
    master_df = master.build_master_data(spark, sources, str(tmp_path / "master"))
    assert_same_rows(
        master_df.select("country", "customer_id", "total_paid"),
        [("CZ", 7, 1.5), ("SK", None, 2.0)],
    )


def test_rejects_target_that_overlaps_a_source(spark, tmp_path):
    sources = write_source_tables(tmp_path / "in", lines(spark, {}))
    with pytest.raises(ValueError, match="overlaps"):
        master.build_master_data(spark, sources, str(tmp_path / "in"))


def test_country_refresh_leaves_other_partitions_unchanged(spark, tmp_path):
    target = str(tmp_path / "master")
    initial_df = lines(
        spark,
        {},
        {"country": "PL"},
        {"country": "PL", "increment_id": "2", "customer_email": "b"},
    )
    master.build_master_data(
        spark, write_source_tables(tmp_path / "first", initial_df), target
    )
    files_before = list_parquet_files(f"{target}/country=CZ")
    sources = write_source_tables(
        tmp_path / "second", lines(spark, {"country": "PL", "increment_id": "3"})
    )
    master_df = master.refresh_countries(
        spark, sources | {"CZ": str(tmp_path / "absent")}, target, ["PL"]
    )
    assert_same_rows(
        master_df.select("country", "increment_id"), [("CZ", "1"), ("PL", "3")]
    )
    assert files_before == list_parquet_files(f"{target}/country=CZ")


def test_update_customers_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, slicing
):
    target = str(tmp_path / "master")
    initial_df = lines(
        spark,
        {"total_paid": 10.0},
        {"increment_id": "2", "customer_email": None},
        {"increment_id": "3", "customer_email": "calm@mail.example"},
        {"increment_id": "4", "country": "SK"},
    )
    late_arriving_order = {
        "increment_id": "5",
        "customer_email": None,
        "created_at": at("2021-01-01"),
    }
    new_lines_df = lines(spark, {"total_paid": 20.0}, late_arriving_order)
    all_lines_df = initial_df.unionByName(new_lines_df)
    master.write_master_data(initial_df, target)
    files_before = list_parquet_files(f"{target}/country=SK")
    for _ in range(2):
        updated_df = master.update_customers(all_lines_df, new_lines_df, target)
        assert_same_rows(updated_df.drop("refreshed"), master.master_rows(all_lines_df))
        assert_same_rows(
            updated_df.where("NOT refreshed").select("increment_id"), [("3",), ("4",)]
        )
    assert files_before == list_parquet_files(f"{target}/country=SK")


def test_update_customers_requires_existing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="build it before"):
        master.update_customers(
            lines(spark, {}), lines(spark, {}), str(tmp_path / "absent")
        )
