"""Tests for physical plan properties that only matter at scale and could otherwise regress unnoticed."""

import re
import shutil

import pytest

from orderloom.audits import completeness, deliveries, profiles, storage
from orderloom.plans.master_data import master_rows
from orderloom.reports import histories, payloads, retention, sales
from orderloom.rfm import drift, features
from orderloom.settings import COUNTRIES
from orderloom.sources.exports import fetch_texts, find_exports, parse_records
from orderloom.sources.tables import order_lines
from tests.building import write_files


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        master_rows,
        completeness.number_gaps,
        histories.buyer_kinds,
        histories.conversions,
    ],
)
def test_order_lines_are_read_once_even_if_groups_are_split(
    spark, small_dir, slicing, job
):
    source_df = order_lines(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(source_df.mapInArrow(count_rows, source_df.schema)).collect()
    assert rows_read.value == source_df.count()


def test_master_rows_uses_one_shuffle_and_prunes_item_columns(spark, small_dir, plan):
    plan_text = plan(master_rows(order_lines(spark, small_dir)))
    assert (
        count_plan_nodes(plan_text, "Scan parquet") == 1
        and count_plan_nodes(plan_text, "Exchange") == 1
    )
    assert "sku" not in plan_text and "filenm" not in plan_text


def test_country_filter_prunes_other_shop_tables(spark, small_dir, tmp_path):
    # The other shops' files are invalid Parquet, so reading any of them would fail the job.
    data_dir = write_files(
        tmp_path / "odd name%",
        {f"orders_{code.lower()}.parquet": "broken" for code in COUNTRIES},
    )
    table_path = shutil.copyfile(
        f"{small_dir}/orders_pl.parquet", f"{data_dir}/orders_pl.parquet"
    )
    file_counts = (
        deliveries.stored_file_counts(spark, data_dir).where("country = 'PL'").collect()
    )
    assert (
        sum(row.n_rows for row in file_counts) == spark.read.parquet(table_path).count()
    )


@pytest.mark.parametrize(
    "compute", [features.customer_features, features.point_in_time_features]
)
def test_feature_snapshots_use_one_scan_and_no_joins(spark, small_dir, plan, compute):
    plan_text = plan(compute(order_lines(spark, small_dir)))
    assert count_plan_nodes(plan_text, "Scan parquet") == 1 and "Join" not in plan_text


def test_column_profile_partially_aggregates_each_table_in_scan_stage(
    spark, small_dir, plan
):
    plan_text = plan(profiles.order_column_profile(spark, small_dir))
    operators = " ".join(
        re.findall(r"^\(\d+\) (?!Project)(\w+)", plan_text, re.MULTILINE)
    )
    assert (
        operators.count("Scan Expand HashAggregate")
        == count_plan_nodes(plan_text, "Scan parquet")
        == len(COUNTRIES)
    )


def test_top_customers_applies_partial_limit_before_shuffle(spark, small_dir, plan):
    assert re.search(
        r"row_number\(\), 100, Partial", plan(sales.top_customers(spark, small_dir))
    )


def test_folder_filter_is_pushed_down_to_scan(spark, small_dir, plan):
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(path",
        plan(storage.folder_removal_list(spark, small_dir)),
    )


def test_mixed_schema_files_are_read_in_one_pass_without_shuffling_content(
    spark, tmp_path, plan
):
    landing_dir = write_files(
        tmp_path, {f"{n}.csv": f"column_{n}\n1\n" for n in range(40)}
    )
    plan_text = plan(parse_records(fetch_texts(find_exports(spark, landing_dir))))
    assert count_plan_nodes(plan_text, "MapInArrow") == 1 and not re.search(
        r"\) Exchange\nInput.*content", plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        deliveries.list_raw_files,
        deliveries.missing_export_days,
        deliveries.export_delay,
        sales.daily_sales_calendar,
        retention.cohort_retention,
        payloads.normalise_payloads,
        payloads.payload_key_census,
        drift.rfm_feature_drift,
    ],
)
def test_plan_avoids_cartesian_and_nested_loop_joins_single_partitions_and_python_udfs(
    spark, small_dir, plan, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython", plan(job(spark, small_dir))
    )
