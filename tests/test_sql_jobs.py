from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from orderloom.plans.daily_reports import refresh_reports
from orderloom.plans.resumable import run_sql_chain
from orderloom.plans.sql_jobs import EtlJob, TransformLoadJob, parquet_at
from orderloom.plans.sql_reports import (
    build_order_count_chain,
    build_product_months_job,
    build_shop_overview_job,
)
from orderloom.sources.listing import list_files
from tests.building import BLOB_SCHEMA, at, list_parquet_files, create_df, lines
from tests.comparing import assert_same_rows

FAILING_SQL = "SELECT string(raise_error('outage')) AS error FROM {source}"


@pytest.fixture
def source(spark, tmp_path):
    lines_df = lines(
        spark,
        {"total_paid": 5.0, "sku": "a"},
        {"sku": "a"},
        {"increment_id": "2", "row_total": 3.0},
    )
    lines_df.drop("country").write.parquet(str(tmp_path / "my orders"))
    return str(tmp_path / "my orders")


def test_placeholder_substitution_ignores_string_literals_and_comments(
    spark, source, tmp_path
):
    sql = """SELECT '{"a": {}}' AS text, (SELECT count(*) FROM {}) AS n -- it's {source}
             FROM {source} WHERE increment_id RLIKE r'^\\d{1}$' AND sku IS NULL"""
    assert_same_rows(
        EtlJob(source, sql, str(tmp_path / "out")).run(spark), [('{"a": {}}', 3)]
    )
    assert not spark.catalog.listTables()


def test_etl_stages_can_run_independently(spark, source, tmp_path):
    job = build_product_months_job(source, str(tmp_path / "out"))
    transformed_df = job.transform(spark, job.extract(spark).where("sku = 'a'"))
    assert not (tmp_path / "out").exists()
    assert_same_rows(
        job.load(transformed_df), [("a", at("2022-01-01").date(), 2, 1, None)]
    )


@pytest.mark.parametrize("destination", ["{}", "file://{}/", "{}/inner", "{}/.."])
def test_rejects_destination_overlapping_source(spark, source, destination):
    with pytest.raises(ValueError, match="overlaps"):
        EtlJob(source, "SELECT * FROM {}", destination.format(source)).run(spark)


def test_failed_transform_preserves_previous_output(spark, source, tmp_path):
    destination = str(tmp_path / "out")
    TransformLoadJob(
        f"SELECT count(*) AS n FROM {parquet_at(source)}", destination
    ).run(spark)
    with pytest.raises(Exception, match="outage"):
        EtlJob(source, FAILING_SQL, destination).run(spark)
    assert_same_rows(spark.read.parquet(destination), [(3,)])


def test_shop_overview_includes_row_for_empty_table(spark, tmp_path):
    lines(spark).drop("country").write.parquet(str(tmp_path / "empty"))
    overview_df = build_shop_overview_job(
        {"IT": str(tmp_path / "empty")}, str(tmp_path / "out")
    ).run(spark)
    assert_same_rows(overview_df, [("IT", 0, 0, 0, 0, None, None)])


def test_chain_resumes_at_failed_job_and_reruns_changed_and_downstream_jobs(
    spark, source, tmp_path
):
    jobs = build_order_count_chain({"CZ": source}, str(tmp_path))
    progress_path = str(tmp_path / "progress")
    with pytest.raises(Exception, match="outage"):
        run_sql_chain(
            spark,
            jobs | {"customers": replace(jobs["customers"], sql=FAILING_SQL)},
            progress_path,
        )
    assert not (tmp_path / "customers").exists()
    orders_files = list_parquet_files(tmp_path / "orders")

    assert run_sql_chain(spark, jobs, progress_path) == ["customers", "order_counts"]
    assert run_sql_chain(spark, jobs, progress_path) == []
    assert orders_files == list_parquet_files(tmp_path / "orders")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "order_counts")), [("CZ", 2, 1, 5.0)]
    )

    changed_job = replace(
        jobs["customers"], sql=jobs["customers"].sql + " HAVING count(*) > 2"
    )
    assert run_sql_chain(spark, jobs | {"customers": changed_job}, progress_path) == [
        "customers",
        "order_counts",
    ]


def test_refresh_skips_fresh_report_without_reading_source(spark, source, tmp_path):
    store_dir = str(tmp_path / "store")
    now = datetime.now(UTC).replace(tzinfo=None)
    expected = [("CZ", at("2022-01-10").date(), 2, 3)]
    assert_same_rows(
        refresh_reports(
            create_df(spark, BLOB_SCHEMA, []), {"CZ": source}, store_dir, now
        ),
        expected,
    )
    report_files = list_parquet_files(store_dir)
    blobs_df = list_files(spark, store_dir)
    assert_same_rows(
        refresh_reports(blobs_df, {"CZ": str(tmp_path / "absent")}, store_dir, now), []
    )
    assert report_files == list_parquet_files(store_dir)
    assert_same_rows(
        refresh_reports(blobs_df, {"CZ": source}, store_dir, now + timedelta(hours=25)),
        expected,
    )
