import pytest

from orderloom.catalog import JOBS
from orderloom.cli import main
from orderloom.sources.tables import order_table_paths
from tests.building import lines, records, write_files
from tests.comparing import assert_same_rows


def test_ingest_to_sql_report_end_to_end(spark, tmp_path, capsys):
    landing_dir = write_files(
        tmp_path / "landing", {"a.csv": "increment_id~total_paid\n1~4\n1~6\n2~1\n"}
    )
    write_files(
        tmp_path,
        {
            "paid.sql": "SELECT country, sum(total_paid) AS paid FROM {source} GROUP BY country"
        },
    )
    main(["ingest", landing_dir, "--target", f"{tmp_path}/cz", "--preview", "0"])
    main(
        [
            "master-data",
            f"CZ={tmp_path}/cz",
            "--target",
            f"{tmp_path}/master",
            "--preview",
            "0",
        ]
    )
    main(
        [
            "sql",
            f"{tmp_path}/paid.sql",
            "--source",
            f"{tmp_path}/master",
            "--target",
            f"{tmp_path}/paid",
        ]
    )
    main(["show", f"{tmp_path}/master"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/paid"), [("CZ", 6.0)])
    assert "2 rows" in capsys.readouterr().out


def test_save_option_writes_report(spark, small_dir, tmp_path):
    main(["run", "stored_file_counts", small_dir, "--save", f"{tmp_path}/counts"])
    total = spark.read.parquet(f"{tmp_path}/counts").groupBy().sum("n_rows").first()[0]
    assert total == spark.read.parquet(*order_table_paths(small_dir).values()).count()


def test_job_parameters_are_exposed_as_cli_options(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "rfm_features",
            small_dir,
            "--snapshots",
            "2021-06-15",
            "2022-01-01",
            "--target",
            f"{tmp_path}/rfm",
        ]
    )
    partition_dirs = {path.name for path in (tmp_path / "rfm").glob("snapshot_date=*")}
    assert partition_dirs == {"snapshot_date=2021-06-15", "snapshot_date=2022-01-01"}


def test_inventory_load_new_and_watch_read_landing_dir(spark, small_dir, tmp_path):
    contents = {
        "raw/cz_orders/a.csv": "increment_id\n1\n",
        "elsewhere/b.csv": "increment_id\n2\n",
    }
    landing_dir = write_files(tmp_path / "landing", contents)
    main(["inventory", landing_dir, "--target", f"{tmp_path}/files"])
    main(
        [
            "load-new",
            landing_dir,
            small_dir,
            "--target",
            f"{tmp_path}/new",
            "--held",
            f"{tmp_path}/held",
        ]
    )
    main(
        [
            "watch",
            landing_dir,
            "--target",
            f"{tmp_path}/watched",
            "--checkpoint",
            f"{tmp_path}/progress",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/files").select("path"),
        [(path,) for path in contents],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/new").select("increment_id"), [("1",)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/watched").select("increment_id"),
        [("1",), ("2",)],
    )


def test_newly_written_file_is_not_stale(spark, tmp_path, capsys):
    main(["stale", write_files(tmp_path, {"report/_SUCCESS": ""}), "report/_SUCCESS"])
    assert "false|" in capsys.readouterr().out


def test_jobs_default_to_current_time(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "country_calendar",
            small_dir,
            "--frequencies",
            "D",
            "--ascending",
            "--save",
            f"{tmp_path}/days",
        ]
    )
    main(["run", "stale_files", small_dir, "--save", f"{tmp_path}/stale"])
    assert (
        spark.read.parquet(f"{tmp_path}/days")
        .selectExpr("max_by(created_dt, position) = current_date")
        .first()[0]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/stale").selectExpr("min(age_hours)").first()[0]
        > 365 * 24
    )


def test_load_staged_appends_records_to_shop_table(spark, tmp_path):
    records(spark, {}).write.parquet(f"{tmp_path}/staged")
    lines(spark, {}).drop("country").write.parquet(f"{tmp_path}/cz")
    main(
        [
            "load-staged",
            f"CZ={tmp_path}/cz",
            "--records",
            f"{tmp_path}/staged",
            "--quarantine",
            f"{tmp_path}/bad",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cz").select("filenm"),
        [("first.csv",), ("new.csv",)],
    )


def test_follow_aggregates_order_lines_into_daily_orders(spark, tmp_path):
    lines(spark, {}, {}).drop("country").write.parquet(f"{tmp_path}/sk")
    path_args = [
        "--target",
        f"{tmp_path}/daily",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]
    main(["follow", "daily-orders", f"SK={tmp_path}/sk", *path_args])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/daily").select("country", "n_orders", "n_rows"),
        [("SK", 1, 2)],
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = "".join(capsys.readouterr().out.split())
    assert all(job.__name__ + "".join(job.__doc__.split()) in help_text for job in JOBS)


def test_source_argument_requires_country(capsys):
    with pytest.raises(SystemExit):
        main(["master-data", "orders", "--target", "out"])
    assert "expected COUNTRY=PATH" in capsys.readouterr().err
