"""Tests for the monthly run, using a small set of synthetic customers and export files."""

from dataclasses import replace
from datetime import date

import pytest

from orderloom.rfm.monthly import MonthlyRun
from orderloom.settings import STORE_URL
from tests.building import at, lines, shops, create_export_files_df
from tests.comparing import assert_same_rows
from tests.failing import Stopped, dying_at_move

COLUMNS = [
    "increment_id",
    "created_at",
    "customer_email",
    "customer_note",
    "total_paid",
]
MISALIGNED_EXPORT = (
    "~".join(COLUMNS)
    + "\n90~2022-12-31 10:00:00~new@mail.example~at ~6~900\n~~~no number~\n"
)
EXPORTS = {
    "raw/cz/a": MISALIGNED_EXPORT,
    "raw/cz/b": MISALIGNED_EXPORT,
    "raw/cz/c": "surprise\n1\n",
    "elsewhere/d": "increment_id\n91\n",
}
# archive/cz/a is outside the raw folders, so only its duplicates are eligible to load. raw/cz/old corrects an already loaded file.
EXPORTS |= {
    "archive/cz/a": MISALIGNED_EXPORT,
    "raw/cz/old": "increment_id~created_at~customer_email\n13~2022-09-01 00:00:00~c3",
}
FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in (2, 3, 4))


@pytest.fixture
def february(spark, tmp_path):
    high_value_orders = [
        {"increment_id": f"{n}", "customer_email": f"big{n}", "total_paid": 1000.0 + n}
        for n in range(4)
    ]
    recent_orders = [
        {
            "increment_id": f"1{n}",
            "customer_email": f"c{n}",
            "created_at": at("2022-09-01"),
        }
        for n in range(4)
    ]
    recent_orders[3] |= {
        "customer_email": "mistyped",
        "filenm": f"{STORE_URL}raw/cz/old",
    }
    exports_df = create_export_files_df(spark, EXPORTS)
    blobs_df = exports_df.selectExpr("path", "modified_at", "1L AS size_bytes")
    shops_df = shops(spark, {"export_columns": COLUMNS})
    return MonthlyRun(
        FEBRUARY,
        lines(spark, *high_value_orders, *recent_orders),
        exports_df,
        blobs_df,
        shops_df,
        str(tmp_path),
        segments=2,
    )


def test_monthly_run_resumes_loads_files_once_and_retrains_only_on_drift(
    spark, february, tmp_path
):
    with pytest.raises(Stopped), dying_at_move(
        lambda source, _: "/_history/features." in source
    ):
        february.run()
    assert february.run() == ["features", "model", "publish"]
    assert february.run() == []
    outcomes_df = spark.read.parquet(f"{tmp_path}/admissions/{FEBRUARY}").select(
        "path", "outcome"
    )
    expected = {
        "raw/cz/a": "loaded",
        "raw/cz/b": "skipped",
        "raw/cz/c": "held",
        "raw/cz/old": "reloaded",
    }
    assert_same_rows(outcomes_df, expected.items())
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/{FEBRUARY}").first().customer_note
        == "no number"
    )
    published = {row.customer_email: row for row in february.published().collect()}
    assert len(published) == 9 and published["new@mail.example"][3:6] == (32, 1, 900.0)
    assert "c3" in published and "mistyped" not in published

    march = replace(february, month=MARCH, max_drift=1.0)
    march.run()
    assert {row.trained_on for row in march.published().collect()} == {FEBRUARY}

    april = replace(february, month=APRIL, max_drift=0.1)
    april.run()
    retrained = april.published().collect()
    assert {row.trained_on for row in retrained} == {APRIL}
    assert all(
        row.segment == published[row.customer_email].segment for row in retrained
    )
    assert spark.read.parquet(f"{tmp_path}/order_lines").count() == 2
    assert spark.read.parquet(f"{tmp_path}/master_data").count() == 9
    assert_same_rows(february.published(), published.values())


def test_run_date_must_be_first_day_of_month(february):
    with pytest.raises(ValueError, match="first day"):
        replace(february, month=date(2023, 2, 2))
