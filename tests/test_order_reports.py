"""Tests for order reports, using synthetic rows and hand-computed expected values."""

from datetime import date

from orderloom.audits import completeness
from orderloom.plans import status_history
from orderloom.reports import (
    histories,
    identities,
    products,
    restatements,
    retention,
    sales,
)
from tests.building import at, lines, shops
from tests.comparing import assert_same_rows


def orders(spark, *rows):
    """Build a DataFrame of order lines, each with a distinct order ID."""
    return lines(
        spark, *[{"increment_id": str(number)} | row for number, row in enumerate(rows)]
    )


def test_conversions_exclude_guest_orders_in_same_second_as_registration(spark):
    orders_df = orders(
        spark,
        {},
        {"created_at": at("2022-01-15 23:00")},
        {"created_at": at("2022-01-15 23:00"), "customer_is_guest": 0},
        {"customer_email": "both"},
        {"customer_email": "both", "customer_is_guest": 2},
        {"customer_email": None},
    )
    actual = histories.conversions(orders_df).select(
        "customer_email", "n_guest_orders", "days_to_register"
    )
    assert_same_rows(actual, [("ann@mail.example", 1, 5)])


def test_daily_sales_counts_distinct_customers_in_trailing_window(spark):
    days = ["2022-12-31", "2023-01-01", "2023-01-02"]
    anonymous_order = {"created_at": at("2023-01-04"), "customer_email": ""}
    orders_df = orders(
        spark,
        *[{"created_at": at(day), "total_paid": 1.0} for day in days],
        anonymous_order,
    )
    actual = (
        sales.compute_daily_sales(
            orders_df, shops(spark, {}), date(2023, 1, 4), trailing_days=2
        )
        .orderBy("day")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        (1, 1.0, 1.0, 1),
        (1, 1.0, 2.0, 1),
        (0, 0.0, 1.0, 1),
        (1, 0.0, 0.0, 0),
    ]


def test_late_payment_restates_order_month(spark):
    lines_df = lines(
        spark,
        {"total_paid": 10.0},
        {"total_paid": 30.0, "updated_at": at("2022-03-05")},
        {"total_paid": None, "updated_at": at("2022-04-05")},
        {"increment_id": "2", "total_paid": 10.0, "updated_at": at("2022-03-01")},
        {"increment_id": "3", "total_paid": 99.0, "updated_at": None},
    )
    actual = restatements.compute_restatements(lines_df).drop("country", "month")
    assert_same_rows(actual, [(0, 1, 10.0, 0.25), (2, 2, 40.0, 1.0), (3, 2, 40.0, 1.0)])


def test_lifecycle_flows_track_acquisition_retention_churn_and_reactivation(spark):
    orders_df = orders(
        spark,
        *[{"created_at": at(f"2022-{month:02}-20")} for month in (1, 1, 3, 6)],
        {"created_at": None},
    )
    flows = retention.compute_lifecycle_flows(
        orders_df, date(2022, 7, 31), active_months=2
    ).collect()
    expected = {
        1: (1, 0, 0, 0, 1),
        3: (0, 1, 0, 0, 1),
        5: (0, 0, 0, 1, 0),
        6: (0, 0, 1, 0, 1),
    }
    expected |= dict.fromkeys((2, 4, 7), (0, 0, 0, 0, 1))
    assert {row.month.month: row[2:] for row in flows} == expected


def test_product_crossing_revenue_threshold_gets_higher_class(spark):
    revenue_by_sku = {"a": 70.0, "b": 20.0, "c": 5.0, "d": 5.0, "e": None, None: 500.0}
    items = [
        {"sku": sku, "row_total": revenue} for sku, revenue in revenue_by_sku.items()
    ]
    actual = products.classify_products_by_revenue(lines(spark, *items, *items)).select(
        "position", "sku", "revenue_class"
    )
    assert_same_rows(
        actual,
        [(1, "a", "A"), (2, "b", "A"), (3, "c", "B"), (4, "d", "C"), (5, "e", "C")],
    )


def test_reorder_cycles_ignore_same_day_repeat_purchases(spark):
    timestamps = ["2022-01-01 08:00", "2022-01-01 09:00", "2022-01-11", "2022-01-31"]
    orders_df = orders(
        spark,
        *[{"sku": "a", "created_at": at(timestamp)} for timestamp in timestamps],
        {"sku": "b"},
    )
    assert_same_rows(
        products.compute_reorder_cycles(orders_df),
        [("CZ", "a", 1, 1, 2, 15.0), ("CZ", "b", 1, 0, 0, None)],
    )


def test_shop_overlap_normalizes_email_case_and_whitespace(spark):
    lines_df = lines(
        spark,
        {},
        {"country": "SK", "customer_email": " ANN@mail.example"},
        {"customer_email": " "},
    )
    assert_same_rows(identities.compute_shop_overlap(lines_df), [(["CZ", "SK"], 2, 1)])


def test_daily_backlog_is_zero_for_status_entered_and_exited_on_same_day(spark):
    versions = {
        "2022-01-11 08:00": "new",
        "2022-01-11 09:00": "paid",
        "2022-01-13": "sent",
    }
    lines_df = lines(
        spark,
        *[
            {"updated_at": at(timestamp), "status": status}
            for timestamp, status in versions.items()
        ],
    )
    actual = status_history.compute_daily_backlog(
        status_history.build_status_periods(lines_df), date(2022, 1, 14)
    )
    backlog_by_status = {
        "new": {11: 0, 12: 0, 13: 0, 14: 0},
        "paid": {11: 1, 12: 1, 13: 0, 14: 0},
        "sent": {13: 1, 14: 1},
    }
    expected = [
        (status, day, n)
        for status, daily_counts in backlog_by_status.items()
        for day, n in daily_counts.items()
    ]
    assert_same_rows(actual.selectExpr("status", "day(day)", "n_orders"), expected)


def test_number_gaps_count_edited_orders_under_their_base_number(spark):
    lines_df = lines(
        spark,
        *[{"increment_id": number} for number in ("001", "002-1", "006", "6", "x", "")],
    )
    assert_same_rows(completeness.number_gaps(lines_df), [("CZ", 3, 5, 3)])


def test_total_mismatches_check_only_latest_order_version(spark):
    item = {"item_id": 1, "row_total": 10.0, "shipping_amount": 2.0}
    paid_item = item | {"total_paid": 12.0, "updated_at": at("2022-02-01")}
    without_totals = item | {"increment_id": "3"}
    lines_df = lines(
        spark,
        item,
        paid_item,
        paid_item,
        item | {"increment_id": "2", "total_due": 20.0},
        without_totals,
    )
    assert_same_rows(
        completeness.find_total_mismatches(lines_df).select(
            "increment_id", "difference"
        ),
        [("2", 8.0)],
    )
