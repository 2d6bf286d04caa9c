"""Tests comparing reports with brute-force implementations and covering edge cases with synthetic rows."""

import ast
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.audits import deliveries, profiles
from orderloom.audits.freshness import check_freshness
from orderloom.reports import payloads
from orderloom.reports.active_customers import approx_active_customers
from orderloom.reports.calendars import build_shop_calendars
from orderloom.schema import PAYLOAD_COPIES
from orderloom.sources.tables import ORDER_LINES_SQL
from tests.brute_force import INVALID_JSON, normalize_json_text, load_json
from tests.building import BLOB_SCHEMA, at, create_df, records, shops
from tests.comparing import assert_same_rows, fetch_rows

PANDAS_FREQUENCIES = {
    "day": "D",
    "business_day": "B",
    "week": "W",
    "month_start": "MS",
    "month_end": "ME",
    "quarter_start": "QS",
    "quarter_end": "QE",
    "year_start": "YS",
    "year_end": "YE",
    **{alias: alias for alias in ("5h", "10D", "3B", "2W", "W-WED", "2MS", "ME", "QE")},
}


@pytest.fixture(scope="module")
def staged(rough_dir):
    return fetch_rows(rough_dir, "FROM raw_orders")


def parse_json_column(record, column):
    return load_json(normalize_json_text(column, record[column]))


def get_nested_value(value, *keys):
    try:
        for key in keys:
            value = value[key]
        return value
    except (KeyError, IndexError, TypeError):
        return None


def test_normalise_payloads_converts_to_json_and_flags_invalid_columns(
    spark, rough_dir, staged
):
    expected = []
    for record in staged:
        normalized = {
            json_column: normalize_json_text(name, record[name])
            for name, json_column in PAYLOAD_COPIES.items()
        }
        invalid_columns = [
            name
            for name, text in normalized.items()
            if text and load_json(text) is INVALID_JSON
        ]
        expected.append(
            (
                record["filenm"],
                record["increment_id"],
                *normalized.values(),
                invalid_columns,
            )
        )
    assert_same_rows(payloads.normalise_payloads(spark, rough_dir), expected)


def test_parse_order_items_matches_literal_eval(spark, rough_dir, staged, tmp_path):
    expected, malformed = [], []
    for record in (record for record in staged if record["items"]):
        key = (record["filenm"], record["increment_id"])
        try:
            items = ast.literal_eval(record["items"])
        except SyntaxError:
            malformed.append((*key, record["items"]))
            continue
        for position, item in enumerate(items, start=1):
            numeric_values = [
                float(item[name]) for name in ("qty_ordered", "price", "row_total")
            ]
            expected.append(
                (
                    *key,
                    position,
                    item["item_id"],
                    item.get("sku"),
                    item["name"],
                    *numeric_values,
                )
            )
    assert_same_rows(
        payloads.parse_order_items(spark, rough_dir, str(tmp_path / "bad")), expected
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "bad")), malformed)


def test_unnest_items_accepts_only_arrays_of_objects(spark, tmp_path):
    invalid_payloads = [
        "[{'sku': 'a'}, 1]",
        "[{'sku': 'a'}, None]",
        "['{']",
        "{'sku': 'a'}",
        "None",
    ]
    records_df = records(
        spark,
        *[
            {"items": text}
            for text in [*invalid_payloads, "[]", "[{}, {'sku': 7, 'price': True}]"]
        ],
    )
    actual = payloads.unnest_items(records_df, str(tmp_path / "bad")).select(
        "position", "sku", "price"
    )
    assert_same_rows(actual, [(1, None, None), (2, None, None)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("items"),
        [(text,) for text in invalid_payloads],
    )


def test_parse_order_details_extracts_nested_fields(spark, rough_dir, staged):
    expected = []
    for record in staged:
        billing = parse_json_column(record, "billing_address")
        payment = parse_json_column(record, "payment")
        shipments = get_nested_value(
            parse_json_column(record, "extension_attributes"), "shipping_assignments"
        )
        address_fields = (
            get_nested_value(billing, "city"),
            get_nested_value(billing, "postcode"),
            get_nested_value(billing, "street", 0),
        )
        shipping_fields = (
            None if shipments is None else len(shipments)
        ), get_nested_value(shipments, 0, "shipping", "method")
        payment_fields = get_nested_value(payment, "method"), get_nested_value(
            payment, "amount_ordered"
        )
        expected.append(
            (
                record["filenm"],
                record["increment_id"],
                *address_fields,
                *shipping_fields,
                *payment_fields,
            )
        )
    assert_same_rows(payloads.parse_order_details(spark, rough_dir), expected)


def test_payload_key_counts_match_brute_force(spark, rough_dir, staged):
    def get_key_paths(value, prefix=""):
        if isinstance(value, list):
            return {
                path for element in value for path in get_key_paths(element, prefix)
            }
        if isinstance(value, dict):
            return {
                path
                for key, child in value.items()
                for path in {prefix + key} | get_key_paths(child, f"{prefix}{key}.")
            }
        return set()

    expected = []
    for column in PAYLOAD_COPIES:
        valid_payloads = [
            value
            for record in staged
            if (value := parse_json_column(record, column)) is not INVALID_JSON
        ]
        counts = Counter(
            path for value in valid_payloads for path in get_key_paths(value)
        )
        expected += [
            (column, path, n, len(valid_payloads)) for path, n in counts.items()
        ]
    assert_same_rows(payloads.payload_key_census(spark, rough_dir), expected)


def test_gift_rule_usage_counts_distinct_orders_and_skus(spark, rough_dir, staged):
    orders_by_rule = defaultdict(set)
    skus_by_rule = defaultdict(set)
    for record in staged:
        items = parse_json_column(record, "items")
        for item in items if isinstance(items, list) else []:
            if item["name"].startswith("Gift from rule"):
                rule = (
                    record["country"],
                    item["name"].removeprefix("Gift from rule").strip(" "),
                )
                orders_by_rule[rule].add(record["increment_id"])
                skus_by_rule[rule].add(item.get("sku"))
    expected = [
        (
            *rule,
            len(orders_by_rule[rule] - {None, ""}),
            len(skus_by_rule[rule] - {None}),
        )
        for rule in orders_by_rule
    ]
    assert_same_rows(payloads.gift_rule_usage(spark, rough_dir), expected)


def test_calendars_match_pandas_date_range(spark):
    start, end = date(2019, 12, 15), date(2021, 3, 31)
    shops_df = shops(
        spark,
        {"start_date": start},
        {"country": "late", "start_date": end + timedelta(days=1)},
    )
    expected = [
        ("CZ", name, day.to_pydatetime(), position)
        for name, alias in PANDAS_FREQUENCIES.items()
        for position, day in enumerate(pd.date_range(start, end, freq=alias))
    ]
    assert_same_rows(
        build_shop_calendars(shops_df, list(PANDAS_FREQUENCIES), end, ascending=True),
        expected,
    )


def test_calendar_starts_from_today_by_default_and_rejects_unknown_frequency(spark):
    latest_df = build_shop_calendars(shops(spark, {}), ["day"]).where("position = 0")
    assert latest_df.select(
        F.col("created_dt").cast("date") == F.current_date()
    ).first()[0]
    with pytest.raises(ValueError, match="fortnight"):
        build_shop_calendars(shops(spark, {}), ["fortnight"])


def test_blob_exactly_at_max_age_is_fresh(spark):
    blobs_df = create_df(
        spark,
        BLOB_SCHEMA,
        [("a", at("2023-01-01"), 0), ("future", at("2023-01-03"), 0)],
    )
    checks_df = create_df(
        spark,
        "path string, max_age_hours int",
        [("a", 24), ("a", 23), ("A", 99), ("future", 0)],
    )
    actual = check_freshness(checks_df, blobs_df, at("2023-01-02")).select(
        "max_age_hours", "age_hours", "is_stale"
    )
    assert_same_rows(
        actual,
        [(24, 24.0, False), (23, 24.0, True), (99, None, True), (0, -24.0, False)],
    )


def test_prefixes_match_whole_folders_and_shop_files_are_deduplicated(spark):
    paths = [
        "raw/c_z",
        "raw/c_z/a",
        "raw/c_z/new/b",
        "raw/cXz/c",
        "raw/c_z_test/d",
        "RAW/c_z/e",
        "old/raw/c_z/f",
    ]
    blobs_df = create_df(
        spark, BLOB_SCHEMA, [(path, at("2023-01-01"), 0) for path in paths]
    )
    shops_df = shops(
        spark, {"raw_prefixes": ["raw/c_z/new", "raw/c_z", "raw/c_z", "none"]}
    )
    assert_same_rows(
        deliveries.get_shop_files(blobs_df, shops_df).select("path"),
        [("raw/c_z/a",), ("raw/c_z/new/b",)],
    )
    assert deliveries.match_blobs_to_prefixes(blobs_df, shops_df).count() == 5


def test_delivery_gaps_include_leading_and_trailing_gaps(spark):
    days = ["2022-12-20", "2023-01-03", "2023-01-04", "2023-02-01"]
    blobs_df = create_df(
        spark, BLOB_SCHEMA, [(f"raw/cz/{day}", at(day), 0) for day in days]
    )
    shops_df = shops(
        spark,
        {},
        {"country": "SK", "raw_prefixes": []},
        {"country": "IT", "start_date": date(2024, 1, 1)},
    )
    actual = deliveries.find_delivery_gaps(blobs_df, shops_df, date(2023, 1, 9))
    expected = [("CZ", 1, 2), ("CZ", 5, 9), ("SK", 1, 9)]
    assert_same_rows(
        actual,
        [
            (shop, date(2023, 1, start), date(2023, 1, end), end - start + 1)
            for shop, start, end in expected
        ],
    )


def test_profiles_count_duplicates_and_nulls_for_any_column_name_and_type(spark):
    schema = (
        "column_no string, `{table}` int, label array<string>, value_0 decimal(5,2)"
    )
    tables = {
        "CZ": create_df(
            spark,
            schema,
            [(None, 1, ["a", None], None)] * 2 + [(None, 0, [], None), {}],
        ),
        "SK": create_df(
            spark,
            "label string, `{table}` double",
            [("1", float("nan")), ("1 ", float("nan"))],
        ),
    }
    expected = [
        ("CZ", "column_no", 4, 4, 0, 0, 0, None),
        ("CZ", "{table}", 4, 1, 0, 2, 2, None),
    ]
    expected += [
        ("CZ", "label", 4, 1, 0, 2, 2, None),
        ("CZ", "value_0", 4, 4, 0, 0, 0, None),
    ]
    expected += [
        ("SK", "label", 2, 0, 0, 2, 1, 2),
        ("SK", "{table}", 2, 0, 0, 1, 2, None),
    ]
    assert_same_rows(profiles.profile_columns(tables), expected)


def test_profiles_handle_empty_tables_and_unusual_columns(spark):
    tables = {
        "CZ": create_df(
            spark, "`a.b` string, n double", [("🙂🙂", 0.0), ("", -0.0), (None, None)]
        ),
        "SK": create_df(spark, "flag boolean", []),
    }
    expected = [
        ("CZ", "a.b", 3, 1, 1, 2, 1, 2),
        ("CZ", "n", 3, 1, 0, 1, 2, None),
        ("SK", "flag", 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(profiles.profile_columns(tables), expected)
    drift_df = profiles.compare_column_completeness(
        {"SK": tables["SK"]}, create_df(spark, "country string", [("CZ",)])
    )
    assert_same_rows(
        drift_df,
        [
            ("SK", "flag", "stored_only", 0, None),
            ("SK", "country", "incoming_only", None, 0),
        ],
    )


def test_approx_active_customers_is_within_tolerance(spark, rough_dir):
    exact_counts = fetch_rows(
        rough_dir,
        f"""SELECT coalesce(country, 'ALL'), period, CAST(date_trunc(period, created_at) AS DATE) AS start,
                   count(DISTINCT customer_email) AS n
            FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM ({ORDER_LINES_SQL}))
            WHERE created_at IS NOT NULL AND customer_email <> '' GROUP BY period, start, ROLLUP (country)""",
    )
    expected = {
        tuple(row.values())[:3]: pytest.approx(row["n"], rel=0.03, abs=1)
        for row in exact_counts
    }
    assert {
        row[:3]: row.n_customers
        for row in approx_active_customers(spark, rough_dir).collect()
    } == expected


def test_frequent_emails_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    email_expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 99 = 1 THEN ''
                      WHEN id % 210 = 2 THEN 'light' ELSE string(id) END"""
    emails_df = spark.range(207_900).selectExpr(
        "'CZ' AS country", f"{email_expr} AS customer_email"
    )
    actual = {
        row.customer_email: row.n_rows
        for row in profiles.find_frequent_addresses(emails_df).collect()
    }
    assert actual == pytest.approx({None: 69_300, "": 2100}, abs=200)
