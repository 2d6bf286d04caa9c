"""Tests for column expressions. All malformed and edge-case inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from orderloom.functions import cleaning, dates, delimited, paths, payloads, values
from orderloom.functions.literals import with_literal_as_json
from tests import brute_force
from tests.building import at, create_df, override_conf


def evaluate_expression(spark, expression, inputs, column="text"):
    df = create_df(spark, f"{column} string", [(text,) for text in inputs]).select(
        column, expression
    )
    return dict(df.collect())


def assert_evaluates_to(spark, expression, expected, column="text"):
    assert evaluate_expression(spark, expression, expected, column) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_strict_timestamp_and_number_formats(spark, ansi):
    invalid_timestamps = [
        None,
        "",
        "0000-00-00 00:00:00",
        "2023-02-30 10:00:00",
        "31.01.2023 10:15",
        "2023-01-01",
    ]
    invalid_timestamps += [
        "2023-1-1 1:00:00",
        "2023-01-01T10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:00\n",
    ]
    invalid_numbers = [
        None,
        "",
        "12,5",
        "n/a",
        "9.9 EUR",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "٣",
    ]
    dst_gap_timestamp = "2023-03-26 02:30:00"
    with override_conf(spark, "spark.sql.ansi.enabled", ansi):
        valid_timestamps = {dst_gap_timestamp: at(dst_gap_timestamp)}
        assert_evaluates_to(
            spark,
            values.parse_timestamp("text"),
            dict.fromkeys(invalid_timestamps) | valid_timestamps,
        )
        assert_evaluates_to(
            spark,
            values.parse_decimal("text"),
            dict.fromkeys(invalid_numbers) | {"-007.50": -7.5, "3": 3.0},
        )
        integer_cases = {"7.00": 7, "-7": -7, "7.5": None, "2147483648": None}
        assert_evaluates_to(
            spark,
            values.parse_integer("text", "int"),
            dict.fromkeys(invalid_numbers) | integer_cases,
        )


def test_nullifies_junk_and_preserves_near_matches(spark):
    junk = [
        "a\nDefault Stock\nb",
        "shipping_assignments",
        "shippingXassignments",
        "shipping\nassignments",
    ]
    junk.append("shipping🙂assignments")
    preserved = [
        None,
        "",
        "default stock",
        "shippingassignments",
        "shipping__assignments",
        "Shipping_Assignments",
    ]
    assert_evaluates_to(
        spark,
        cleaning.nullify_junk("text"),
        dict.fromkeys(junk) | {text: text for text in preserved},
    )


def test_unparseable_guest_flag_counts_as_registered(spark):
    expected = {
        None: False,
        "1": False,
        "1.0": False,
        "01": False,
        "0": True,
        "2": True,
        "": True,
        "yes": True,
    }
    assert_evaluates_to(
        spark, cleaning.is_registered("text", values.parse_integer("text")), expected
    )


def test_seconds_between_ignores_session_time_zone(spark):
    start = dates.timestamp_literal(at("2023-03-26 01:00:00"))
    end = dates.timestamp_literal(at("2023-03-26 04:00:00.5"))
    assert (
        spark.range(1).select(dates.seconds_between(start, end)).first()[0]
        == 3 * 3600 + 0.5
    )


def test_ancestor_folders(spark):
    expected = {
        "a/b/c.csv": ["a", "a/b"],
        "a": [],
        "": [],
        "a/": ["a"],
        "a//b": ["a", "a/"],
        "/a": [""],
    }
    assert_evaluates_to(spark, paths.ancestor_folders("text"), expected)


def test_nested_sql_literal_preserves_special_characters(spark):
    constant = {"it's \\ ž": [0.1, 1e-300], '"${x}"': []}
    assert (
        spark.range(1)
        .selectExpr(values.sql_nested_literal(constant, "map<string, array<double>>"))
        .first()[0]
        == constant
    )


def test_split_fields_round_trips_randomly_quoted_values(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('ab~"\n\\ ž🙂', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]

    def serialize_field(value):
        needs_quotes = any(char in value for char in '~"\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    assert_evaluates_to(
        spark,
        delimited.split_fields("text"),
        {"~".join(map(serialize_field, row)): row for row in rows},
    )


def test_split_fields_preserves_text_with_unescaped_or_unclosed_quotes(spark):
    expected = {'5" nail~"x"': ['5" nail', "x"], 'a~"cut~off': ["a", "cut~off"]}
    assert_evaluates_to(spark, delimited.split_fields("text"), expected)


def test_very_long_values_do_not_cause_stack_overflow(spark):
    value = 'a"\n' * 100_000
    content = 'h~i\n"' + value.replace('"', '""') + '"~x'
    records_df = create_df(spark, "content string", [(content,)]).select(
        F.explode(delimited.record_texts()).alias("record")
    )
    assert [
        row[0] for row in records_df.select(delimited.split_fields()).collect()
    ] == [[value, "x"]]


@pytest.mark.parametrize("column", ["billing_address", "items", "payment"])
def test_to_json_style_matches_brute_force(spark, column):
    inputs = [
        None,
        "",
        """{'n': "D'Arc", 'g': 'Gift from rule: x', 'h': 'gift from rule: ’'}""",
    ]
    assert_evaluates_to(
        spark,
        payloads.to_json_style(column),
        {text: brute_force.normalize_json_text(column, text) for text in inputs},
        column,
    )


def test_is_json_accepts_only_complete_and_strictly_valid_values(spark):
    valid = [
        "{}",
        "[]",
        ' {"a": [1, null, true]}\n',
        '"\\u00e9"',
        "null",
        "-1.5e3",
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        " ",
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        "[1]]",
        "1, 2",
        "1], [2",
        '{"a": None}',
        "[1,]",
    ]
    invalid += ['"\\xa0"', '"a\tb"', "NaN", "01", "{'a': 1}", '{"a": "cut']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_evaluates_to(spark, payloads.is_json(F.col("text")), expected)


def test_json_fields_with_mismatched_types_are_null(spark):
    value = payloads.parse_json_object(F.col("text"), ["v"])["v"]
    expression = F.struct(
        *[
            payloads.variant_as_type(value, data_type)
            for data_type in ("string", "bigint", "double")
        ]
    )
    expected = {
        '{"v": "7"}': ("7", None, None),
        '{"v": 7}': (None, 7, 7.0),
        '{"v": 7.5}': (None, None, 7.5),
    }
    null_cases = ['{"v": true}', '{"v": null}', '{"v": [7]}', "{}", "[7]"]
    assert_evaluates_to(
        spark, expression, expected | dict.fromkeys(null_cases, (None, None, None))
    )


def test_json_array_parsing_preserves_element_positions(spark):
    expression = F.transform(
        payloads.parse_json_objects(F.col("text"), ["v"]),
        lambda item: payloads.variant_as_type(item["v"], "bigint"),
    )
    array_cases = {
        "[]": [],
        ' [{"v": 1}, null]': [1, None],
        '[2, "{}", [{"v": 3}], {"v": 4}]': [None, None, None, 4],
    }
    array_cases['[{"v": 5, "v": 6}]'] = [6]
    assert_evaluates_to(
        spark,
        expression,
        array_cases | dict.fromkeys([None, "", '{"v": 1}', '[{"v": 1}] x']),
    )


def test_key_paths_ignore_array_nesting_and_json_syntax_in_strings(spark):
    text = json.dumps(
        {
            "a": [[{"b": '{"x": 1}'}], {"b": {}, "ž": {"d": 1}}],
            "e": ["f", ":"],
            "": {"g": None},
        }
    )
    actual = evaluate_expression(
        spark,
        payloads.extract_key_paths(payloads.extract_json_structure(F.col("text"))),
        [text, "[1]"],
    )
    assert actual == {text: ["a", "a.b", "a.ž", "a.ž.d", "e", "", ".g"], "[1]": []}


def test_python_literals_round_trip_through_json(spark):
    names = [
        "plain: None, True",
        "it's",
        'say "hi"',
        "both ' and \"",
        "back\\slash\n\xa0",
        "\U000e0001🙂",
        ", null",
    ]
    originals = [[{"name": name, "n": -1.5}] for name in names] + [
        [{"weight": None, "virtual": True}],
        [],
    ]
    invalid = [
        "[{'a': 1}",
        "[{'a': null}]",
        "({'a': 1},)",
        "[{'a': b'x'}]",
        "[{'a': open('x')}]",
        "[] x",
        "",
        None,
    ]
    df = create_df(
        spark, "text string", [(text,) for text in [*map(repr, originals), *invalid]]
    )
    parsed = dict(with_literal_as_json(df, "text", "value").collect())
    assert [json.loads(parsed[repr(original)]) for original in originals] == originals
    assert [parsed[text] for text in invalid] == [None] * len(invalid)
