"""Strict casting of exported strings. Unparseable values become null, with or without ANSI mode."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
_INTEGER_PATTERN = r"^(-?\d+)(\.0+)?\z"


def is_non_empty(name: str) -> Column:
    """Return true if the string column is neither null nor empty. Never returns null."""
    text = F.col(name)
    return text.isNotNull() & (text != "")


def empty_to_null(name: str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(F.col(name), F.lit(""))


def parse_timestamp(name: str) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    text = F.col(name)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_decimal(name: str) -> Column:
    """Parse a plain decimal as a double, rejecting exponents, commas, plus signs, units and whitespace."""
    text = F.col(name)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(name: str, data_type: str = "bigint") -> Column:
    """Parse an integer that fits ``data_type``, allowing a zero fraction because exports often write 7 as '7.0'."""
    return F.regexp_extract(name, _INTEGER_PATTERN, 1).try_cast(data_type)


def parse_as(name: str, data_type: str) -> Column:
    """Parse a string column as one of the data types used by the orders tables."""
    if data_type == "timestamp_ntz":
        return parse_timestamp(name)
    if data_type == "double":
        return parse_decimal(name)
    if data_type in ("int", "bigint"):
        return parse_integer(name, data_type)
    if data_type == "string":
        return F.col(name)
    raise ValueError(f"no rule for reading {name} as {data_type}")


def hundredths(name: str) -> Column:
    """Convert an amount to whole hundredths so that sums are order-independent. Null becomes 0."""
    return F.coalesce(F.round(F.col(name) * 100), F.lit(0.0))


def total(name: str) -> Column:
    """Sum an amount column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0.0))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def sql_string_literal(text: str) -> str:
    """Quote a string as a Spark SQL literal. Dollar signs are escaped to prevent ``${name}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_nested_literal(value: object, data_type: str) -> str:
    """Build a SQL expression for a nested constant of ``data_type``, such as model parameters.

    Spark constant-folds it into one literal, so lookups need no join and the generated code stays
    the same when only the values change.
    """
    return f"from_json({sql_string_literal(json.dumps(value))}, {sql_string_literal(data_type)})"
