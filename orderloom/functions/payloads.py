"""Nested order payloads: quote normalization, strict JSON parsing and typed field access.

Shops export nested values as Python literals. Swapping the quotes converts most of them to JSON;
``orderloom.functions.literals`` also handles those that need a full parse.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schema import PAYLOAD_COPIES, to_ddl

GIFT_LABEL = "Gift from rule"

# In these columns, existing double quotes are stripped before single quotes are converted.
_QUOTE_STRIPPED_COLUMNS = ("items", "payment")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def swap_quotes(name: str) -> Column:
    """Replace single quotes with JSON double quotes in a payload column."""
    text = (
        F.replace(name, F.lit('"'), F.lit(""))
        if name in _QUOTE_STRIPPED_COLUMNS
        else F.col(name)
    )
    return F.replace(text, F.lit("'"), F.lit('"'))


def to_json_style(name: str) -> Column:
    """Build the stored JSON-style copy of a payload column, removing the colon after gift labels in ``items``."""
    text = swap_quotes(name)
    return (
        F.replace(text, F.lit(GIFT_LABEL + ":"), F.lit(GIFT_LABEL))
        if name == "items"
        else text
    )


def json_style_columns() -> dict[str, Column]:
    """Return all four JSON-style copies keyed by column name, for ``withColumns``."""
    return {
        copy_name: to_json_style(name) for name, copy_name in PAYLOAD_COPIES.items()
    }


def is_json(text: Column) -> Column:
    """Return true if the entire string is a single valid JSON value. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the string is
    parsed as the first element of an array, followed by its hash as a sentinel that must parse unchanged.
    """
    sentinel = F.xxhash64(text).cast("string")
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(pair, 1).eqNullSafe(sentinel)


def parse_json_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse a JSON object into a struct with one variant field per key. Any other input yields null."""
    return F.when(
        text.rlike(r"^\s*\{") & is_json(text),
        F.from_json(text, _variant_struct_schema(keys)),
    )


def parse_json_objects(text: Column, keys: Iterable[str]) -> Column:
    """Parse each element of a JSON array like ``parse_json_object``. Any other input yields null."""
    element_schema = _variant_struct_schema(keys)
    parsed = F.from_json(text, f"array<{element_schema}>")
    fallback = F.transform(
        F.from_json(text, "array<variant>"),
        lambda value: F.try_variant_get(value, "$", element_schema),
    )
    return F.when(text.rlike(r"^\s*\[") & is_json(text), F.coalesce(parsed, fallback))


def variant_as_type(value: Column | str, data_type: str) -> Column:
    """Extract a variant as 'string', 'bigint' (integers) or 'double' (any number).

    Values of a different type become null instead of being coerced.
    """
    actual_type = F.schema_of_variant(value)
    type_matches = (
        ~actual_type.isin("STRING", "BOOLEAN")
        if data_type == "double"
        else actual_type == data_type.upper()
    )
    return F.when(type_matches, F.try_variant_get(value, "$", data_type))


def extract_json_structure(text: Column) -> Column:
    """Extract the braces and quoted keys of valid JSON, in order. Identical structures yield equal arrays."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf"({_STRING}(?=\s*+:)|[{{}}])|{_STRING}"), 1
    )
    return F.array_remove(tokens, "")


def extract_key_paths(structure: Column | str) -> Column:
    """Return the distinct dotted key paths in an ``extract_json_structure`` result. Arrays add no path segment."""

    def consume_token(state: Column, token: Column) -> Column:
        keys, paths = state["keys"], state["paths"]
        parent_keys = F.slice(keys, 1, F.size(keys) - 1)
        key_path = F.array_append(parent_keys, F.try_parse_json(token).cast("string"))
        return (
            F.when(token == "{", _traversal_state(F.array_append(keys, ""), paths))
            .when(token == "}", _traversal_state(parent_keys, paths))
            .otherwise(
                _traversal_state(
                    key_path, F.array_union(paths, F.array(F.array_join(key_path, ".")))
                )
            )
        )

    empty_array = F.array().cast("array<string>")
    return F.aggregate(
        structure, _traversal_state(empty_array, empty_array), consume_token
    )["paths"]


def _traversal_state(keys: Column, paths: Column) -> Column:
    return F.struct(keys.alias("keys"), paths.alias("paths"))


def _variant_struct_schema(keys: Iterable[str]) -> str:
    return f"struct<{to_ddl(dict.fromkeys(keys, 'variant'))}>"
