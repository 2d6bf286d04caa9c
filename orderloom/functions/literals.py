"""Lossless conversion of Python literal strings to JSON."""

import ast
import json
import warnings

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.payloads import is_json

# Cases where swapping quotes could change the meaning: escapes, double quotes and unquoted JSON keywords.
_NEEDS_FULL_PARSE_PATTERN = r'["\\]|(?:^|[\[:,])\s*+(?:null|true|false)'


def with_literal_as_json(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target`` with the Python literal in ``source`` converted to JSON, or null if malformed.

    About 90% of values convert exactly by swapping quotes, which runs entirely in the JVM. Only the
    rest (apostrophes, escapes, None, True, False) fall back to Python's parser in a pandas UDF.
    """
    text = F.col(source)
    fast_path_json = F.col(target)
    requoted = F.replace(text, F.lit("'"), F.lit('"'))
    return df.withColumn(
        target,
        F.when(~text.rlike(_NEEDS_FULL_PARSE_PATTERN) & is_json(requoted), requoted),
    ).withColumn(
        target,
        F.coalesce(
            fast_path_json, _literal_to_json(F.when(fast_path_json.isNull(), text))
        ),
    )


def _literal_to_json(text: Column) -> Column:
    # Nested functions are pickled by value, so executors don't need this package installed.
    allowed_nodes = (
        ast.Expression,
        ast.List,
        ast.Dict,
        ast.Constant,
        ast.UnaryOp,
        ast.USub,
        ast.UAdd,
        ast.Load,
    )

    def convert(literal: str) -> str | None:
        try:
            tree = ast.parse(literal.strip(), mode="eval")
            if all(isinstance(node, allowed_nodes) for node in ast.walk(tree)):
                return json.dumps(ast.literal_eval(tree), allow_nan=False)
        except (SyntaxError, ValueError, TypeError, RecursionError, MemoryError):
            pass
        return None

    @F.pandas_udf("string")
    def literal_to_json(literals: pd.Series) -> pd.Series:
        with warnings.catch_warnings(action="ignore"):
            return literals.map(convert, na_action="ignore")

    return literal_to_json(text)
