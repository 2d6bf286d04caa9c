"""Union, align and validate DataFrames with differing schemas."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ColumnMismatchError(ValueError):
    """Raised when incoming columns don't match the target table's schema."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("at least one table is needed")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_with_tag(
    dfs: Mapping[str, DataFrame], tag_column: str = "country"
) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``tag_column``."""
    return union_by_name(
        df.drop(tag_column).select(F.lit(key).alias(tag_column), "*")
        for key, df in dfs.items()
    )


def add_missing_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add missing required columns as empty strings, matching names case-insensitively."""
    existing = {name.lower() for name in df.columns}
    return df.select(
        "*",
        *[F.lit("").alias(name) for name in required if name.lower() not in existing],
    )


def require_same_columns(incoming: StructType, stored: StructType) -> None:
    """Raise unless both schemas have the same column names and types, ignoring order."""
    actual = _count_column_signatures(incoming)
    expected = _count_column_signatures(stored)
    if actual != expected:
        missing = sorted(expected - actual)
        extra = sorted(actual - expected)
        raise ColumnMismatchError(
            f"columns differ from the stored ones: missing {missing}, extra {extra}"
        )


def _count_column_signatures(schema: StructType) -> Counter[str]:
    return Counter(f"{field.name} {field.dataType.simpleString()}" for field in schema)
