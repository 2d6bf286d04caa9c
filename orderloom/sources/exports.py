"""Read export files with differing headers in a single scan, regardless of the number of files or layouts.

Files are first loaded as *texts*: rows with a ``path`` and a ``content`` that starts with the header.
A table that already contains file contents can skip this step. Texts are split into records, and
each record's fields are mapped to columns by name, using the header of its source file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.delimited import (
    extract_column_names,
    record_texts,
    split_fields,
)
from orderloom.functions.payloads import json_style_columns
from orderloom.functions.values import sql_nested_literal
from orderloom.operators.bounded import collect_at_most
from orderloom.schema import EXPORT_COLUMNS, quoted
from orderloom.session import get_max_whole_file_bytes
from orderloom.sources.fetching import fetch_contents
from orderloom.sources.large_files import fetch_chunks
from orderloom.sources.listing import list_files

_MAX_COLUMNS = 2000

# Shuffle adjacent records together for better compression.
_RECORDS_PER_BUNDLE = 256


def find_exports(
    spark: SparkSession, paths: str | Sequence[str], root: str | None = None
) -> DataFrame:
    """List the given files and all files under the given directories, without filtering by name.

    ``path`` is relative to ``root`` if provided; otherwise it is the file's full URI.
    """
    files_df = list_files(spark, paths, root)
    return files_df if root else files_df.withColumn("path", F.col("uri"))


def fetch_texts(files_df: DataFrame) -> DataFrame:
    """Read the contents of the listed files, preserving the input columns. No other files are opened.

    Large files are split into chunks, each with the file's header and a ``records_before`` count.
    """
    max_bytes = get_max_whole_file_bytes(files_df.sparkSession)
    texts_df = fetch_contents(files_df.where(F.col("size_bytes") <= max_bytes))
    large_files_df = files_df.where(F.col("size_bytes") > max_bytes)
    if large_files_df.isEmpty():
        return texts_df
    return texts_df.withColumn("records_before", F.lit(0)).unionByName(
        fetch_chunks(large_files_df, block_bytes=max_bytes // 4 + 1)
    )


def parse_records(
    texts_df: DataFrame, *extra_cols: str | Column, balance: bool = False
) -> DataFrame:
    """Return one row per record: ``path``, header ``names``, 1-based ``record_no``, ``record`` and ``fields``.

    ``extra_cols`` are evaluated once per text and copied to its records. They may reference ``names``.

    Export sizes are heavily skewed. With ``balance``, records are rebalanced into evenly sized
    partitions before their fields are parsed, so the skew does not affect tasks or output files.
    """
    records_before = (
        F.col("records_before") if "records_before" in texts_df.columns else F.lit(0)
    )
    records_df = (
        texts_df.withColumn("names", extract_column_names())
        .select("path", *extra_cols, "names", "content", records_before.alias("before"))
        .select("*", F.posexplode(record_texts()).alias("offset", "record"))
        .withColumn("record_no", F.expr("1L + before + offset"))
        .drop("content", "before", "offset")
    )
    if balance:
        bundled_df = records_df.withColumn(
            "_bundle", F.expr(f"record_no DIV {_RECORDS_PER_BUNDLE}")
        )
        records_df = bundled_df.hint("rebalance", "path", "_bundle").drop("_bundle")
    return records_df.withColumn("fields", split_fields())


def fetch_records(files_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Read the listed files and apply ``parse_records``, rebalancing only when file sizes require it.

    Small files (up to 1/16 of the whole-file read limit) are already evenly distributed when read.
    Their records stay in the same partitions, and only records from larger files are shuffled.
    """
    max_small_bytes = get_max_whole_file_bytes(files_df.sparkSession) // 16
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    is_small = F.col("size_bytes") <= max_small_bytes
    total_small_bytes, num_large_files = files_df.agg(
        F.sum(F.when(is_small, F.col("size_bytes"))), F.count_if(~is_small)
    ).first()
    # This little data is cheap to shuffle and would otherwise be written as one tiny file per core.
    if (total_small_bytes or 0) <= max_small_bytes * parallelism:
        return parse_records(fetch_texts(files_df), *extra_cols, balance=True)
    records_df = parse_records(fetch_texts(files_df.where(is_small)), *extra_cols)
    if num_large_files:
        records_df = records_df.unionByName(
            parse_records(
                fetch_texts(files_df.where(~is_small)), *extra_cols, balance=True
            )
        )
    return records_df


def resolve_output_columns(texts_df: DataFrame, required: Sequence[str]) -> list[str]:
    """Return the standard columns, then the required columns, then any others found in the headers."""
    names_df = (
        texts_df.select(F.explode(extract_column_names()).alias("name"))
        .where("name != ''")
        .distinct()
    )
    header_names = sorted(
        row.name
        for row in collect_at_most(
            names_df, _MAX_COLUMNS, "distinct column names in the headers"
        )
    )
    return deduplicate_names([*EXPORT_COLUMNS, *required, *header_names])


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Deduplicate names case-insensitively, preserving order and keeping the first occurrence."""
    unique_names: dict[str, str] = {}
    for name in names:
        unique_names.setdefault(name.lower(), name)
    return list(unique_names.values())


def field_positions(columns: Sequence[str], required: Sequence[str] | Column) -> Column:
    """Build ``positions``, each column's 1-based header index. Missing columns get 0 if ``required``, else null.

    Pass the result to ``parse_records``. ``required`` may be an array column if it varies by file.
    """

    def to_lowercase_array(names: Sequence[str] | Column) -> Column:
        if isinstance(names, Column):
            return F.transform(names, F.lower)
        return F.expr(
            sql_nested_literal([name.lower() for name in names], "array<string>")
        )

    def find_position(name: Column) -> Column:
        position = F.when(
            F.array_contains("names", name), F.array_position("names", name).cast("int")
        )
        return position.when(F.array_contains(to_lowercase_array(required), name), 0)

    return F.transform(to_lowercase_array(columns), find_position).alias("positions")


def extract_field_values(
    records_df: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select ``extra_cols``, followed by each record's fields mapped to ``columns`` using ``positions``.

    Empty fields and fields missing from short records become null; extra fields are dropped.
    A column missing from the file is '' if required and null otherwise.
    """

    def get_value(position: Column) -> Column:
        field = F.get("fields", position - 1)
        return F.when(position == 0, "").when(field != "", field)

    # Use transform: one expression per column would generate a method too large for the JVM to compile.
    values = F.transform("positions", get_value)
    column_exprs = [
        f"_values[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    ]
    return records_df.withColumn("_values", values).selectExpr(
        *extra_cols, *column_exprs
    )


def to_export_columns(
    records_df: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Apply ``extract_field_values``, then add the source file as ``filenm`` and JSON-style copies of nested text."""
    values_df = extract_field_values(
        records_df, columns, "path AS _source_file", *extra_cols
    )
    return values_df.withColumns(
        {"filenm": F.col("_source_file"), **json_style_columns()}
    ).drop("_source_file")
