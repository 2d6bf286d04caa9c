"""Content checks for export files, represented as rows of path, country, modified_at and content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.delimited import has_records, extract_header_line, split_header
from orderloom.operators.joins import with_group_aggregates
from orderloom.operators.realign import count_pattern_mismatches, realign_fields
from orderloom.schema import EXPORT_COLUMNS, REQUIRED_EXPORT_COLUMNS
from orderloom.sources.exports import (
    field_positions,
    extract_field_values,
    parse_records,
)
from orderloom.sources.sinks import replace_table
from orderloom.sources.tables import load_for_parsing, load_table
from orderloom.sources.workspace import materialize, new_temp_path


def compare_columns(files: DataFrame, shops: DataFrame) -> DataFrame:
    """Compare each header with its shop's ``export_columns``, ignoring order but not case or duplicates."""
    return (
        files.select(
            "path", "country", split_header(extract_header_line()).alias("found")
        )
        .join(shops.select("country", "export_columns"), "country", "left")
        .withColumn("expected", F.coalesce("export_columns", F.array()))
        .select(
            "path",
            "country",
            (F.sort_array("found") == F.sort_array("expected")).alias("same_columns"),
            F.sort_array(F.array_except("expected", "found")).alias("missing_columns"),
            F.sort_array(F.array_except("found", "expected")).alias("extra_columns"),
        )
    )


def summarize_header_versions(files: DataFrame) -> DataFrame:
    """Return each shop's distinct header layouts and when they were first and last seen."""
    return (
        files.groupBy("country", extract_header_line().alias("header"))
        .agg(
            F.count("*").alias("n_files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("n_columns", F.size(split_header(F.col("header"))))
        .select("country", "header", "n_columns", "n_files", "first_seen", "last_seen")
    )


def copies(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file from the same shop, ignoring files with no records.

    Content is hashed with SHA-256 during the scan, so it is never shuffled.
    """
    digests = files.where(has_records()).select(
        "path",
        "country",
        "modified_at",
        F.sha2("content", 256).alias("digest"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )
    digests = materialize(digests, "digests")
    earliest_file_agg = {"original": (F.min, F.struct("modified_at", "path"))}
    return (
        with_group_aggregates(
            digests, ["digest", "country"], ["path"], earliest_file_agg, digests.count()
        )
        .where("path != original.path")
        .selectExpr("path", "country", "original.path AS original_path", "size_bytes")
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return records whose field count differs from their header's, with their position and raw text."""
    return (
        parse_records(files)
        .selectExpr(
            "path",
            "record_no",
            "size(fields) AS n_fields",
            "size(names) AS n_header_fields",
            "record",
        )
        .where("n_fields != n_header_fields")
    )


def repair_malformed_records(files: DataFrame) -> DataFrame:
    """Realign records with extra fields and map their values to the export columns.

    ``misfits_before`` and ``misfits_after`` count values that don't match their column's expected
    pattern, which indicates how reliable each repair is. ``record`` holds the raw text.
    """
    records = parse_records(
        files, field_positions(EXPORT_COLUMNS, REQUIRED_EXPORT_COLUMNS)
    )
    shifted = records.withColumn("n_surplus", F.size("fields") - F.size("names")).where(
        "n_surplus > 0"
    )
    # One corrupt export can hold most shifted records, so rebalance to avoid skew in the expensive realignment.
    scored = shifted.hint("rebalance").withColumn(
        "misfits_before", count_pattern_mismatches()
    )
    repaired = realign_fields(scored).withColumn(
        "misfits_after", count_pattern_mismatches()
    )
    passthrough_columns = (
        "path",
        "record_no",
        "n_surplus",
        "misfits_before",
        "misfits_after",
        "record",
    )
    return extract_field_values(repaired, EXPORT_COLUMNS, *passthrough_columns)


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export file's columns with its shop's expected columns."""
    return compare_columns(
        load_table(spark, data_dir, "export_files"),
        load_table(spark, data_dir, "shops"),
    )


def export_header_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts that each shop has exported."""
    return summarize_header_versions(load_table(spark, data_dir, "export_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, which filename-based deduplication would miss."""
    return copies(load_table(spark, data_dir, "export_files"))


def malformed_export_records(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Quarantine and list the records that a permissive read would pad or truncate."""
    malformed = find_malformed_records(
        load_for_parsing(spark, data_dir, "export_files")
    )
    return replace_table(
        malformed.hint("rebalance"), quarantine or new_temp_path(spark, "malformed")
    ).drop("record")


def repair_shifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign records whose values are shifted into the wrong columns."""
    return repair_malformed_records(load_for_parsing(spark, data_dir, "export_files"))


# DuckDB reference queries, used only by tests to verify the Spark results.

_HEADERS_SQL = r"""
SELECT *, CASE WHEN header = '' THEN [] ELSE string_split(header, '~') END AS found
FROM (SELECT *, regexp_replace(content, '(?s)\r?\n.*', '') AS header FROM export_files)
"""

FILE_COLUMN_CHECK_SQL = f"""
SELECT path, country, list_sort(found) = list_sort(export_columns) AS same_columns,
       list_sort(list_distinct([n FOR n IN export_columns IF NOT list_contains(found, n)])) AS missing_columns,
       list_sort(list_distinct([n FOR n IN found IF NOT list_contains(export_columns, n)])) AS extra_columns
FROM ({_HEADERS_SQL}) JOIN shops USING (country)
"""

HEADER_VERSIONS_SQL = f"""
SELECT country, header, CAST(len(found) AS INTEGER) AS n_columns, count(*) AS n_files,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM ({_HEADERS_SQL}) GROUP BY ALL
"""

REDELIVERED_FILES_SQL = r"""
SELECT path, country,
       first_value(path) OVER (PARTITION BY country, content ORDER BY modified_at, path) AS original_path,
       strlen(content) AS size_bytes
FROM export_files WHERE regexp_matches(content, '(?s)\n.*[^\r\n]') QUALIFY path <> original_path
"""
