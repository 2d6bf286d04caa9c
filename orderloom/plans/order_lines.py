"""Load staged records into the shop tables as order lines, and compact them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_month
from orderloom.functions.payloads import (
    parse_json_objects,
    variant_as_type,
    swap_quotes,
)
from orderloom.functions.values import is_non_empty, parse_as
from orderloom.operators.columns import add_missing_columns, union_with_tag
from orderloom.operators.joins import null_safe_join
from orderloom.schema import ORDER_LINE_TYPES
from orderloom.session import map_concurrently
from orderloom.sources.copying import copy_table
from orderloom.sources.sinks import (
    append_rows,
    read_table,
    replace_table,
    require_disjoint_paths,
)
from orderloom.sources.tables import (
    ORDER_LINES_SQL,
    load_for_parsing,
    order_lines,
    order_table_paths,
)
from orderloom.sources.workspace import new_temp_path, scratch

_ITEM_COLUMNS = ("item_id", "sku", "qty_ordered", "row_total")


def parse_order_lines(records: DataFrame) -> DataFrame:
    """Explode raw records into one typed row per item, with ``country`` and the order table columns.

    A record with no parseable items yields one row with its header and null item columns.
    """
    header_types = {
        name: dtype
        for name, dtype in ORDER_LINE_TYPES.items()
        if name not in _ITEM_COLUMNS
    }
    return (
        add_missing_columns(records, [*header_types, "items"])
        .withColumns(
            {
                name: parse_as(name, dtype)
                for name, dtype in header_types.items()
                if dtype != "string"
            }
        )
        # Swap quotes in a separate projection; inside ``explode`` it would be re-evaluated for every reference.
        .withColumn("items", swap_quotes("items"))
        .withColumn(
            "item", F.explode_outer(parse_json_objects(F.col("items"), _ITEM_COLUMNS))
        )
        .withColumns(
            {
                name: variant_as_type(f"item.{name}", ORDER_LINE_TYPES[name])
                for name in _ITEM_COLUMNS
            }
        )
        .selectExpr("country", *ORDER_LINE_TYPES)
    )


def load_records(
    records: DataFrame, table_paths: Mapping[str, str], quarantine_path: str
) -> DataFrame:
    """Append staged records to their shop's table and return the appended rows.

    Files already loaded into a table are skipped and each shop's append is atomic, so a rerun never
    loads a file twice. Records without an order number or without a table for their country
    overwrite the table at ``quarantine_path``.
    """
    spark = records.sparkSession
    is_loadable = is_non_empty("increment_id") & F.col("country").isin(
        list(table_paths)
    ).eqNullSafe(True)
    replace_table(records.where(~is_loadable), quarantine_path)

    source_files = map_concurrently(
        spark,
        lambda path: read_table(spark, path).select("filenm"),
        table_paths.values(),
    )
    with scratch(spark) as materialize_temp:
        loaded_files = materialize_temp(
            union_with_tag(dict(zip(table_paths, source_files))).distinct()
        )
        lines = materialize_temp(
            parse_order_lines(
                records.where(is_loadable).join(
                    loaded_files, ["country", "filenm"], "left_anti"
                )
            )
        )

        def append_country_lines(country: str) -> DataFrame:
            return append_rows(
                lines.where(F.col("country") == country).drop("country"),
                table_paths[country],
            )

        return union_with_tag(
            dict(
                zip(
                    table_paths,
                    map_concurrently(spark, append_country_lines, table_paths),
                )
            )
        )


def create_working_copies(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, str]:
    """Copy the order tables from ``data_dir`` into ``folder`` for a dry run and return the new paths by country."""
    source_paths = order_table_paths(data_dir)
    copy_paths = order_table_paths(folder)
    map_concurrently(
        spark,
        lambda country: copy_table(spark, source_paths[country], copy_paths[country]),
        source_paths,
    )
    return copy_paths


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged records into typed order lines and append them to working copies of the shop tables."""
    folder = new_temp_path(spark, "order-tables")
    copy_paths = create_working_copies(spark, data_dir, folder)
    return load_records(
        load_for_parsing(spark, data_dir, "raw_orders"),
        copy_paths,
        f"{folder}/quarantine",
    )


def compact_lines(lines: DataFrame, target: str) -> DataFrame:
    """Deduplicate ``lines``, write them partitioned by country and month, and report row counts before and after.

    Rows that differ only in ``filenm`` are duplicates; the minimum file name is kept.
    """
    lines_with_month = lines.withColumn("month", truncate_to_month("created_at"))
    dedup_columns = [
        name for name in lines_with_month.columns if name not in ("country", "filenm")
    ]
    deduplicated = lines_with_month.groupBy(*dedup_columns, "country").agg(
        F.min("filenm").alias("filenm")
    )
    # Rebalancing coalesces a small partition into one file and splits a large one into full-sized files.
    stored_rows = replace_table(
        deduplicated.hint("rebalance", "country", "month"), target, ["country", "month"]
    )

    counts_before = lines_with_month.groupBy("country", "month").agg(
        F.count("*").alias("rows_before")
    )
    counts_after = stored_rows.groupBy("country", "month").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("filenm").alias("n_source_files"),
    )
    return null_safe_join(counts_before, counts_after, ["country", "month"])


def compact_stored_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the order lines, deduplicated and partitioned by country and month, so later scans read less data."""
    target = target or new_temp_path(spark, "compacted")
    require_disjoint_paths(spark, target, order_table_paths(data_dir).values())
    return compact_lines(order_lines(spark, data_dir), target)


# DuckDB reference queries, used only by tests to verify the code above.

COMPACTION_REPORT_SQL = f"""
SELECT country, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after, count(DISTINCT kept) AS n_source_files
FROM (SELECT * EXCLUDE (filenm), min(filenm) AS kept, count(*) AS copies FROM ({ORDER_LINES_SQL}) GROUP BY ALL)
GROUP BY ALL
"""
