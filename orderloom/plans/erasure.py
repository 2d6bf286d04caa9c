"""Erase the emails and IDs of customers inactive beyond the retention period, preserving all sales rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_literal
from orderloom.operators.columns import union_with_tag
from orderloom.operators.joins import null_safe_join, salted_join, infer_salt_counts
from orderloom.plans.master_data import build_master_data
from orderloom.plans.order_lines import create_working_copies
from orderloom.session import map_concurrently
from orderloom.settings import RETAINED_SINCE
from orderloom.sources.sinks import (
    earlier_versions,
    recover_pending_write,
    read_table,
    replace_table,
    require_disjoint_paths,
)
from orderloom.sources.tables import ORDER_LINES_SQL
from orderloom.sources.workspace import (
    remove_owned_folders,
    materialize,
    new_temp_path,
    scratch,
)

_PII_COLUMNS = ("customer_email", "customer_id")
_REPORT_COLUMNS = ("increment_id", *_PII_COLUMNS)


@dataclass(frozen=True)
class ErasureResult:
    """An erasure report, plus folders of old table versions that their owner must delete to finish the erasure.

    ``report`` counts the rows per country, order, email and customer ID after erasure, and how many
    of them had a value erased in this run.
    """

    report: DataFrame
    leftovers: list[str]


def erase_expired_pii(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    master_target: str,
    cutoff: datetime,
) -> ErasureResult:
    """In each shop's table, nullify emails and customer IDs that have no row created or updated since ``cutoff``.

    The master data is then rebuilt. Each table write is atomic and tables with nothing to erase are
    not rewritten, so an interrupted run is safe to retry. Old table versions still contain the erased
    values: those created by this run are deleted, and all others are returned as ``leftovers``.
    """
    require_disjoint_paths(spark, master_target, table_paths.values())
    reports = map_concurrently(
        spark, lambda path: _erase_table_pii(spark, path, cutoff), table_paths.values()
    )
    build_master_data(spark, table_paths, master_target)
    old_versions = [
        version
        for path in (*table_paths.values(), master_target)
        for version in earlier_versions(spark, path)
    ]
    return ErasureResult(
        union_with_tag(dict(zip(table_paths, reports))),
        remove_owned_folders(spark, old_versions),
    )


def erase_expired_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETAINED_SINCE
) -> DataFrame:
    """Dry-run the erasure of expired PII on working copies of the shop tables and return the report."""
    folder = new_temp_path(spark, "erasure")
    return erase_expired_pii(
        spark,
        create_working_copies(spark, data_dir, folder),
        f"{folder}/master_data",
        cutoff,
    ).report


def _erase_table_pii(spark: SparkSession, path: str, cutoff: datetime) -> DataFrame:
    recover_pending_write(spark, path)
    table = read_table(spark, path)
    is_recent = F.coalesce(
        F.greatest("created_at", "updated_at") >= timestamp_literal(cutoff),
        F.lit(False),
    )
    with scratch(spark) as materialize_temp:
        flagged_rows = table
        for name in _PII_COLUMNS:
            grouped_by_value = table.where(F.col(name).cast("string") != "").groupBy(
                name
            )
            expired_values = materialize_temp(
                grouped_by_value.agg(
                    F.bool_and(~is_recent).alias(f"_expired_{name}")
                ).where(f"_expired_{name}")
            )
            flagged_rows = salted_join(
                flagged_rows,
                expired_values,
                [name],
                infer_salt_counts(table, [name]),
                ["increment_id", "item_id"],
                "left",
            )
        redacted_columns = {
            name: F.when(F.col(f"_expired_{name}").isNull(), F.col(name))
            for name in _PII_COLUMNS
        }
        is_erased = F.coalesce(*[f"_expired_{name}" for name in _PII_COLUMNS]).alias(
            "_erased"
        )
        redacted_rows = materialize_temp(
            flagged_rows.withColumns(redacted_columns).select(*table.columns, is_erased)
        )
        erased_counts = materialize(
            redacted_rows.where("_erased")
            .groupBy(*_REPORT_COLUMNS)
            .agg(F.count("*").alias("n_erased")),
            "erased",
        )
        stored_rows = (
            table
            if erased_counts.isEmpty()
            else replace_table(redacted_rows.drop("_erased"), path)
        )
    row_counts = stored_rows.groupBy(*_REPORT_COLUMNS).agg(F.count("*").alias("n_rows"))
    return null_safe_join(row_counts, erased_counts, _REPORT_COLUMNS, "left").fillna(
        0, ["n_erased"]
    )


# DuckDB reference queries, used only by tests to verify the code above.

ERASURE_REPORT_SQL = f"""
WITH judged AS (
    SELECT *, customer_email <> '' AND NOT bool_or(recent) OVER (PARTITION BY country, customer_email) AS address_goes,
           customer_id IS NOT NULL AND NOT bool_or(recent) OVER (PARTITION BY country, customer_id) AS account_goes
    FROM (
        SELECT *, (created_at >= '{RETAINED_SINCE}' OR updated_at >= '{RETAINED_SINCE}') IS TRUE AS recent
        FROM ({ORDER_LINES_SQL})
    )
)
SELECT country, increment_id, if(address_goes, NULL, customer_email) AS customer_email,
       if(account_goes, NULL, customer_id) AS customer_id, count(*) AS n_rows,
       count(*) FILTER (address_goes OR account_goes) AS n_erased
FROM judged GROUP BY 1, 2, 3, 4
"""
