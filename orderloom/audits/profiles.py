"""Schema-agnostic column profiling for the shop tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import sql_string_literal
from orderloom.operators.columns import union_with_tag, union_by_name
from orderloom.schema import ORDER_LINE_TYPES, quoted
from orderloom.settings import COUNTRIES
from orderloom.sources.tables import (
    create_literal_df,
    load_table,
    order_lines,
    order_table_paths,
    read_shop_tables,
)

_SKETCH_MERGE_GROUPS = 256


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, empty string, distinct and top-value counts per column, scanning each table once."""
    columns = [(country, name) for country, df in tables.items() for name in df.columns]
    column_ids = {column: column_id for column_id, column in enumerate(columns)}
    # Use one value column per data type, because casting values to strings costs more than counting them.
    dtypes = sorted(
        {dtype for df in tables.values() for _, dtype in df.dtypes} | {"string"}
    )
    value_columns = {dtype: f"value_{index}" for index, dtype in enumerate(dtypes)}
    is_null = " AND ".join(f"{name} IS NULL" for name in value_columns.values())
    string_col = value_columns["string"]

    # Aggregate before the union so codegen fuses each table's scan and count, avoiding intermediate copies.
    def count_values(country: str) -> DataFrame:
        unpivoted = _unpivot_columns(
            tables[country],
            [column_ids[country, name] for name in tables[country].columns],
            value_columns,
        )
        value_counts = unpivoted.groupBy("column_no", *value_columns.values()).agg(
            F.count("*").alias("n")
        )
        # Drop the value columns before the union, or each task would merge counts for all tables instead of one.
        return value_counts.selectExpr(
            "column_no", "n", f"{is_null} AS is_null", f"length({string_col}) AS length"
        )

    count_exprs = {
        "n_rows": "sum(n)",
        "n_null": "sum(if(is_null, n, 0))",
        "n_empty": "sum(if(length = 0, n, 0))",
        "n_distinct": "count_if(NOT is_null)",
        "top_count": "max(if(is_null, 0, n))",
    }
    profiles = (
        union_by_name(map(count_values, tables))
        .groupBy("column_no")
        .agg(
            *[F.expr(expr).alias(name) for name, expr in count_exprs.items()],
            F.max("length").alias("max_length"),
        )
    )
    lookup_rows = [(column_id, *column) for column, column_id in column_ids.items()]
    column_lookup = create_literal_df(
        profiles.sparkSession,
        lookup_rows,
        "column_no int, country string, column_name string",
    )
    return (
        column_lookup.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, list(count_exprs))
    )


def compare_column_completeness(
    tables: Mapping[str, DataFrame], incoming: DataFrame
) -> DataFrame:
    """Compare column presence and non-null, non-empty counts between each shop's stored and incoming data."""
    stored_counts = union_with_tag(
        {country: df.agg(_non_empty_counts(df)) for country, df in tables.items()}
    )
    incoming_counts = (
        incoming.where(F.col("country").isin(list(tables)))
        .groupBy("country")
        .agg(_non_empty_counts(incoming))
    )
    zero_counts = [
        (country, name, 0) for country in tables for name in incoming.columns
    ]
    counts = union_by_name(
        [
            stored_counts.select(
                "country", F.explode("filled").alias("column_name", "stored")
            ),
            incoming_counts.select(
                "country", F.explode("filled").alias("column_name", "incoming")
            ),
            create_literal_df(
                incoming.sparkSession,
                zero_counts,
                "country string, column_name string, incoming bigint",
            ),
        ]
    )
    presence = """CASE WHEN count(incoming) = 0 THEN 'stored_only'
                       WHEN count(stored) = 0 THEN 'incoming_only' ELSE 'both' END"""
    return counts.groupBy("country", "column_name").agg(
        F.expr(presence).alias("presence"),
        F.sum("stored").alias("stored_filled"),
        F.sum("incoming").alias("incoming_filled"),
    )


def find_frequent_addresses(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every email address with at least ``min_share`` of its shop's rows, and none below half that share.

    A fixed-size frequent-items sketch avoids shuffling all addresses. Its error is well under a
    quarter of ``min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    return (
        # Merge sketches in two stages so that no single task receives a sketch from every scan task.
        lines.withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
        )
        .groupBy("country", "merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(customer_email, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("n"),
        )
        .groupBy("country")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("table_rows"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "country", F.inline("top").alias("customer_email", "n_rows"), "table_rows"
        )
        .where(F.col("n_rows") >= share_threshold * F.col("table_rows"))
    )


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each shop's table."""
    return profile_columns(read_shop_tables(spark, order_table_paths(data_dir)))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the staged records and each shop's stored table."""
    tables = read_shop_tables(spark, order_table_paths(data_dir))
    return compare_column_completeness(
        tables, load_table(spark, data_dir, "raw_orders")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or missing email addresses that are frequent enough to skew customer histories."""
    return find_frequent_addresses(order_lines(spark, data_dir))


def _unpivot_columns(
    df: DataFrame, column_ids: Sequence[int], value_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per cell, with its column ID in ``column_no`` and its value in the column for its type."""
    select_exprs = [
        f"NULL::{dtype} AS no_{value_col}" for dtype, value_col in value_columns.items()
    ]
    column_groups = []
    for column_id, (name, source_dtype) in zip(column_ids, df.dtypes):
        select_exprs += [
            f"{column_id} AS number_{column_id}",
            f"{quoted(name)}::{source_dtype} AS column_{column_id}",
        ]
        values = [
            f"column_{column_id}" if dtype == source_dtype else f"no_{value_col}"
            for dtype, value_col in value_columns.items()
        ]
        column_groups.append(f"(number_{column_id}, {', '.join(values)})")
    output_columns = ", ".join(["column_no", *value_columns.values()])
    # Unlike ``stack``, UNPIVOT avoids building a struct for each cell.
    unpivot_clause = f"UNPIVOT INCLUDE NULLS (({output_columns}) FOR label IN ({', '.join(column_groups)}))"
    return df.sparkSession.sql(
        f"SELECT {output_columns} FROM {{table}} {unpivot_clause}",
        table=df.selectExpr(*select_exprs),
    )


def _non_empty_counts(df: DataFrame) -> Column:
    count_exprs = {
        name: (
            f"count_if({quoted(name)} != '')"
            if dtype == "string"
            else f"count({quoted(name)})"
        )
        for name, dtype in df.dtypes
    }
    return F.expr(
        f"map({', '.join(f'{sql_string_literal(name)}, {expr}' for name, expr in count_exprs.items())}) AS filled"
    )


# DuckDB reference queries, used only by tests to verify the Spark results.

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{country}' AS country, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER (CAST({name} AS VARCHAR) = '') AS n_empty, count(DISTINCT {name}) AS n_distinct,
               coalesce(max(equals), 0) AS top_count,
               CAST({f"max(length({name}))" if dtype == "string" else "NULL"} AS INTEGER) AS max_length
        FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS equals FROM orders_{country.lower()})"""
    for country in COUNTRIES
    for name, dtype in ORDER_LINE_TYPES.items()
)

_NON_EMPTY_COUNTS_SQL = (
    "SELECT count(nullif(CAST(COLUMNS(*) AS VARCHAR), '')) AS '\\0' FROM"
)
_UNPIVOT_SQL = "UNPIVOT (n FOR column_name IN (COLUMNS(*)))"

SCHEMA_DRIFT_SQL = " UNION ALL ".join(f"""SELECT '{country}' AS country, column_name,
               CASE WHEN i.n IS NULL THEN 'stored_only'
                    WHEN s.n IS NULL THEN 'incoming_only' ELSE 'both' END AS presence,
               s.n AS stored_filled, i.n AS incoming_filled
        FROM (FROM ({_NON_EMPTY_COUNTS_SQL} orders_{country.lower()}) {_UNPIVOT_SQL}) s
        FULL JOIN (FROM ({_NON_EMPTY_COUNTS_SQL} raw_orders WHERE raw_orders.country = '{country}') {_UNPIVOT_SQL}) i
        USING (column_name)""" for country in COUNTRIES)
