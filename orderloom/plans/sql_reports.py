"""Reports that are defined as SQL jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.values import sql_string_literal
from orderloom.plans.sql_jobs import EtlJob, SqlJob, TransformLoadJob, parquet_at
from orderloom.settings import COUNTRIES
from orderloom.sources.tables import order_table_paths
from orderloom.sources.workspace import new_temp_path

_PRODUCT_MONTHS_SQL = """
SELECT sku, trunc(CAST(created_at AS date), 'month') AS month, count(*) AS n_rows,
       count(DISTINCT increment_id) AS n_orders, sum(row_total) AS row_total
FROM {source} GROUP BY ALL
"""

_ORDERS_PER_CUSTOMER_SQL = """
SELECT country, customer_email, count(*) AS n_orders, coalesce(sum(total_paid), 0) AS paid
FROM {source} WHERE customer_email <> '' GROUP BY ALL
"""

_CUSTOMERS_PER_ORDER_COUNT_SQL = """
SELECT country, n_orders, count(*) AS n_customers, sum(paid) AS paid FROM {source} GROUP BY ALL
"""


def build_product_months_job(source: str, destination: str) -> EtlJob:
    """Build a job that aggregates one shop's row count, order count and revenue by product and month."""
    return EtlJob(source, _PRODUCT_MONTHS_SQL, destination)


def build_shop_overview_job(
    source_paths: Mapping[str, str], destination: str
) -> TransformLoadJob:
    """Build a job that reports the size and time range of each shop's table, including empty tables."""
    sql = f"""
    SELECT country, coalesce(n_rows, 0) AS n_rows, coalesce(n_orders, 0) AS n_orders,
           coalesce(n_customers, 0) AS n_customers, coalesce(n_files, 0) AS n_files, first_created, last_created
    FROM VALUES {", ".join(f"({sql_string_literal(country)})" for country in source_paths)} AS shops (country)
    LEFT JOIN (
        SELECT country, count(*) AS n_rows, count(DISTINCT increment_id) AS n_orders,
               count(DISTINCT customer_email) AS n_customers, count(DISTINCT filenm) AS n_files,
               min(created_at) AS first_created, max(created_at) AS last_created
        FROM ({_union_shops_sql(source_paths, "increment_id, customer_email, filenm, created_at")}) GROUP BY country
    ) USING (country)
    """
    return TransformLoadJob(sql, destination)


def build_order_count_chain(
    source_paths: Mapping[str, str], output_dir: str
) -> dict[str, SqlJob]:
    """Build three dependent jobs that write under ``output_dir``: orders, customers, and customers by order count."""
    orders_sql = f"""
    SELECT increment_id, country, min(customer_email) AS customer_email, max(total_paid) AS total_paid
    FROM ({_union_shops_sql(source_paths, "increment_id, customer_email, total_paid")}) GROUP BY ALL
    """
    orders_job = TransformLoadJob(orders_sql, f"{output_dir}/orders")
    customers_job = EtlJob(
        orders_job.destination, _ORDERS_PER_CUSTOMER_SQL, f"{output_dir}/customers"
    )
    order_counts_job = EtlJob(
        customers_job.destination,
        _CUSTOMERS_PER_ORDER_COUNT_SQL,
        f"{output_dir}/order_counts",
    )
    return {
        "orders": orders_job,
        "customers": customers_job,
        "order_counts": order_counts_job,
    }


def transform_load_job(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write an overview of the size and time range of each shop's table, querying the tables by path."""
    return build_shop_overview_job(
        order_table_paths(data_dir),
        destination or new_temp_path(spark, "shop-overview"),
    ).run(spark)


def _union_shops_sql(source_paths: Mapping[str, str], columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {sql_string_literal(country)} AS country, {columns} FROM {parquet_at(path)}"
        for country, path in source_paths.items()
    )


# DuckDB reference queries, used only by tests to verify the code above.

SHOP_OVERVIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{country}' AS country, count(*) AS n_rows, count(DISTINCT increment_id) AS n_orders,
               count(DISTINCT customer_email) AS n_customers, count(DISTINCT filenm) AS n_files,
               min(created_at) AS first_created, max(created_at) AS last_created
        FROM orders_{country.lower()}"""
    for country in COUNTRIES
)
