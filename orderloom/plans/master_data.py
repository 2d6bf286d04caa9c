"""Build the order master data: one cleaned row per order header across all shops.

Order lines repeat their order's header, so they are aggregated to one row per header. Each header is
then numbered within its customer's history and its junk text is nullified. The table is partitioned by
country and can be rebuilt in full, for selected countries, or for the customers affected by new rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.cleaning import (
    JUNK_PRONE_COLUMNS,
    registration_status,
    nullify_junk,
)
from orderloom.functions.values import parse_as, parse_integer
from orderloom.operators.joins import salted_join, infer_salt_counts
from orderloom.operators.running import OrderedGroups
from orderloom.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_KEY,
    HEADER_COLUMNS,
    ORDER_LINE_TYPES,
)
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.sinks import log_row_count, require_disjoint_paths
from orderloom.sources.tables import (
    ORDER_LINES_SQL,
    order_table_paths,
    read_order_lines,
)
from orderloom.sources.workspace import materialize, new_temp_path

CLEAN_HEADER_COLUMNS = (
    "created_at",
    "country",
    "global_currency_code",
    "increment_id",
    "customer_email",
    "customer_id",
    "customer_is_guest",
    "is_registered_order",
    *HEADER_COLUMNS[HEADER_COLUMNS.index("discount_description") :],
    *AMOUNT_COLUMNS,
)

_SOURCE_COLUMNS = (*HEADER_COLUMNS, *AMOUNT_COLUMNS)

# These columns uniquely identify a header within a customer, so the numbering is deterministic.
HISTORY_ORDER = (
    "created_at",
    *(name for name in HEADER_COLUMNS if name not in ("created_at", "customer_email")),
)


def collapse_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by country and raw header, computing each amount's mean and ``extra_aggs``. Supports streaming input.

    String-typed creation times and amounts are parsed strictly first; malformed values become null.
    """
    columns_to_parse = [
        name
        for name, dtype in lines.dtypes
        if dtype == "string" and name in ("created_at", *AMOUNT_COLUMNS)
    ]
    typed_lines = lines.withColumns(
        {name: parse_as(name, ORDER_LINE_TYPES[name]) for name in columns_to_parse}
    )
    return typed_lines.groupBy(*HEADER_COLUMNS, "country").agg(
        *[F.avg(name).alias(name) for name in AMOUNT_COLUMNS], *extra_aggs
    )


def clean_headers(headers: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add the registration status and nullify junk text. Headers that differed only in junk are not deduplicated."""
    is_guest_flag_string = dict(headers.dtypes)["customer_is_guest"] == "string"
    cleaned_columns = {name: nullify_junk(name) for name in JUNK_PRONE_COLUMNS}
    cleaned_columns["is_registered_order"] = registration_status(
        number=parse_integer("customer_is_guest") if is_guest_flag_string else None
    )
    return headers.withColumns(cleaned_columns).selectExpr(
        *CLEAN_HEADER_COLUMNS, *extra_exprs
    )


def master_rows(lines: DataFrame, count_items: bool = False) -> DataFrame:
    """Compute the master data in a single scan of order lines that have a ``country`` column.

    ``n_previous_orders`` counts the customer's earlier headers, not distinct order numbers. Within
    a shop, all rows without an email count as one customer. With ``count_items``, ``n_item_rows``
    holds the number of order lines per header.
    """
    count_columns = ["n_item_rows"] if count_items else []
    headers = collapse_headers(
        lines, *[F.count("*").alias(name) for name in count_columns]
    )
    history = OrderedGroups(headers, CUSTOMER_KEY, HISTORY_ORDER).stored_and_sliced()
    numbered_headers = history.preceding(earlier=(F.sum, F.lit(1))).result()
    return clean_headers(
        numbered_headers, "coalesce(earlier, 0) AS n_previous_orders", *count_columns
    )


def get_master_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the master data table, keyed by customer for row replacement."""
    return KeyedTable(spark, path, CUSTOMER_KEY)


def write_master_data(
    lines: DataFrame, target: str, count_items: bool = False
) -> DataFrame:
    """Overwrite ``target`` with the master data of ``lines``, log its row count and return the stored table."""
    stored_rows = get_master_table(lines.sparkSession, target).create(
        master_rows(lines, count_items)
    )
    log_row_count(stored_rows, target)
    return stored_rows


def build_master_data(
    spark: SparkSession, source_paths: Mapping[str, str], target: str
) -> DataFrame:
    """Build the master data from each country's table path."""
    require_disjoint_paths(spark, target, source_paths.values())
    return write_master_data(
        read_order_lines(spark, source_paths, _SOURCE_COLUMNS), target
    )


def refresh_countries(
    spark: SparkSession,
    source_paths: Mapping[str, str],
    target: str,
    countries: Sequence[str],
) -> DataFrame:
    """Rebuild the partitions for ``countries``, reading only their sources, and return the whole table."""
    unknown_countries = sorted(set(countries) - set(source_paths))
    if unknown_countries:
        raise ValueError(f"no source table for {unknown_countries}")
    require_disjoint_paths(spark, target, source_paths.values())
    lines = read_order_lines(
        spark,
        {country: source_paths[country] for country in countries},
        _SOURCE_COLUMNS,
    )
    return get_master_table(spark, target).replace_countries(
        countries, master_rows(lines)
    )


def update_customers(lines: DataFrame, new_lines: DataFrame, target: str) -> DataFrame:
    """Recompute the stored rows of the customers affected by ``new_lines``.

    ``lines`` holds all order lines, including the new ones: a late-arriving row can change a mean or
    shift every later count, so affected customers are rebuilt from their full history. This also makes
    the update idempotent. Returns the stored table, with ``refreshed`` true for those customers.
    """
    affected_customers = materialize(
        new_lines.select(*CUSTOMER_KEY).distinct(), "touched-customers"
    )
    n_salts = infer_salt_counts(lines, CUSTOMER_KEY)

    def join_affected_customers(df: DataFrame, how: str) -> DataFrame:
        refresh_flags = affected_customers.withColumn("refreshed", F.lit(True))
        return salted_join(
            df,
            refresh_flags,
            CUSTOMER_KEY,
            n_salts,
            ["increment_id"],
            how,
            nulls_match=True,
        )

    rebuilt_rows = master_rows(join_affected_customers(lines, "left_semi"))
    stored_rows = get_master_table(lines.sparkSession, target).replace_keys(
        affected_customers, rebuilt_rows
    )
    return join_affected_customers(stored_rows, "left").fillna({"refreshed": False})


def master_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the master data: one cleaned row per order header, numbered within its customer's history."""
    return build_master_data(
        spark,
        order_table_paths(data_dir),
        target or new_temp_path(spark, "master-data"),
    )


# DuckDB reference queries, used only by tests to verify the code above.

_CLEANED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN NOT regexp_matches({name}, '(?s)Default Stock|shipping.assignments') THEN {name} END AS {name}"
    for name in JUNK_PRONE_COLUMNS
)

# Computes the master data from a relation named ``lines``.
MASTER_ROWS_SQL = f"""
SELECT {", ".join(CLEAN_HEADER_COLUMNS)}, n_previous_orders FROM (
    SELECT * REPLACE ({_CLEANED_COLUMNS_SQL}),
           CASE WHEN coalesce(customer_is_guest, 1) = 1 THEN 'unregistered' ELSE 'registered' END AS is_registered_order
    FROM (
        SELECT country, {", ".join(HEADER_COLUMNS)}, {", ".join(f"avg({name}) AS {name}" for name in AMOUNT_COLUMNS)},
               row_number() OVER (
                   PARTITION BY country, customer_email
                   ORDER BY {", ".join(f"{name} NULLS FIRST" for name in HISTORY_ORDER)}
               ) - 1 AS n_previous_orders
        FROM lines GROUP BY country, {", ".join(HEADER_COLUMNS)}
    )
)
"""

MASTER_DATA_SQL = f"WITH lines AS ({ORDER_LINES_SQL}) {MASTER_ROWS_SQL}"
