"""Customer identity resolution by email address, within and across shops."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.joins import with_group_aggregates
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines
from orderloom.sources.workspace import materialize


def normalize_email(column_name: str = "customer_email") -> Column:
    """Trim surrounding spaces and lowercase ASCII letters; non-ASCII characters are left unchanged."""
    return F.translate(
        F.trim(column_name), string.ascii_uppercase, string.ascii_lowercase
    )


def build_identity_groups(lines: DataFrame) -> DataFrame:
    """Return each shop's emails with the minimum email and the size of their connected component."""
    raw_identities = lines.select("country", "customer_email", "customer_id").distinct()
    identities = materialize(
        raw_identities.select(
            "country", normalize_email().alias("address"), "customer_id"
        ).where("address != ''"),
        "addresses",
    )
    identity_count = identities.count()
    # Link each account's emails to its minimum email: a star graph gives the same components as linking all pairs.
    accounts = identities.where("customer_id IS NOT NULL")
    linked = with_group_aggregates(
        accounts,
        ["customer_id", "country"],
        ["address"],
        {"hub": (F.min, "address")},
        identity_count,
    )
    edges = linked.selectExpr(
        "struct(country, address) AS node", "struct(country, hub AS address) AS other"
    )
    roots = connected_components(edges).selectExpr("node.*", "root.address AS root")

    members = (
        identities.select("country", "address")
        .distinct()
        .join(roots, ["country", "address"], "left")
        .selectExpr("country", "address", "coalesce(root, address) AS group_address")
    )
    aggregates = {"group_size": (F.sum, F.lit(1))}
    return with_group_aggregates(
        members, ["group_address", "country"], ["address"], aggregates, identity_count
    )


def compute_shop_overlap(lines: DataFrame) -> DataFrame:
    """Count distinct emails by the exact set of shops they appear in."""
    return (
        lines.select("country", "customer_email")
        .distinct()
        .groupBy(normalize_email().alias("address"))
        .agg(F.sort_array(F.collect_set("country")).alias("countries"))
        .where("address != ''")
        .groupBy("countries")
        .agg(F.size("countries").alias("n_shops"), F.count("*").alias("n_addresses"))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails linked by shared accounts, so that order histories aren't split."""
    return build_identity_groups(order_lines(spark, data_dir))


def cross_shop_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer overlap between shops, which causes double counting across per-shop metrics."""
    return compute_shop_overlap(order_lines(spark, data_dir))


# DuckDB reference queries, used only by tests to verify the code above.

NORMALIZED_EMAIL_SQL = f"translate(trim(customer_email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT country, customer_id, {NORMALIZED_EMAIL_SQL} AS address FROM ({ORDER_LINES_SQL}) WHERE address <> ''
), links AS (
    SELECT DISTINCT country, a.address AS one, b.address AS other FROM uses a JOIN uses b USING (country, customer_id)
), reach AS (
    SELECT country, address, address AS reached FROM uses
    UNION SELECT r.country, r.address, l.other FROM reach r JOIN links l ON l.country = r.country AND l.one = r.reached
)
SELECT country, address, min(reached) AS group_address, count(DISTINCT reached) AS group_size FROM reach GROUP BY ALL
"""

SHOP_OVERLAP_SQL = f"""
SELECT countries, CAST(len(countries) AS INTEGER) AS n_shops, count(*) AS n_addresses FROM (
    SELECT {NORMALIZED_EMAIL_SQL} AS address, list_sort(list(DISTINCT country)) AS countries
    FROM ({ORDER_LINES_SQL}) WHERE address <> '' GROUP BY ALL
) GROUP BY ALL
"""
