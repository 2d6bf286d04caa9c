"""Checks for order line data quality issues that the master data transformations mask."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.cleaning import JUNK_PRONE_COLUMNS, match_junk_pattern
from orderloom.functions.values import names_where
from orderloom.schema import AMOUNT_COLUMNS, HEADER_COLUMNS, ORDER_KEY
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines

_NON_KEY_HEADER_COLUMNS = sorted(set(HEADER_COLUMNS) - set(ORDER_KEY))


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Return orders with multiple distinct headers, along with the conflicting columns."""
    conflict_conditions = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in _NON_KEY_HEADER_COLUMNS
    }
    return (
        lines.selectExpr("country", *HEADER_COLUMNS)
        .distinct()
        .groupBy("increment_id", "country")
        .agg(
            F.count("*").alias("n_headers"),
            names_where(conflict_conditions).alias("differing_columns"),
        )
        .where("n_headers > 1")
        .select(*ORDER_KEY, "n_headers", "differing_columns")
    )


def find_amount_conflicts(lines: DataFrame) -> DataFrame:
    """Count, per order and amount column, the headers whose conflicting values make the average misleading."""
    amount_ranges = lines.groupBy(*HEADER_COLUMNS, "country").agg(
        *[
            F.expr(f"struct(min({name}) AS low, max({name}) AS high) AS {name}")
            for name in AMOUNT_COLUMNS
        ]
    )
    return (
        amount_ranges.unpivot(
            list(ORDER_KEY), list(AMOUNT_COLUMNS), "amount_name", "amount"
        )
        .where("amount.low < amount.high")
        .groupBy(*ORDER_KEY, "amount_name")
        .agg(
            F.count("*").alias("n_headers"),
            F.min("amount.low").alias("low"),
            F.max("amount.high").alias("high"),
        )
    )


def count_junk_by_file(lines: DataFrame) -> DataFrame:
    """Count junk values per source file, column and pattern, with their share of the file's rows."""
    pattern_matches = lines.withColumns(
        {name: match_junk_pattern(name) for name in JUNK_PRONE_COLUMNS}
    )
    junk_counts = (
        pattern_matches.unpivot(
            [*ORDER_KEY, "filenm"], list(JUNK_PRONE_COLUMNS), "column_name", "pattern"
        )
        .where("pattern IS NOT NULL")
        .groupBy("country", "filenm", "column_name", "pattern")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("increment_id").alias("n_orders"),
        )
    )
    file_row_counts = lines.groupBy("country", "filenm").agg(
        F.count("*").alias("file_rows")
    )
    return (
        junk_counts.join(file_row_counts, ["country", "filenm"])
        .withColumn("file_share", F.expr("n_rows / file_rows"))
        .drop("file_rows")
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that produce multiple master data rows."""
    return find_header_conflicts(order_lines(spark, data_dir))


def header_amount_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose master data amounts are averaged from conflicting values."""
    return find_amount_conflicts(order_lines(spark, data_dir))


def junk_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace junk values removed by master data cleaning back to their source files."""
    return count_junk_by_file(order_lines(spark, data_dir))


# DuckDB reference queries, used only by tests to verify the Spark results.

HEADER_CONFLICTS_SQL = f"""
SELECT country, increment_id, count(*) AS n_headers, list_sort(list_distinct([
    {", ".join(f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _NON_KEY_HEADER_COLUMNS)}
])) AS differing_columns
FROM (SELECT DISTINCT country, {", ".join(HEADER_COLUMNS)} FROM ({ORDER_LINES_SQL}))
GROUP BY country, increment_id HAVING count(*) > 1
"""

AMOUNT_CONFLICTS_SQL = f"""
SELECT country, increment_id, amount_name, count(*) AS n_headers, min(low) AS low, max(high) AS high FROM (
    SELECT country, increment_id, amount_name, min(amount) AS low, max(amount) AS high
    FROM ({ORDER_LINES_SQL}) UNPIVOT (amount FOR amount_name IN ({", ".join(AMOUNT_COLUMNS)}))
    GROUP BY country, amount_name, {", ".join(HEADER_COLUMNS)} HAVING count(DISTINCT amount) > 1
) GROUP BY ALL
"""

JUNK_BY_FILE_SQL = f"""
SELECT country, filenm, column_name,
       CASE WHEN contains(text, 'Default Stock') THEN 'stock' ELSE 'shipping' END AS pattern,
       count(*) AS n_rows, count(DISTINCT increment_id) AS n_orders, count(*) / min(file_rows) AS file_share
FROM (SELECT *, count(*) OVER (PARTITION BY country, filenm) AS file_rows FROM ({ORDER_LINES_SQL}))
UNPIVOT (text FOR column_name IN ({", ".join(JUNK_PRONE_COLUMNS)}))
WHERE regexp_matches(text, '(?s)Default Stock|shipping.assignments') GROUP BY ALL
"""
