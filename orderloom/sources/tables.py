"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.functions.values import sql_nested_literal, parse_as, sql_string_literal
from orderloom.operators.columns import union_with_tag
from orderloom.schema import ORDER_LINE_TYPES, TABLE_SCHEMAS, to_ddl
from orderloom.session import map_concurrently
from orderloom.settings import COUNTRIES
from orderloom.sources.filesystem import Store, remove_nested_paths
from orderloom.sources.sinks import is_plain_parquet, read_table, table_exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir``, skipping the schema inference job if its schema is known."""
    path = table_path(data_dir, name)
    has_known_schema = name in TABLE_SCHEMAS and table_exists(spark, path)
    return read_table(
        spark,
        path,
        StructType.fromDDL(TABLE_SCHEMAS[name]) if has_known_schema else None,
    )


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of text that is much more expensive to parse than to shuffle.

    Text compresses so well that a small table may be a single row group, leaving one task with minutes
    of work. Such a table is repartitioned across all cores. One with more partitions than cores is not shuffled.
    """
    df = load_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def order_table_paths(
    data_dir: str, countries: Sequence[str] = COUNTRIES
) -> dict[str, str]:
    """Return the path of each shop's orders table, keyed by country."""
    return {
        country: table_path(data_dir, f"orders_{country.lower()}")
        for country in countries
    }


def read_shop_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each shop's table, keyed by country, with schema inference and partition discovery."""
    return dict(
        zip(
            paths,
            map_concurrently(
                spark, lambda path: read_table(spark, path), paths.values()
            ),
        )
    )


def read_order_lines(
    spark: SparkSession, paths: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Read ``country`` and ``columns`` for all shops. Filtering on country prunes whole tables.

    A column that is typed in one table is parsed strictly in any table that still stores it as a string.
    """
    tables = read_shop_tables(spark, paths)
    schemas = {df.schema for df in tables.values()}
    if len(schemas) == 1 and _can_read_in_single_scan(spark, list(paths.values())):
        return _read_in_single_scan(spark, paths, schemas.pop()).selectExpr(
            "country", *columns
        )

    typed_columns = {
        name
        for df in tables.values()
        for name, dtype in df.dtypes
        if dtype != "string" and name in columns
    }

    def align_schema(df: DataFrame) -> DataFrame:
        columns_to_parse = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in typed_columns
        ]
        return df.withColumns(
            {name: parse_as(name, ORDER_LINE_TYPES[name]) for name in columns_to_parse}
        ).select(*columns)

    return union_with_tag({country: align_schema(df) for country, df in tables.items()})


def order_lines(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Read the order lines in ``data_dir`` like ``read_order_lines``, using the known orders schema."""
    return _read_in_single_scan(
        spark,
        order_table_paths(data_dir, countries),
        StructType.fromDDL(to_ddl(ORDER_LINE_TYPES)),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Inline a few config rows into the query plan, avoiding the Python workers ``createDataFrame`` would start."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.sql(
        f"SELECT inline({sql_nested_literal(records, f'array<{struct.simpleString()}>')})"
    )


def _can_read_in_single_scan(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether one scan can read all the tables and identify each file's table from its path."""
    are_disjoint = len(remove_nested_paths(spark, paths)) == len(paths)
    return are_disjoint and all(
        Store(spark, path).is_unpartitioned(path) for path in paths
    )


def _read_in_single_scan(
    spark: SparkSession, paths: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read the tables in one scan if all are plain Parquet, otherwise fall back to a union.

    Unlike a union, a single scan shares a codegen stage with the downstream aggregation, which avoids copying rows.
    """
    if not all(is_plain_parquet(spark, path) for path in paths.values()):
        return union_with_tag(
            {
                country: read_table(spark, path, schema)
                for country, path in paths.items()
            }
        )
    path_column = "_metadata.file_path"
    urls = {country: Store(spark, path).url(path) for country, path in paths.items()}
    when_clauses = " ".join(
        f"WHEN startswith({path_column}, {sql_string_literal(url + '/')}) OR {path_column} = {sql_string_literal(url)} THEN {sql_string_literal(country)}"
        for country, url in urls.items()
    )
    lines = spark.read.schema(schema).parquet(*paths.values()).drop("country")
    return lines.selectExpr(
        f"CASE {when_clauses} ELSE raise_error('no shop is known for ' || {path_column}) END AS country",
        "*",
    )


# DuckDB reference SQL, run only by tests to validate the implementation above.

ORDER_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{country}' AS country, * FROM orders_{country.lower()}"
    for country in COUNTRIES
)
