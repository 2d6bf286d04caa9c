"""Test data builders. All names, addresses and orders created here are synthetic."""

import shutil
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.schema import EXPORT_COLUMNS, ORDER_LINE_TYPES, TABLE_SCHEMAS, to_ddl
from orderloom.session import configured
from orderloom.settings import COUNTRIES
from tests.comparing import connect_duckdb

LINE_SCHEMA = f"country string, {to_ddl(ORDER_LINE_TYPES)}"
RECORD_SCHEMA = to_ddl(dict.fromkeys([*EXPORT_COLUMNS, "country", "filenm"], "string"))
BLOB_SCHEMA = TABLE_SCHEMAS["blob_listing"]

at = datetime.fromisoformat


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lines(spark: SparkSession, *rows: Mapping) -> DataFrame:
    defaults = {
        "country": "CZ",
        "increment_id": "1",
        "customer_email": "ann@mail.example",
        "created_at": at("2022-01-10"),
        "updated_at": at("2022-01-11"),
        "filenm": "first.csv",
    }
    return create_df(spark, LINE_SCHEMA, [defaults | row for row in rows])


def records(spark: SparkSession, *rows: Mapping) -> DataFrame:
    defaults = {
        "country": "CZ",
        "increment_id": "1",
        "created_at": "2023-01-10 00:00:00",
        "updated_at": "2023-01-11 00:00:00",
        "filenm": "new.csv",
    }
    return create_df(spark, RECORD_SCHEMA, [defaults | row for row in rows])


def shops(spark: SparkSession, *rows: Mapping) -> DataFrame:
    defaults = {
        "country": "CZ",
        "start_date": date(2023, 1, 1),
        "raw_prefixes": ["raw/cz"],
        "export_columns": ["increment_id", "status"],
    }
    schema = "country string, start_date date, raw_prefixes array<string>, export_columns array<string>"
    return create_df(spark, schema, [defaults | row for row in rows])


def create_export_files_df(
    spark: SparkSession, contents: Mapping[str, str]
) -> DataFrame:
    rows = [
        (path, "CZ", at("2023-01-01"), content) for path, content in contents.items()
    ]
    return create_df(spark, TABLE_SCHEMAS["export_files"], rows)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content.encode())
    return str(directory)


def list_parquet_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def override_conf(
    spark: SparkSession, name: str, value: object
) -> AbstractContextManager[None]:
    return configured(spark, {name: str(value)})


def create_dirty_dataset(data_dir: str, output_dir: Path) -> str:
    """Copy a data directory, injecting nulls, duplicate rows and skew on one customer email."""
    with connect_duckdb(data_dir) as connection:
        for table in (
            "raw_orders",
            *(f"orders_{country.lower()}" for country in COUNTRIES),
        ):
            preserved_columns = (
                "filenm",
                "country" if table == "raw_orders" else "increment_id",
            )
            column_exprs = {name: name for name in connection.table(table).columns}
            if table == "orders_cz":
                column_exprs["customer_email"] = (
                    "if(hash(increment_id) % 3 = 0, 'till@shop.example', customer_email)"
                )
            select_exprs = [
                (
                    name
                    if name in preserved_columns
                    else f"if(hash(n || '{name}') % 40 = 0, NULL, {expr}) AS {name}"
                )
                for name, expr in column_exprs.items()
            ]
            connection.execute(f"""COPY (
                    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM {table})
                    SELECT {", ".join(select_exprs)} FROM (FROM numbered UNION ALL FROM numbered WHERE n % 20 = 0)
                ) TO '{output_dir}/{table}.parquet'""")
    for table in ("export_files", "blob_listing", "freshness_checks", "shops"):
        shutil.copyfile(f"{data_dir}/{table}.parquet", output_dir / f"{table}.parquet")
    return str(output_dir)
