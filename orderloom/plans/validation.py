"""Parse staged string records into typed columns and quarantine invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import (
    is_non_empty,
    names_where,
    parse_decimal,
    parse_timestamp,
)
from orderloom.schema import AMOUNT_COLUMNS
from orderloom.sources.sinks import read_table, replacing
from orderloom.sources.tables import load_table
from orderloom.sources.workspace import new_temp_path

_TIMESTAMP_COLUMNS = ("created_at", "updated_at")
_NUMERIC_COLUMNS = ("customer_id", "customer_is_guest", *AMOUNT_COLUMNS)
_REPORT_COLUMNS = ("created_at", "updated_at", "total_paid")


def parse_typed_columns() -> dict[str, Column]:
    """Return a parsing expression for each timestamp and numeric column; unparseable values become null."""
    return {name: parse_timestamp(name) for name in _TIMESTAMP_COLUMNS} | {
        name: parse_decimal(name) for name in _NUMERIC_COLUMNS
    }


def faulty_columns(typed_columns: dict[str, Column]) -> Column:
    """Return the sorted names of a record's invalid columns. Only ``increment_id`` and ``created_at`` are required."""
    invalid_flags = {
        name: is_non_empty(name) & value.isNull()
        for name, value in typed_columns.items()
    }
    invalid_flags |= {
        "increment_id": ~is_non_empty("increment_id"),
        "created_at": typed_columns["created_at"].isNull(),
    }
    return names_where({name: invalid_flags[name] for name in sorted(invalid_flags)})


def validate_records(records: DataFrame, target: str) -> DataFrame:
    """Write valid records, typed, to ``target/valid`` and invalid ones, as raw strings, to ``target/quarantine``.

    Both tables are committed together, and only if their row counts add up to the input count. Returns
    the validation result for every record, read back from the written tables.
    """
    spark = records.sparkSession
    typed_columns = parse_typed_columns()
    flagged = records.withColumn("faulty_columns", faulty_columns(typed_columns))
    is_valid = F.size("faulty_columns") == 0
    outputs = {
        "valid": flagged.where(is_valid)
        .drop("faulty_columns")
        .withColumns(typed_columns),
        "quarantine": flagged.where(~is_valid),
    }
    with replacing(spark, target) as staging_path:
        for name, df in outputs.items():
            df.write.parquet(f"{staging_path}/{name}")
        written_count = (
            spark.read.schema("filenm string")
            .parquet(*[f"{staging_path}/{name}" for name in outputs])
            .count()
        )
        if written_count != (input_count := records.count()):
            raise RuntimeError(
                f"{input_count} records came in but {written_count} were written"
            )

    valid, quarantined = (
        read_table(spark, f"{target}/{name}", df.schema) for name, df in outputs.items()
    )
    output_columns = ["filenm", "increment_id", *_REPORT_COLUMNS, "faulty_columns"]
    return (
        valid.withColumn("faulty_columns", F.array().cast("array<string>"))
        .select(output_columns)
        .unionByName(
            quarantined.withColumns(
                {name: typed_columns[name] for name in _REPORT_COLUMNS}
            ).select(output_columns)
        )
        .withColumn("is_valid", is_valid)
    )


def validate_raw_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the staged records, write the valid ones and quarantine the rest with their invalid column names."""
    return validate_records(
        load_table(spark, data_dir, "raw_orders"),
        target or new_temp_path(spark, "validated"),
    )


# DuckDB reference queries, used only by tests to verify the code above.

# Staged records with each parsed timestamp and numeric column alongside its raw string.
TYPED_RECORDS_SQL = "SELECT *, {}, {} FROM raw_orders".format(
    ", ".join(
        rf"""CASE WHEN regexp_full_match({name}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND {name} >= '0001'
                  THEN try_strptime({name}, '%Y-%m-%d %H:%M:%S') END AS typed_{name}"""
        for name in _TIMESTAMP_COLUMNS
    ),
    ", ".join(
        rf"CASE WHEN regexp_full_match({name}, '-?\d+(\.\d+)?') THEN TRY_CAST({name} AS DOUBLE) END AS typed_{name}"
        for name in _NUMERIC_COLUMNS
    ),
)

VALIDATION_RESULTS_SQL = f"""
SELECT *, len(faulty_columns) = 0 AS is_valid FROM (
    SELECT filenm, increment_id, typed_created_at AS created_at, typed_updated_at AS updated_at,
           typed_total_paid AS total_paid,
           list_sort(list_distinct([
               CASE WHEN coalesce(r.increment_id, '') = '' THEN 'increment_id' END,
               CASE WHEN typed_created_at IS NULL THEN 'created_at' END,
               {", ".join(f"CASE WHEN r.{n} <> '' AND typed_{n} IS NULL THEN '{n}' END" for n in _TIMESTAMP_COLUMNS + _NUMERIC_COLUMNS)}
           ])) AS faulty_columns
    FROM ({TYPED_RECORDS_SQL}) r
)
"""
