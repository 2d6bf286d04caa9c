"""Read the files listed in a DataFrame on the executors.

Spark's file sources take a single list of paths and index them on the driver. This module keeps the
paths distributed. Task functions are nested so they are pickled by value and executors do not need
this package installed.
"""

import codecs
from collections.abc import Callable, Iterator, Sequence, Sized

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.stores import create_resolver

# Target input size per task, and the estimated cost of opening a file, in bytes.
_TASK_BYTES = 256 << 20
_FILE_OPEN_COST_BYTES = 64 << 10

# Flush buffered contents to Spark at this size. A worker holds several copies of each batch during transfer.
_BATCH_BYTES = 1 << 20


def fetch_contents(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column with each file's text. Requires ``uri`` and ``size_bytes`` columns."""
    return map_files(
        files_df,
        F.col("size_bytes"),
        "content string",
        lambda file: file.read().decode(errors="replace"),
    )


def fetch_headers(files_df: DataFrame) -> DataFrame:
    """Like ``fetch_contents``, but stop reading once ``content`` contains the full header line."""

    def read_header(file: pa.NativeFile) -> str:
        data = b""
        while b"\n" not in data.lstrip(codecs.BOM_UTF8 + b"\r\n") and (
            chunk := file.read(512)
        ):
            data += chunk
        return data.decode(errors="replace")

    return map_files(files_df, F.lit(0), "content string", read_header)


def map_files(
    df: DataFrame,
    read_bytes: Column,
    column_ddl: str,
    read_fn: Callable[..., Sized],
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``read_fn`` to the file at each row's ``uri`` and add the result as ``column_ddl`` (name and type).

    ``read_fn`` receives the open file and the row's ``arg_cols`` values. Rows are much smaller than their
    files, so partitions are sized by ``read_bytes``. Summing it requires an extra scan of ``df``.
    """
    resolve = create_resolver(df.sparkSession)
    output_field = to_arrow_schema(StructType.fromDDL(column_ddl)).field(0)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, buffered_size = [], 0
            for rows_read, row in enumerate(
                batch.select(["uri", *arg_cols]).to_pylist(), start=1
            ):
                filesystem, path = resolve(row.pop("uri"))
                with filesystem.open_input_file(path) as file:
                    values.append(read_fn(file, *row.values()))
                buffered_size += len(values[-1])
                if buffered_size >= _BATCH_BYTES or rows_read == len(batch):
                    output_batch = batch.slice(rows_read - len(values), len(values))
                    yield output_batch.append_column(
                        output_field, pa.array(values, output_field.type)
                    )
                    values, buffered_size = [], 0

    num_rows, cost_bytes = df.agg(
        F.count("*"), F.sum(read_bytes + _FILE_OPEN_COST_BYTES)
    ).first()
    min_partitions = min(num_rows, df.sparkSession.sparkContext.defaultParallelism)
    repartitioned_df = df.repartition(
        max(min_partitions, (cost_bytes or 0) // _TASK_BYTES + 1), "uri", *arg_cols
    )
    return repartitioned_df.mapInArrow(
        read_partition, f"{df.schema.toDDL()}, {column_ddl}"
    )
