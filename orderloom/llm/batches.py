"""Apply vectorized Python kernels to text columns in size-bounded chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import lengths_to_bounds

# A kernel takes one Arrow array per input column, text first, and returns values keyed by output column name.
Kernel = Callable[..., Mapping[str, object]]
Inputs = Sequence[str | Column]

# Limit kernel input because intermediate arrays are many times larger. A text above the limit gets its own chunk.
_CHUNK_BYTES = 1 << 18

_COMPUTED = "_computed"


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def with_text_columns(
    df: DataFrame, kernel: Kernel, schema: str, inputs: Inputs = ("text",)
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. ``kernel`` returns one value per input row."""
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _apply_kernel(
            kernel, (batch.flatten() for batch in batches), output_schema
        ):
            yield batch.to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and evaluate it twice.
    computed_df = df.withColumn(
        _COMPUTED, compute.asNondeterministic()(F.struct(*inputs))
    )
    return computed_df.withColumns(
        {name: F.col(_COMPUTED)[name] for name in output_schema.names}
    ).drop(_COMPUTED)


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, inputs: Inputs = ("text",)
) -> DataFrame:
    """Apply ``kernel`` to the input columns, producing any number of output rows."""
    output_schema = arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_kernel(
            kernel, (batch.columns for batch in batches), output_schema
        )

    return df.select(*inputs).mapInArrow(compute, schema)


def pieces(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield consecutive chunks of the columns, sized by the first column (strings or lists of 32-bit values)."""
    is_list = pa.types.is_list(columns[0].type)
    sizes = (
        pc.multiply(pc.list_value_length(columns[0]), 4)
        if is_list
        else pc.binary_length(columns[0])
    )
    bounds, start = lengths_to_bounds(sizes.fill_null(0).to_numpy()), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + _CHUNK_BYTES, "right")) - 1,
        )
        yield [column[start:end] for column in columns]
        start = end


def release_memory() -> None:
    """Return freed memory to the OS.

    Call this at the end of a task: Arrow and glibc retain freed memory, and later stages reuse the Python worker.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _apply_kernel(
    kernel: Kernel, batches: Iterable[Sequence[pa.Array]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in batches:
        for chunk in pieces(columns):
            yield pa.RecordBatch.from_pydict(kernel(*chunk), schema)
    release_memory()
