"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.values import sql_string_literal
from orderloom.schema import quoted
from orderloom.session import configured, shuffle_partitions
from orderloom.sources.filesystem import Store, is_within, qualified

# Writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

# Isolates this process's temporary directories from those of other runs.
_RUN_ID = uuid.uuid4().hex

# Concurrent writers let a task skip sorting by the partition column. Above the limit, Spark falls back to sorting.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's workspace."""
    return f"{_get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_workspace(spark: SparkSession) -> None:
    """Delete this run's ``new_temp_path`` directories. Call it last: lazy DataFrames may still read from them."""
    run_dir = _get_run_dir(spark)
    Store(spark, run_dir).discard(run_dir)


def remove_owned_folders(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given directories that are inside this run's workspace, and return the remaining paths."""
    run_dir = qualified(spark, _get_run_dir(spark))
    external_paths = []
    for path in paths:
        if is_within(qualified(spark, path), run_dir):
            Store(spark, path).discard(path)
        else:
            external_paths.append(path)
    return external_paths


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the workspace and read them back, so that they are computed only once.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer accurate
    size statistics, so Spark broadcasts it only if it is small.
    """
    return _write_and_read(
        rows.sparkSession, rows, new_temp_path(rows.sparkSession, prefix)
    )


def materialize_partitioned(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``key`` to enable partition pruning.

    The key must be a non-null, low-cardinality string column.
    """
    spark = rows.sparkSession
    path = new_temp_path(rows.sparkSession, prefix)
    with configured(spark, _CONCURRENT_WRITER_CONF):
        rows.write.parquet(path, partitionBy=key)
    # Spark reads an empty-string partition value back as null.
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .fillna({key: ""})
        .select(*map(quoted, rows.columns))
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    temp_dir = new_temp_path(spark, "scratch")
    try:
        yield lambda rows: _write_and_read(
            spark, rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )
    finally:
        Store(spark, temp_dir).discard(temp_dir)


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table bucketed by ``key``, so that joins on that key do not reshuffle it."""
    spark = rows.sparkSession
    table_name = f"orderloom_{uuid.uuid4().hex}"
    path = new_temp_path(spark, "buckets")
    n_buckets = shuffle_partitions(spark)
    storage_clauses = f"CLUSTERED BY ({quoted(key)}) INTO {n_buckets} BUCKETS LOCATION {sql_string_literal(qualified(spark, path))}"
    spark.sql(
        f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) USING parquet {storage_clauses}"
    )
    try:
        rows.repartition(n_buckets, key).write.insertInto(table_name)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
        Store(spark, path).discard(path)


def _get_run_dir(spark: SparkSession) -> str:
    return f"{get_workspace_root(spark)}/orderloom-{_RUN_ID}"


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
