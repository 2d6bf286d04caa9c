"""Helpers for managing configuration and running concurrent jobs in the caller's Spark session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Groups with at most this many rows are never treated as skewed, since splitting them isn't worth the cost.
MIN_HEAVY_ROWS_KEY = "spark.orderloom.minHeavyGroupRows"

# Export files above this size are split across multiple tasks instead of being read by a single task.
MAX_WHOLE_FILE_BYTES_KEY = "spark.orderloom.maxWholeFileBytes"

_MAX_CONCURRENT_JOBS = 8


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may process."""
    return int(spark.conf.get(MIN_HEAVY_ROWS_KEY, "50000"))


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum file size, in bytes, that a single task may read without splitting."""
    return int(spark.conf.get(MAX_WHOLE_FILE_BYTES_KEY, str(64 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to the items in a thread pool so that large shops don't block small ones.

    Results are returned in input order. The Spark jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
