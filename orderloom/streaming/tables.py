"""Streaming sources and exactly-once Parquet sinks.

Each micro-batch is committed to its own ``batch=<id>`` directory with a single rename. When Spark
replays a batch after a restart, the directory is either complete, and left unchanged, or absent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderloom.operators.columns import union_with_tag
from orderloom.schema import ORDER_LINE_TYPES, to_ddl
from orderloom.sources.filesystem import Store
from orderloom.sources.sinks import (
    recover_pending_write,
    read_table,
    replace_table,
    replacing,
    table_exists,
)

BATCH_COLUMN = "batch"

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with recursive lookup and no file age limit."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_order_lines(
    spark: SparkSession, paths: Mapping[str, str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream order lines from the Parquet files in each shop's directory, tagged with ``country``."""
    reader = create_file_stream_reader(spark, to_ddl(ORDER_LINE_TYPES), files_per_batch)
    return union_with_tag(
        {country: reader.parquet(path) for country, path in paths.items()}
    )


@dataclass(frozen=True)
class BatchTable:
    """An append-only streaming sink, compatible with any Parquet reader."""

    spark: SparkSession
    path: str

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        batch_path = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        recover_pending_write(self.spark, batch_path)
        if not table_exists(self.spark, batch_path):
            return replace_table(batch_df, batch_path)
        # A replayed batch must still be evaluated to update the streaming state.
        batch_df.write.format("noop").mode("append").save()
        return read_table(self.spark, batch_path, batch_df.schema)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return read_table(self.spark, self.path).drop(BATCH_COLUMN)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = Store(self.spark, self.path).children(self.path)
        return sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}="))
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        )


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read upsert table with one row per ``key``.

    Each batch writes only its changed rows, so write cost scales with batch size, not table size. ``read``
    returns the latest row per key or, if ``merge`` is set, applies each column's aggregate function.
    Once ``compact_after`` batch directories accumulate, they are compacted into one.
    """

    key: Sequence[str]
    compact_after: int = 32
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch of changed rows, at most one per key, and return the stored rows."""
        recover_pending_write(self.spark, self.path)
        committed_ids = self.batches()
        # Compact only batches before the current one, as only those are guaranteed never to be replayed.
        if len(committed_ids) >= self.compact_after and committed_ids[-1] < batch_id:
            with replacing(self.spark, self.path) as staging_path:
                self.read().write.parquet(
                    f"{staging_path}/{BATCH_COLUMN}={committed_ids[-1]}"
                )
        return super().write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = read_table(self.spark, self.path)
        if self.merge:
            return df.groupBy(*self.key).agg(
                *[agg_func(name).alias(name) for name, agg_func in self.merge.items()]
            )
        recency_rank = F.row_number().over(
            Window.partitionBy(*reversed(self.key)).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            df.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_age", BATCH_COLUMN)
        )
