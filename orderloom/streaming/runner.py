"""Configuration and startup of checkpointed streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import configured, get_unset_defaults
from orderloom.sources.filesystem import Store
from orderloom.streaming.tables import BatchTable

# State never expires, so store it in RocksDB rather than on the heap, and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger and Spark configuration for a streaming query.

    ``every`` is the trigger interval, such as '5 minutes'. Without it, the query processes the available
    data and stops, which suits a scheduled job. ``conf`` holds Spark settings for this query only, such
    as the number of shuffle partitions, which cannot change after the first run.
    """

    checkpoint: str
    every: str | None = None
    conf: Mapping[str, str] = field(default_factory=dict)

    def start(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a streaming query on ``df``, passing each micro-batch and its ID to ``write_batch``."""
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        # The query copies the session config at startup, so the original values can be restored immediately.
        with configured(
            spark, {**get_unset_defaults(spark, _STATE_STORE_DEFAULTS), **self.conf}
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def require_own(self, table: BatchTable) -> None:
        """Raise if the table has batches but the checkpoint has no offsets, as new batch IDs would collide with them."""
        if table.batches() and not Store(table.spark, self.checkpoint).exists(
            f"{self.checkpoint}/offsets"
        ):
            raise ValueError(
                f"{table.path} was written by a stream whose progress is not in {self.checkpoint}"
            )
