"""Order version tracking over a stream of raw text records that may be out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.plans.current_orders import (
    get_latest_versions,
    is_valid_version,
    parse_versions,
)
from orderloom.schema import ORDER_KEY
from orderloom.sources.sinks import recover_pending_write, replace_table, table_exists
from orderloom.streaming.runner import StreamSettings
from orderloom.streaming.tables import (
    BatchTable,
    UpsertTable,
    create_file_stream_reader,
)

_VERSION_KEY = (*ORDER_KEY, "updated_at", "status")


def current_order_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for ``start_current_orders``."""
    return UpsertTable(spark, path, ORDER_KEY)


def start_current_orders(
    records: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each order's latest version and record count into ``current_order_table(target)``.

    Invalid records are handled separately by ``start_quarantine``.
    """
    table = current_order_table(records.sparkSession, target)
    settings.require_own(table)
    return settings.start(
        get_latest_versions(parse_versions(records)), "update", table.write
    )


def start_quarantine(
    records: DataFrame, table: BatchTable, settings: StreamSettings
) -> StreamingQuery:
    """Append records that lack an order number or a parseable update timestamp to ``table``, unchanged."""
    settings.require_own(table)
    return settings.start(records.where(~is_valid_version()), "append", table.write)


def start_new_versions(
    records: DataFrame, lines: DataFrame, table: BatchTable, settings: StreamSettings
) -> StreamingQuery:
    """Append each version once, excluding those already in ``lines`` when the stream was first started.

    The existing versions seed the streaming state in the first batch, so later batches never read ``lines``.
    """
    settings.require_own(table)
    spark = table.spark
    loaded_versions = lines.select(*_VERSION_KEY)
    seed_path = f"{settings.checkpoint}/loaded-versions"
    recover_pending_write(spark, seed_path)
    if not table_exists(spark, seed_path):
        replace_table(loaded_versions.distinct(), seed_path)

    seed_versions = (
        create_file_stream_reader(spark, loaded_versions.schema)
        .parquet(seed_path)
        .withColumn("is_loaded", F.lit(True))
    )
    incoming_versions = parse_versions(records).select(
        *_VERSION_KEY, F.lit(False).alias("is_loaded")
    )
    # In a streaming query, current_timestamp() is the batch timestamp, which is unchanged on replay.
    versions = (
        seed_versions.unionByName(incoming_versions)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_VERSION_KEY)
        .agg(
            F.bool_or("is_loaded").alias("is_loaded"),
            F.expr("min(batch_time) = max(batch_time) AS is_first"),
        )
    )
    return settings.start(
        versions.where("is_first AND NOT is_loaded").select(*_VERSION_KEY),
        "update",
        table.write,
    )
