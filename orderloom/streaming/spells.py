"""Sessionization of file deliveries. A session ends when a shop's feed exceeds the inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.audits.deliveries import get_shop_files
from orderloom.functions.dates import (
    EPOCH,
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from orderloom.sources.sinks import replace_table
from orderloom.streaming.runner import StreamSettings


def aggregate_delivery_windows(files: DataFrame, max_gap_hours: int) -> DataFrame:
    """Aggregate files per shop into tumbling windows of ``max_gap_hours``, so no window spans two sessions."""
    window_index = F.floor(
        seconds_between(timestamp_literal(EPOCH), F.col("modified_at"))
        / (max_gap_hours * SECONDS_PER_HOUR)
    )
    return files.groupBy("country", window_index.alias("slot")).agg(
        F.min("modified_at").alias("first_at"),
        F.max("modified_at").alias("last_at"),
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def merge_windows_into_sessions(
    window_totals: DataFrame, max_gap_hours: int
) -> DataFrame:
    """Return one row per session, merging consecutive windows whose files are at most ``max_gap_hours`` apart."""
    window_spec = Window.partitionBy("country").orderBy("slot")
    gap_seconds = seconds_between(F.lag("last_at").over(window_spec), F.col("first_at"))
    return (
        window_totals.withColumn(
            "spell",
            F.count_if(gap_seconds > max_gap_hours * SECONDS_PER_HOUR).over(
                window_spec
            ),
        )
        .groupBy("country", "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("spell")
    )


def start_delivery_sessions(
    blobs: DataFrame,
    shops: DataFrame,
    target: str,
    settings: StreamSettings,
    max_gap_hours: int = 24,
) -> StreamingQuery:
    """Maintain each shop's delivery sessions in the Parquet table ``target`` from the ``blobs`` stream.

    The state holds one row per shop and window, regardless of the file count. Sessions are recomputed
    from it after each batch, so a late-arriving file can merge two sessions.
    """
    window_totals = aggregate_delivery_windows(
        get_shop_files(blobs, shops), max_gap_hours
    )
    return settings.start(
        window_totals,
        "complete",
        lambda batch_df, _: replace_table(
            merge_windows_into_sessions(batch_df, max_gap_hours), target
        ),
    )
