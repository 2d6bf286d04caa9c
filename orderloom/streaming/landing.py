"""Incremental ingestion of export files from the landing directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.schema import EXPORT_COLUMNS, REQUIRED_EXPORT_COLUMNS
from orderloom.sources.exports import (
    deduplicate_names,
    fetch_texts,
    field_positions,
    parse_records,
    to_export_columns,
)
from orderloom.sources.listing import stream_listing
from orderloom.sources.workspace import scratch
from orderloom.streaming.runner import StreamSettings
from orderloom.streaming.tables import BatchTable


def start_file_ingest(
    landing_dir: str,
    table: BatchTable,
    settings: StreamSettings,
    required_columns: Sequence[str] = REQUIRED_EXPORT_COLUMNS,
) -> StreamingQuery:
    """Ingest each file that arrives under ``landing_dir`` exactly once, regardless of its name or age.

    The stream contains only paths and sizes. Each batch records its new files in a manifest in the
    checkpoint directory before reading them, so a replayed batch reads the same files.

    The table has the standard columns plus ``required_columns``. Its schema cannot change between
    batches, so any extra columns are stored as name-value pairs in ``other_columns``.
    """
    settings.require_own(table)
    spark = table.spark
    columns = deduplicate_names([*EXPORT_COLUMNS, *required_columns])
    manifest = BatchTable(spark, f"{settings.checkpoint}/claimed-files")

    def write_batch(listing: DataFrame, batch_id: int) -> None:
        manifest_batch_ids = manifest.batches()
        with scratch(spark) as materialize:
            new_files = materialize(
                listing.join(manifest.read(), "path", "left_anti")
                if manifest_batch_ids
                else listing
            )
            if (
                manifest_batch_ids
                and batch_id not in manifest_batch_ids
                and new_files.isEmpty()
            ):
                return
            files = manifest.write(new_files, batch_id)
        records = parse_records(
            fetch_texts(files), field_positions(columns, required_columns), balance=True
        )
        records_with_extras = records.withColumn(
            "other_columns", _extract_extra_columns(columns)
        )
        table.write(
            to_export_columns(records_with_extras, columns, "other_columns"), batch_id
        )

    return settings.start(stream_listing(spark, landing_dir), "append", write_batch)


def _extract_extra_columns(columns: Sequence[str]) -> Column:
    def to_name_value(name: Column, index: Column) -> Column:
        return F.struct(name.alias("name"), F.get("fields", index).alias("value"))

    known_columns = [name.lower() for name in columns]
    return F.filter(
        F.transform("names", to_name_value),
        lambda entry: ~entry["name"].isin(known_columns),
    )
