"""Replace the rows loaded from a file when it is redelivered with corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.paths import to_storage_url
from orderloom.schema import REQUIRED_EXPORT_COLUMNS
from orderloom.settings import STORE_URL
from orderloom.sources.exports import (
    field_positions,
    extract_field_values,
    parse_records,
)
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.tables import load_table, order_lines
from orderloom.sources.workspace import new_temp_path, scratch

_FILE_KEY = ["country", "filenm"]
_VALUE_COLUMNS = ["increment_id", "status"]


def create_file_contents(lines: DataFrame, target: str) -> DataFrame:
    """Create a table of the distinct orders and statuses in each loaded file."""
    file_orders = (
        lines.select(*_FILE_KEY, *_VALUE_COLUMNS)
        .distinct()
        .withColumn("reloaded", F.lit(False))
    )
    return KeyedTable(lines.sparkSession, target, _FILE_KEY).create(file_orders)


def reload_files(
    export_files: DataFrame, target: str, store_url: str = STORE_URL
) -> DataFrame:
    """Replace the stored rows of any ``export_files`` (path, country, content) already in the target.

    All files are replaced atomically. If a file no longer has records, its rows are deleted.
    Returns the stored table.
    """
    spark = export_files.sparkSession
    table = KeyedTable(spark, target, _FILE_KEY)
    incoming_files = export_files.withColumn("filenm", to_storage_url(store_url))
    stored_files = table.read(
        StructType.fromDDL("country string, filenm string")
    ).distinct()
    with scratch(spark) as materialize_temp:
        keys_to_replace = materialize_temp(
            stored_files.join(incoming_files, _FILE_KEY, "left_semi")
        )
        files_to_reload = incoming_files.join(keys_to_replace, _FILE_KEY, "left_semi")
        records = parse_records(
            files_to_reload,
            field_positions(_VALUE_COLUMNS, REQUIRED_EXPORT_COLUMNS),
            *_FILE_KEY
        )
        file_orders = extract_field_values(
            records, _VALUE_COLUMNS, *_FILE_KEY
        ).distinct()
        return table.replace_keys(
            keys_to_replace, file_orders.withColumn("reloaded", F.lit(True))
        )


def reload_rewritten_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the table of orders per loaded file, then reload the files redelivered with corrections."""
    target = target or new_temp_path(spark, "file-contents")
    create_file_contents(order_lines(spark, data_dir), target)
    return reload_files(load_table(spark, data_dir, "export_files"), target)
