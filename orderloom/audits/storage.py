"""Per-folder storage usage and file inventory for the blob store and landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.paths import ancestor_folders, file_name, parent_folder
from orderloom.sources.listing import list_files
from orderloom.sources.sinks import replace_table
from orderloom.sources.tables import load_table

SMALL_BLOB_BYTES = 64 * 1024 * 1024
MASTER_DATA_FOLDER = "models/rfm/master_data"


def compute_folder_totals(
    blobs: DataFrame, small_blob_bytes: int = SMALL_BLOB_BYTES
) -> DataFrame:
    """Compute blob counts, total size and last modified time for each folder, including its subfolders."""
    return (
        blobs.withColumn("folder", F.explode(ancestor_folders()))
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_blobs"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") < small_blob_bytes).alias("n_small"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def list_folder_blobs(blobs: DataFrame, folder: str) -> DataFrame:
    """List the files and directory marker that deleting ``folder`` would remove, without deleting them."""
    folder, path = folder.rstrip("/"), F.col("path")
    kind = F.when(path == folder, "marker").otherwise("file").alias("kind")
    return blobs.where((path == folder) | path.startswith(f"{folder}/")).select(
        "path", kind, "size_bytes"
    )


def build_inventory(
    spark: SparkSession,
    folders: str | Sequence[str],
    target: str,
    root: str | None = None,
) -> DataFrame:
    """Write a listing of the actual files under ``folders`` to ``target`` and summarize each folder with files."""
    return summarize_inventory(replace_table(list_files(spark, folders, root), target))


def summarize_inventory(files: DataFrame) -> DataFrame:
    """Aggregate files by parent folder. Timestamps are truncated to seconds; ties break by ascending file name."""
    modified_at_truncated = F.expr(
        "modified_at - make_dt_interval(0, 0, 0, extract(SECOND FROM modified_at) % 1)"
    )
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - modified_at_truncated
    recency_key = F.struct(
        age.alias("age"),
        file_name().alias("newest_file"),
        modified_at_truncated.alias("last_modified"),
    )
    return (
        files.groupBy(parent_folder().alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min(recency_key).alias("newest"),
        )
        .select(
            "folder",
            "n_files",
            "n_empty",
            "total_bytes",
            "newest.last_modified",
            "newest.newest_file",
        )
    )


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage per folder to identify small-file buildup and stale folders."""
    return compute_folder_totals(load_table(spark, data_dir, "blob_listing"))


def folder_removal_list(
    spark: SparkSession, data_dir: str, folder: str = MASTER_DATA_FOLDER
) -> DataFrame:
    """List an output folder's blobs, excluding sibling folders that share its name as a prefix."""
    return list_folder_blobs(load_table(spark, data_dir, "blob_listing"), folder)


# DuckDB reference queries, used only by tests to verify the Spark results.

STORAGE_BY_FOLDER_SQL = f"""
SELECT left(path, cut - 1) AS folder, count(*) AS n_blobs, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (size_bytes < {SMALL_BLOB_BYTES}) AS n_small, max(modified_at) AS last_modified
FROM (SELECT *, unnest(range(1, length(path) + 1)) AS cut FROM blob_listing)
WHERE path[cut] = '/' GROUP BY ALL
"""

FOLDER_REMOVAL_LIST_SQL = f"""
SELECT path, 'file' AS kind, size_bytes FROM blob_listing WHERE starts_with(path, '{MASTER_DATA_FOLDER}/')
UNION ALL SELECT path, 'marker', size_bytes FROM blob_listing WHERE path = '{MASTER_DATA_FOLDER}'
"""
