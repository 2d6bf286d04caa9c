"""List files on the executors, without ever collecting the full listing on one node.

Spark's file sources index all files on the driver, treat paths as glob patterns, and skip empty files
and names starting with '.' or '_'. This module treats paths literally and includes those files.
"""

import itertools
import os
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.paths import relative_to
from orderloom.operators.columns import union_by_name
from orderloom.sources.filesystem import remove_nested_paths, qualified
from orderloom.sources.stores import create_resolver
from orderloom.sources.workspace import materialize

# Output schema of listing tasks. Each row is a file, or an unvisited path if its size is null.
_ENTRY_SCHEMA = "uri string, size_bytes bigint, modified_at timestamp_ntz"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"uri": pa.string(), "size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
)
_ENTRIES_PER_BATCH = 10_000

_FOLDERS_PER_TASK = 256


def list_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str | None = None,
    folders_per_task: int = _FOLDERS_PER_TASK,
) -> DataFrame:
    """List files recursively, with ``uri``, ``path`` relative to ``root``, ``size_bytes`` and UTC ``modified_at``.

    ``root`` defaults to the deepest common directory of ``paths``. Only Hadoop checksum sidecar files
    are excluded. Each task visits ``folders_per_task`` directories and defers the remaining subdirectories
    to the next pass, so a large directory tree is distributed across the cluster even if it is skewed.
    """
    start_paths = remove_nested_paths(spark, paths)
    root = qualified(spark, root) if root else _common_folder(start_paths)
    pending_df = _as_unvisited_entries(spark.range(1, numPartitions=1), start_paths)
    num_pending = len(start_paths)
    file_dfs = []
    is_directory = F.col("size_bytes").isNull()
    while num_pending:
        num_partitions = min(num_pending, 4 * spark.sparkContext.defaultParallelism)
        entries_df = materialize(
            _walk(pending_df.repartition(num_partitions, "uri"), folders_per_task),
            "listing",
        )
        file_dfs.append(entries_df.where(~is_directory))
        pending_df = entries_df.where(is_directory)
        num_pending = pending_df.count()
    return _as_listing(union_by_name(file_dfs), root)


def stream_listing(spark: SparkSession, directory: str) -> DataFrame:
    """Return a stream in which each micro-batch is a current ``list_files`` snapshot of the directory."""
    root = qualified(spark, directory)
    num_partitions = spark.sparkContext.defaultParallelism
    triggers_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    first_pass_df = _walk(_as_unvisited_entries(triggers_df, [root]), _FOLDERS_PER_TASK)
    return _as_listing(
        _walk(first_pass_df.repartition(num_partitions, "uri"), None), root
    )


def describe_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Return ``list_files`` metadata for the files in ``paths_df.path`` under ``root``, without listing directories."""
    spark = paths_df.sparkSession
    root = qualified(spark, root)
    resolve = create_resolver(spark)

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = []
            for uri in batch["uri"].to_pylist():
                filesystem, path = resolve(uri)
                if (info := filesystem.get_file_info(path)).is_file:
                    files.append(
                        {
                            "uri": uri,
                            "size_bytes": info.size,
                            "modified_at": info.mtime_ns // 1000,
                        }
                    )
            yield pa.RecordBatch.from_pylist(files, _ENTRY_ARROW_SCHEMA)

    uris_df = paths_df.select(
        F.concat(F.lit(f"{root}/"), "path").alias("uri")
    ).distinct()
    repartitioned_df = uris_df.repartition(spark.sparkContext.defaultParallelism, "uri")
    return _as_listing(repartitioned_df.mapInArrow(fetch_metadata, _ENTRY_SCHEMA), root)


def _as_listing(entries_df: DataFrame, root: str) -> DataFrame:
    return entries_df.select(
        "uri",
        relative_to(F.col("uri"), root).alias("path"),
        "size_bytes",
        "modified_at",
    )


def _common_folder(directories: Sequence[str]) -> str:
    return os.path.commonprefix(
        [f"{directory}/" for directory in directories]
    ).rpartition("/")[0]


def _as_unvisited_entries(single_row_df: DataFrame, uris: list[str]) -> DataFrame:
    uris_df = single_row_df.select(F.explode(F.lit(uris)).alias("uri"))
    return uris_df.selectExpr(
        "uri", "bigint(NULL) AS size_bytes", "NULL::timestamp_ntz AS modified_at"
    )


def _walk(entries_df: DataFrame, folders_per_task: int | None) -> DataFrame:
    """Expand each unvisited path into its entries, traversing subdirectories breadth-first up to the limit."""
    resolve = create_resolver(entries_df.sparkSession)

    def list_children(
        filesystem: fs.FileSystem, directory: str
    ) -> Iterator[fs.FileInfo]:
        # Arrow loads a directory listing all at once, but a local mount can be iterated lazily.
        if filesystem.type_name != "local":
            yield from filesystem.get_file_info(fs.FileSelector(directory))
            return
        with os.scandir(directory) as children:
            yield from (filesystem.get_file_info(child.path) for child in children)

    def is_checksum(filesystem: fs.FileSystem, path: str) -> bool:
        directory, _, name = path.rpartition("/")
        return (
            name.startswith(".")
            and name.endswith(".crc")
            and filesystem.get_file_info(f"{directory}/{name[1:-4]}").is_file
        )

    def visit(uri: str, subdirs: deque) -> Iterator[dict]:
        filesystem, path = resolve(uri)
        path_info = filesystem.get_file_info(path)
        for info in (
            [path_info] if path_info.is_file else list_children(filesystem, path)
        ):
            entry_uri = uri if path_info.is_file else f"{uri}/{info.base_name}"
            if info.type == fs.FileType.Directory:
                subdirs.append(entry_uri)
            elif info.is_file and not is_checksum(filesystem, info.path):
                yield {
                    "uri": entry_uri,
                    "size_bytes": info.size,
                    "modified_at": info.mtime_ns // 1000,
                }

    def traverse(queue: deque) -> Iterator[dict]:
        for _ in (
            range(max(len(queue), folders_per_task))
            if folders_per_task
            else itertools.count()
        ):
            if not queue:
                break
            yield from visit(queue.popleft(), queue)
        yield from ({"uri": directory} for directory in queue)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).cast(_ENTRY_ARROW_SCHEMA)
            unvisited = deque(
                batch["uri"].filter(batch["size_bytes"].is_null()).to_pylist()
            )
            for entries in itertools.batched(traverse(unvisited), _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)

    return entries_df.mapInArrow(walk_partition, _ENTRY_SCHEMA)
