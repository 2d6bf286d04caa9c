"""Crash-safe Parquet sinks: an interrupted run never leaves a partially written table.

Spark's overwrite mode clears the target before it computes the first row. These sinks instead stage
new data in a sibling ``_history`` directory and move it into place only once it is fully written.
Replaced data is archived in ``_history`` as a previous version; the sinks never delete it.

A single rename commits a write. Until all committed files are in place, ``read_table`` reads the
remaining ones from the pending directory, and if the run crashed, the next write completes the move.
Reads never modify files. A table supports one writer at a time, and its file system must provide
atomic directory renames (HDFS, ADLS Gen2, a mounted file system).
"""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.columns import require_same_columns, union_by_name
from orderloom.operators.joins import skew_safe_join
from orderloom.schema import quoted
from orderloom.sources.filesystem import Store, is_within, qualified

log = logging.getLogger(__name__)

HISTORY_FOLDER = "_history"
_UPDATES_FOLDER = "_updates"
_DOCUMENT_FILE = "content.json"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table as of its last committed write.

    If ``schema`` is given, it sets the column order and types, and a missing table is read as empty.
    """
    table = _VersionedTable(spark, path)
    if schema is not None and not table.exists():
        return _read_with_schema(spark, schema)
    if update_paths := table.updates():
        return _read_with_updates(spark, table, update_paths, schema)
    return _read_parts(spark, table, schema)


def read_table_with_file_names(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table with each row's file name in ``data_file``, which is null unless the table is plain Parquet."""
    is_plain = table_exists(spark, path) and is_plain_parquet(spark, path)
    file_name_expr = "_metadata.file_name" if is_plain else "string(NULL)"
    return read_table(spark, path, schema).selectExpr(
        "*", f"{file_name_expr} AS data_file"
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return True if a write to ``path`` has been committed."""
    return _VersionedTable(spark, path).exists()


def is_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Return True if any Parquet reader sees what ``read_table`` does: no pending write or unmerged updates."""
    table = _VersionedTable(spark, path)
    return not table.is_pending() and not table.updates()


def recover_pending_write(spark: SparkSession, path: str) -> None:
    """Finish moving a committed write into place after a crash. Only the table's writer may call this."""
    _VersionedTable(spark, path).finish_pending()


def earlier_versions(spark: SparkSession, path: str) -> list[str]:
    """List the history directories that hold data replaced by writes to ``path``."""
    return _VersionedTable(spark, path).earlier_versions()


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``rows`` and return them as read back from storage.

    ``rows`` may be derived from the table being overwritten.
    """
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=list(partition_by))
    return _read_with_schema(rows.sparkSession, rows.schema, path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[Sequence[object]],
) -> DataFrame:
    """Overwrite selected partitions, leave the others untouched, and return the full table.

    Each item in ``partitions`` gives values for the leading partition columns. All matching
    partitions are overwritten, even those with no data in ``rows``.
    """
    table = _VersionedTable(rows.sparkSession, path)
    partition_prefixes = {tuple(map(str, values)) for values in partitions}
    with table.staging(depth=len(partition_by)) as staging_path:
        rows.write.parquet(staging_path, partitionBy=list(partition_by))
        table.finish_pending()
        for partition_dir in _entries(table.store, table.path, len(partition_by)):
            values = tuple(
                unquote(segment.partition("=")[2])
                for segment in partition_dir.split("/")[1:]
            )
            if any(
                values[: level + 1] in partition_prefixes
                for level in range(len(values))
            ):
                table.store.make_folder(staging_path + partition_dir)
    return _read_with_schema(rows.sparkSession, rows.schema, path)


def append_rows(
    rows: DataFrame, path: str, instead_of: Sequence[str] = ()
) -> DataFrame:
    """Atomically append ``rows`` to an unpartitioned table and return them as read back from storage.

    The data files listed in ``instead_of`` are removed from the table in the same commit. Rows whose
    columns or types differ from the table schema are rejected before anything is written. If there
    are no rows to append and no files to remove, an existing table is left unchanged.
    """
    spark = rows.sparkSession
    table = _VersionedTable(spark, path)
    if exists := table.exists():
        table_schema = read_table(spark, path).schema
        require_same_columns(rows.schema, table_schema)
        rows = rows.select(*map(quoted, table_schema.names))
    with table.staging(depth=1, retired=instead_of) as staging_path:
        rows.write.parquet(staging_path)
        files = _entries(table.store, staging_path, 1)
        # Spark writes one file even for an empty DataFrame.
        if (
            exists
            and not instead_of
            and len(files) == 1
            and _read_with_schema(spark, rows.schema, staging_path).isEmpty()
        ):
            table.store.discard(staging_path)
            files = []
    return _read_with_schema(spark, rows.schema, *[table.path + name for name in files])


def replace_matching(
    keys: DataFrame,
    rows: DataFrame,
    path: str,
    matching_files: Sequence[str] | None = None,
) -> None:
    """Atomically replace all records matching ``keys`` in an unpartitioned table with ``rows``.

    Only data files that contain a matching key are rewritten (copy-on-write), so the table stays plain Parquet.
    To skip a scan, pass the complete list of those files from ``read_table_with_file_names`` as ``matching_files``.
    """
    spark = rows.sparkSession
    can_skip_scan = matching_files is not None and is_plain_parquet(spark, path)
    recover_pending_write(spark, path)
    files_to_rewrite = []
    if table_exists(spark, path):
        existing_df = spark.read.parquet(path)
        require_same_columns(rows.schema, existing_df.schema)
        files_to_rewrite = list(
            map(
                unquote,
                (
                    matching_files
                    if can_skip_scan
                    else _find_files_with_keys(existing_df, keys)
                ),
            )
        )
    if files_to_rewrite:
        affected_df = _read_with_schema(
            spark, rows.schema, *[f"{path}/{name}" for name in files_to_rewrite]
        )
        rows = rows.unionByName(
            skew_safe_join(affected_df, keys, keys.columns, rows.columns, "left_anti")
        )
    append_rows(rows, path, instead_of=files_to_rewrite)


def write_update(keys: DataFrame, rows: DataFrame, path: str) -> None:
    """Write a merge-on-read update that replaces all records matching ``keys`` with ``rows``, rewriting no files."""
    spark = rows.sparkSession
    table = _VersionedTable(spark, path)
    with replacing(
        spark, f"{table.folder()}/{_UPDATES_FOLDER}/{len(table.updates()) + 1:06}"
    ) as staging_path:
        keys.write.parquet(f"{staging_path}/keys")
        rows.write.parquet(f"{staging_path}/rows")


def list_updates(spark: SparkSession, path: str) -> list[str]:
    """List the directories added by ``write_update`` since the table was last overwritten, oldest first."""
    return _VersionedTable(spark, path).updates()


def write_document(spark: SparkSession, path: str, document: object) -> None:
    """Overwrite the directory with one small JSON document, such as a model or a checkpoint."""
    with replacing(spark, path) as staging_path:
        Store(spark, staging_path).write_text(
            f"{staging_path}/{_DOCUMENT_FILE}", json.dumps(document, indent=1)
        )


def read_document(spark: SparkSession, path: str) -> object:
    """Read the JSON document that ``write_document`` stored at ``path``."""
    table = _VersionedTable(spark, path)
    if not table.exists():
        raise FileNotFoundError(path)
    return json.loads(table.store.read_text(f"{table.folder()}/{_DOCUMENT_FILE}"))


def write_model(spark: SparkSession, path: str, model: MLWritable) -> None:
    """Overwrite the directory with a ``pyspark.ml`` model, which can be read back with its class's ``load``."""
    with replacing(spark, path) as staging_path:
        model.save(staging_path)


def require_disjoint_paths(
    spark: SparkSession, target: str, sources: Iterable[str]
) -> None:
    """Raise ValueError if the target path equals, contains or is nested under any source path."""
    target_path = qualified(spark, target)
    for source in sources:
        source_path = qualified(spark, source)
        if is_within(source_path, target_path) or is_within(target_path, source_path):
            raise ValueError(f"the destination {target} overlaps the source {source}")


def log_row_count(table_df: DataFrame, path: str) -> int:
    """Log and return the row count of a stored table. Counting reads only its Parquet footers."""
    row_count = table_df.count()
    log.info("%s holds %d rows", path, row_count)
    return row_count


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds."""
    with _VersionedTable(spark, path).staging(depth=0) as staging_path:
        yield staging_path


class _VersionedTable:
    """A table directory and its versions in the sibling ``_history`` directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)
        self.path = self.store.qualified(path)
        parent, _, table_name = self.path.rpartition("/")
        if not table_name:
            raise ValueError(f"a table cannot be the root of a file system: {path}")
        self._versions = f"{parent}/{HISTORY_FOLDER}/{table_name}"
        self._pending = f"{self._versions}.pending"

    def is_pending(self) -> bool:
        return self.store.exists(self._pending)

    def exists(self) -> bool:
        return self.is_pending() or self.store.exists(self.path)

    def folder(self) -> str:
        """Return the directory of a pending full overwrite if there is one, otherwise the table directory."""
        return (
            overwrite_path
            if self.store.exists(overwrite_path := f"{self._pending}/new-0")
            else self.path
        )

    def parts(self) -> dict[str, list[str]]:
        """Map each directory of the last committed version to the entries to read from it ('' means all)."""
        for staging_path, depth in self._staged():
            if depth:
                # Entries only move from staging to the table directory, so listing staging first misses none.
                pending = _entries(self.store, staging_path, depth)
                superseded = {*pending, *self._retired()}
                current = [
                    entry
                    for entry in _entries(self.store, self.path, depth)
                    if entry not in superseded
                ]
                return {staging_path: pending, self.path: current}
        return {self.folder(): [""]}

    def updates(self) -> list[str]:
        updates_dir = f"{self.folder()}/{_UPDATES_FOLDER}"
        return [updates_dir + entry for entry in _entries(self.store, updates_dir, 1)]

    def earlier_versions(self) -> list[str]:
        history_dir, _, table_name = self._versions.rpartition("/")
        return [
            f"{history_dir}/{name}"
            for name in self.store.children(history_dir)
            if name.rpartition(".")[0] == table_name
        ]

    @contextmanager
    def staging(self, depth: int, retired: Sequence[str] = ()) -> Iterator[str]:
        """Yield a staging path and commit it if the block succeeds.

        Staged entries at ``depth`` replace table entries of the same name, and ``retired`` entries are archived.
        """
        version_path = self._new_version()
        try:
            yield f"{version_path}/new-{depth if self.exists() else 0}"
            if retired:
                self.store.write_text(
                    f"{version_path}/retired",
                    json.dumps([f"/{name}" for name in retired]),
                )
        except BaseException:
            self.store.discard(version_path)
            raise
        # Finish a pending write only after staging, because the new rows may have been read from its directory.
        self.finish_pending()
        self.store.move(version_path, self._pending)
        self._move_in(version_path)
        if not self.store.exists(f"{version_path}/old"):
            self.store.discard(version_path)

    def finish_pending(self) -> None:
        if self.is_pending():
            self._move_in(self._new_version())

    def _staged(self) -> list[tuple[str, int]]:
        names = [
            name
            for name in self.store.children(self._pending)
            if name.startswith("new-")
        ]
        return [
            (f"{self._pending}/{name}", int(name.removeprefix("new-")))
            for name in names
        ]

    def _retired(self) -> list[str]:
        manifest_path = f"{self._pending}/retired"
        return (
            json.loads(self.store.read_text(manifest_path))
            if self.store.exists(manifest_path)
            else []
        )

    def _move_in(self, version_path: str) -> None:
        for staging_path, depth in self._staged():
            for entry in _entries(self.store, staging_path, depth):
                self._swap(
                    staging_path + entry,
                    self.path + entry,
                    f"{self._pending}/old{entry}",
                )
        for entry in self._retired():
            if self.store.exists(self.path + entry):
                self.store.move(self.path + entry, f"{self._pending}/old{entry}")
        self.store.move(self._pending, version_path)

    def _swap(self, staging_path: str, target_path: str, backup_path: str) -> None:
        if self.store.exists(target_path):
            self.store.move(target_path, backup_path)
        try:
            self.store.move(staging_path, target_path)
        except BaseException:
            if self.store.exists(backup_path) and not self.store.exists(target_path):
                self.store.move(backup_path, target_path)
            raise

    def _new_version(self) -> str:
        return f"{self._versions}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def _entries(store: Store, base_path: str, depth: int) -> list[str]:
    """List the data files and directories ``depth`` levels below ``base_path``, as path suffixes."""
    entries = [""]
    for _ in range(depth):
        entries = [
            f"{entry}/{name}"
            for entry in entries
            for name in store.children(base_path + entry)
            if not name.startswith(("_", "."))
        ]
    return entries


def _find_files_with_keys(table_df: DataFrame, keys: DataFrame) -> list[str]:
    matched_df = (
        table_df.select(*keys.columns, "_metadata.file_name")
        .distinct()
        .join(keys, keys.columns, "left_semi")
    )
    # Safe to collect: at most one row per data file, and Spark has already listed them all.
    return [
        row.file_name for row in matched_df.select("file_name").distinct().collect()
    ]


def _read_with_schema(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths).selectExpr(*map(quoted, schema.names))
    )


def _read_parts(
    spark: SparkSession, table: _VersionedTable, schema: StructType | None
) -> DataFrame:
    def read_entries(base_path: str, entries: list[str]) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        reader = reader if entries == [""] else reader.option("basePath", base_path)
        return reader.parquet(*[base_path + entry for entry in entries])

    rows = union_by_name(
        read_entries(base_path, entries)
        for base_path, entries in table.parts().items()
        if entries
    )
    return rows if schema is None else rows.selectExpr(*map(quoted, schema.names))


def _read_with_updates(
    spark: SparkSession,
    table: _VersionedTable,
    update_paths: list[str],
    schema: StructType | None,
) -> DataFrame:
    """Merge the base table with its updates, dropping rows whose key appears in a later update."""

    def read_with_sequence_numbers(subdir: str) -> list[DataFrame]:
        update_dfs = (
            spark.read.parquet(f"{update_path}/{subdir}")
            for update_path in update_paths
        )
        return [
            df.withColumn("_update", F.lit(seq_num))
            for seq_num, df in enumerate(update_dfs, start=1)
        ]

    keys = union_by_name(read_with_sequence_numbers("keys"))
    updates_df = union_by_name(read_with_sequence_numbers("rows"))
    key_columns = keys.columns[:-1]
    table_schema = updates_df.drop("_update").schema
    rows = (
        _read_parts(spark, table, table_schema)
        .withColumn("_update", F.lit(0))
        .unionByName(updates_df)
    )
    columns = list(map(quoted, (schema or table_schema).names))
    latest_df = keys.groupBy(*key_columns).agg(F.max("_update").alias("_latest"))
    return (
        skew_safe_join(rows, latest_df, key_columns, columns, "left")
        .where("_update >= coalesce(_latest, 0)")
        .select(*columns)
    )
