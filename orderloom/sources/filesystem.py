"""File and directory helpers for any file system Spark is configured to use."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


class Store:
    """Wrapper around the Hadoop file system for ``path``. Paths are plain strings."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, without '.', '..' or a trailing '/'."""
        return self._fs.makeQualified(self._path(path)).toString()

    def url(self, path: str) -> str:
        """``qualified`` with percent escapes, which is how Spark's ``_metadata.file_path`` spells a path."""
        return self._path(self.qualified(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return True if the file or directory exists."""
        return self._fs.exists(self._path(path))

    def is_unpartitioned(self, table_path: str) -> bool:
        """Return True for a file or a directory with no ``column=value`` partitions; False for a glob pattern."""
        return self.exists(table_path) and not self._fs.globStatus(
            self._path(table_path, "*=*")
        )

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def discard(self, temp_dir: str) -> None:
        """Recursively delete a temporary directory. Use only on directories the caller created in this run."""
        self._fs.delete(self._path(temp_dir), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, such as a model or a progress marker."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """Normalize a path to its fully qualified form."""
    return Store(spark, path).qualified(path)


def is_within(path: str, directory: str) -> bool:
    """Return True if the qualified ``path`` is ``directory`` or one of its descendants."""
    return (path + "/").startswith(directory.rstrip("/") + "/")


def as_path_list(paths: str | Sequence[str]) -> list[str]:
    """Convert one or more paths to a list, raising ``ValueError`` if there are none."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("the list of files and folders is empty")
    return paths


def remove_nested_paths(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Return qualified paths with duplicate and nested paths removed, so no file is listed twice."""
    root_paths: list[str] = []
    for path in sorted(
        {qualified(spark, path) for path in as_path_list(paths)},
        key=lambda path: path + "/",
    ):
        if not (root_paths and is_within(path, root_paths[-1])):
            root_paths.append(path)
    return root_paths
