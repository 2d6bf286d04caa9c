"""Column expressions for '/'-separated paths. All matching is literal and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ancestor_folders(name: str = "path") -> Column:
    """Return all ancestor folders of the path: 'a/b/c' yields 'a' and 'a/b'.

    Exploding the result lets Spark run a prefix match as an equi-join.
    """
    depth = F.size(F.split(name, "/")) - 1
    return F.transform(
        F.array_repeat(name, depth),
        lambda path, i: F.call_function("substring_index", path, F.lit("/"), i + 1),
    )


def parent_folder(name: str = "path") -> Column:
    """Return the part of the path before the last '/', or '' if there is none."""
    return F.regexp_extract(name, r"(?s)^(.*)/", 1)


def file_name(name: str = "path") -> Column:
    """Return the part of the path after the last '/'."""
    return F.substring_index(name, "/", -1)


def to_storage_url(store_url: str, name: str = "path") -> Column:
    """Return the URL that identifies this file in stored rows."""
    return F.concat(F.lit(store_url), name)


def relative_to(path: Column, folder: str) -> Column:
    """Return ``path`` relative to ``folder``, leaving paths outside the folder unchanged."""
    prefix = folder.rstrip("/") + "/"
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)
