"""File system helpers built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def literal_pattern(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_empty_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and modification time (ms) of each non-hidden, zero-byte file in ``folder``."""
    file_system, path = _resolve_path(spark, folder)
    stack = list(file_system.globStatus(path) or ())
    while stack:
        status = stack.pop()
        if status.isDirectory():
            children = file_system.listStatus(status.getPath())
            stack += [
                child
                for child in children
                if not child.getPath().getName().startswith(("_", "."))
            ]
        elif not status.getLen():
            yield status.getPath().toString(), status.getModificationTime()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing directory."""
    file_system, path = _resolve_path(spark, location)
    return file_system.isDirectory(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, path = _resolve_path(spark, location)
    file_system.createNewFile(path)


def _resolve_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
