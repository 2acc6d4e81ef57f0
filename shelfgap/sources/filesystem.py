"""Helpers for listing and renaming directories on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths in ``directory`` that match a Hadoop glob pattern."""
    return [
        status.getPath().toString()
        for status in _glob_status(spark, directory, pattern)
    ]


def has_match(spark: SparkSession, directory: str, pattern: str = "*") -> bool:
    """Return whether any path in ``directory`` matches a Hadoop glob pattern."""
    return len(_glob_status(spark, directory, pattern)) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is not a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def count_files(spark: SparkSession, pattern: str) -> int:
    """Recursively count files at the paths matching ``pattern``, including hidden files."""
    fs, path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(path) or []
    return sum(
        fs.getContentSummary(match.getPath()).getFileCount() for match in matches
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within the same file system."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    fs, path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return fs.globStatus(path) or []


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no public API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
