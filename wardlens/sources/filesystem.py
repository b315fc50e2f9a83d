"""Utilities for folder listing and small-file I/O on any Hadoop-compatible file system."""

import hashlib
from contextlib import closing

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. It has no content, so creation is atomic even on an object store."""
    create_file(spark, location, b"")


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, location: str) -> bytes:
    """Return the contents of a small file."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def fingerprint_path(spark: SparkSession, location: str) -> str:
    """Return a short hash that changes when a file at or under ``location`` is added, removed or rewritten."""
    fs, path = _get_filesystem_and_path(spark, location)
    file_iterator = fs.listFiles(path, True)
    file_metadata = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        file_metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()[:24]


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
