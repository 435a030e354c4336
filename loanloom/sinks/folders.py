"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    fs, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of a file, a folder, or all paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def depth(spark: SparkSession, location: str) -> int:
    """Return the path depth of a folder, or of the parent folder if `location` is a file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).depth() - fs.getFileStatus(path).isFile()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file, overwriting `target` if it exists."""
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    streams = source_fs.open(source_path), target_fs.create(target_path, True)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(*streams, 2**16, True)


def write_text(spark: SparkSession, location: str, content: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(content, "utf-8"))
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, content: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{location}.draft", content)
    fs, temp_path = _resolve_hadoop_path(spark, f"{location}.draft")
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, location)[1]):
        raise OSError(f"could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Only use this on folders created by the current process."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
