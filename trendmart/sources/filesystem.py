"""Lightweight metadata operations on any file system supported by the session's Hadoop configuration."""

from itertools import islice
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the absolute URI of a location, so that it resolves the same way on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a path in the format used by Spark's file sources: absolute, with a scheme, and not percent-encoded."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/trendmart-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def list_glob_matches(
    spark: SparkSession, pattern: str, limit: int | None = None
) -> list[str]:
    """Return the names of the files and directories that match a glob pattern, up to ``limit`` if given."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in islice(fs.globStatus(path) or (), limit)
    ]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(java_io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was created by another writer")
