"""List, read, write and copy whole files on the executors, preserving their names.

Spark's writers generate their own file names, and its readers skip empty files and names that start
with "_" or ".". The landing zone and its archive need exact names and every file, so these tasks use
Arrow file systems (local or mounted, HDFS, S3, GCS, Azure). Paths are relative and "/"-separated.
"""

import hashlib
import os
import posixpath
import shutil
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import accumulate, batched, groupby
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, try_validate_utf8

from trendmart.session import parallelism
from trendmart.sources import filesystem
from trendmart.sources.scratch import materialize

# Pickle this module by value so that the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The listing columns that together identify a version of a file.
FILE_VERSION_COLUMNS = ("file_path", "size_bytes", "landed_at")

# Non-retryable errors. Any other error fails the task, which Spark then retries.
_PERMANENT_ERRORS = {FileNotFoundError: "missing", PermissionError: "forbidden"}

_TEMP_FILE_PREFIX = ".trendmart-draft-"
_OBJECT_STORES = ("s3", "gcs", "abfs")

# How many content bytes, or directory entries, a task buffers before emitting a batch.
_CHUNK_BYTES = 8 * 1024 * 1024
_PAGE_NAMES = 10_000

# Maximum number of concurrent remote file operations per task.
_MAX_OPEN_FILES = 16

# Target bytes per task. The overhead of opening a file is counted as extra bytes.
_TASK_BYTES = 256 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024

# Directories down to this depth are repartitioned across tasks. Deeper ones are listed by their parent's task.
_PARALLEL_LISTING_DEPTH = 4
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result")


class FolderClient:
    """Executor-side client for the files under a root directory."""

    def __init__(self, uri: str):
        self.fs, root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self.root = root.rstrip("/")
        self._is_mounted = self.fs.type_name == "local"
        self._make_folder = lru_cache(maxsize=10_000)(self.fs.create_dir)

    def locate(self, path: str) -> str:
        if {"", ".", ".."}.intersection(path.split("/")):
            raise ValueError(f"Not a plain relative path: {path!r}")
        return f"{self.root}/{path}"

    def entries(self, directory: str) -> Iterator[dict]:
        """Yield a directory's entries. Local ones are streamed without size or mtime, which :meth:`described` adds."""
        location = self.locate(directory) if directory else self.root
        if not self._is_mounted:
            for info in self.fs.get_file_info(
                FileSelector(location, allow_not_found=True)
            ):
                yield _to_listing_entry(posixpath.join(directory, info.base_name), info)
        elif os.path.isdir(location):
            with os.scandir(location) as dir_entries:
                for entry in dir_entries:
                    yield {
                        "file_path": posixpath.join(directory, entry.name),
                        "is_folder": entry.is_dir(),
                    }

    def described(self, files: pa.RecordBatch) -> pa.RecordBatch:
        """Add size and mtime to local file entries, dropping deleted files. Remote entries are returned unchanged."""
        if not self._is_mounted:
            return files
        paths = files["file_path"].to_pylist()
        file_infos = zip(
            paths, self.fs.get_file_info([self.locate(path) for path in paths])
        )
        return pa.RecordBatch.from_pylist(
            [
                _to_listing_entry(path, info)
                for path, info in file_infos
                if info.is_file
            ],
            _ENTRY_SCHEMA,
        )

    def each(self, action: Callable[..., Result], *iterables: Iterable) -> list[Result]:
        """Map ``action`` over ``iterables``, using a thread pool on remote file systems to overlap I/O."""
        if self._is_mounted:
            return list(map(action, *iterables))
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            return list(pool.map(action, *iterables))

    def open(self, path: str) -> pa.NativeFile:
        return self.fs.open_input_stream(self.locate(path), compression=None)

    def read_range(self, path: str, start: int, size: int) -> bytes:
        with self.fs.open_input_file(self.locate(path)) as file:
            return file.read_at(size, start)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically on close. Object stores do this natively; elsewhere a temp file is renamed."""
        target_path = write_path = self.locate(path)
        if self.fs.type_name not in _OBJECT_STORES:
            parent_dir = posixpath.dirname(target_path)
            self._make_folder(parent_dir)
            write_path = f"{parent_dir}/{_TEMP_FILE_PREFIX}{uuid4().hex}"
        with self.fs.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if write_path != target_path:
            self.fs.move(write_path, target_path)


def _to_listing_entry(path: str, info: FileInfo) -> dict:
    return dict(
        zip(
            _ENTRY_SCHEMA.names,
            (path, info.type == FileType.Directory, info.size, info.mtime_ns),
        )
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root``, returning ``file_path``, ``size_bytes`` and ``landed_at``.

    The listing is materialized so that a job and its task retries see the same snapshot while new files arrive.
    """
    uri = filesystem.to_uri(spark, root)
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "true AS is_folder", "0L AS size_bytes", "0L AS modified_ns"
    )
    schema = entries.schema.toNullable()
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = entries.mapInArrow(partial(_expand_folders, uri, False), schema)
        entries = entries.repartition(parallelism(spark), "file_path")
    entries = entries.mapInArrow(partial(_expand_folders, uri, True), schema)
    landed_at = timestamp_micros(expr("modified_ns div 1000"))
    return materialize(
        entries.select("file_path", "size_bytes", landed_at.alias("landed_at"))
    )


def _expand_folders(uri: str, to_any_depth: bool, batches: Batches) -> Batches:
    """Replace each directory entry with its children, recursively if ``to_any_depth`` is set."""
    client = FolderClient(uri)

    def expand(entries: pa.RecordBatch) -> Batches:
        files = entries.filter(pc.invert(entries["is_folder"]))
        yield client.described(files) if to_any_depth else files
        for directory in entries.filter(entries["is_folder"])["file_path"].to_pylist():
            non_temp_entries = (
                entry
                for entry in client.entries(directory)
                if _TEMP_FILE_PREFIX not in entry["file_path"]
            )
            for page in batched(non_temp_entries, _PAGE_NAMES):
                children = pa.RecordBatch.from_pylist(page, _ENTRY_SCHEMA)
                yield from expand(children) if to_any_depth else [children]

    for batch in batches:
        yield from expand(batch.cast(_ENTRY_SCHEMA))


def _repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing based on the total size of the listed files, which Spark's statistics don't reflect."""
    total_cost_bytes = (
        listing.agg(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        parallelism(listing.sparkSession), total_cost_bytes // _TASK_BYTES
    )
    return listing.repartition(num_partitions, "file_path")


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read each listed file into ``body``, which is null for invalid UTF-8 or a read error (recorded in ``fault``)."""
    uri = filesystem.to_uri(listing.sparkSession, root)
    files_to_read = _repartition_by_size(listing).select(*FILE_VERSION_COLUMNS)
    schema = (
        files_to_read.schema.toNullable()
        .add("fault", "string")
        .add("content", "binary")
    )
    files = files_to_read.mapInArrow(partial(_read, uri), schema)
    return files.withColumn(
        "body", try_validate_utf8(col("content").cast("string"))
    ).drop("content")


def _read(uri: str, batches: Batches) -> Batches:
    client = FolderClient(uri)

    def read_file(path: str) -> tuple[str | None, bytes | None]:
        try:
            with client.open(path) as stream:
                return None, stream.read()
        except tuple(_PERMANENT_ERRORS) as error:
            return _PERMANENT_ERRORS[type(error)], None

    for batch in batches:
        cumulative_sizes = enumerate(accumulate(batch["size_bytes"].to_pylist()))
        for _, chunk in groupby(
            cumulative_sizes, key=lambda item: item[1] // _CHUNK_BYTES
        ):
            rows = batch.take([index for index, _ in chunk])
            errors, contents = zip(
                *client.each(read_file, rows["file_path"].to_pylist())
            )
            rows = rows.append_column("fault", pa.array(errors, pa.string()))
            yield rows.append_column("content", pa.array(contents, pa.binary()))


def write_files(files: DataFrame, root: str) -> int:
    """Write each ``body`` as UTF-8 to its ``file_path``, overwriting any existing file, and return the file count.

    Files that already have the same content are counted but not rewritten, so they aren't detected as modified.
    """
    spark = files.sparkSession
    filesystem.make_folder(spark, root)
    contents = files.select("file_path", col("body").cast("binary"))
    file_counts = contents.mapInArrow(
        partial(_write, filesystem.to_uri(spark, root)), "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _write(uri: str, batches: Batches) -> Batches:
    client = FolderClient(uri)

    def write_if_changed(path: str, body: pa.BinaryScalar) -> None:
        content = body.as_buffer()
        if client.fs.get_file_info(client.locate(path)).size == len(content):
            with client.open(path) as stream:
                if stream.read() == content:
                    return
        with client.create(path) as stream:
            stream.write(content)

    for batch in batches:
        client.each(write_if_changed, batch["file_path"].to_pylist(), batch["body"])
        yield pa.record_batch({"files": [len(batch)]})


def copy_files(listing: DataFrame, source: str, target: str) -> DataFrame:
    """Copy each listed file byte for byte to its ``object_key`` under ``target``.

    Returns ``object_key`` and ``landed_at`` from the listing, plus ``size_bytes`` and ``sha256`` computed by reading
    the copy back. If a source file cannot be opened, the last two are null and ``fault`` holds the reason.
    """
    spark = listing.sparkSession
    filesystem.make_folder(spark, target)
    copy_partition = partial(
        _copy_batches,
        filesystem.to_uri(spark, source),
        filesystem.to_uri(spark, target),
    )
    files_to_copy = _repartition_by_size(listing).select(
        "file_path", "object_key", "landed_at"
    )
    schema = "object_key string, landed_at timestamp, size_bytes bigint, sha256 string, fault string"
    return materialize(files_to_copy.mapInArrow(copy_partition, schema))


def _copy_batches(source_uri: str, target_uri: str, batches: Batches) -> Batches:
    source = FolderClient(source_uri)
    target = FolderClient(target_uri)

    def copy_file(path: str, object_key: str) -> dict:
        try:
            source_stream = source.open(path)
        except tuple(_PERMANENT_ERRORS) as error:
            return {"fault": _PERMANENT_ERRORS[type(error)]}
        with source_stream, target.create(object_key) as target_stream:
            shutil.copyfileobj(source_stream, target_stream)
        digest, size = hashlib.sha256(), 0
        with target.open(object_key) as target_stream:
            while chunk := target_stream.read(shutil.COPY_BUFSIZE):
                digest.update(chunk)
                size += len(chunk)
        return {"size_bytes": size, "sha256": digest.hexdigest()}

    result_schema = pa.schema(
        {"size_bytes": pa.int64(), "sha256": pa.string(), "fault": pa.string()}
    )
    for batch in batches:
        results = target.each(
            copy_file, batch["file_path"].to_pylist(), batch["object_key"].to_pylist()
        )
        listing_batch = batch.drop_columns("file_path")
        result_batch = pa.RecordBatch.from_pylist(results, result_schema)
        yield pa.record_batch(
            listing_batch.columns + result_batch.columns,
            listing_batch.column_names + result_batch.column_names,
        )
