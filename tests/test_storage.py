"""Tests for file I/O, versioned tables and storage zones."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import create_df, read_tree, write_tree
from tests.support import rows
from trendmart.schemas import DIM_CHANNEL, FACT_TOPIC, STAR_TABLES
from trendmart.sources import files
from trendmart.sources.files import copy_files, list_files, read_files, write_files
from trendmart.sources.scratch import materialize, new_scratch_path
from trendmart.sources.versions import VersionedTable, VersionLog

# Synthetic files with names and contents that Spark's built-in data sources would skip or alter.
EDGE_CASE_FILES = {
    "_a/.b": b"hidden",
    "empty": b"",
    "x y/é%20+:[1].json": "é\r\n".encode(),
    "z.gz": b"\xff not gzip",
}


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises as soon as a row is evaluated."""
    return df.filter(assert_true(lit(False), "stopped on purpose").isNull())


def test_read_files_includes_edge_case_files(spark, tmp_path):
    root = write_tree(tmp_path / "a root", EDGE_CASE_FILES)
    bodies = dict(rows(read_files(list_files(spark, root), root), "file_path", "body"))
    assert bodies == {
        path: None if path == "z.gz" else body.decode()
        for path, body in EDGE_CASE_FILES.items()
    }


def test_list_files_returns_each_file_once_in_large_nested_tree(spark, tmp_path):
    paths = [
        f"{a}/{b}/far/far/far/down/{c}"
        for a in range(30)
        for b in range(20)
        for c in range(3)
    ] + ["top"]
    listing_df = list_files(spark, write_tree(tmp_path, dict.fromkeys(paths, "x")))
    assert rows(listing_df, "file_path", "size_bytes") == [
        (path, 1) for path in sorted(paths)
    ]


def test_flat_directory_listing_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_PAGE_NAMES", 10)
    write_tree(tmp_path, {str(i): "" for i in range(25)})
    root_batch = pa.RecordBatch.from_pylist(
        [{"file_path": "", "is_folder": True}], files._ENTRY_SCHEMA
    )
    assert [
        len(page)
        for page in files._expand_folders(tmp_path.as_uri(), False, [root_batch])
    ] == [0, 10, 10, 5]


def test_read_skips_permanent_errors_and_raises_transient_errors(tmp_path, monkeypatch):
    errors = {"forbidden": PermissionError(), "passing": TimeoutError()}

    def failing_open(_, path):
        raise errors[path]

    def read(path):
        return next(
            files._read(
                tmp_path.as_uri(),
                [pa.record_batch({"file_path": [path], "size_bytes": [1]})],
            )
        )

    monkeypatch.setattr(files.FolderClient, "open", failing_open)
    assert read("forbidden")["fault"].to_pylist() == ["forbidden"]
    with pytest.raises(TimeoutError):
        read("passing")


def test_copy_files_preserves_bytes_and_reports_checksums(spark, tmp_path):
    source_files = EDGE_CASE_FILES | {"large": bytes(range(256)) * 4_000}
    source_dir = write_tree(tmp_path / "source", source_files)
    listing_df = list_files(spark, source_dir).withColumn(
        "object_key", col("file_path")
    )
    copied_df = copy_files(listing_df, source_dir, str(tmp_path / "target"))
    assert read_tree(tmp_path / "target") == source_files
    expected = sorted(
        (path, len(body), hashlib.sha256(body).hexdigest())
        for path, body in source_files.items()
    )
    assert rows(copied_df, "object_key", "size_bytes", "sha256") == expected


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a//b"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="Not a plain relative path"):
        write_files(
            create_df(spark, "file_path string, body string", [(path, "x")]),
            str(tmp_path / "root"),
        )
    assert not read_tree(tmp_path)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "table")


def test_write_modifies_only_target_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    table.replace(
        create_df(spark, "part int, x string", [(1, "a"), (2, "b"), (3, "c")])
    )
    snapshot_df = table.read()
    unchanged_files = table.read([1]).inputFiles()
    table.replace(create_df(spark, "part int, x string", [(2, "B")]), [2, 3])
    table.append(create_df(spark, "part int, x string", [(2, "more")]))
    assert rows(table.read()) == [(1, "a"), (2, "B"), (2, "more")]
    assert table.read([1]).inputFiles() == unchanged_files
    assert rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert rows(table.read([3])) == []


def test_append_is_atomic_and_idempotent_per_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.append(make_failing_df(spark.range(5, 6)), "second")
    assert rows(table.read()) == [(0,), (1,)]
    for _ in range(2):
        table.append(spark.range(5, 6), "second")
    assert rows(table.read()) == [(0,), (1,), (5,)]
    assert len(VersionLog(spark, str(tmp_path)).unused_folders()) == 1
