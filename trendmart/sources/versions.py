"""Versioned storage with atomic commits.

A writer writes its data to a new directory, then commits a small numbered manifest listing the directories
in the current version. Readers use the latest manifest, so they never see a partial write, and a failed
writer leaves only an unreferenced directory. Nothing is overwritten or deleted. Only one writer per root
may run at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trendmart.sources import filesystem
from trendmart.sources.scratch import NO_SUCCESS_FILE_OPTIONS, materialize


class VersionLog:
    """Commit log that tracks the data directories and version manifests under a root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_folder(self) -> str:
        """Return a unique name for a new data directory under the root."""
        return f"write={uuid4()}"

    def current(self) -> dict | None:
        """Return the latest manifest, or ``None`` if nothing has been committed."""
        version = self._count()
        return (
            json.loads(filesystem.read_text(self.spark, self._note(version)))
            if version
            else None
        )

    def commit(self, manifest: dict) -> None:
        """Commit ``manifest`` as the next version."""
        filesystem.create_text_file_atomically(
            self.spark, self._note(self._count() + 1), json.dumps(manifest)
        )

    def unused_folders(self) -> list[str]:
        """List the directories that the latest version doesn't reference.

        They are safe to delete once no writer, and no reader of an earlier version, is active.
        """
        manifest_json = json.dumps(self.current())
        names = filesystem.list_glob_matches(self.spark, f"{self.root}/write=*")
        return [f"{self.root}/{name}" for name in names if name not in manifest_json]

    def _count(self) -> int:
        return filesystem.count_glob_matches(
            self.spark, f"{self.root}/_versions/*.json"
        )

    def _note(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"


class VersionedTable:
    """A table that persists across job runs and takes its schema from the data written to it.

    The first ``partition_by`` column must be a non-null date or number. Writes operate on whole partitions
    of that column and leave all other partitions untouched. Passing a ``batch_id`` makes a write idempotent:
    it is skipped if that batch has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._versions = VersionLog(spark, root)
        self._partition_by = list(partition_by)
        self._format = file_format

    def exists(self) -> bool:
        return self._versions.current() is not None

    def has_batch(self, batch_id: str | None) -> bool:
        return batch_id is not None and batch_id in (
            self._versions.current() or {}
        ).get("batches", ())

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct partition values in ``df``, or ``None`` (meaning all) if the table is unpartitioned."""
        if not self._partition_by:
            return None
        return [row[0] for row in df.select(self._partition_by[0]).distinct().collect()]

    def read(
        self, partitions: Iterable | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version, optionally restricted to ``partitions``.

        Before the first write, returns an empty DataFrame with the schema of ``like``, or raises if it is omitted.
        """
        root = self._versions.root
        manifest = self._versions.current()
        if manifest is None:
            if like is None:
                raise FileNotFoundError(f"No table has been stored in {root}")
            return like.limit(0)
        schema = StructType.fromJson(manifest["schema"])
        partition_names = (
            manifest["folders"] if partitions is None else self._names(partitions)
        )
        paths = [
            f"{root}/{write_dir}/{name}"
            for name in partition_names
            for write_dir in manifest["folders"].get(name, ())
        ]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        df = self.spark.read.load(paths, self._format, schema, basePath=root)
        return df.select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        batch_id: str | None = None,
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``, or the whole table if ``partitions`` is ``None``."""
        self._write(
            df, None if partitions is None else self._names(partitions), batch_id
        )

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        self._write(df, [], batch_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> list | None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)`` and return their values.

        If the table is partitioned, ``updates`` is evaluated twice.
        """
        if self.has_batch(batch_id):
            return []
        affected_partitions = self.partitions_of(updates)
        self.replace(
            merge_fn(self.read(affected_partitions, like=updates), updates),
            affected_partitions,
            batch_id,
        )
        return affected_partitions

    def add_new(self, df: DataFrame, key: str) -> list | None:
        """Deduplicate ``df`` on ``key``, append keys missing from the affected partitions, and return those partitions."""
        df = materialize(df.dropDuplicates([key]))
        affected_partitions = self.partitions_of(df)
        self.append(
            df.join(
                self.read(affected_partitions, like=df).select(key), key, "left_anti"
            )
        )
        return affected_partitions

    def _names(self, partitions: Iterable) -> list[str]:
        return sorted({f"{self._partition_by[0]}={value}" for value in partitions})

    def _write(
        self, df: DataFrame, replaced_partitions: list[str] | None, batch_id: str | None
    ) -> None:
        """Write ``df`` and commit a version without the previous files of ``replaced_partitions`` (``None`` means all)."""
        if self.has_batch(batch_id):
            return
        manifest = self._versions.current() or {"folders": {}, "batches": []}
        write_dir = self._versions.new_folder()
        location = f"{self._versions.root}/{write_dir}"
        if self._partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            rebalanced_df = df.hint("rebalance", *self._partition_by)
            rebalanced_df.write.save(
                location,
                self._format,
                partitionBy=self._partition_by,
                **NO_SUCCESS_FILE_OPTIONS,
            )
            written_partitions = filesystem.list_glob_matches(
                self.spark, f"{location}/*=*"
            )
        else:
            df.write.save(location, self._format, **NO_SUCCESS_FILE_OPTIONS)
            written_partitions = [""]

        dirs_by_partition = manifest["folders"]
        for name in (
            list(dirs_by_partition)
            if replaced_partitions is None
            else replaced_partitions
        ):
            dirs_by_partition.pop(name, None)
        for name in written_partitions:
            dirs_by_partition[name] = [*dirs_by_partition.get(name, ()), write_dir]
        batch_ids = manifest["batches"] + ([batch_id] if batch_id is not None else [])
        self._versions.commit(
            {
                "schema": df.schema.jsonValue(),
                "folders": dirs_by_partition,
                "batches": batch_ids,
            }
        )
