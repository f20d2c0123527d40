"""Streaming version of the daily pipeline: ingest new and modified files and refresh the warehouse."""

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64

from trendmart.jobs.gate import Verdict, stored_verdict
from trendmart.jobs.ingestion import PERSONA_FILE, IngestionResult, read_personas
from trendmart.jobs.load import check_build, serve
from trendmart.jobs.transform import build_tables
from trendmart.operators.documents import (
    extract_records,
    is_document,
    allow_duplicate_json_keys,
)
from trendmart.sources import filesystem
from trendmart.sources.files import FILE_VERSION_COLUMNS, list_files, read_files
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable, VersionLog
from trendmart.sources.zones import Build, Warehouse
from trendmart.streaming.runner import run_available_batches


class WarehouseRefresh:
    """Keeps the warehouse consistent with a full rebuild from the landing zone.

    Executors list the landing zone, and paths whose size or modification time changed since ingestion are written
    to a small manifest. The stream reads these manifests, so it never lists the zone itself. Each file version is
    parsed once, and its observations and articles replace those stored for the previous version. All eight tables
    are then rebuilt, because one file can change news attribution, deduplication results and keys in any of them.
    """

    def __init__(
        self, spark: SparkSession, landing: str, root: str, database: str | None = None
    ):
        self.spark = spark
        self.landing = landing
        self.root = root
        self.warehouse = Warehouse(spark, f"{root}/warehouse", database)
        self._records = VersionedTable(spark, f"{root}/records")
        self._builds = VersionLog(spark, f"{root}/builds")

    def run(self, as_of: datetime, listing: DataFrame | None = None) -> Verdict:
        """Ingest changed files, then publish the tables and their views if they pass the quality gate.

        If no documents or personas changed, skip the rebuild and return the previous verdict. Unreadable files
        are retried on every run. Pass ``listing`` to reuse an existing file listing of the landing zone.
        """
        personas = read_personas(self.spark, f"{self.landing}/{PERSONA_FILE}")
        documents = (
            list_files(self.spark, self.landing) if listing is None else listing
        ).filter(is_document())
        manifest_dir = f"{self.root}/manifests"
        self._changed_paths(documents).write.mode("append").parquet(manifest_dir)
        manifests = self.spark.readStream.schema("file_path string").parquet(
            manifest_dir
        )
        with allow_duplicate_json_keys(self.spark):
            run_available_batches(
                manifests, self.root, partial(self._take_in, documents, as_of)
            )

        build, verdict = self._current_build(personas, as_of)
        if verdict.passed:
            serve(build, verdict, self.warehouse)
        return verdict

    def ingested(self) -> IngestionResult:
        """Return the observations, articles and skipped files as of the latest ingestion."""
        return IngestionResult(self._records.read())

    def _changed_paths(self, documents: DataFrame) -> DataFrame:
        """Return the paths of new, modified, deleted or previously unreadable documents."""
        if not self._records.exists():
            return documents.select("file_path")
        joined = documents.withColumn("is_there", lit(True)).join(
            self._files(), list(FILE_VERSION_COLUMNS), "full"
        )
        is_up_to_date = col("is_there") & (col("status") != "unreadable")
        return (
            joined.filter(~coalesce(is_up_to_date, lit(False)))
            .select("file_path")
            .distinct()
        )

    def _take_in(
        self, documents: DataFrame, as_of: datetime, manifest: DataFrame, batch_id: int
    ) -> None:
        """Re-ingest the files in the manifest, replacing their stored records. This operation is idempotent."""
        paths = materialize(manifest.distinct())
        if paths.isEmpty() and self._records.exists():
            return
        records = extract_records(
            read_files(documents.join(paths, "file_path", "left_semi"), self.landing),
            as_of,
        )
        stored = self._records.read(like=records)
        if stored.select("file_path").distinct().join(paths, "file_path").isEmpty():
            self._records.append(records)
        else:
            self._records.replace(
                records.unionByName(stored.join(paths, "file_path", "left_anti"))
            )

    def _files(self) -> DataFrame:
        return self._records.read().select(*FILE_VERSION_COLUMNS, "status").distinct()

    def _current_build(
        self, personas: DataFrame, as_of: datetime
    ) -> tuple[Build, Verdict]:
        """Return a build of the stored records and its verdict, reusing the last build if its inputs are unchanged."""
        checksums = [_compute_checksum(self._files()), _compute_checksum(personas)]
        last_commit = self._builds.current()
        if (
            last_commit
            and last_commit["digests"] == checksums
            and filesystem.exists(self.spark, last_commit["build"]["folder"])
        ):
            build = Build(**last_commit["build"])
            return build, stored_verdict(
                self.warehouse.tables(build), last_commit["report"]
            )

        ingested = self.ingested()
        ingested.set_apart(f"{self.root}/quarantine")
        tables = build_tables(ingested, personas) | ingested.raw_sources
        build, verdict = check_build(
            tables, self.warehouse, f"{self.root}/reports", as_of.isoformat()
        )
        self._builds.commit(
            {
                "digests": checksums,
                "build": asdict(build),
                "report": verdict.report_folder,
            }
        )
        return build, verdict


def _compute_checksum(df: DataFrame) -> int:
    """Return an order-independent checksum of the rows in ``df``."""
    return df.agg(bit_xor(xxhash64(*df.columns))).first()[0] or 0
