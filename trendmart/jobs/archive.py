"""Publish the raw and processed zones to archive storage."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    row_number,
    substr,
    substring_index,
)

from trendmart.operators.quality import union_all
from trendmart.schemas import STAR_TABLES, Table
from trendmart.sources import filesystem
from trendmart.sources.files import copy_files, list_files, write_files
from trendmart.sources.scratch import new_scratch_path
from trendmart.sources.versions import VersionedTable, VersionLog
from trendmart.sources.zones import (
    CSV_DIALECT,
    MissingInput,
    ProcessedZone,
    csv_header,
    read_csv_table,
)

log = logging.getLogger(__name__)

ZONES = ("raw", "processed", "all")

# Directory of the manifest that tracks an archive's contents.
MANIFEST = "_manifest"

_MANIFEST_COLUMNS = ("object_key", "size_bytes", "sha256")


def archive_zones(
    spark: SparkSession,
    zone: str,
    target: str,
    prefix: str = "",
    landing: str | None = None,
    processed: str | None = None,
) -> int:
    """Archive one or all zones to ``<target>/raw`` and ``<target>/processed``. Return the number of files stored."""
    if zone not in ZONES:
        raise ValueError(f"The zone must be one of {', '.join(ZONES)}, not {zone!r}")
    jobs = {"raw": (archive_raw, landing), "processed": (archive_processed, processed)}
    selected_jobs = {name: job for name, job in jobs.items() if zone in (name, "all")}
    if unconfigured_zones := [
        name for name, (_, root) in selected_jobs.items() if root is None
    ]:
        raise ValueError(f"No location was given for the {unconfigured_zones[0]} zone")
    return sum(
        job(spark, root, f"{target}/{name}", prefix).count()
        for name, (job, root) in selected_jobs.items()
    )


def _normalize_key_prefix(prefix: str) -> str:
    folder = prefix.strip("/")
    return f"{folder}/" if folder else ""


def archive_raw(
    spark: SparkSession,
    landing: str,
    target: str,
    prefix: str = "",
    listing: DataFrame | None = None,
) -> DataFrame:
    """Archive every file in ``<landing>/raw``, regardless of name or content, and list the objects under the prefix.

    The copy is incremental: a manifest records each copied file's size and timestamp, and only new or changed files
    are copied. Unreadable files are reported and skipped. Pass ``listing`` to reuse a listing of the landing zone.
    """
    key_prefix = _normalize_key_prefix(prefix)
    manifest = VersionedTable(spark, f"{target}/{MANIFEST}")
    raw_files = (list_files(spark, landing) if listing is None else listing).filter(
        col("file_path").startswith("raw/")
    )
    source_files = raw_files.withColumn(
        "object_key", concat(lit(key_prefix), substr("file_path", lit(len("raw/") + 1)))
    )
    changed_files = source_files.join(
        manifest.read(like=source_files),
        ["object_key", "size_bytes", "landed_at"],
        "left_anti",
    )
    copy_results = copy_files(changed_files, landing, target)
    copied_count, skipped_count = copy_results.agg(
        count("sha256"), count("fault")
    ).first()
    if copied_count or not manifest.exists():
        copied_files = copy_results.filter(col("fault").isNull()).drop("fault")
        manifest.merge(
            copied_files,
            lambda existing, updates: updates.unionByName(
                existing.join(updates, "object_key", "left_anti")
            ),
        )
    log.info("Stored %d new or changed raw files in %s", copied_count, target)
    if skipped_count:
        log.warning("Skipped %d raw files that are missing or forbidden", skipped_count)
    return (
        manifest.read()
        .filter(col("object_key").startswith(key_prefix))
        .select(*_MANIFEST_COLUMNS)
    )


def archive_processed(
    spark: SparkSession, processed: str, target: str, prefix: str = ""
) -> DataFrame:
    """Copy the published CSV tables to ``<prefix>/<table>/part-<n>.csv`` and list the stored objects.

    Nothing is deleted, and every object key from a previous publication is overwritten. The prefix's manifest
    entry is cleared while the part files are being replaced, so readers can detect an interrupted publication.
    """
    build = ProcessedZone(spark, processed).require_served()
    key_prefix = _normalize_key_prefix(prefix)
    manifest = VersionLog(spark, f"{target}/{MANIFEST}")
    builds_by_prefix = manifest.current() or {}
    manifest.commit(builds_by_prefix | {key_prefix: None})

    def count_part_files(root: str, table: Table) -> int:
        return filesystem.count_glob_matches(spark, f"{root}{table.name}/*.csv")

    archived_part_counts = {
        table.name: count_part_files(f"{target}/{key_prefix}", table)
        for table in STAR_TABLES
    }
    tables_to_repartition = [
        table
        for table in STAR_TABLES
        if count_part_files(f"{build.folder}/", table)
        < archived_part_counts[table.name]
    ]
    tables_to_copy = [
        table for table in STAR_TABLES if table not in tables_to_repartition
    ]
    copy_results = _copy_part_files(
        spark, tables_to_copy, build.folder, target, key_prefix
    )
    if tables_to_repartition:
        staging_path = new_scratch_path(spark, "parts")
        for table in tables_to_repartition:
            _repartition_table_files(
                spark,
                table,
                f"{build.folder}/{table.name}",
                staging_path,
                archived_part_counts[table.name],
            )
        copy_results = copy_results.union(
            _copy_part_files(
                spark, tables_to_repartition, staging_path, target, key_prefix
            )
        )

    file_count, error_count = copy_results.agg(count("*"), count("fault")).first()
    if error_count:
        raise MissingInput(
            f"{error_count} files of the build in {build.folder} cannot be read"
        )
    manifest.commit(builds_by_prefix | {key_prefix: build.name})
    log.info("Stored %d processed files in %s", file_count, target)
    return copy_results.select(*_MANIFEST_COLUMNS)


def _copy_part_files(
    spark: SparkSession, tables: list[Table], folder: str, target: str, key_prefix: str
) -> DataFrame:
    table_name = substring_index("file_path", "/", 1)
    part_index = (
        row_number().over(Window.partitionBy(table_name).orderBy("file_path")) - 1
    )
    object_key = concat(
        lit(key_prefix), table_name, format_string("/part-%06d.csv", part_index)
    )
    is_part_file = col("file_path").rlike(
        r"^[^/]+/[^/._][^/]*\.csv$"
    ) & table_name.isin([table.name for table in tables])
    return copy_files(
        list_files(spark, folder)
        .filter(is_part_file)
        .withColumn("object_key", object_key),
        folder,
        target,
    )


def _repartition_table_files(
    spark: SparkSession, table: Table, source: str, root: str, num_parts: int
) -> None:
    """Rewrite a table as exactly ``num_parts`` files, padding with header-only files if needed."""
    folder = f"{root}/{table.name}"
    read_csv_table(spark, table, source).repartition(num_parts).write.options(
        **CSV_DIALECT
    ).csv(folder)
    missing_parts = spark.range(
        filesystem.count_glob_matches(spark, f"{folder}/*.csv"), num_parts
    )
    header = lit(csv_header(spark, table, source) + "\n").alias("body")
    write_files(
        missing_parts.select(
            format_string("rest-%d.csv", "id").alias("file_path"), header
        ),
        folder,
    )


def summarize_archived_tables(
    spark: SparkSession, target: str, prefix: str = ""
) -> DataFrame:
    """Return the key prefix, row count, header and file count of each table in the processed archive."""
    if (VersionLog(spark, f"{target}/{MANIFEST}").current() or {}).get(
        _normalize_key_prefix(prefix)
    ) is None:
        raise MissingInput(
            f"{target} holds no finished publication under the prefix {prefix!r}"
        )

    def summarize_table(table: Table) -> DataFrame:
        object_prefix = _normalize_key_prefix(prefix) + table.name
        folder = f"{target}/{object_prefix}"
        return read_csv_table(spark, table, folder).agg(
            lit(table.name).alias("table_name"),
            lit(object_prefix).alias("object_prefix"),
            count("*").alias("row_count"),
            lit(csv_header(spark, table, folder)).alias("header"),
            lit(filesystem.count_glob_matches(spark, f"{folder}/*.csv"))
            .cast("bigint")
            .alias("file_count"),
        )

    return union_all(map(summarize_table, STAR_TABLES))
