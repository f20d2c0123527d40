"""Ingest landed JSON files and uploaded profile files."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from trendmart.operators import documents
from trendmart.operators.observations import has_video_id
from trendmart.operators.profile_files import (
    check_headers,
    build_persona_csv,
    parse_profile_records,
)
from trendmart.operators.profiles import PROFILE_FIELDS, clean_profiles
from trendmart.schemas import Tables
from trendmart.sources import filesystem
from trendmart.sources.files import list_files, read_files, write_files
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable
from trendmart.sources.zones import MissingInput

log = logging.getLogger(__name__)

# Path of the persona file, relative to the landing zone root.
PERSONA_FILE = "input/user_profiles.csv"


class DataLossCounts(NamedTuple):
    corrupt_files: int
    unreadable_files: int
    items_without_id: int


@dataclass(frozen=True)
class IngestionResult:
    """Records extracted from a set of landed files."""

    records: DataFrame

    @property
    def observations(self) -> DataFrame:
        return documents.select_observations(self.records)

    @property
    def articles(self) -> DataFrame:
        return documents.select_articles(self.records)

    @property
    def skipped_files(self) -> DataFrame:
        return documents.select_skipped_files(self.records)

    @property
    def raw_sources(self) -> Tables:
        return raw_sources(self.records)

    def report_losses(self) -> DataLossCounts:
        """Log and return the counts of files and items skipped during ingestion."""
        file_counts = (
            count_if(col("status") == status) for status in ("corrupt", "unreadable")
        )
        loss_counts = DataLossCounts(
            *self.records.agg(
                *file_counts, count_if(col("has_item") & ~has_video_id())
            ).first()
        )
        level = logging.WARNING if any(loss_counts) else logging.INFO
        log.log(
            level,
            "Skipped %d corrupt files, %d unreadable files and %d video items without an id",
            *loss_counts,
        )
        return loss_counts

    def set_apart(self, quarantine_path: str) -> None:
        """Write the skipped files and their skip reasons to ``quarantine_path``, and log the data loss counts."""
        VersionedTable(self.records.sparkSession, quarantine_path).replace(
            self.skipped_files
        )
        self.report_losses()


def raw_sources(files: DataFrame) -> Tables:
    """Split files by source for the quality gate. A source is non-empty if any ``file_path`` matches, readable or not."""
    return {
        "raw_video": files.filter(documents.is_video_file()),
        "raw_news": files.filter(documents.is_news_file()),
    }


def read_landing_zone(
    spark: SparkSession, root: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read the video and news files under ``root``, using ``listing`` if given. No other files are opened."""
    return read_files(
        (list_files(spark, root) if listing is None else listing).filter(
            documents.is_document()
        ),
        root,
    )


def restore_landing_zone(
    packed_files: DataFrame, root: str, personas: DataFrame | None = None
) -> None:
    """Restore a landing zone's directory tree from a table with one row per file."""
    write_files(packed_files, root)
    if personas is not None:
        write_personas(personas, root)


def write_personas(personas: DataFrame, root: str) -> None:
    """Write raw persona rows to the persona file of the landing zone at ``root``."""
    write_files(build_persona_csv(personas, PERSONA_FILE), root)


def classify_landed_files(
    spark: SparkSession, root: str, quarantine_path: str
) -> DataFrame:
    """Classify every file under ``root`` and store full copies of the corrupt ones in ``quarantine_path``."""
    listing = list_files(spark, root)
    is_document = documents.is_document()
    files = read_files(listing.filter(is_document), root).unionByName(
        listing.filter(~is_document), allowMissingColumns=True
    )
    with documents.allow_duplicate_json_keys(spark):
        classified_files = materialize(documents.classify_files(files))
    VersionedTable(spark, quarantine_path).replace(
        documents.select_skipped_files(classified_files)
    )
    return classified_files.drop("reason", "body")


def ingest(files: DataFrame, as_of: datetime, quarantine_path: str) -> IngestionResult:
    """Parse ``files`` once. Corrupt and unreadable files are skipped, reported and written to ``quarantine_path``."""
    with documents.allow_duplicate_json_keys(files.sparkSession):
        result = IngestionResult(materialize(documents.extract_records(files, as_of)))
    result.set_apart(quarantine_path)
    return result


def read_personas(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw rows of a persona CSV file with their ``line_no``. Raise an error listing any missing columns."""
    if not filesystem.exists(spark, path):
        raise MissingInput(f"The persona file {path} is missing")
    file_df = (
        spark.read.text(path, wholetext=True)
        .select(lit(path), "value")
        .toDF("file_path", "body")
    )
    header_check = check_headers(file_df).first()
    if missing_columns := (
        header_check.missing_columns
        if header_check
        else ",".join(sorted(PROFILE_FIELDS))
    ):
        raise MissingInput(
            f"The persona file {path} lacks the columns {missing_columns}"
        )
    return parse_profile_records(file_df).select(
        col("record_no").alias("line_no"), *PROFILE_FIELDS
    )


def read_profile_uploads(
    spark: SparkSession, root: str, rejections_path: str
) -> DataFrame:
    """Read and clean all profiles under ``root``. Files with missing columns are recorded in ``rejections_path``."""
    files = materialize(read_files(list_files(spark, root), root))
    rejections_table = VersionedTable(spark, rejections_path)
    rejections_table.replace(
        check_headers(files)
        .filter(~col("accepted"))
        .select("file_path", "missing_columns")
    )
    if rejected_count := rejections_table.read().count():
        log.warning(
            "Refused %d profile files; %s names their missing columns",
            rejected_count,
            rejections_path,
        )
    return clean_profiles(parse_profile_records(files))
