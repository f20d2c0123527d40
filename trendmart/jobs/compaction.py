"""Compact many small landed JSON files into a few JSON Lines files.

Each line has the form ``{"file_path": ..., "landed_at": ..., "document": ...}``. The document text is preserved
except for line breaks and indentation. The source files are left in place.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    length,
    lit,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from trendmart.functions.times import utc_date
from trendmart.operators.documents import (
    extract_records,
    is_document,
    is_video_file,
    parse_documents,
    allow_duplicate_json_keys,
)
from trendmart.operators.observations import has_video_id
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable

QUARANTINE_FEED = "quarantine"

_TIME_KEY = ',"landed_at":'
_DOCUMENT_KEY = ',"document":'
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class CompactedZone:
    """JSON Lines storage partitioned by landing date and feed. Corrupt files are kept intact in the "quarantine" feed."""

    def __init__(self, spark: SparkSession, root: str):
        self._lines = VersionedTable(
            spark, root, ["landing_date", "feed"], file_format="text"
        )

    def compact(self, files: DataFrame) -> None:
        """Upsert ``files`` by path, replacing existing lines regardless of their landing date."""
        files = files.filter(is_document()).withColumn(
            "landing_date", utc_date("landed_at")
        )
        is_valid = col("status") == "ok"
        feeds = array_compact(
            array(when(col("is_video"), "video"), when(col("is_news"), "news"))
        )
        line_prefix = rtrim(
            to_json(struct("file_path", "landed_at"), _TIMESTAMP_OPTIONS), lit("}")
        )
        document_line = concat(
            line_prefix,
            lit(_DOCUMENT_KEY),
            regexp_replace("body", r"[\r\n]\s*", ""),
            lit("}"),
        )
        quarantine_line = to_json(
            struct("file_path", "landed_at", "reason", "body"), _TIMESTAMP_OPTIONS
        )
        with allow_duplicate_json_keys(files.sparkSession):
            lines = parse_documents(files).select(
                "landing_date",
                explode(when(is_valid, feeds).otherwise(lit([QUARANTINE_FEED]))).alias(
                    "feed"
                ),
                when(is_valid, document_line).otherwise(quarantine_line).alias("value"),
            )
            if self._lines.exists():
                self._supersede(materialize(lines))
            else:
                self._lines.replace(lines)

    def _supersede(self, lines: DataFrame) -> None:
        """Upsert ``lines`` by path, rewriting only the affected date partitions."""
        path_key = substring_index("value", _TIME_KEY, 1).alias("path")
        incoming_paths = lines.select(path_key)
        stale_lines = (
            self._lines.read()
            .select("landing_date", path_key)
            .join(incoming_paths, "path", "left_semi")
        )
        affected_partitions = self._lines.partitions_of(
            lines.select("landing_date").union(stale_lines.select("landing_date"))
        )
        unchanged_lines = (
            self._lines.read(affected_partitions)
            .select("*", path_key)
            .join(incoming_paths, "path", "left_anti")
            .drop("path")
        )
        self._lines.replace(lines.unionByName(unchanged_lines), affected_partitions)

    def documents(self) -> DataFrame:
        """Return one file row per line, with its ``feed`` and ``landing_date``. A file in both feeds appears twice."""
        line_prefix = substring_index("value", _DOCUMENT_KEY, 1)
        body_start = length(line_prefix) + len(_DOCUMENT_KEY) + 1
        metadata = from_json(
            concat(line_prefix, lit("}")),
            "file_path string, landed_at timestamp",
            _TIMESTAMP_OPTIONS,
        )
        lines = self._lines.read().filter(col("feed") != QUARANTINE_FEED)
        body = substr("value", body_start, length("value") - body_start)
        return lines.withColumns({"about": metadata, "body": body}).select(
            "feed", "landing_date", "about.*", "body"
        )

    def files(self) -> DataFrame:
        """Return the compacted files, deduplicated across feeds and ready for ingestion."""
        return (
            self.documents()
            .filter((col("feed") == "video") | ~is_video_file())
            .drop("feed", "landing_date")
        )

    def skipped_files(self) -> DataFrame:
        parsed_line = from_json(
            "value",
            "file_path string, landed_at timestamp, reason string, body string",
            _TIMESTAMP_OPTIONS,
        )
        return (
            self._lines.read()
            .filter(col("feed") == QUARANTINE_FEED)
            .select(parsed_line.alias("file"))
            .select("file.*")
        )

    def contents(self, as_of: datetime) -> DataFrame:
        """Count the documents and their ingestible records (observations or articles) per feed and landing date."""
        is_record = when(col("feed") == "video", has_video_id()).otherwise(
            col("article").isNotNull()
        )
        is_first_row = coalesce("position", lit(0)) == 0
        counts = count_if(is_first_row).alias("document_count"), count_if(
            is_record
        ).alias("record_count")
        with allow_duplicate_json_keys(self._lines.spark):
            return materialize(
                extract_records(self.documents(), as_of)
                .groupBy("feed", "landing_date")
                .agg(*counts)
            )
