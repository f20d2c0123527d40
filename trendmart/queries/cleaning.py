"""Queries that parse raw feeds and landed files into clean, typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trendmart.functions.numbers import engagement_count
from trendmart.jobs import ingestion
from trendmart.operators import documents, profiles
from trendmart.operators.observations import (
    COUNTERS,
    clean_observations,
    flatten_records,
    has_video_id,
)
from trendmart.operators.profile_files import check_headers
from trendmart.operators.searches import join_hit_details
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.sources.feeds import read_feed, read_packed_files
from trendmart.sources.files import list_files
from trendmart.sources.scratch import materialize, new_scratch_path


def _load_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_feed(spark, data_dir, "video_records")
    return clean_observations(
        flatten_records(records, ["record_id"]), get_period(spark).as_of
    )


def clean_video_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's counters as integers, with its engagement count and rate."""
    engagement_count_col = engagement_count("like_count", "comment_count").alias(
        "engagement_count"
    )
    return _load_cleaned_records(spark, data_dir).select(
        "record_id", *COUNTERS, engagement_count_col, "engagement_rate"
    )


def clean_video_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's snapshot date, publication timestamp and duration in seconds."""
    return _load_cleaned_records(spark, data_dir).select(
        "record_id", "date_key", "published_at", "duration_seconds"
    )


def video_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, cleaned records that have a video ID."""
    return inputs.observations(spark, data_dir).withColumnRenamed(
        "source_order", "record_id"
    )


def profile_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the audience's interest and preferred-topic lists into one row per token."""
    return profiles.explode_profile_tokens(
        read_feed(spark, data_dir, "audience_profiles")
    )


def search_hit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to the detail record fetched by the same run."""
    hit_details = join_hit_details(
        read_feed(spark, data_dir, "search_responses"),
        read_feed(spark, data_dir, "video_details"),
    )
    return hit_details.select(
        "response_id",
        "hit_pos",
        "topic",
        "video_id",
        "detail_id",
        "snippet.title",
        "snippet.channel_id",
        col("statistics.view_count").alias("view_count_text"),
    )


def _unpack_feed_files(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Unpack the files in ``feed`` into a new scratch directory and return its path."""
    root = new_scratch_path(spark, feed)
    ingestion.restore_landing_zone(read_packed_files(spark, data_dir, feed), root)
    return root


def _ingest_landed_files(
    spark: SparkSession, data_dir: str, wanted: Column
) -> ingestion.IngestionResult:
    root = _unpack_feed_files(spark, data_dir, "landed_files")
    files = ingestion.read_landing_zone(
        spark, root, list_files(spark, root).filter(wanted)
    )
    return ingestion.ingest(
        files, get_period(spark).as_of, new_scratch_path(spark, "quarantine")
    )


def discover_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed files as video or news documents and flag corrupt or misfiled ones."""
    return ingestion.classify_landed_files(
        spark,
        _unpack_feed_files(spark, data_dir, "landed_files"),
        new_scratch_path(spark, "quarantine"),
    )


def unnest_video_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode video documents into one row per item, with its inherited topic and date."""
    files = read_packed_files(spark, data_dir).filter(documents.is_video_file())
    with documents.allow_duplicate_json_keys(spark):
        items = documents.select_video_items(
            documents.extract_records(files, get_period(spark).as_of)
        )
        return materialize(
            items.select("file_path", "item_pos", "topic_name", "date_key")
        )


def ingest_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest observations from the landing zone's video documents, normalizing schema and field name variants."""
    return documents.select_video_items(
        _ingest_landed_files(spark, data_dir, documents.is_video_file()).records
    ).filter(has_video_id())


def ingest_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles from the landing zone's news documents and add their search text."""
    return _ingest_landed_files(spark, data_dir, documents.is_news_file()).articles


def check_profile_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded profile file has the required columns."""
    return check_headers(read_feed(spark, data_dir, "profile_files"))


def read_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned profiles from all uploaded files that have the required columns."""
    upload_dir = _unpack_feed_files(spark, data_dir, "profile_files")
    return ingestion.read_profile_uploads(
        spark, upload_dir, new_scratch_path(spark, "refusals")
    )
