"""Schemas and readers for the raw Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from trendmart.session import estimate_size_bytes

_VIDEO_SCHEMA = """
    video_id string,
    snippet struct<title: string, description: string, published_at: string,
                   channel_id: string, channel_title: string>,
    statistics struct<view_count: string, like_count: string, comment_count: string>,
    content_details struct<duration: string>
"""
_ARTICLE_SCHEMA = "outlet string, url string, published_at string, title string, description string, content string"
_PROFILE_SCHEMA = """
    line_no bigint, profile_id string, persona string, interests string, preferred_topics string,
    available_time_minutes string, business_goal string
"""

FEED_SCHEMAS = {
    "video_records": f"record_id bigint, landed_at timestamp, topic string, run_timestamp_utc string, {_VIDEO_SCHEMA}",
    "news_articles": f"article_id bigint, landed_at timestamp, run_timestamp_utc string, {_ARTICLE_SCHEMA}",
    "search_responses": """
        response_id bigint, run_id bigint, collector_id bigint, run_at timestamp, topic string,
        hits array<struct<id: struct<kind: string, video_id: string>>>
    """,
    "video_details": f"detail_id bigint, run_id bigint, fetched_at timestamp, {_VIDEO_SCHEMA}",
    "news_responses": f"""
        response_id bigint, collector_id bigint, run_at timestamp, search_text string, status string,
        message string, total_results bigint, articles array<struct<{_ARTICLE_SCHEMA}>>
    """,
    "user_profiles": _PROFILE_SCHEMA,
    "audience_profiles": f"{_PROFILE_SCHEMA}, updated_at timestamp",
    "landed_files": "file_path string, landed_at timestamp, body string",
    "profile_files": "file_path string, landed_at timestamp, body string",
    "tracked_topics": "topic_no bigint, topic string",
}

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read ``<data_dir>/<feed>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{data_dir}/{feed}.parquet")


def read_packed_files(
    spark: SparkSession, data_dir: str, feed: str = "landed_files"
) -> DataFrame:
    """Read a feed that stores one whole file per row.

    Small inputs are repartitioned across all cores, because even a few compressed megabytes take seconds to parse.
    """
    files = read_feed(spark, data_dir, feed)
    cores = spark.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_path")
        if estimate_size_bytes(files) < cores * _MIN_SPLIT_BYTES
        else files
    )


def stream_feed(
    spark: SparkSession, input_dir: str, feed: str, max_batch_bytes: int = 2**40
) -> DataFrame:
    """Stream a feed's Parquet files from ``input_dir``, splitting any backlog into micro-batches by ``max_batch_bytes``."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(input_dir)
    )
