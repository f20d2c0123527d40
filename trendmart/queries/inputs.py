"""Loaders that read feeds from a data directory and prepare them as operator inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from trendmart.operators.matching import with_search_text
from trendmart.operators.observations import (
    deduplicate_video_days,
    deduplicate_videos,
    records_to_observations,
    with_video_attributes,
)
from trendmart.operators.profiles import get_current_viewers, build_profile_dimension
from trendmart.plans.star import StarSchema
from trendmart.queries.period import get_period
from trendmart.schemas import Tables
from trendmart.sources.feeds import read_feed


def observations(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return records_to_observations(
        read_feed(spark, data_dir, "video_records"),
        get_period(spark).as_of,
        extra_columns,
    )


def video_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_video_days(observations(spark, data_dir))


def load_enriched_video_days(
    spark: SparkSession, data_dir: str, date_filter: Column | None = None
) -> DataFrame:
    """Load video-days enriched with video attributes, optionally filtered by ``date_filter``."""
    if date_filter is None:
        return with_video_attributes(video_days(spark, data_dir))
    return with_video_attributes(
        video_days(spark, data_dir).filter(date_filter), load_videos(spark, data_dir)
    )


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_videos(observations(spark, data_dir))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_search_text(read_feed(spark, data_dir, "news_articles"))


def load_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_profile_dimension(read_feed(spark, data_dir, "user_profiles"))


def load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_viewers(read_feed(spark, data_dir, "audience_profiles"))


def load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    profiles = read_feed(spark, data_dir, "user_profiles")
    return StarSchema(
        observations(spark, data_dir), articles(spark, data_dir), profiles
    )


def raw_sources(spark: SparkSession, data_dir: str) -> Tables:
    feed_by_source = {"raw_video": "video_records", "raw_news": "news_articles"}
    return {
        source: read_feed(spark, data_dir, feed)
        for source, feed in feed_by_source.items()
    }
