"""Queries that train a model on the feeds and apply it to them."""

from pyspark.sql import DataFrame, SparkSession

from trendmart.models import engagement
from trendmart.models.forecast import forecast_views
from trendmart.models.segments import segment_viewers
from trendmart.models.themes import discover_themes
from trendmart.models.topic_classifier import classify_new_videos
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.sources.feeds import read_feed


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into eight segments by their preferred topics."""
    return segment_viewers(inputs.load_viewers(spark, data_dir))


def video_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics for videos that are new since Monday of last week or have no known topic."""
    observations = inputs.observations(
        spark, data_dir, ["snippet.title AS raw_title", "snippet.description"]
    )
    return classify_new_videos(observations, get_period(spark).last_monday)


def next_day_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast this week's view totals, each from the preceding two days."""
    return forecast_views(
        inputs.video_days(spark, data_dir), get_period(spark).this_monday
    )


def expected_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's engagement rate with the rate predicted from its reach and duration."""
    return engagement.expected_engagement(inputs.load_videos(spark, data_dir))


def news_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring news themes not covered by any tracked topic, as candidates for new searches."""
    tracked_topics = read_feed(spark, data_dir, "tracked_topics")
    return discover_themes(
        inputs.articles(spark, data_dir), tracked_topics, get_period(spark).as_of
    )
