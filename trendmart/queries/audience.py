"""Recommendation and topic preference queries for viewers and personas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendmart.analytics import audience
from trendmart.analytics.audience_picks import (
    recommend_top_videos,
    compute_channel_exposure,
)
from trendmart.analytics.watchlists import build_watchlists
from trendmart.operators.observations import get_latest_channel_names
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.sources.feeds import read_feed
from trendmart.sources.scratch import materialize


def audience_top3_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top three video recommendations for each viewer."""
    today = get_period(spark).today
    videos = inputs.load_enriched_video_days(spark, data_dir, col("date_key") == today)
    return recommend_top_videos(inputs.load_viewers(spark, data_dir), videos)


def recommended_channel_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's exposure in today's audience recommendations."""
    today = get_period(spark).today
    videos = materialize(
        inputs.load_enriched_video_days(spark, data_dir, col("date_key") == today)
    )
    recommendations = recommend_top_videos(inputs.load_viewers(spark, data_dir), videos)
    return compute_channel_exposure(
        recommendations,
        videos,
        get_latest_channel_names(inputs.observations(spark, data_dir)),
    )


def audience_topic_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audience demand for each preferred topic with today's supply of videos."""
    today = get_period(spark).today
    todays_videos = inputs.video_days(spark, data_dir).filter(col("date_key") == today)
    return audience.compute_topic_demand(
        inputs.load_viewers(spark, data_dir),
        todays_videos,
        read_feed(spark, data_dir, "tracked_topics"),
    )


def watchlist_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily watchlists by greedily selecting the best videos that fit each persona's time budget."""
    return build_watchlists(
        inputs.load_enriched_video_days(spark, data_dir),
        inputs.load_personas(spark, data_dir),
    )


def topic_audience_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten search topics that together cover the most viewers."""
    return audience.select_max_coverage_topics(inputs.load_viewers(spark, data_dir))


def preferred_topic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that suggest another topic from one or two of a viewer's preferred topics."""
    return audience.mine_topic_association_rules(inputs.load_viewers(spark, data_dir))
