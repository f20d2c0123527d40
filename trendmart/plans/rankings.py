"""DataFrame equivalents of the four analytical views, computed directly from video-days.

These query the feeds without assigning surrogate keys or persisting a warehouse.
:mod:`trendmart.plans.views` returns the same rows from stored tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from trendmart.functions.numbers import sum_counter, engagement_count, divide_rounded
from trendmart.operators.joins import lookup_join
from trendmart.operators.observations import COUNTERS
from trendmart.operators.ranking import COUNTER_BUCKET_WIDTH, topic_rank, with_rank
from trendmart.operators.recommendations import select_candidates, rank_for_personas
from trendmart.operators.topics import build_topic_daily_metrics
from trendmart.schemas import FACT_TOPIC
from trendmart.session import run_concurrently
from trendmart.sources.scratch import materialize


def topic_trends(video_days: DataFrame, articles: DataFrame) -> DataFrame:
    """Rank each day's topics by trend score."""
    return build_topic_daily_metrics(video_days, articles).select(
        "date_key",
        "topic_name",
        *FACT_TOPIC.metrics,
        topic_rank("date_key").alias("daily_topic_rank"),
    )


def top_videos(
    video_days: DataFrame, channels: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank each day's videos by view count, keeping only ranks up to ``top`` if it is set.

    ``video_days`` must be enriched by ``with_video_attributes``. Topic and channel come from the video-day.
    """
    video_cols = [
        "video_id",
        "video_title",
        "published_at",
        "duration_seconds",
        *COUNTERS,
        "engagement_rate",
    ]
    daily_videos = video_days.select(
        "date_key", "topic_name", "channel_id", *video_cols
    )
    daily_videos, channels = run_concurrently(
        daily_videos.sparkSession, materialize, [daily_videos, channels]
    )
    ranked = with_rank(
        daily_videos,
        ["date_key"],
        "view_count",
        "daily_view_rank",
        COUNTER_BUCKET_WIDTH,
        top,
    )
    engagement = engagement_count("like_count", "comment_count").alias(
        "engagement_count"
    )
    return lookup_join(ranked, channels, "channel_id", keys_of=daily_videos).select(
        "date_key",
        "topic_name",
        "channel_name",
        *video_cols,
        engagement,
        "daily_view_rank",
    )


def profile_recommendations(
    video_days: DataFrame,
    personas: DataFrame,
    channels: DataFrame | None = None,
    top: int | None = None,
) -> DataFrame:
    """Score and rank videos per persona and day, keeping only ranks up to ``top`` if it is set.

    ``video_days`` must be enriched by ``with_video_attributes``. Passing ``channels`` adds the video's channel name.
    Video attributes are joined before scoring, so the much larger set of scores is only joined to small tables.
    """
    video_cols = [
        "topic_name",
        "video_id",
        "video_title",
        "duration_seconds",
        "view_count",
        "engagement_rate",
    ]
    if channels is not None:
        channel_names = materialize(channels.toDF("video_channel_id", "channel_name"))
        video_days = lookup_join(video_days, channel_names, "video_channel_id")
        video_cols.insert(1, "channel_name")
    return (
        rank_for_personas(select_candidates(video_days, *video_cols), personas, top)
        .join(personas.select("profile_key", "persona", "business_goal"), "profile_key")
        .select(
            "date_key",
            "persona",
            "business_goal",
            "available_time_minutes",
            *video_cols,
            "topical_affinity",
            "recommendation_score",
            "recommendation_rank",
        )
    )


def daily_load_summary(
    video_days: DataFrame, rate_digits: tuple[int, int] = (16, 10)
) -> DataFrame:
    """Aggregate distinct video, channel and topic counts, counter totals and the mean engagement rate per date.

    ``rate_digits`` is the decimal precision and scale of the mean.
    """
    precision, scale = rate_digits
    subtotals = video_days.groupBy("date_key", "channel_id", "topic_name").agg(
        count("*").alias("videos"),
        F.sum("engagement_rate").alias("engagement_rate"),
        *(F.sum(col(name).cast("decimal(19,0)")).alias(name) for name in COUNTERS),
    )
    avg_rate = divide_rounded(F.sum("engagement_rate"), F.sum("videos"), scale)
    return subtotals.groupBy("date_key").agg(
        F.sum("videos").alias("videos_loaded"),
        count_distinct("channel_id").alias("channels_loaded"),
        count_distinct("topic_name").alias("topics_loaded"),
        sum_counter("view_count").alias("total_views"),
        sum_counter("like_count").alias("total_likes"),
        sum_counter("comment_count").alias("total_comments"),
        avg_rate.cast(f"decimal({precision},{scale})").alias("avg_engagement_rate"),
    )
