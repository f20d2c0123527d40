"""Reports and dashboard cards. Each takes a view's rows, read from the warehouse or computed from the feeds."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from trendmart.operators.observations import COUNTERS
from trendmart.plans.rankings import daily_load_summary

LOOKBACK = timedelta(days=7)
PICKS_PER_PROFILE = 3
VIDEOS_PER_DAY = 20

# Sort columns for each report. A leading minus sign means descending order.
REPORT_SORT_KEYS = {
    "trending_topics_today": ("daily_topic_rank",),
    "topic_ranking_history": ("-date_key", "daily_topic_rank", "topic_name"),
    "most_engaging_videos": ("-engagement_rate", "-date_key", "video_id"),
    "top20_videos_per_day": ("-date_key", "daily_view_rank"),
    "profile_top3_today": ("persona", "recommendation_rank"),
    "profile_top3_per_day": ("-date_key", "persona", "recommendation_rank"),
    "latest_daily_summaries": ("-date_key",),
}


def get_sort_order(report_name: str) -> list[Column]:
    return [
        desc(key[1:]) if key.startswith("-") else asc(key)
        for key in REPORT_SORT_KEYS[report_name]
    ]


def _round_rate(rate_col: str) -> Column:
    return col(rate_col).cast("decimal(12,4)").alias(rate_col)


def trending_topics(topic_trends: DataFrame, today: date) -> DataFrame:
    """Return today's topics in rank order."""
    return (
        topic_trends.filter(col("date_key") == today)
        .select(
            "topic_name",
            "video_count",
            "news_article_count",
            _round_rate("avg_engagement_rate").alias("avg_engagement"),
            "trend_score",
            "daily_topic_rank",
        )
        .orderBy(get_sort_order("trending_topics_today"))
    )


def topic_ranking_history(topic_trends: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent rows of the daily topic ranking."""
    newest_first = topic_trends.orderBy(get_sort_order("topic_ranking_history"))
    return newest_first.drop("total_likes", "total_comments").limit(limit)


def most_engaging_videos(
    top_videos: DataFrame, today: date, limit: int = 10, with_ids: bool = False
) -> DataFrame:
    """Return the top video-days since a week ago by rounded engagement rate, with no minimum view count."""
    display_cols = [
        "topic_name",
        "channel_name",
        "video_title",
        "view_count",
        "engagement_rate",
        "daily_view_rank",
    ]
    return (
        top_videos.filter(col("date_key") >= today - LOOKBACK)
        .withColumn("engagement_rate", _round_rate("engagement_rate"))
        .orderBy(get_sort_order("most_engaging_videos"))
        .select("date_key", *display_cols, *["video_id"] * with_ids)
        .limit(limit)
    )


def most_viewed_per_day(top_videos: DataFrame, top: int = VIDEOS_PER_DAY) -> DataFrame:
    """Return each day's most viewed videos, including ties, latest date first."""
    return (
        top_videos.filter(col("daily_view_rank") <= top)
        .select(
            "date_key",
            "topic_name",
            "channel_name",
            "video_title",
            *COUNTERS,
            "engagement_rate",
            "daily_view_rank"
        )
        .orderBy(get_sort_order("top20_videos_per_day"))
    )


def profile_picks_today(
    recommendations: DataFrame, today: date, top: int = PICKS_PER_PROFILE
) -> DataFrame:
    """Return today's top recommendations for each persona, including ties."""
    return (
        recommendations.filter(
            (col("date_key") == today) & (col("recommendation_rank") <= top)
        )
        .select(
            "persona",
            "business_goal",
            "topic_name",
            "video_title",
            "duration_seconds",
            "view_count",
            _round_rate("engagement_rate"),
            col("recommendation_score")
            .cast("decimal(18,1)")
            .alias("recommendation_score"),
            "recommendation_rank",
        )
        .orderBy(get_sort_order("profile_top3_today"))
    )


def profile_picks_per_day(
    recommendations: DataFrame, top: int = PICKS_PER_PROFILE
) -> DataFrame:
    """Return the top recommendations per persona and day, including ties, latest date first."""
    return (
        recommendations.filter(col("recommendation_rank") <= top)
        .select(
            "date_key",
            "persona",
            "business_goal",
            "topic_name",
            "video_title",
            "duration_seconds",
            "recommendation_score",
            "recommendation_rank",
        )
        .orderBy(get_sort_order("profile_top3_per_day"))
    )


def latest_days(daily_summary: DataFrame, limit: int = 30) -> DataFrame:
    """Return the most recent daily load summaries, latest first, with the mean rate rounded to four decimal places."""
    rounded = daily_summary.withColumn(
        "avg_engagement_rate", _round_rate("avg_engagement_rate")
    )
    return rounded.orderBy(get_sort_order("latest_daily_summaries")).limit(limit)


def latest_daily_summaries(video_days: DataFrame) -> DataFrame:
    """Compute :func:`latest_days` directly from video-days, rounding the mean only once."""
    return latest_days(daily_load_summary(video_days, rate_digits=(12, 4)))
