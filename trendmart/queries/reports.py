"""The four views and seven reports, computed directly from the feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trendmart.operators.observations import get_latest_channel_names
from trendmart.plans import rankings, reports
from trendmart.queries import inputs
from trendmart.queries.period import get_period


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's topics by trend score."""
    return rankings.topic_trends(
        inputs.video_days(spark, data_dir), inputs.articles(spark, data_dir)
    )


def trending_topics_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's topics in rank order."""
    today = get_period(spark).today
    # Earlier dates don't affect today's rows. Keep later dates, since news mentions are attributed to the latest one.
    video_days = inputs.video_days(spark, data_dir).filter(col("date_key") >= today)
    return reports.trending_topics(
        rankings.topic_trends(video_days, inputs.articles(spark, data_dir)), today
    )


def topic_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent rows of the daily topic ranking."""
    return reports.topic_ranking_history(topic_trends(spark, data_dir))


def _load_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_channel_names(inputs.observations(spark, data_dir))


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's videos with their channel and topic, ranked by views."""
    return rankings.top_videos(
        inputs.load_enriched_video_days(spark, data_dir),
        _load_channel_names(spark, data_dir),
    )


def most_engaging_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten video-days by engagement rate, using a one-week lookback."""
    today = get_period(spark).today
    video_days = inputs.load_enriched_video_days(
        spark, data_dir, col("date_key") >= today - reports.LOOKBACK
    )
    return reports.most_engaging_videos(
        rankings.top_videos(video_days, _load_channel_names(spark, data_dir)), today
    )


def top20_videos_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-viewed videos per day, including ties."""
    video_days = inputs.load_enriched_video_days(spark, data_dir)
    channels = _load_channel_names(spark, data_dir)
    return reports.most_viewed_per_day(
        rankings.top_videos(video_days, channels, reports.VIDEOS_PER_DAY)
    )


def profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored videos per persona and day."""
    video_days = inputs.load_enriched_video_days(spark, data_dir)
    personas = inputs.load_personas(spark, data_dir)
    return rankings.profile_recommendations(
        video_days, personas, _load_channel_names(spark, data_dir)
    )


def _top_recommendations(
    spark: SparkSession, data_dir: str, dates: Column | None = None
) -> DataFrame:
    video_days = inputs.load_enriched_video_days(spark, data_dir, dates)
    personas = inputs.load_personas(spark, data_dir)
    return rankings.profile_recommendations(
        video_days, personas, top=reports.PICKS_PER_PROFILE
    )


def profile_top3_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top three videos for each persona, including ties."""
    today = get_period(spark).today
    return reports.profile_picks_today(
        _top_recommendations(spark, data_dir, col("date_key") == today), today
    )


def profile_top3_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three videos per persona and day, including ties."""
    return reports.profile_picks_per_day(_top_recommendations(spark, data_dir))


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's load with video, channel and topic counts and counter totals."""
    return rankings.daily_load_summary(inputs.video_days(spark, data_dir))


def latest_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load summaries for the 30 most recent days."""
    return reports.latest_daily_summaries(inputs.video_days(spark, data_dir))
