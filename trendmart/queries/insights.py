"""Analytical queries on topics, videos and channels."""

from pyspark.sql import DataFrame, SparkSession

from trendmart.analytics import channels, sketches, topic_links, trends, videos
from trendmart.operators.observations import topic_category
from trendmart.operators.searches import join_hit_details
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.sources.feeds import read_feed
from trendmart.sources.scratch import new_scratch_path
from trendmart.sources.versions import VersionedTable


def dated_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trend scores, counting each news story once and attributing it to its own date."""
    video_days = inputs.video_days(spark, data_dir)
    articles = inputs.articles(spark, data_dir)
    return trends.compute_daily_trends(video_days, articles, get_period(spark).as_of)


def weekly_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics within each week, counting each video once per week."""
    observations = inputs.observations(spark, data_dir)
    articles = inputs.articles(spark, data_dir)
    return trends.compute_weekly_trends(observations, articles, get_period(spark).as_of)


def topic_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's day-over-day rank change and its score relative to the past week."""
    return trends.compute_momentum(dated_topic_trends(spark, data_dir))


def trend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical topic scores and ranks that differ between a rebuild and a build as of the start of this week."""
    observations = inputs.observations(spark, data_dir, ["landed_at"])
    return trends.find_restated_trends(
        observations, inputs.articles(spark, data_dir), get_period(spark).this_monday
    )


def news_video_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether news coverage leads or lags the appearance of new videos for each topic."""
    observations = inputs.observations(spark, data_dir)
    articles = inputs.articles(spark, data_dir)
    period = get_period(spark)
    return trends.news_video_lag(
        observations, articles, period.as_of, period.first_day, period.today
    )


def trend_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, per date, whether the trend score predicts next-day topic view gains better than its components."""
    return trends.backtest_trend_score(
        inputs.video_days(spark, data_dir),
        inputs.articles(spark, data_dir),
        get_period(spark).as_of,
    )


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view, like and comment gains between consecutive snapshots."""
    return videos.with_gains(inputs.video_days(spark, data_dir)).select(
        "date_key",
        "video_id",
        "view_count",
        "previous_date",
        "days_between",
        "view_gain",
        "like_gain",
        "comment_gain",
        "views_fell",
    )


def topic_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate view, like and comment gains by topic and day."""
    return videos.compute_topic_gains(inputs.video_days(spark, data_dir))


def video_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each daily cohort of new videos that still appears in search results on later days."""
    return videos.compute_cohort_retention(inputs.observations(spark, data_dir))


def breakout_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing videos per day."""
    return videos.find_breakout_videos(inputs.video_days(spark, data_dir))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reach and engagement by topic and video duration, with subtotals and a grand total."""
    return videos.engagement_rollup(inputs.load_videos(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels per topic, including ties."""
    return channels.build_leaderboard(inputs.observations(spark, data_dir))


def channel_search_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channels with PageRank, based on which channels they outrank in search results."""
    responses = read_feed(spark, data_dir, "search_responses")
    details = read_feed(spark, data_dir, "video_details")
    return channels.compute_channel_page_rank(join_hit_details(responses, details))


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the videos returned by different topics' searches."""
    return topic_links.compute_topic_overlap(inputs.observations(spark, data_dir))


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster topics by the videos their search results have in common."""
    return topic_links.cluster_topics(inputs.observations(spark, data_dir))


def topic_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video topics that co-occur in the news."""
    topics = inputs.observations(spark, data_dir).select(topic_category())
    return topic_links.compute_co_mentions(inputs.articles(spark, data_dir), topics)


def approx_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of videos, channels and topics."""
    return sketches.estimate_daily_distinct_counts(inputs.observations(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view and engagement quantiles per topic."""
    return sketches.estimate_view_quantiles(inputs.video_days(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day distinct video and channel counts per topic from stored daily sketches."""
    sketch_table = VersionedTable(spark, new_scratch_path(spark, "reach_summaries"))
    sketch_table.replace(
        sketches.build_reach_sketches(inputs.observations(spark, data_dir))
    )
    return sketches.estimate_rolling_reach(sketch_table.read())


def approx_heavy_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter channels in the search results, with estimated counts."""
    return sketches.find_heavy_hitter_channels(inputs.observations(spark, data_dir))
