"""Daily topic metrics and trend scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trendmart.functions.numbers import sum_counter, mean_rate
from trendmart.functions.scores import trend_score
from trendmart.operators.matching import TopicMatcher
from trendmart.operators.observations import topic_category
from trendmart.sources.scratch import materialize


def aggregate_topic_totals(video_days: DataFrame) -> DataFrame:
    """Aggregate the video count, counter totals and mean engagement rate per date and topic."""
    return video_days.groupBy("date_key", "topic_name").agg(
        count("*").alias("video_count"),
        sum_counter("view_count").alias("total_views"),
        sum_counter("like_count").alias("total_likes"),
        sum_counter("comment_count").alias("total_comments"),
        mean_rate().alias("avg_engagement_rate"),
    )


def count_topic_mentions(daily_topics: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the articles that mention each ``topic_category`` and assign the counts to the latest ``date_key``.

    All articles are attributed to the latest date with videos, regardless of their own date. Loading a new day
    therefore moves the mentions from the previous day to the new one. ``daily_topics`` is scanned more than once.
    """
    topics = daily_topics.select(topic_category())
    mentions = TopicMatcher(topics).mentions(articles.select("search_text"))
    counts = (
        mentions.withColumn("articles", lit(1))
        .union(topics.withColumn("articles", lit(0)))
        .groupBy("topic_category")
        .agg(F.sum("articles").alias("news_article_count"))
    )
    latest_date = daily_topics.agg(F.max("date_key").cast("string")).first()[0]
    return counts.select(lit(latest_date).cast("date").alias("date_key"), "*")


def build_topic_daily_metrics(video_days: DataFrame, articles: DataFrame) -> DataFrame:
    """Add news mentions and trend scores to :func:`aggregate_topic_totals`. A topic's spelling variants share mentions."""
    totals = materialize(aggregate_topic_totals(video_days))
    score = trend_score(
        col("video_count"), col("news_article_count"), col("avg_engagement_rate")
    )
    return (
        totals.select("*", topic_category())
        .join(
            count_topic_mentions(totals, articles),
            ["date_key", "topic_category"],
            "left",
        )
        .drop("topic_category")
        .fillna(0, ["news_article_count"])
        .withColumn("trend_score", score)
    )
