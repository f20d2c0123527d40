"""Star schema tables built from the record, article and persona feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators.matching import TopicMatcher
from trendmart.operators.observations import topic_category
from trendmart.operators.topics import count_topic_mentions
from trendmart.plans.star import build_date_dimension
from trendmart.queries import inputs
from trendmart.sources.scratch import materialize


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates on which videos were observed."""
    return build_date_dimension(inputs.observations(spark, data_dir))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension with each channel's current name."""
    return inputs.load_star_schema(spark, data_dir).dim_channel


def dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic dimension with one row per topic spelling and its lowercase category."""
    return inputs.load_star_schema(spark, data_dir).dim_topic


def dim_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile dimension from cleaned personas, with surrogate keys assigned in file order."""
    return inputs.load_personas(spark, data_dir)


def dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video dimension from each video's observation with the highest view count."""
    return inputs.load_star_schema(spark, data_dir).dim_video


def fact_video_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video fact table with one counter snapshot per video and date."""
    return inputs.load_star_schema(spark, data_dir).fact_video_daily_metrics


def fact_topic_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic fact table with each topic's daily totals and trend score."""
    return inputs.load_star_schema(spark, data_dir).fact_topic_daily_metrics


def fact_profile_video_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommendation fact table with one score per video-day and persona."""
    return inputs.load_star_schema(spark, data_dir).fact_profile_video_recommendations


def article_topic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each article to every video topic it mentions."""
    matcher = TopicMatcher(
        inputs.observations(spark, data_dir).select(topic_category())
    )
    return matcher.mentions(
        inputs.articles(spark, data_dir).select("article_id", "search_text")
    )


def news_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that mention each video topic, attributing the count to the latest video date."""
    topics = (
        inputs.observations(spark, data_dir)
        .groupBy("topic_name")
        .agg(F.max("date_key").alias("date_key"))
    )
    mention_counts = count_topic_mentions(
        materialize(topics), inputs.articles(spark, data_dir)
    )
    return mention_counts.withColumnRenamed("topic_category", "topic_name")
