"""Audience topic preference analytics. All functions expect one current row per viewer."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, lower, when

from trendmart.functions.scores import minutes_needed
from trendmart.functions.text import split_list_tokens
from trendmart.operators.itemsets import (
    association_rules,
    greedy_max_coverage,
    total_weight,
    count_distinct_sets,
)
from trendmart.operators.matching import normalize_tracked_topics
from trendmart.operators.profiles import preferred_topic_set


def compute_topic_demand(
    viewers_df: DataFrame, video_days_df: DataFrame, tracked_topics_df: DataFrame
) -> DataFrame:
    """For each preferred topic, count viewers, video-days and viewers whose time budget fits at least one video."""
    supply_df = video_days_df.groupBy(lower("topic_name").alias("token")).agg(
        count("*").alias("videos"),
        minutes_needed(F.min("duration_seconds")).alias("shortest"),
    )
    preferences_df = viewers_df.select(
        explode(split_list_tokens("preferred_topics")).alias("token"),
        "available_time_minutes",
    )
    fits_time_budget = col("shortest") <= col("available_time_minutes")
    return (
        preferences_df.groupBy("token", "available_time_minutes")
        .agg(count("*").alias("viewers"))
        .join(supply_df, "token", "left")
        .join(
            normalize_tracked_topics(tracked_topics_df),
            col("token") == col("topic_category"),
            "left",
        )
        .groupBy("token")
        .agg(
            F.sum("viewers").alias("viewer_count"),
            coalesce(F.max("videos"), lit(0)).alias("videos_today"),
            F.sum(when(fits_time_budget, col("viewers")).otherwise(0)).alias(
                "viewers_served"
            ),
            (count("topic_category") > 0).alias("is_tracked"),
        )
    )


def _build_weighted_baskets(viewers_df: DataFrame) -> DataFrame:
    return count_distinct_sets(viewers_df.select(preferred_topic_set().alias("items")))


def select_max_coverage_topics(
    viewers_df: DataFrame, max_topics: int = 10
) -> DataFrame:
    """Select search topics greedily, so that each covers the most viewers not yet covered."""
    baskets_df = _build_weighted_baskets(viewers_df)
    total_viewers = total_weight(baskets_df)
    covered_viewers = 0
    rows = []
    for pick_no, (token, new_viewers) in enumerate(
        greedy_max_coverage(baskets_df, max_topics), start=1
    ):
        covered_viewers += new_viewers
        rows.append(
            (
                pick_no,
                token,
                new_viewers,
                covered_viewers,
                covered_viewers / total_viewers,
            )
        )
    schema = "pick_no int, token string, new_viewers bigint, reached_viewers bigint, reached_share double"
    return viewers_df.sparkSession.createDataFrame(rows, schema)


def mine_topic_association_rules(
    viewers_df: DataFrame,
    min_count: int = 3,
    min_support: Fraction = Fraction(1, 500),
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules between preferred topics, with one or two antecedent topics and one consequent."""
    return association_rules(
        _build_weighted_baskets(viewers_df), min_count, min_support, min_confidence
    )
