"""Channel rankings and name history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
)

from trendmart.functions.numbers import mean_rate
from trendmart.operators.graphs import page_rank
from trendmart.operators.observations import (
    UNKNOWN_CHANNEL_ID,
    UNKNOWN_CHANNEL_TITLE,
    deduplicate_videos,
    get_latest_channel_names,
    topic_category,
)
from trendmart.operators.ranking import with_rank
from trendmart.sources.scratch import materialize


def build_name_history(observations_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of channel names. ``valid_to`` is exclusive, and null for the current name.

    If a channel has several titles on one date, the lexicographically smallest is used.
    Reverting to an earlier name starts a new version.
    """
    is_known_channel = (col("channel_id") != UNKNOWN_CHANNEL_ID) & (
        col("channel_title") != UNKNOWN_CHANNEL_TITLE
    )
    daily_names_df = (
        observations_df.filter(is_known_channel)
        .groupBy("channel_id", "date_key")
        .agg(F.min("channel_title").alias("name"))
    )
    channel_window = Window.partitionBy("channel_id").orderBy("date_key")
    name_changes_df = daily_names_df.withColumn(
        "former", lag("name").over(channel_window)
    ).filter(~col("name").eqNullSafe(col("former")))
    valid_to = lead("date_key").over(channel_window)
    return name_changes_df.select(
        "channel_id",
        row_number().over(channel_window).alias("version_no"),
        col("name").alias("channel_name"),
        col("date_key").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def build_leaderboard(observations_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` channels by total views in each topic, including ties.

    Each video is deduplicated to its highest-view observation.
    """
    channel_metrics_df = materialize(
        deduplicate_videos(observations_df)
        .filter(col("channel_id") != UNKNOWN_CHANNEL_ID)
        .groupBy(topic_category(), "channel_id")
        .agg(
            count("*").alias("video_count"),
            F.sum("view_count").alias("total_views"),
            mean_rate().alias("avg_engagement_rate"),
        )
    )
    topic_totals_df = channel_metrics_df.groupBy("topic_category").agg(
        F.sum("total_views").alias("topic_views")
    )
    return (
        with_rank(
            channel_metrics_df,
            ["topic_category"],
            "total_views",
            "channel_rank",
            top=top_n,
        )
        .join(topic_totals_df, "topic_category")
        .join(get_latest_channel_names(observations_df), "channel_id")
        .select(
            "topic_category",
            "channel_id",
            "channel_name",
            "video_count",
            "total_views",
            "avg_engagement_rate",
            try_divide("total_views", "topic_views").alias("view_share"),
            "channel_rank",
        )
    )


def compute_channel_page_rank(
    hit_details_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute channel PageRank, with an edge from each search hit's channel to the preceding hit's channel."""
    hits_df = hit_details_df.select(
        "response_id", "hit_pos", col("snippet.channel_id").alias("source")
    )
    previous_channel = lag("source").over(
        Window.partitionBy("response_id").orderBy("hit_pos")
    )
    channel_pairs_df = hits_df.filter(col("source") != "").withColumn(
        "target", previous_channel
    )
    channel_pairs_df = materialize(
        channel_pairs_df.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    edges_df = channel_pairs_df.filter(col("source") != col("target"))
    weighted_in_degrees_df = edges_df.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("votes")
    )
    return (
        page_rank(
            channel_pairs_df.select(col("source").alias("node")).distinct(),
            edges_df,
            iterations,
            damping,
        )
        .join(weighted_in_degrees_df, "node", "left")
        .select("node", coalesce("votes", lit(0)), "score")
        .toDF("channel_id", "votes_received", "authority")
    )
