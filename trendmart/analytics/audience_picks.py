"""Top-N video recommendations for a large audience, without a cross join of viewers and videos.

A score is the video's base score (``reach``) plus three bonuses: for a preferred topic, for an interest and
for fitting the time budget. Videos are grouped into candidate lists, keyed by ``shelf``: one global list, one
per topic, and one per interest covering the topics that contain it. A video outside the top N of the list
that gives it its bonuses is outranked by at least N others with at least the same bonuses. Each viewer
therefore only needs the top N overall, and the top N within their time budget, from each matching list.
The result is exact, and the cost scales with the number of viewers plus the number of videos.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from trendmart.functions.scores import recommendation_score, preference_match
from trendmart.functions.text import split_list_tokens
from trendmart.operators.joins import lookup_join
from trendmart.operators.matching import substring_join
from trendmart.operators.ranking import top_n_per_group
from trendmart.operators.recommendations import select_candidates
from trendmart.sources.scratch import materialize

_VIDEO_COLUMNS = ("video_id", "video_topic", "reach", "minutes_needed")


def recommend_top_videos(
    viewers_df: DataFrame, video_days_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each viewer's ``top_n`` videos by score, breaking ties by video ID.

    ``video_days_df`` must hold a single date's video-days from ``with_video_attributes``.
    """
    viewers_df = materialize(
        viewers_df.select(
            "profile_id",
            "available_time_minutes",
            split_list_tokens("preferred_topics").alias("preferred"),
            split_list_tokens("interests").alias("interests"),
        )
    )
    interests_df = viewers_df.select(explode("interests").alias("term"))
    candidate_lists_df = materialize(
        _build_candidate_lists(
            select_candidates(video_days_df, "video_id"), interests_df, top_n
        )
    )

    viewer_list_keys = concat(
        lit(["all"]),
        transform("preferred", lambda topic: concat(lit("topic:"), topic)),
        transform("interests", lambda interest: concat(lit("interest:"), interest)),
    )
    videos_within_budget = F.filter(
        "videos", lambda video: video["minutes_needed"] <= col("available_time_minutes")
    )
    candidates = concat(
        F.slice("videos", 1, top_n), F.slice(videos_within_budget, 1, top_n)
    )
    scored_df = (
        lookup_join(
            viewers_df.withColumn("shelf", explode(viewer_list_keys)),
            candidate_lists_df,
            "shelf",
        )
        .select(*viewers_df.columns, "rounds_by_sign", inline(candidates))
        .withColumn(
            "taste",
            preference_match(col("video_topic"), col("preferred"), col("interests")),
        )
        .select(
            "profile_id",
            "video_id",
            "taste.affinity",
            recommendation_score(col("taste.points")),
        )
        .toDF("profile_id", "video_id", "topical_affinity", "recommendation_score")
    )
    # A video can appear in several candidate lists. Its duplicate rows are identical, so they share a dense rank.
    pick_no = dense_rank().over(
        Window.partitionBy("profile_id").orderBy(
            desc("recommendation_score"), "video_id"
        )
    )
    ranked_df = scored_df.select(
        "profile_id", pick_no.alias("pick_no"), *scored_df.columns[1:]
    )
    return ranked_df.filter(col("pick_no") <= top_n).distinct()


def compute_channel_exposure(
    recommendations_df: DataFrame, video_days_df: DataFrame, channels_df: DataFrame
) -> DataFrame:
    """Count how often each channel's videos are recommended, to show which channels the score favours."""
    video_channels_df = video_days_df.select(
        "video_id", col("video_channel_id").alias("channel_id")
    )
    return (
        lookup_join(materialize(recommendations_df), video_channels_df, "video_id")
        .groupBy("channel_id")
        .agg(
            count("*").alias("picks"),
            count_if(col("pick_no") == 1).alias("first_picks"),
            count_distinct("profile_id").alias("viewers_reached"),
        )
        .join(channels_df, "channel_id")
        .select("channel_id", "channel_name", "picks", "first_picks", "viewers_reached")
    )


def _build_candidate_lists(
    videos_df: DataFrame, interests_df: DataFrame, top_n: int
) -> DataFrame:
    """For each ``shelf`` key, build a rank-ordered array of the ``videos`` that make the top N for some time budget."""
    topic_candidates_df = materialize(
        _prune_dominated_videos(
            videos_df, ["video_topic", "rounds_by_sign"], top_n
        ).drop("place")
    )

    topics_df = topic_candidates_df.select(col("video_topic").alias("text")).distinct()
    base_keys_df = topics_df.select(
        "text", explode(array(lit("all"), concat(lit("topic:"), "text")))
    )
    interest_keys_df = substring_join(topics_df, interests_df).select(
        "text", concat(lit("interest:"), "term")
    )
    keyed_videos_df = topic_candidates_df.join(
        base_keys_df.union(interest_keys_df).toDF("video_topic", "shelf"), "video_topic"
    )
    sorted_videos = sort_array(collect_list(struct("place", *_VIDEO_COLUMNS)))
    group_cols = ["shelf", "rounds_by_sign"]
    return (
        _prune_dominated_videos(keyed_videos_df, group_cols, top_n)
        .groupBy(*group_cols)
        .agg(sorted_videos.alias("videos"))
    )


def _prune_dominated_videos(
    videos_df: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Drop videos outranked by at least ``top_n`` others of equal or shorter duration in their group.

    Adds the rank within the group as ``place``. The first step keeps at most ``top_n`` videos per duration
    in minutes, which bounds the size of the subsequent window partitions.
    """
    group_window = Window.partitionBy(*group_cols)
    rank_order = [desc("reach"), "video_id"]
    top_per_duration_df = top_n_per_group(
        videos_df, [*group_cols, "minutes_needed"], rank_order, top_n, "place"
    )
    ranked_df = top_per_duration_df.withColumn(
        "place", row_number().over(group_window.orderBy(*rank_order))
    )

    # After n passes, the cutoff (`bar`) is the n-th best rank among preceding videos of equal or shorter duration.
    preceding_window = group_window.orderBy("minutes_needed", "place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff_df = ranked_df.withColumn("bar", lit(0))
    for _ in range(top_n):
        candidate_cutoff = when(col("bar").isNotNull(), greatest("place", "bar"))
        cutoff_df = cutoff_df.withColumn(
            "bar", F.min(candidate_cutoff).over(preceding_window)
        )
    return cutoff_df.filter(col("bar").isNull() | (col("place") < col("bar"))).drop(
        "bar"
    )
