"""Video growth, retention and engagement metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    try_subtract,
    unix_date,
    when,
)

from trendmart.functions.numbers import mean_rate, divide_rounded
from trendmart.operators.joins import lookup_join
from trendmart.operators.observations import topic_category
from trendmart.operators.ranking import (
    COUNTER_BUCKET_WIDTH,
    top_n_per_group,
    rank_distinct_values,
)
from trendmart.sources.scratch import materialize

# Length band thresholds: a video is short below the first and long above the second.
SHORT_MAX_SECONDS = 240
MEDIUM_MAX_SECONDS = 1200

# The rollup levels and their grouping columns.
_ROLLUP_COLUMNS = ("topic_category", "length_band")
_GROUPING_SETS = {
    "topic_and_length": _ROLLUP_COLUMNS,
    "topic": ("topic_category",),
    "length": ("length_band",),
    "total": (),
}


def with_gains(video_days: DataFrame) -> DataFrame:
    """Add the view, like and comment deltas since each video's previous video-day.

    Rows with no views are dropped first, since most come from unparseable counters. A video has one row per
    date, so its window partition stays small no matter how often it was observed.
    """
    video_window = Window.partitionBy("video_id").orderBy("date_key")
    previous_date = lag("date_key").over(video_window)

    def delta(counter_col: str) -> Column:
        return try_subtract(counter_col, lag(counter_col).over(video_window))

    return video_days.filter(col("view_count") > 0).withColumns(
        {
            "previous_date": previous_date,
            "days_between": datediff("date_key", previous_date),
            "view_gain": delta("view_count"),
            "like_gain": delta("like_count"),
            "comment_gain": delta("comment_count"),
            "views_fell": coalesce(delta("view_count") < 0, lit(False)),
        }
    )


def find_breakout_videos(
    video_days: DataFrame, top_n: int = 10, min_views: int = 1_000
) -> DataFrame:
    """Return each day's ``top_n`` videos by day-over-day view growth rate, among those with ``min_views`` or more prior views."""
    growing_videos = (
        with_gains(video_days)
        .withColumn("previous_views", col("view_count") - col("view_gain"))
        .filter(
            (col("days_between") == 1)
            & (col("view_gain") > 0)
            & (col("previous_views") >= min_views)
        )
        .withColumn(
            "growth_rate",
            divide_rounded(col("view_gain"), col("previous_views")).cast(
                "decimal(24,6)"
            ),
        )
    )
    growth_order = [desc("growth_rate"), desc("view_gain"), "video_id"]
    output_cols = [
        "video_id",
        "video_title",
        "topic_name",
        "previous_views",
        "view_gain",
        "growth_rate",
    ]
    return top_n_per_group(
        growing_videos, ["date_key"], growth_order, top_n, "breakout_rank"
    ).select("date_key", "breakout_rank", *output_cols)


def compute_topic_gains(video_days: DataFrame) -> DataFrame:
    """Sum day-over-day video gains per date and topic. Unlike cumulative counters, these are additive."""
    daily_gains = with_gains(video_days).filter(col("days_between") == 1)
    return daily_gains.groupBy("date_key", topic_category()).agg(
        count("*").alias("video_count"),
        F.sum("view_gain").alias("views_gained"),
        F.sum("like_gain").alias("likes_gained"),
        F.sum("comment_gain").alias("comments_gained"),
        count_if("views_fell").alias("falling_videos"),
    )


def compute_cohort_retention(observations: DataFrame) -> DataFrame:
    """Compute the share of videos still in the search results, by first-seen date (cohort) and age in days.

    Each cohort has a row for every age up to the last observed date, even if none of its videos was seen at that age.
    """
    video_dates = observations.groupBy("video_id").agg(
        collect_set("date_key").alias("dates")
    )
    activity = video_dates.select(
        array_min("dates").alias("first_seen"), explode("dates").alias("date_key")
    )
    counts = materialize(
        activity.groupBy(
            "first_seen", datediff("date_key", "first_seen").alias("age_days")
        ).count()
    )
    last_day = (
        counts.agg(F.max(unix_date("first_seen") + col("age_days"))).first()[0] or 0
    )
    cohorts = counts.groupBy("first_seen").agg(
        collect_list(struct("age_days", "count")).alias("counts")
    )
    counts_by_age = map_from_entries("counts")
    videos_seen = coalesce(counts_by_age[col("age_days")], lit(0))
    return cohorts.withColumn(
        "age_days", explode(sequence(lit(0), last_day - unix_date("first_seen")))
    ).select(
        "first_seen",
        "age_days",
        videos_seen.alias("videos_seen"),
        counts_by_age[0].alias("cohort_size"),
        (videos_seen / counts_by_age[0]).alias("retention"),
    )


def length_band(seconds: Column) -> Column:
    return (
        when(seconds == 0, "unknown")
        .when(seconds < SHORT_MAX_SECONDS, "short")
        .when(seconds <= MEDIUM_MAX_SECONDS, "medium")
        .otherwise("long")
    )


def engagement_rollup(videos: DataFrame) -> DataFrame:
    """Aggregate video count, total views, exact median views and mean engagement rate by topic and length band.

    Includes all subtotals and the grand total. The median is derived from the ranks of distinct view counts,
    because Spark's exact percentile would collect all values for the grand total in a single task.
    """
    band = length_band(col("duration_seconds")).alias("length_band")
    videos = materialize(
        videos.select(topic_category(), band, "view_count", "engagement_rate")
    )
    # Use a struct as the join key, because equal structs match even when their fields are null.
    group_keys = (
        struct(
            lit(level).alias("grouping_level"),
            *(
                when(lit(name in grouping_cols), col(name)).alias(name)
                for name in _ROLLUP_COLUMNS
            ),
        )
        for level, grouping_cols in _GROUPING_SETS.items()
    )
    exploded = videos.withColumn("group", explode(array(*group_keys)))
    totals = exploded.groupBy("group").agg(
        count("*").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        mean_rate().alias("avg_engagement_rate"),
    )
    median_rank = shiftright("video_count", 1) + 1
    return (
        lookup_join(
            rank_distinct_values(
                exploded, ["group"], "view_count", COUNTER_BUCKET_WIDTH
            ),
            materialize(totals),
            "group",
        )
        .filter(median_rank.between(col("rank"), col("rank") + col("ties") - 1))
        .withColumnRenamed("view_count", "median_views")
        .select(
            "group.*",
            "video_count",
            "total_views",
            "median_views",
            "avg_engagement_rate",
        )
    )
