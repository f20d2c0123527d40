"""Approximate aggregations using mergeable sketches, which need one pass and shuffle kilobytes instead of raw keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
)

from trendmart.functions.scores import RATE_CAP, VIEW_CAP
from trendmart.operators.observations import topic_category

# HyperLogLog with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000

# With this many counters, a frequent item's count is off by at most 0.022% of all rows.
_MAX_ITEMS_TRACKED = 10_000
_MERGE_GROUPS = 256


def _build_hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def estimate_daily_distinct_counts(observations: DataFrame) -> DataFrame:
    """Return the exact observation count and approximate distinct video, channel and topic counts per date."""
    aliases = {
        "video_id": "approx_videos",
        "channel_id": "approx_channels",
        "topic_name": "approx_topics",
    }
    return observations.groupBy("date_key").agg(
        count("*").alias("observation_count"),
        *(
            hll_sketch_estimate(_build_hll_sketch(column)).alias(alias)
            for column, alias in aliases.items()
        ),
    )


def estimate_view_quantiles(video_days: DataFrame) -> DataFrame:
    """Estimate view and engagement rate quantiles per topic, and count the video-days that reach the scoring caps."""
    view_quantiles = percentile_approx(
        "view_count", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    rate_quantiles = percentile_approx(
        "engagement_rate", [0.5, 0.9], _QUANTILE_ACCURACY
    )
    return video_days.groupBy(topic_category()).agg(
        count("*").alias("video_days"),
        count_if(col("view_count") >= VIEW_CAP).alias("at_view_cap"),
        count_if(col("engagement_rate") >= RATE_CAP).alias("at_rate_cap"),
        *(
            view_quantiles[index].alias(f"views_p{percentile}")
            for index, percentile in enumerate((50, 90, 99))
        ),
        *(
            rate_quantiles[index].alias(f"rate_p{percentile}")
            for index, percentile in enumerate((50, 90))
        ),
    )


def build_reach_sketches(observations: DataFrame) -> DataFrame:
    """Build HLL sketches of ``videos`` and ``channels`` per date and topic, which can be stored and merged later."""
    return observations.groupBy("date_key", topic_category()).agg(
        _build_hll_sketch("video_id").alias("videos"),
        _build_hll_sketch("channel_id").alias("channels"),
    )


def estimate_rolling_reach(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct videos and channels per topic over the ``window_days`` days ending on each sketch's date."""
    return (
        daily_sketches.withColumn(
            "window_end",
            explode(sequence("date_key", date_add("date_key", window_days - 1))),
        )
        .groupBy("window_end", "topic_category")
        .agg(
            F.max("date_key").alias("date_key"),
            count("*").cast("int").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("videos")).alias("approx_videos"),
            hll_sketch_estimate(hll_union_agg("channels")).alias("approx_channels"),
        )
        .filter(col("date_key") == col("window_end"))
        .select(
            "date_key",
            "topic_category",
            "active_days",
            "approx_videos",
            "approx_channels",
        )
    )


def find_heavy_hitter_channels(
    observations: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the channels whose estimated share of all observations is at least ``min_share``.

    Sketches are merged in two stages so that no single task receives a sketch from every input partition.
    """
    grouped = observations.withColumn(
        "group", pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).groupBy("group")
    partial_sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(channel_id, {_MAX_ITEMS_TRACKED})").alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows. Spark cannot combine an empty set of sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED})")), "rows"
        )
        .filter(col("count") >= min_share * col("rows"))
        .toDF("channel_id", "approx_observations", "total_observations")
    )
