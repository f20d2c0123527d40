"""Completeness and reconciliation checks for collector output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from trendmart.functions.times import utc_date
from trendmart.operators.documents import get_declared_counts
from trendmart.operators.ranking import first_per_group
from trendmart.operators.searches import extract_top_hits


def collector_health(responses_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """For each video collector, count skipped days between its first and last run, reruns and unanswered hits.

    A hit is unanswered if its run fetched no matching detail record, so it is never loaded into the warehouse.
    """
    searches_df = first_per_group(responses_df, ["response_id"], ["run_at"]).withColumn(
        "run_date", utc_date("run_at")
    )
    daily_counts_df = searches_df.groupBy("collector_id", "run_date").agg(
        count_distinct("run_id").alias("runs"), count("*").alias("searches")
    )
    activity_df = daily_counts_df.groupBy("collector_id").agg(
        F.max("run_date").alias("last_date"),
        count("*").alias("active_days"),
        (datediff(F.max("run_date"), F.min("run_date")) + 1 - count("*")).alias(
            "skipped_days"
        ),
        F.sum(col("runs") - 1).alias("reruns"),
        F.sum("searches").alias("searches"),
    )
    fetched_df = details_df.select(
        "run_id", "video_id", lit(True).alias("is_fetched")
    ).distinct()
    hit_counts_df = (
        extract_top_hits(searches_df)
        .groupBy("collector_id", "run_id", "video_id")
        .count()
        .join(fetched_df, ["run_id", "video_id"], "left")
        .groupBy("collector_id")
        .agg(
            F.sum("count").alias("hits"),
            F.sum(when(col("is_fetched").isNull(), col("count"))).alias(
                "unanswered_hits"
            ),
        )
    )
    return activity_df.join(hit_counts_df, "collector_id", "left").fillna(
        0, ["hits", "unanswered_hits"]
    )


def audit_item_counts(files_df: DataFrame) -> DataFrame:
    """For each landing date, count video documents with a wrong declared count, and their missing and surplus items."""
    count_diff = col("declared_count") - col("item_count")
    return (
        get_declared_counts(files_df)
        .groupBy(utc_date("landed_at").alias("landing_date"))
        .agg(
            count("*").alias("files"),
            count("declared_count").alias("declaring_files"),
            count_if(count_diff != 0).alias("wrong_files"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_items"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_items"),
        )
    )


def reconcile_video_days(
    record_feed_df: DataFrame, file_feed_df: DataFrame
) -> DataFrame:
    """For each date, count the video-days found only in the record feed, only in the landed files, and in both.

    ``views_differ`` counts the video-days in both sources whose maximum view counts do not match.
    """
    key_cols = ["date_key", "video_id"]
    combined_df = record_feed_df.select(
        *key_cols, col("view_count").alias("recorded")
    ).unionByName(
        file_feed_df.select(*key_cols, col("view_count").alias("filed")),
        allowMissingColumns=True,
    )
    video_days_df = combined_df.groupBy(*key_cols).agg(
        F.max("recorded").alias("recorded"), F.max("filed").alias("filed")
    )
    views_differ = col("recorded") != col("filed")
    return video_days_df.groupBy("date_key").agg(
        count_if(col("filed").isNull()).alias("records_only"),
        count_if(col("recorded").isNull()).alias("files_only"),
        count(views_differ).alias("in_both"),
        count_if(views_differ).alias("views_differ"),
    )
