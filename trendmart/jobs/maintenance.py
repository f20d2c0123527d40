"""Incremental maintenance of stored tables, merging in new deliveries where a full rebuild would be too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    least,
    lit,
    min_by,
    struct,
    when,
)

from trendmart.functions.times import utc_date, week_start
from trendmart.operators.joins import lookup_join
from trendmart.operators.observations import (
    COUNTERS,
    most_viewed_struct,
    deduplicate_video_days,
)
from trendmart.operators.profiles import (
    clean_profiles,
    get_latest_versions,
    rejection_reasons,
    get_valid_versions,
)
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable

SNAPSHOT_KEY = ("date_key", "video_id")
SNAPSHOT_VALUES = (
    "source_order",
    "channel_id",
    "topic_name",
    *COUNTERS,
    "engagement_rate",
)


def get_date_partitioned_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the versioned table at ``root``, partitioned by ``date_key``."""
    return VersionedTable(spark, root, ["date_key"])


def merge_video_days(table: VersionedTable, observations: DataFrame) -> list[date]:
    """Upsert observations, keeping the most-viewed one per video-day, and return the affected dates.

    The merge is idempotent.
    """
    snapshots = observations.select(*SNAPSHOT_KEY, *SNAPSHOT_VALUES)
    return table.merge(
        snapshots,
        lambda existing, updates: deduplicate_video_days(existing.unionByName(updates)),
    )


def upsert_batch(
    table: VersionedTable, observations: DataFrame, batch_date: date | None
) -> None:
    """Upsert like :func:`merge_video_days`, recording the batches that inserted and last updated each row."""

    def merge_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            updates.withColumn("is_new", lit(True))
        )
        merged = combined.groupBy("video_id", "date_key").agg(
            most_viewed_struct([*SNAPSHOT_VALUES, "changed_batch"], "is_new").alias(
                "best"
            ),
            min_by("first_batch", "is_new").alias("first_batch"),
        )
        return merged.select(*SNAPSHOT_KEY, "first_batch", "best.*").select(
            *updates.columns
        )

    audit_columns = dict.fromkeys(
        ("first_batch", "changed_batch"), lit(batch_date).cast("date")
    )
    table.merge(
        observations.select(*SNAPSHOT_KEY, *SNAPSHOT_VALUES).withColumns(audit_columns),
        merge_rows,
    )


def upsert_by_week(table: VersionedTable, observations: DataFrame) -> None:
    """Upsert observations in one batch per UTC week of ``landed_at``, using the week's Monday as the batch date."""
    week = week_start(utc_date("landed_at")).alias("week")
    batches = materialize(
        observations.select(*SNAPSHOT_KEY, *SNAPSHOT_VALUES, week), partition_by="week"
    )
    # If the input is empty, run one empty batch so that the table is still created.
    for batch_date in sorted(
        row.week for row in batches.select("week").distinct().collect()
    ) or [None]:
        upsert_batch(table, batches.filter(col("week") == batch_date), batch_date)


def split_by_lateness(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split observations into on-time rows, which landed by the end of their ``date_key``, and late-arriving rows."""
    is_late = (utc_date("landed_at") > col("date_key")).alias("is_late")
    snapshots = materialize(
        observations.select(*SNAPSHOT_KEY, *SNAPSHOT_VALUES, is_late)
    )
    return snapshots.filter(~col("is_late")), snapshots.filter("is_late")


def backfill(table: VersionedTable, late_observations: DataFrame) -> DataFrame:
    """Merge late-arriving observations into the video-day table and return before and after totals for each date."""

    def get_daily_totals(suffix: str) -> DataFrame:
        videos = count("*").alias(f"videos_{suffix}")
        views = F.sum("view_count").alias(f"views_{suffix}")
        return table.read(like=late_observations).groupBy("date_key").agg(videos, views)

    totals_before = get_daily_totals("before")
    rewritten_dates = merge_video_days(table, late_observations)
    late_counts = late_observations.groupBy("date_key").agg(
        count_distinct("source_order").alias("late_records")
    )
    return (
        late_counts.join(totals_before, "date_key", "full")
        .join(get_daily_totals("after"), "date_key")
        .fillna(0)
        .withColumn(
            "rewritten",
            col("date_key").isin([day.isoformat() for day in rewritten_dates]),
        )
    )


def merge_profile_delivery(
    profiles: VersionedTable,
    quarantine: VersionedTable,
    feed: DataFrame,
    delivery_id: str,
) -> None:
    """Upsert one delivery of the audience feed and quarantine its invalid rows with their rejection reasons.

    Both tables record ``delivery_id``, so replaying a delivery does not double-count it.
    """
    validated = clean_profiles(feed.withColumn("raw", struct("*"))).withColumn(
        "reasons", rejection_reasons()
    )
    quarantine.append(
        validated.filter(col("reasons") != "").select("raw.*", "reasons"), delivery_id
    )
    profiles.merge(
        get_valid_versions(feed),
        lambda existing, updates: get_latest_versions(existing.unionByName(updates)),
        delivery_id,
    )


def has_negative_counter() -> Column:
    return least(*COUNTERS) < 0


def quarantine_negative_counters(
    observations: DataFrame, valid_table: VersionedTable, quarantine: VersionedTable
) -> None:
    """Write observations with a negative counter to ``quarantine`` and the rest to ``valid_table``.

    Each quarantined row lists its negative counters in ``bad_columns``. ``reaches_fact`` is true if the row would
    survive video-day deduplication, in which case it would fail the quality gate.
    """
    observations = materialize(observations)
    valid_table.replace(observations.filter(~has_negative_counter()))
    invalid_rows = materialize(observations.filter(has_negative_counter()).distinct())
    affected_keys = materialize(invalid_rows.select(*SNAPSHOT_KEY).distinct())
    candidates = lookup_join(
        observations, affected_keys, *SNAPSHOT_KEY, how="left_semi"
    )
    deduplicated = deduplicate_video_days(candidates).select(
        "source_order", lit(True).alias("reaches_fact")
    )
    bad_columns = concat_ws(",", *(when(col(name) < 0, name) for name in COUNTERS))
    annotated = invalid_rows.withColumn("bad_columns", bad_columns).join(
        deduplicated, "source_order", "left"
    )
    quarantine.replace(annotated.fillna(False, ["reaches_fact"]))
