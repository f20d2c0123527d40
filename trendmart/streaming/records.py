"""Streaming jobs that incrementally maintain tables from video records."""

from abc import ABC, abstractmethod
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit

from trendmart.functions.times import utc_date, utc_hour, week_start
from trendmart.jobs.maintenance import get_date_partitioned_table, merge_video_days
from trendmart.operators.observations import (
    most_viewed_struct,
    clean_observations,
    flatten_records,
    has_video_id,
    records_to_observations,
    with_video_attributes,
)
from trendmart.operators.recommendations import select_candidates, rank_for_personas
from trendmart.operators.topics import aggregate_topic_totals
from trendmart.sources.feeds import stream_feed
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable
from trendmart.streaming.runner import run_available_batches

_CATALOG_VALUE_COLUMNS = (
    "source_order",
    "video_title",
    "channel_id",
    "topic_name",
    "published_at",
    "duration_seconds",
    "view_count",
)


class RecordStreamJob(ABC):
    """Base class for video record streaming jobs. The checkpoint and tables are stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: datetime):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def run(self, input_dir: str) -> None:
        """Ingest the unprocessed record files in ``input_dir``."""
        run_available_batches(
            stream_feed(self.spark, input_dir, "video_records"),
            self.root,
            lambda records, _: self.apply(records),
        )

    @abstractmethod
    def apply(self, records: DataFrame) -> None:
        """Process one micro-batch of raw records. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


class VideoCatalog(RecordStreamJob):
    """Maintains each video's most-viewed observation and its first-seen and last-seen dates.

    The table is partitioned by first-seen week. Most videos are only observed for a few days, so a batch
    typically rewrites only the recent partitions.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime):
        super().__init__(spark, root, as_of)
        self._table = VersionedTable(spark, f"{root}/catalog", ["first_week"])

    def apply(self, records: DataFrame) -> None:
        self.upsert(records_to_observations(records, self.as_of))

    def upsert(self, observations: DataFrame) -> date:
        """Upsert observations into the catalog and return a lower bound on their videos' first-seen dates."""
        with_seen_dates = observations.withColumns(
            {"first_seen": col("date_key"), "last_seen": col("date_key")}
        )
        updates = materialize(self._entries(with_seen_dates))
        existing = self._table.read(like=updates).join(updates, "video_id", "left_semi")
        weeks = self._table.partitions_of(existing.unionByName(updates))
        self._table.replace(
            self._entries(self._table.read(weeks, like=updates).unionByName(updates)),
            weeks,
        )
        return min(weeks, default=date.max)

    def result(self) -> DataFrame:
        return (
            self._table.read()
            .drop("first_week")
            .withColumnRenamed("source_order", "record_id")
        )

    @staticmethod
    def _entries(observations: DataFrame) -> DataFrame:
        merged = observations.groupBy("video_id").agg(
            most_viewed_struct(_CATALOG_VALUE_COLUMNS).alias("best"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        first_week = week_start("first_seen").alias("first_week")
        return merged.select(
            "video_id", "best.*", "first_seen", "last_seen", first_week
        )


class TopicMetrics(RecordStreamJob):
    """Maintains daily totals per topic.

    A superseding snapshot may reassign a video to another topic, so the totals for every date in a batch are
    recomputed from the stored video-days. This also removes topics that no longer have any videos.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime):
        super().__init__(spark, root, as_of)
        self._video_days = get_date_partitioned_table(spark, f"{root}/video_days")
        self._totals = get_date_partitioned_table(spark, f"{root}/topic_totals")

    def apply(self, records: DataFrame) -> None:
        dates = merge_video_days(
            self._video_days, records_to_observations(records, self.as_of)
        )
        self._totals.replace(
            aggregate_topic_totals(self._video_days.read(dates)), dates
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class PersonaTopVideos(RecordStreamJob):
    """Maintains the daily top-ranked videos per persona, including ties. ``personas`` is the profile dimension.

    A record can lower a score or retroactively change its video's scoring topic and duration, so a video that
    had dropped out may re-enter the ranking. All dates on which a batch's videos were observed are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime,
        personas: DataFrame,
        top: int = 3,
    ):
        super().__init__(spark, root, as_of)
        self._personas = personas
        self._top = top
        self._catalog = VideoCatalog(spark, root, as_of)
        self._video_days = get_date_partitioned_table(spark, f"{root}/video_days")
        self._picks = get_date_partitioned_table(spark, f"{root}/picks")

    def apply(self, records: DataFrame) -> None:
        observations = materialize(records_to_observations(records, self.as_of))
        merge_video_days(self._video_days, observations)
        earliest_date = self._catalog.upsert(observations)

        history = self._video_days.read().filter(
            col("date_key") >= earliest_date.isoformat()
        )
        affected = history.join(
            observations.select("video_id").distinct(), "video_id", "left_semi"
        )
        dates = self._picks.partitions_of(affected)
        videos = select_candidates(
            with_video_attributes(self._video_days.read(dates), self._catalog.result()),
            "video_id",
        )
        ranked = rank_for_personas(videos, self._personas, self._top)
        top_videos = ranked.select(
            "date_key",
            "profile_key",
            "video_id",
            "recommendation_score",
            "recommendation_rank",
        )
        self._picks.replace(top_videos, dates)

    def result(self) -> DataFrame:
        return self._picks.read()


class LandingMonitor(RecordStreamJob):
    """Tracks record volume, missing video IDs and late arrivals per landing hour.

    A redelivered record is an exact duplicate, including its landing time. Deduplication therefore only needs
    the stored IDs in that landing date's partition, no matter how late the duplicate arrives.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime):
        super().__init__(spark, root, as_of)
        self._arrivals = VersionedTable(spark, f"{root}/arrivals", ["landing_date"])
        self._hours = VersionedTable(spark, f"{root}/hours", ["landing_date"])

    def apply(self, records: DataFrame) -> None:
        landing_date = utc_date("landed_at")
        arrivals = clean_observations(
            flatten_records(records, ["record_id", "landed_at"]), self.as_of
        ).select(
            "record_id",
            landing_date.alias("landing_date"),
            utc_hour("landed_at").alias("window_start"),
            has_video_id().alias("has_id"),
            greatest(datediff(landing_date, "date_key"), lit(0)).alias("delay"),
        )
        dates = self._arrivals.add_new(arrivals, "record_id")
        by_hour = self._arrivals.read(dates).groupBy("landing_date", "window_start")
        hourly_metrics = by_hour.agg(
            count("*").alias("record_count"),
            count_if(~col("has_id")).alias("missing_id_count"),
            count_if(col("delay") > 0).alias("late_count"),
            F.max("delay").alias("max_delay_days"),
        )
        self._hours.replace(hourly_metrics, dates)

    def result(self) -> DataFrame:
        return self._hours.read().drop("landing_date")
