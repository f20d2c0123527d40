"""Table maintenance queries: upserts, backfills, validated publishing and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from trendmart.analytics.channels import build_name_history
from trendmart.jobs import maintenance
from trendmart.jobs.compaction import CompactedZone
from trendmart.jobs.load import publish_if_valid
from trendmart.jobs.stable_keys import StableKeys
from trendmart.operators.quality import union_all
from trendmart.plans.star import StarSchema
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.schemas import FACT_VIDEO
from trendmart.sources.feeds import read_feed, read_packed_files
from trendmart.sources.scratch import materialize, new_scratch_path
from trendmart.sources.versions import VersionedTable
from trendmart.sources.zones import Warehouse
from trendmart.streaming.runner import split_into_batches


def upsert_video_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record feed into a video-day table, one landing week at a time, and return the table."""
    table = maintenance.get_date_partitioned_table(
        spark, new_scratch_path(spark, "video_days")
    )
    maintenance.upsert_by_week(
        table, inputs.observations(spark, data_dir, ["landed_at"])
    )
    return table.read().withColumnRenamed("source_order", "record_id")


def stable_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to channels, topics and videos by landing week, and return the stored key tables."""
    key_store = StableKeys(spark, new_scratch_path(spark, "keys"))
    key_store.add_by_week(inputs.observations(spark, data_dir, ["landed_at"]))
    return key_store.keys()


def merge_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the audience feed into a table of current profiles in two batches, and return the table."""
    profile_table, quarantine_table = (
        VersionedTable(spark, new_scratch_path(spark, name))
        for name in ("profiles", "quarantine")
    )
    for batch_index, batch in enumerate(
        split_into_batches(
            read_feed(spark, data_dir, "audience_profiles"), "line_no", 2
        )
    ):
        maintenance.merge_profile_delivery(
            profile_table, quarantine_table, batch, f"delivery-{batch_index}"
        )
    return profile_table.read()


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store channel name history as validity ranges (SCD Type 2), and return it."""
    history_table = VersionedTable(spark, new_scratch_path(spark, "channel_names"))
    history_table.replace(build_name_history(inputs.observations(spark, data_dir)))
    return history_table.read()


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store on-time video-days, backfill dates with late-arriving records, and compare each date before and after."""
    table = maintenance.get_date_partitioned_table(
        spark, new_scratch_path(spark, "video_days")
    )
    on_time_records, late_records = maintenance.split_by_lateness(
        inputs.observations(spark, data_dir, ["landed_at"])
    )
    maintenance.merge_video_days(table, on_time_records)
    return maintenance.backfill(table, late_records)


def guarded_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish a build without negative counters, then a full build, and report what is served after each."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    reports_dir = new_scratch_path(spark, "reports")
    observations = materialize(inputs.observations(spark, data_dir))
    articles = inputs.articles(spark, data_dir)
    profiles = read_feed(spark, data_dir, "user_profiles")

    def try_publish(build_name: str, build_observations: DataFrame) -> DataFrame:
        tables = StarSchema(
            build_observations, articles, profiles
        ).tables() | inputs.raw_sources(spark, data_dir)
        validation = publish_if_valid(tables, warehouse, reports_dir, build_name)
        served_build = warehouse.served()
        facts = (
            warehouse.table(FACT_VIDEO)
            if served_build
            else tables[FACT_VIDEO.name].limit(0)
        )
        return facts.agg(
            lit(build_name).alias("build_name"),
            lit(validation.violations).cast("bigint").alias("violations"),
            lit(validation.passed).alias("accepted"),
            lit(served_build and served_build.name)
            .cast("string")
            .alias("served_build"),
            F.sum(lit(1)).alias("served_video_days"),
            F.sum("view_count").alias("served_views"),
        )

    builds = {
        "screened": observations.filter(~maintenance.has_negative_counter()),
        "full": observations,
    }
    return union_all(
        [
            try_publish(build_name, build_observations)
            for build_name, build_observations in builds.items()
        ]
    )


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into JSON Lines, and count the documents and records read back from the output."""
    zone = CompactedZone(spark, new_scratch_path(spark, "compacted"))
    zone.compact(read_packed_files(spark, data_dir))
    return zone.contents(get_period(spark).as_of)
