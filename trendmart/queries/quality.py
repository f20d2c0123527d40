"""Data quality checks for the star schema and the feeds."""

from dataclasses import replace
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendmart.analytics import collectors, feed_health
from trendmart.jobs import maintenance
from trendmart.jobs.load import check_processed_zone
from trendmart.operators.documents import (
    extract_records,
    is_video_file,
    select_observations,
    allow_duplicate_json_keys,
)
from trendmart.operators.observations import COUNTERS
from trendmart.operators.profiles import clean_profiles
from trendmart.operators.quality import (
    constraint_rules,
    evaluate,
    integrity_rules,
    source_rules,
)
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.schemas import DIM_USER_PROFILE, STAR_TABLES
from trendmart.sources.feeds import read_feed, read_packed_files
from trendmart.sources.scratch import materialize, new_scratch_path
from trendmart.sources.versions import VersionedTable
from trendmart.sources.zones import ProcessedZone


def validate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report for the eight CSV tables: presence, uniqueness, non-negative metrics and foreign keys."""
    zone = ProcessedZone(spark, new_scratch_path(spark, "processed"))
    zone.publish(
        inputs.load_star_schema(spark, data_dir).tables(),
        get_period(spark).as_of.isoformat(),
    )
    sources = inputs.raw_sources(spark, data_dir)
    rules = source_rules() + integrity_rules()
    return check_processed_zone(
        zone, new_scratch_path(spark, "reports"), sources, rules
    ).report


def check_declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared constraints on the eight tables and on the audience feed, treated as a profile dimension."""
    audience_spec = replace(DIM_USER_PROFILE, name="dim_audience_profile")
    # None of these rules requires contiguous keys, so the line number serves as the surrogate key.
    viewers = clean_profiles(
        read_feed(spark, data_dir, "audience_profiles")
    ).withColumnRenamed("line_no", audience_spec.key)
    tables = inputs.load_star_schema(spark, data_dir).tables() | {
        audience_spec.name: viewers
    }
    return evaluate(tables, constraint_rules([*STAR_TABLES, audience_spec]))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the raw feeds."""
    articles = read_feed(spark, data_dir, "news_articles")
    audience_profiles = read_feed(spark, data_dir, "audience_profiles")
    return feed_health.find_duplicate_keys(
        inputs.observations(spark, data_dir), articles, audience_profiles
    )


def quarantine_negative_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a negative counter, flagging those that would reach the daily fact table."""
    valid_table, quarantine_table = (
        VersionedTable(spark, new_scratch_path(spark, name))
        for name in ("kept", "quarantine")
    )
    maintenance.quarantine_negative_counters(
        inputs.observations(spark, data_dir), valid_table, quarantine_table
    )
    record_id = col("source_order").alias("record_id")
    return quarantine_table.read().select(
        record_id, "date_key", "video_id", *COUNTERS, "bad_columns", "reaches_fact"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the daily facts that would be missing from dimensions built at the start of this week."""
    built_at = datetime.combine(get_period(spark).this_monday, time(), timezone.utc)
    return feed_health.find_orphan_keys(
        inputs.observations(spark, data_dir, ["landed_at"]), built_at
    )


def topic_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked topic's filename slug and the number of topics that share it."""
    return feed_health.find_slug_collisions(
        read_feed(spark, data_dir, "tracked_topics")
    )


def defaulted_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values replaced with defaults during cleaning, by landing date and field."""
    return feed_health.count_defaulted_fields(
        read_feed(spark, data_dir, "video_records")
    )


def missing_topic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a tracked topic has no observations."""
    tracked_topics = read_feed(spark, data_dir, "tracked_topics")
    period = get_period(spark)
    return feed_health.find_coverage_gaps(
        tracked_topics,
        inputs.observations(spark, data_dir),
        period.first_day,
        period.today,
    )


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each video collector's skipped days, reruns and hits without a detail record."""
    responses = read_feed(spark, data_dir, "search_responses")
    details = read_feed(spark, data_dir, "video_details")
    return collectors.collector_health(responses, details)


def declared_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video documents whose declared item count differs from the actual count, by landing date."""
    with allow_duplicate_json_keys(spark):
        return materialize(
            collectors.audit_item_counts(read_packed_files(spark, data_dir))
        )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile videos and view counts between the record feed and the landed files, by date."""
    with allow_duplicate_json_keys(spark):
        records = extract_records(
            read_packed_files(spark, data_dir).filter(is_video_file()),
            get_period(spark).as_of,
        )
        return materialize(
            collectors.reconcile_video_days(
                inputs.observations(spark, data_dir), select_observations(records)
            )
        )
