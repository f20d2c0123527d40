"""Queries that run the landing, build, archive and load jobs and return a summary of each job's output."""

import logging
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from trendmart import schemas
from trendmart.jobs import archive, landing, load
from trendmart.jobs.daily import Locations, run_daily
from trendmart.jobs.gate import GateFailed
from trendmart.jobs.ingestion import ingest, restore_landing_zone
from trendmart.jobs.transform import build_processed_zone, build_tables
from trendmart.operators.joins import lookup_join
from trendmart.operators.quality import control_totals, union_all
from trendmart.plans.catalog import register_warehouse
from trendmart.plans.dashboard import CARD_SCHEMA, build_dashboard_cards
from trendmart.queries.period import get_period
from trendmart.sources.database import Database
from trendmart.sources.feeds import read_feed, read_packed_files
from trendmart.sources.scratch import materialize, new_scratch_path
from trendmart.sources.versions import VersionedTable
from trendmart.sources.zones import ProcessedZone, Warehouse

log = logging.getLogger(__name__)

ARCHIVE_PREFIX = "daily/"

# Spark config key for the JDBC URL of the SQL database.
JDBC_URL_SETTING = "spark.trendmart.jdbc.url"

# The (rank expression, measure column) pair summed in each view's daily totals.
_VIEW_METRIC_COLUMNS = {
    "vw_topic_trends": ("daily_topic_rank", "trend_score"),
    "vw_top_videos": ("daily_view_rank", "engagement_count"),
    "vw_profile_recommendations": ("recommendation_rank", "recommendation_score"),
    "vw_daily_load_summary": ("0", "total_views"),
}
_VIEW_TOTALS_SCHEMA = """
    view_name string, date_key date, row_count bigint, rank_total bigint, measure_total decimal(38,4),
    topic_count bigint, channel_count bigint
"""
_CONSTRAINT_SCHEMA = "table_name string, constraint_type string, column_names string, referenced_table string"


def land_video_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one video document per collector, day and topic, then read the documents back from the landing zone."""
    root = new_scratch_path(spark, "landing")
    responses = read_feed(spark, data_dir, "search_responses")
    details = read_feed(spark, data_dir, "video_details")
    landing.land_video_searches(responses, details, root)
    return landing.read_landed_searches(spark, root)


def land_news_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one news document per collector and day, then summarize the documents and the rejected responses."""
    root = new_scratch_path(spark, "landing")
    rejected_table = VersionedTable(spark, new_scratch_path(spark, "refusals"))
    landing.land_news_responses(
        read_feed(spark, data_dir, "news_responses"), root, rejected_table
    )
    return landing.summarize_landed_news(spark, root, rejected_table)


def _prepare_landing_zone(spark: SparkSession, data_dir: str) -> str:
    root = new_scratch_path(spark, "landing")
    restore_landing_zone(
        read_packed_files(spark, data_dir),
        root,
        read_feed(spark, data_dir, "user_profiles"),
    )
    return root


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return per-table control totals for the published warehouse or the rejected build."""
    locations = Locations.below(
        new_scratch_path(spark, "output"), _prepare_landing_zone(spark, data_dir)
    )
    try:
        tables, published = (
            run_daily(
                spark, locations, get_period(spark).as_of, ARCHIVE_PREFIX
            ).tables(),
            True,
        )
    except GateFailed as error:
        log.warning("%s", error)
        tables, published = error.verdict.tables, False
    return control_totals(tables).withColumn("published", lit(published))


def archive_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw zone and return the archived objects with their sizes and checksums."""
    root = new_scratch_path(spark, "landing")
    restore_landing_zone(read_packed_files(spark, data_dir), root)
    return archive.archive_raw(
        spark, root, new_scratch_path(spark, "archive"), ARCHIVE_PREFIX
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight CSV tables from the landed files and return daily video facts joined to dimensions and scores."""
    zone = ProcessedZone(spark, new_scratch_path(spark, "processed"))
    quarantine_path = new_scratch_path(spark, "quarantine")
    build_processed_zone(
        spark,
        _prepare_landing_zone(spark, data_dir),
        zone.root,
        quarantine_path,
        get_period(spark).as_of,
    )
    videos = zone.table_with_text(schemas.DIM_VIDEO, "published_at").select(
        "video_key",
        "video_id",
        "video_title",
        col("published_at").alias("published_at_text"),
    )
    trends = zone.table(schemas.FACT_TOPIC).select(
        "date_key", "topic_key", "trend_score"
    )
    grouped_scores = zone.table(schemas.FACT_RECOMMENDATIONS).groupBy(
        "date_key", "video_key"
    )
    facts = zone.table(schemas.FACT_VIDEO)
    enriched = lookup_join(
        facts,
        materialize(trends.join(zone.table(schemas.DIM_TOPIC), "topic_key")),
        "date_key",
        "topic_key",
    )
    enriched = lookup_join(
        enriched, zone.table(schemas.DIM_CHANNEL), "channel_key", keys_of=facts
    )
    lookup_columns = [
        *videos.columns[1:],
        "channel_name",
        "topic_name",
        "trend_score",
        "best_score",
    ]
    return (
        enriched.join(
            grouped_scores.agg(F.max("recommendation_score").alias("best_score")),
            ["date_key", "video_key"],
            "left",
        )
        .join(videos, "video_key")
        .select(*schemas.FACT_VIDEO.columns, *lookup_columns)
    )


def _build_tables(spark: SparkSession, data_dir: str) -> schemas.Tables:
    """Build the eight tables and two raw sources directly from the packed files feed, without unpacking it to disk."""
    ingested = ingest(
        read_packed_files(spark, data_dir),
        get_period(spark).as_of,
        new_scratch_path(spark, "quarantine"),
    )
    return (
        build_tables(ingested, read_feed(spark, data_dir, "user_profiles"))
        | ingested.raw_sources
    )


def _prepare_processed_zone(spark: SparkSession, data_dir: str) -> ProcessedZone:
    zone = ProcessedZone(spark, new_scratch_path(spark, "processed"))
    zone.publish(_build_tables(spark, data_dir), get_period(spark).as_of.isoformat())
    return zone


def archive_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the eight CSV tables and summarize each one as read back from the archive."""
    archive_root = new_scratch_path(spark, "archive")
    archive.archive_processed(
        spark,
        _prepare_processed_zone(spark, data_dir).root,
        archive_root,
        ARCHIVE_PREFIX,
    )
    return archive.summarize_archived_tables(spark, archive_root, ARCHIVE_PREFIX)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV tables into the warehouse and return each slice's row count and key range (empty if validation fails)."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    try:
        load.load_warehouse(
            _prepare_processed_zone(spark, data_dir),
            warehouse,
            new_scratch_path(spark, "reports"),
        )
    except GateFailed as error:
        log.warning("%s", error)
        return load.warehouse_slices(error.verdict.tables).limit(0)
    return load.warehouse_slices(warehouse.tables())


def _load_and_query_database(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    read: Callable[[Database, DataFrame], DataFrame],
    loads: int = 1,
) -> DataFrame:
    """Load the database and return ``read(database, totals)``, or an empty DataFrame with ``schema`` if validation fails.

    Connects to ``spark.trendmart.jdbc.url`` if it is set, and uses an embedded database otherwise.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    zone = _prepare_processed_zone(spark, data_dir)
    with nullcontext(Database(url)) if url else Database.embedded(spark) as database:
        try:
            for _ in range(loads):
                totals = load.load_database(
                    zone, database, new_scratch_path(spark, "reports")
                )
        except GateFailed as error:
            log.warning("%s", error)
            return spark.createDataFrame([], schema)
        return materialize(read(database, totals))


def load_sql_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV tables into a SQL database and return its per-table control totals (empty if validation fails)."""
    return _load_and_query_database(
        spark, data_dir, load.DATABASE_TOTALS, lambda _, totals: totals
    )


def sql_database_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a SQL database twice and return its enforced constraints with table row counts (empty if validation fails)."""

    def read_constraints(database: Database, totals: DataFrame) -> DataFrame:
        constraints = spark.createDataFrame(
            database.constraints(spark), _CONSTRAINT_SCHEMA
        )
        return constraints.join(totals.select("table_name", "row_count"), "table_name")

    return _load_and_query_database(
        spark,
        data_dir,
        f"{_CONSTRAINT_SCHEMA}, row_count bigint",
        read_constraints,
        loads=2,
    )


def sql_database_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a SQL database and return the daily totals of its four views (empty if validation fails)."""

    def read_view_totals(database: Database, _: DataFrame) -> DataFrame:
        distinct_columns = {
            "topic_count": "topic_name",
            "channel_count": "channel_name",
        }
        return union_all(
            _aggregate_daily_totals(
                view, database.read_by_date(spark, view), distinct_columns
            )
            for view in _VIEW_METRIC_COLUMNS
        )

    return _load_and_query_database(
        spark, data_dir, _VIEW_TOTALS_SCHEMA, read_view_totals
    )


def create_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four SQL views over the warehouse tables and return their daily totals, queried through the catalog."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.publish(
        _build_tables(spark, data_dir), get_period(spark).as_of.isoformat()
    )
    register_warehouse(warehouse)
    return union_all(
        _aggregate_daily_totals(view, spark.table(f"{warehouse.database}.{view}"), {})
        for view in _VIEW_METRIC_COLUMNS
    )


def _aggregate_daily_totals(
    view: str, rows: DataFrame, distinct_columns: dict[str, str]
) -> DataFrame:
    """Aggregate a view by date into a row count, rank and measure sums, and distinct counts.

    ``distinct_columns`` maps each output alias to the column to count. The count is null if the view lacks that column.
    """
    rank_expr, measure_column = _VIEW_METRIC_COLUMNS[view]
    return rows.groupBy(lit(view).alias("view_name"), "date_key").agg(
        count("*").alias("row_count"),
        F.sum(expr(rank_expr)).alias("rank_total"),
        F.sum(col(measure_column).cast("decimal(28,4)")).alias("measure_total"),
        *(
            (
                count_distinct(column)
                if column in rows.columns
                else lit(None).cast("bigint")
            ).alias(name)
            for name, column in distinct_columns.items()
        ),
    )


def served_dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and build the seven dashboard reports from its views (empty if validation fails)."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    reports_path = new_scratch_path(spark, "reports")
    validation = load.publish_if_valid(
        _build_tables(spark, data_dir),
        warehouse,
        reports_path,
        get_period(spark).as_of.isoformat(),
    )
    return (
        build_dashboard_cards(warehouse, get_period(spark).today)
        if validation.passed
        else spark.createDataFrame([], CARD_SCHEMA)
    )
