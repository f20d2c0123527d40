"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trendmart.jobs import landing, load
from trendmart.jobs.archive import ZONES, archive_zones
from trendmart.jobs.collection import collect_and_refresh
from trendmart.jobs.compaction import CompactedZone
from trendmart.jobs.daily import Locations, run_daily
from trendmart.jobs.gate import GateFailed
from trendmart.jobs.ingestion import raw_sources, read_landing_zone
from trendmart.jobs.transform import build_processed_zone
from trendmart.operators.profiles import build_profile_dimension
from trendmart.operators.quality import control_totals
from trendmart.plans.catalog import use_warehouse, register_warehouse
from trendmart.plans.dashboard import build_dashboard_cards, get_served_reports
from trendmart.plans.reports import REPORT_SORT_KEYS
from trendmart.queries.catalog import all_queries
from trendmart.queries.period import AS_OF_SETTING, utc_instant
from trendmart.session import build_session, temporary_settings
from trendmart.sources.database import Database
from trendmart.sources.feeds import read_feed
from trendmart.sources.files import list_files
from trendmart.sources.versions import VersionedTable, VersionLog
from trendmart.sources.zones import MissingInput, ProcessedZone, Warehouse
from trendmart.streaming.mentions import TopicMentions
from trendmart.streaming.records import (
    LandingMonitor,
    PersonaTopVideos,
    TopicMetrics,
    VideoCatalog,
)
from trendmart.streaming.refresh import WarehouseRefresh
from trendmart.streaming.searches import SearchDetailJoin

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | str]

_RECORD_JOBS = {
    "catalog": VideoCatalog,
    "topic-metrics": TopicMetrics,
    "monitor": LandingMonitor,
}

# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "--data": {"help": "folder of the Parquet feeds"},
    "--landing": {"help": "landing zone, which holds raw/ and input/"},
    "--compacted": {"help": "zone of compacted JSON Lines"},
    "--processed": {"help": "processed zone of CSV tables"},
    "--warehouse": {"help": "warehouse of Parquet tables"},
    "--archive": {"help": "archive storage"},
    "--reports": {"help": "folder for the gate's reports"},
    "--quarantine": {"help": "folder for what is set apart"},
    "--output": {"help": "folder that the job keeps all its outputs and state in"},
    "--inbox": {"help": "folder in which the feed's Parquet files arrive"},
    "--detail-inbox": {"help": "folder in which the detail records arrive"},
    "--zone": {"choices": ZONES, "default": "all"},
    "--prefix": {"default": "daily/", "help": "start of the archived objects' keys"},
    "--retry-seconds": {
        "type": float,
        "default": 300,
        "help": "wait before a failed stage is tried again",
    },
    "--database": {
        "help": "name of the warehouse in Spark's catalog; it is remembered"
    },
    "--max-lateness": {
        "help": "how late a delivery can be, such as '10 days'; older state is dropped"
    },
    "--url": {"help": "JDBC URL"},
    "--option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "further JDBC option",
    },
    "report": {"choices": list(REPORT_SORT_KEYS)},
    "statement": {"help": "Spark SQL over the eight tables and four views"},
    "query": {
        "choices": list(all_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "job": {"choices": list(_RECORD_JOBS)},
    "root": {"help": "a zone or stored table"},
}
_COMMANDS: dict[str, tuple[Handler, Sequence[str], Sequence[str]]] = {}


def _register_command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, required, optional)
        return handler

    return register


@_register_command(
    "daily",
    "--landing",
    "--output",
    optional=["--prefix", "--retry-seconds", "--database"],
)
def _run_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive, build, check and publish the warehouse."""
    locations = Locations.below(args.output, args.landing)
    warehouse = run_daily(
        spark, locations, args.as_of, args.prefix, args.retry_seconds, args.database
    )
    return control_totals(warehouse.tables())


@_register_command("refresh", "--landing", "--output", optional=["--database"])
def _run_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new and replaced files and refresh the warehouse."""
    gate_result = WarehouseRefresh(spark, args.landing, args.output, args.database).run(
        args.as_of
    )
    gate_result.require_pass()
    return control_totals(gate_result.tables)


@_register_command(
    "collect", "--data", "--landing", "--output", optional=["--prefix", "--database"]
)
def _run_collect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land the API responses, archive them and refresh the warehouse."""
    feeds = (
        read_feed(spark, args.data, feed)
        for feed in ("search_responses", "video_details", "news_responses")
    )
    refresh = WarehouseRefresh(spark, args.landing, args.output, args.database)
    gate_result = collect_and_refresh(*feeds, refresh, args.as_of, args.prefix)
    gate_result.require_pass()
    return control_totals(gate_result.tables)


@_register_command("land-videos", "--data", "--landing")
def _run_land_videos(spark: SparkSession, args: Arguments) -> str:
    """Land search responses with their details as JSON documents."""
    responses = read_feed(spark, args.data, "search_responses")
    details = read_feed(spark, args.data, "video_details")
    return f"Landed {landing.land_video_searches(responses, details, args.landing)} documents"


@_register_command("land-news", "--data", "--landing", "--quarantine")
def _run_land_news(spark: SparkSession, args: Arguments) -> str:
    """Land accepted news responses as JSON documents."""
    responses = read_feed(spark, args.data, "news_responses")
    quarantine_table = VersionedTable(spark, args.quarantine)
    return f"Landed {landing.land_news_responses(responses, args.landing, quarantine_table)} documents"


@_register_command(
    "archive", "--archive", optional=["--zone", "--prefix", "--landing", "--processed"]
)
def _run_archive(spark: SparkSession, args: Arguments) -> str:
    """Copy the raw zone, the processed zone or both to the archive."""
    return f"Stored {archive_zones(spark, args.zone, args.archive, args.prefix, args.landing, args.processed)} files"


@_register_command("compact", "--landing", "--compacted")
def _run_compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite the landed documents as JSON Lines."""
    zone = CompactedZone(spark, args.compacted)
    zone.compact(read_landing_zone(spark, args.landing))
    return zone.contents(args.as_of)


@_register_command(
    "build", "--landing", "--processed", "--quarantine", optional=["--compacted"]
)
def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the eight CSV tables from the landed files."""
    build_processed_zone(
        spark, args.landing, args.processed, args.quarantine, args.as_of, args.compacted
    )
    return control_totals(ProcessedZone(spark, args.processed).tables())


@_register_command("validate", "--processed", "--reports", optional=["--landing"])
def _run_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the quality gate on the CSV tables."""
    sources = raw_sources(list_files(spark, args.landing)) if args.landing else None
    gate_result = load.check_processed_zone(
        ProcessedZone(spark, args.processed), args.reports, sources
    )
    gate_result.require_pass()
    return gate_result.report


@_register_command(
    "load", "--processed", "--warehouse", "--reports", optional=["--database"]
)
def _run_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the CSV tables and load them into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    load.load_warehouse(ProcessedZone(spark, args.processed), warehouse, args.reports)
    return control_totals(warehouse.tables())


@_register_command(
    "load-database", "--processed", "--url", "--reports", optional=["--option"]
)
def _run_load_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the CSV tables and load them into a SQL database, with constraints and views."""
    database = Database(
        args.url, dict(option.split("=", 1) for option in args.option or ())
    )
    return load.load_database(
        ProcessedZone(spark, args.processed), database, args.reports
    )


@_register_command("share", "--warehouse", "--database")
def _run_share(spark: SparkSession, args: Arguments) -> str:
    """Register the published tables and views in another catalog or under another database name."""
    register_warehouse(Warehouse(spark, args.warehouse, args.database))
    return f"The database {args.database} now shows the served build"


@_register_command("report", "report", "--warehouse")
def _run_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a report from the warehouse."""
    return get_served_reports(Warehouse(spark, args.warehouse), args.as_of.date())[
        args.report
    ]


@_register_command("dashboard", "--warehouse")
def _run_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show all seven reports from one build of the warehouse, as one table."""
    return build_dashboard_cards(Warehouse(spark, args.warehouse), args.as_of.date())


@_register_command("sql", "statement", "--warehouse")
def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL on the warehouse."""
    previous_database = spark.catalog.currentDatabase()
    use_warehouse(Warehouse(spark, args.warehouse))
    try:
        return spark.sql(args.statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


@_register_command("stream-records", "job", "--inbox", "--output")
def _run_stream_records(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the video catalog, the topic totals or the landing monitor with new records."""
    job = _RECORD_JOBS[args.job](spark, args.output, args.as_of)
    job.run(args.inbox)
    return job.result()


@_register_command("stream-picks", "--inbox", "--output", "--data")
def _run_stream_picks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update each persona's daily top videos with new records."""
    job = PersonaTopVideos(
        spark,
        args.output,
        args.as_of,
        build_profile_dimension(read_feed(spark, args.data, "user_profiles")),
    )
    job.run(args.inbox)
    return job.result()


@_register_command("stream-mentions", "--inbox", "--output", "--data")
def _run_stream_mentions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the tracked topics' mention counts with new articles."""
    job = TopicMentions(
        spark, args.output, args.as_of, read_feed(spark, args.data, "tracked_topics")
    )
    job.run(args.inbox)
    return job.result()


@_register_command(
    "stream-searches",
    "--inbox",
    "--detail-inbox",
    "--output",
    optional=["--max-lateness"],
)
def _run_stream_searches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join new search responses with their detail records."""
    job = SearchDetailJoin(spark, args.output, args.max_lateness)
    job.run(args.inbox, args.detail_inbox)
    return job.result()


@_register_command("query", "query", "--data")
def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on the feeds."""
    with temporary_settings(spark, {AS_OF_SETTING: args.as_of.isoformat()}):
        return all_queries()[args.query](spark, args.data)


@_register_command("unused", "root")
def _list_unused_folders(spark: SparkSession, args: Arguments) -> str:
    """List the folders that the current version no longer needs."""
    return "\n".join(VersionLog(spark, args.root).unused_folders())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trendmart", description="A daily warehouse of video, news and audience data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in (*required, *optional):
            required_kwargs = (
                {"required": argument in required} if argument.startswith("--") else {}
            )
            subparser.add_argument(argument, **_ARGUMENTS[argument], **required_kwargs)
        subparser.add_argument(
            "--as-of",
            type=utc_instant,
            default=datetime.now(timezone.utc),
            help="default: now",
        )
        subparser.add_argument(
            "--save",
            help="new folder for the whole result as Parquet, which is then not shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if input is missing or the quality gate fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendmart").setLevel(logging.INFO)
    try:
        result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (GateFailed, MissingInput) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(100, truncate=60)
    return 0
