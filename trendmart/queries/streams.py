"""Queries that replay entire feeds through the streaming jobs in batches, stopping the stream after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from trendmart.functions.times import utc_date
from trendmart.jobs import collection
from trendmart.jobs.ingestion import write_personas, restore_landing_zone
from trendmart.operators.joins import lookup_join
from trendmart.operators.quality import union_all
from trendmart.plans.views import evaluate_view
from trendmart.queries import inputs
from trendmart.queries.period import get_period
from trendmart.sources.feeds import read_feed
from trendmart.sources.scratch import materialize, new_scratch_path
from trendmart.streaming.mentions import TopicMentions
from trendmart.streaming.records import (
    LandingMonitor,
    PersonaTopVideos,
    RecordStreamJob,
    TopicMetrics,
    VideoCatalog,
)
from trendmart.streaming.refresh import WarehouseRefresh
from trendmart.streaming.runner import split_into_batches, replay_feed
from trendmart.streaming.searches import SearchDetailJoin


def _run_record_stream(job: RecordStreamJob, data_dir: str) -> DataFrame:
    replay_feed(read_feed(job.spark, data_dir, "video_records"), "landed_at", job.run)
    return job.result()


def stream_video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video catalog, keeping each video's observation with the highest view count."""
    return _run_record_stream(
        VideoCatalog(
            spark, new_scratch_path(spark, "catalog"), get_period(spark).as_of
        ),
        data_dir,
    )


def stream_topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily topic totals, updating them whenever a new video snapshot supersedes an earlier one."""
    return _run_record_stream(
        TopicMetrics(spark, new_scratch_path(spark, "topics"), get_period(spark).as_of),
        data_dir,
    )


def stream_profile_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three videos per persona and day, including ties."""
    job = PersonaTopVideos(
        spark,
        new_scratch_path(spark, "picks"),
        get_period(spark).as_of,
        inputs.load_personas(spark, data_dir),
    )
    return _run_record_stream(job, data_dir)


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, invalid records and lateness per landing hour, excluding redelivered records."""
    return _run_record_stream(
        LandingMonitor(
            spark, new_scratch_path(spark, "monitor"), get_period(spark).as_of
        ),
        data_dir,
    )


def stream_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily news mentions of the tracked topics."""
    tracked_topics = read_feed(spark, data_dir, "tracked_topics")
    job = TopicMentions(
        spark,
        new_scratch_path(spark, "mentions"),
        get_period(spark).as_of,
        tracked_topics,
    )
    replay_feed(read_feed(spark, data_dir, "news_articles"), "landed_at", job.run)
    return job.result()


def stream_search_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to the detail records fetched by the same run within one hour."""
    job = SearchDetailJoin(spark, new_scratch_path(spark, "search_details"))
    input_dirs = [
        new_scratch_path(spark, "responses"),
        new_scratch_path(spark, "details"),
    ]
    response_batches = split_into_batches(
        read_feed(spark, data_dir, "search_responses"), "run_at", 3
    )
    detail_batches = split_into_batches(
        read_feed(spark, data_dir, "video_details"), "fetched_at", 3
    )
    for batch_pair in zip(response_batches, detail_batches):
        for batch, input_dir in zip(batch_pair, input_dirs):
            batch.write.mode("append").parquet(input_dir)
        job.run(*input_dirs)
    return job.result()


def refresh_on_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files in two batches and return the topic trends from the final refresh."""
    landing_dir = new_scratch_path(spark, "landing")
    job = WarehouseRefresh(spark, landing_dir, new_scratch_path(spark, "refresh"))
    for batch in split_into_batches(
        read_feed(spark, data_dir, "landed_files"), "landed_at", 2
    ):
        restore_landing_zone(
            batch, landing_dir, read_feed(spark, data_dir, "user_profiles")
        )
        validation = job.run(get_period(spark).as_of)
    return evaluate_view(spark, "vw_topic_trends", validation.tables)


def collect_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from responses to warehouse twice: for each day's first runs, then for the reruns.

    Returns the topic trends after each round, with a flag indicating whether the tables were published.
    """
    job = WarehouseRefresh(
        spark, new_scratch_path(spark, "landing"), new_scratch_path(spark, "collection")
    )
    write_personas(read_feed(spark, data_dir, "user_profiles"), job.landing)
    feeds = (
        read_feed(spark, data_dir, feed)
        for feed in ("search_responses", "news_responses")
    )
    details = read_feed(spark, data_dir, "video_details")
    results = []
    for round_no, (searches, news) in enumerate(
        zip(*map(_split_first_runs_and_reruns, feeds)), start=1
    ):
        validation = collection.collect_and_refresh(
            searches, details, news, job, get_period(spark).as_of
        )
        trends = evaluate_view(spark, "vw_topic_trends", validation.tables)
        results.append(
            trends.select(
                lit(round_no).alias("round_no"),
                "*",
                lit(validation.passed).alias("published"),
            )
        )
    return union_all(results)


def _split_first_runs_and_reruns(responses: DataFrame) -> list[DataFrame]:
    by_collector_day = responses.groupBy(
        "collector_id", utc_date("run_at").alias("run_date")
    )
    first_runs = materialize(by_collector_day.agg(F.min("run_at").alias("run_at")))
    return [
        lookup_join(responses, first_runs, "collector_id", "run_at", how=how)
        for how in ("left_semi", "left_anti")
    ]
