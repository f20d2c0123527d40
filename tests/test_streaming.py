"""Tests for the streaming jobs with late, duplicate and out-of-order data, and for failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    AS_OF,
    article,
    write_feed_file,
    make_video_detail,
    create_df,
    march_timestamp,
    make_profile,
    read_tree,
    make_video_record,
    make_search_response,
    make_small_landing_zone,
    write_feeds,
    write_tree,
)
from tests.support import rows
from trendmart.jobs.archive import summarize_archived_tables
from trendmart.jobs.collection import collect_and_refresh
from trendmart.jobs.ingestion import PERSONA_FILE, ingest, read_landing_zone
from trendmart.operators.profiles import build_profile_dimension
from trendmart.queries import streams
from trendmart.sources.versions import VersionedTable, VersionLog
from trendmart.streaming.mentions import TopicMentions
from trendmart.streaming.records import (
    LandingMonitor,
    PersonaTopVideos,
    TopicMetrics,
    VideoCatalog,
)
from trendmart.streaming.refresh import WarehouseRefresh
from trendmart.streaming.searches import SearchDetailJoin


def interrupt_and_resume(run, *args):
    """Fail a run right after its first table commit, before Spark checkpoints the batch, then restart it."""
    original_commit = VersionLog.commit

    def commit_and_fail(version_log, entry):
        original_commit(version_log, entry)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(VersionLog, "commit", commit_and_fail)
        run(*args)
    return run(*args)


def run_two_deliveries(
    job, tmp_path, first_batch, second_batch, feed_name="video_records"
):
    """Return the job's result after each of two batches, interrupting and resuming the second."""
    job.run(write_feed_file(tmp_path / "inbox", feed_name, first_batch))
    initial_df = job.result()
    interrupt_and_resume(
        job.run, write_feed_file(tmp_path / "inbox", feed_name, second_batch)
    )
    return initial_df, job.result()


def test_catalog_updates_first_seen_from_late_record(spark, tmp_path):
    job = VideoCatalog(spark, str(tmp_path), AS_OF)
    first_batch = [make_video_record("a", 5, day=15), make_video_record("b", 5, day=1)]
    _, final_df = run_two_deliveries(
        job,
        tmp_path,
        first_batch,
        [make_video_record("a", 9, day=3), make_video_record("b", 4, day=4)],
    )
    actual = rows(
        final_df.selectExpr(
            "video_id", "view_count", "day(first_seen)", "day(last_seen)"
        )
    )
    assert actual == [("a", 9, 3, 15), ("b", 5, 1, 4)]


def test_topic_metrics_deletes_topic_day_with_no_remaining_videos(spark, tmp_path):
    job = TopicMetrics(spark, str(tmp_path), AS_OF)
    first_batch = [
        make_video_record("a", 5, "tea"),
        make_video_record("a", 1, "elm", day=2),
    ]
    initial_df, final_df = run_two_deliveries(
        job, tmp_path, first_batch, [make_video_record("a", 9, "oak"), first_batch[0]]
    )
    assert rows(initial_df, "topic_name", "total_views") == [("elm", 1), ("tea", 5)]
    assert rows(final_df, "topic_name", "total_views") == [("elm", 1), ("oak", 9)]


def test_newer_record_updates_recommendations_for_earlier_date(spark, tmp_path):
    personas_df = build_profile_dimension(
        create_df(spark, "user_profiles", [make_profile(1, "tea")])
    )
    job = PersonaTopVideos(spark, str(tmp_path), AS_OF, personas_df, top=1)
    first_batch = [
        make_video_record("a", 100, "tea", day=1),
        make_video_record("b", 50_000, "oak", day=1),
    ]
    initial_df, final_df = run_two_deliveries(
        job, tmp_path, first_batch, [make_video_record("a", 200, "oak", day=15)]
    )
    assert rows(initial_df, "video_id") == [("a",)]
    assert [
        (day.day, video_id) for day, video_id in rows(final_df, "date_key", "video_id")
    ] == [(1, "b"), (15, "a")]


def test_landing_monitor_deduplicates_redelivered_records(spark, tmp_path):
    late_record = make_video_record("a", day=1, landed=4)
    job = LandingMonitor(spark, str(tmp_path), AS_OF)
    _, final_df = run_two_deliveries(
        job,
        tmp_path,
        [late_record, late_record],
        [late_record, make_video_record(" ", day=9, landed=4)],
    )
    assert rows(final_df) == [(march_timestamp(4), 2, 1, 1, 3)]


def test_mentions_are_not_double_counted_after_restart(spark, tmp_path):
    job = TopicMentions(
        spark,
        str(tmp_path),
        AS_OF,
        create_df(spark, "tracked_topics", [(1, " Tea"), (2, "tea"), (3, "")]),
    )
    _, final_df = run_two_deliveries(
        job,
        tmp_path,
        [article("tea", 1, landed_at=march_timestamp(9))],
        [article("steam", 1)],
        "news_articles",
    )
    assert rows(final_df) == [(march_timestamp(1).date(), "tea", 2, march_timestamp(9))]


@pytest.mark.parametrize("max_lateness", [None, "30 days"])
def test_hits_join_details_regardless_of_arrival_order(spark, tmp_path, max_lateness):
    job = SearchDetailJoin(spark, str(tmp_path), max_lateness)
    early_hit = make_search_response(1, "t", ["a"], march_timestamp(15))
    early_detail = make_video_detail(2, "b", march_timestamp(1, 13))
    batches = [
        ([early_hit], [early_detail]),
        (
            [early_hit, make_search_response(2, "t", ["b"], march_timestamp(1))],
            [
                make_video_detail(1, "a"),
                early_detail,
                make_video_detail(1, "a", march_timestamp(15, 13.5)),
            ],
        ),
    ]
    for responses, details in batches:
        responses_dir = write_feed_file(
            tmp_path / "responses", "search_responses", responses
        )
        job.run(
            responses_dir,
            write_feed_file(tmp_path / "details", "video_details", details),
        )
    assert rows(job.result(), "video_id", "wait_seconds") == [("a", 0), ("b", 3600)]


def test_collect_and_refresh_is_idempotent(spark, tmp_path):
    landing_dir = write_tree(
        tmp_path / "landing", {PERSONA_FILE: make_small_landing_zone()[PERSONA_FILE]}
    )
    job = WarehouseRefresh(spark, landing_dir, str(tmp_path / "mart"))
    news = [
        (n, 1, march_timestamp(15), "q", status, None, 1, [{"title": "tea"}])
        for n, status in enumerate(["ok", "no"])
    ]
    feeds = {
        "search_responses": [make_search_response(1, "tea", ["a"])],
        "video_details": [make_video_detail(1, "a")],
        "news_responses": news,
    }
    builds = []
    for _ in range(2):
        assert collect_and_refresh(
            *(create_df(spark, *feed) for feed in feeds.items()), job, AS_OF
        ).passed
        builds.append(job.warehouse.served())
    assert (
        builds[0] == builds[1]
        and VersionedTable(spark, f"{job.root}/refusals").read().count() == 1
    )
    assert read_tree(tmp_path / "mart/archive/raw/daily") == read_tree(
        tmp_path / "landing/raw"
    )
    assert set(
        rows(
            summarize_archived_tables(spark, f"{job.root}/archive/processed", "daily"),
            "row_count",
        )
    ) == {(1,)}


def test_same_day_rerun_overwrites_previous_run(spark, tmp_path):
    response_specs = [("error", 0), ("ok", 5), ("ok", 2), ("error", 0)]
    rerun_response = make_search_response(2, "oak", ["c"], march_timestamp(15, 18))
    feeds = {
        "search_responses": [
            make_search_response(1, "tea", ["a", "b"]),
            make_search_response(1, "oak", ["b"]),
            rerun_response,
        ],
        "video_details": [
            make_video_detail(1, "a", views=1),
            make_video_detail(1, "b", views=10),
            make_video_detail(2, "c", views=100),
        ],
        "news_responses": [
            (
                hour,
                1,
                march_timestamp(15, hour),
                "q",
                status,
                None,
                9,
                [{"title": "oak"}] * article_count,
            )
            for hour, (status, article_count) in enumerate(response_specs)
        ],
        "user_profiles": [make_profile(1)],
    }
    result_df = streams.collect_and_refresh(spark, write_feeds(tmp_path, **feeds))
    assert rows(
        result_df,
        "round_no",
        "topic_name",
        "total_views",
        "news_article_count",
        "published",
    ) == [
        *[(1, "oak", 10, 0, False), (1, "tea", 1, 0, False)],
        *[(2, "oak", 100, 2, True), (2, "tea", 11, 0, True)],
    ]
