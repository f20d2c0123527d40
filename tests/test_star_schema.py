"""Tests for the star schema, its views and its reports against hand-calculated results."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import dayofmonth

from tests.builders import (
    DEFAULT_PERIOD,
    article,
    create_df,
    march_timestamp,
    observe,
    make_profile,
    make_video_record,
    write_feeds,
)
from tests.support import rows
from trendmart.operators.matching import with_search_text
from trendmart.plans.reports import REPORT_SORT_KEYS
from trendmart.plans.star import StarSchema
from trendmart.plans.views import evaluate_view
from trendmart.queries import reports
from trendmart.schemas import STAR_TABLES


def build_star_schema(spark, records, articles=(), profiles=()):
    news_df = with_search_text(create_df(spark, "news_articles", list(articles)))
    return StarSchema(
        observe(spark, records),
        news_df,
        create_df(spark, "user_profiles", list(profiles)),
    )


@pytest.fixture(scope="module")
def one_day(spark):
    """Build one day's star tables from three topics with two videos each, five articles and three personas."""
    video_specs = {
        "first": (1500, 120, 18, "PT14M"),
        "second": (800, 60, 9, "PT20M30S"),
    }
    records = [
        make_video_record(
            f"{topic} {name}",
            views,
            topic,
            likes=likes,
            comments=comments,
            duration=duration,
            channel=topic,
        )
        for topic in ("bee keeping", "old maps", "tea")
        for name, (views, likes, comments, duration) in video_specs.items()
    ]
    titles = [
        "Tea and old maps",
        "Maps, cold tea",
        "Keeping a bee off old maps",
        "OLD MAPS",
        "A team folds maps",
    ]
    profiles = [
        make_profile(1, "tea; old maps", "tea; oak", 45),
        make_profile(2, "bee keeping; old maps", "honey", 30),
        make_profile(3, "tea; bee keeping", "", 60),
    ]
    return build_star_schema(spark, records, map(article, titles), profiles).tables()


def test_tables_have_expected_schemas_and_row_counts(one_day):
    assert [one_day[table.name].dtypes for table in STAR_TABLES] == [
        list(table.types.items()) for table in STAR_TABLES
    ]
    assert [one_day[table.name].count() for table in STAR_TABLES] == [
        1,
        3,
        3,
        3,
        6,
        6,
        3,
        18,
    ]
    assert rows(one_day["dim_date"]) == [
        (DEFAULT_PERIOD.today, 2026, 3, 15, "Sunday", True)
    ]


def test_trend_scores(spark, one_day):
    trends_df = evaluate_view(spark, "vw_topic_trends", one_day)
    assert rows(
        trends_df, "daily_topic_rank", "topic_name", "news_article_count", "trend_score"
    ) == [
        (1, "old maps", 5, Decimal("27.9125")),
        (2, "tea", 3, Decimal("21.9125")),
        (3, "bee keeping", 1, Decimal("15.9125")),
    ]


def test_recommendation_scores(one_day):
    scores = rows(
        one_day["fact_profile_video_recommendations"],
        "topical_affinity",
        "recommendation_score",
    )
    expected = {
        "0.35 40.87",
        "0.35 40.98",
        "1.00 70.12",
        "1.00 70.23",
        "1.25 73.87",
        "1.25 73.98",
    }
    assert {f"{affinity} {score}" for affinity, score in scores} == expected


def test_reports_are_sorted(spark, tmp_path):
    records = [
        make_video_record(name, views, day=day)
        for day in (14, 15, 13)
        for name, views in (("a", 10_000), ("b", 20_000))
    ]
    data_dir = write_feeds(
        tmp_path,
        video_records=records,
        user_profiles=[make_profile(2), make_profile(1)],
    )
    days = (15, 14, 13)
    videos = reports.top20_videos_per_day(spark, data_dir).collect()
    assert [(row.date_key.day, row.daily_view_rank) for row in videos] == list(
        product(days, (1, 2))
    )
    recommendations = reports.profile_top3_per_day(spark, data_dir).collect()
    expected_order = list(product(days, ("Persona 1", "Persona 2"), (1, 2)))
    assert [
        (row.date_key.day, row.persona, row.recommendation_rank)
        for row in recommendations
    ] == expected_order
    assert [
        row.date_key.day
        for row in reports.latest_daily_summaries(spark, data_dir).collect()
    ] == list(days)


def test_dim_channel_deduplicates_by_latest_date_then_min_title(spark):
    titles = [(14, "A"), (15, "Z"), (15, "M")]
    star_schema = build_star_schema(
        spark,
        [make_video_record("v", day=day, channel_title=title) for day, title in titles],
    )
    assert rows(star_schema.dim_channel) == [(1, "c", "M")]


def test_recommendations_keep_daily_topic_key_but_score_on_best_observation_topic(
    spark,
):
    records = [
        make_video_record("v", 10, "a", day=14),
        make_video_record("v", 20, "b"),
        make_video_record("v", 20, "c"),
    ]
    scores_df = build_star_schema(
        spark, records, profiles=[make_profile(1, "b")]
    ).fact_profile_video_recommendations
    assert rows(scores_df, "date_key", "topic_key", "topical_affinity") == [
        (march_timestamp(14).date(), 1, 1),
        (DEFAULT_PERIOD.today, 2, 1),
    ]


def test_news_is_attributed_to_latest_date_for_every_topic_case_variant(spark):
    records = [
        make_video_record("v", topic="tea", day=14),
        make_video_record("v", topic="tea"),
        make_video_record("w", topic="Tea"),
    ]
    facts_df = build_star_schema(
        spark, records, [article("tea", day=14), article("tea")]
    ).fact_topic_daily_metrics
    assert rows(facts_df.select(dayofmonth("date_key"), "news_article_count")) == [
        (14, 0),
        (15, 2),
        (15, 2),
    ]


def test_reports_include_future_dates(spark, tmp_path):
    records = [make_video_record("v", day=day) for day in (7, 8, 15, 16)]
    data_dir = write_feeds(
        tmp_path, video_records=records, news_articles=[article("tea")]
    )
    assert [
        row.date_key.day
        for row in reports.most_engaging_videos(spark, data_dir).collect()
    ] == [16, 15, 8]
    assert rows(
        reports.trending_topics_today(spark, data_dir), "news_article_count"
    ) == [(0,)]
