"""Tests for audit and analytics queries on small synthetic datasets with hand-calculated results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    article,
    make_video_detail,
    march_timestamp,
    make_profile,
    make_video_record,
    make_search_response,
    make_video_document,
    write_feeds,
)
from tests.support import rows
from trendmart.queries.catalog import all_queries


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that converts March dates to day numbers and decimals to approximate floats."""

    def normalize_value(value):
        if isinstance(value, date) and value.month == 3:
            return value.day
        return (
            pytest.approx(float(value)) if isinstance(value, Decimal | float) else value
        )

    def run_query(query_name: str, columns: str = "", **feeds: list) -> list[tuple]:
        result_df = all_queries()[query_name](spark, write_feeds(tmp_path, **feeds))
        return [
            tuple(map(normalize_value, row))
            for row in rows(result_df, *columns.split())
        ]

    return run_query


def test_collector_health(ask):
    duplicate = make_search_response(1, "tea", ["a", "b", "a"], march_timestamp(1))
    searches = [
        duplicate,
        duplicate,
        make_search_response(2, "tea", ["a"], march_timestamp(1, 13)),
        make_search_response(3, "oak", [], march_timestamp(4)),
    ]
    feeds = {
        "search_responses": [
            *searches,
            make_search_response(4, "tea", [], collector_id=2),
        ],
        "video_details": [make_video_detail(1, "a")],
    }
    assert ask("collector_health", **feeds) == [
        (1, 4, 2, 2, 1, 3, 3, 2),
        (2, 15, 1, 0, 0, 1, 0, 0),
    ]


def test_declared_count_audit(ask):
    bodies = [
        json.dumps({"video_count": declared_count, "items": [{}, {}]})
        for declared_count in (2, 5, 1, None)
    ] + ["{"]
    files = [
        (f"raw/youtube/{i}.json", march_timestamp(3), body)
        for i, body in enumerate(bodies)
    ]
    assert ask("declared_count_audit", landed_files=files) == [(3, 5, 3, 2, 3, 1)]


def test_feed_reconciliation(ask):
    records = [
        make_video_record("same", 5),
        make_video_record("same", 4),
        make_video_record("other", 5),
        make_video_record("recorded"),
    ]
    files = [
        (
            "raw/youtube/a.json",
            march_timestamp(15),
            make_video_document("tea", 15, same=5, other=6, x=1, y=1),
        )
    ]
    assert ask("feed_reconciliation", video_records=records, landed_files=files) == [
        (15, 1, 2, 2, 1)
    ]


GROWING_VIEWS_RECORDS = [
    make_video_record("a", 1000, day=1, likes=5),
    make_video_record("a", 1500, "Tea", day=2, likes=7),
    make_video_record("a", 0, day=3),
    make_video_record("a", 1400, day=4, likes=7),
    make_video_record("b", 4000, day=1),
    make_video_record("b", 5000, day=2),
    make_video_record("c", 999, day=1),
    make_video_record("c", 9999, day=2),
    make_video_record("c", 9990, day=3),
]


def test_video_view_growth(ask):
    assert [
        row
        for row in ask("video_view_growth", video_records=GROWING_VIEWS_RECORDS)
        if row[1] == "a"
    ] == [
        (1, "a", 1000, None, None, None, None, None, False),
        (2, "a", 1500, 1, 1, 500, 2, 0, False),
        (4, "a", 1400, 2, 2, -100, 0, 0, True),
    ]


def test_topic_daily_gains(ask):
    expected = [(2, "tea", 3, 10_500, 2, 0, 0), (3, "tea", 1, -9, 0, 0, 1)]
    assert ask("topic_daily_gains", video_records=GROWING_VIEWS_RECORDS) == expected


def test_breakout_videos(ask):
    assert ask("breakout_videos", video_records=GROWING_VIEWS_RECORDS) == [
        (2, 1, "a", "About a", "Tea", 1000, 500, 0.5),
        (2, 2, "b", "About b", "tea", 4000, 1000, 0.25),
    ]


def test_video_cohort_retention_includes_zero_retention_days(ask):
    records = [
        make_video_record("a", day=1),
        make_video_record("b", day=1),
        make_video_record("a", day=3),
        make_video_record("c", day=3),
        make_video_record("d", day=4),
    ]
    assert ask("video_cohort_retention", video_records=records) == [
        *[(1, 0, 2, 2, 1), (1, 1, 0, 2, 0), (1, 2, 1, 2, 0.5), (1, 3, 0, 2, 0)],
        *[(3, 0, 1, 1, 1), (3, 1, 0, 1, 0)],
        (4, 0, 1, 1, 1),
    ]


def test_trend_score_backtest(ask):
    # Engagement rates rank the topics in the same order as view gains; the single story ranks them the opposite way.
    topic_specs = {"ash": (1, 10), "elm": (2, 20), "oak": (3, 30)}
    records = [
        make_video_record(topic, 100, topic, day=1, likes=likes)
        for topic, (likes, _) in topic_specs.items()
    ]
    records += [
        make_video_record(topic, 100 + gain, "other", day=2)
        for topic, (_, gain) in topic_specs.items()
    ]
    assert ask(
        "trend_score_backtest", video_records=records, news_articles=[article("ash", 1)]
    ) == [
        (1, "avg_engagement_rate", 3, 1),
        (1, "story_count", 3, -0.866025),
        (1, "trend_score", 3, -0.5),
        (1, "video_count", 3, None),
    ]


def test_duplicate_key_report(ask):
    duplicate = make_video_record("a") | {"record_id": 7}
    feeds = {
        "video_records": [
            duplicate,
            duplicate,
            make_video_record(" a") | {"record_id": 9},
            make_video_record("a", day=14),
        ],
        "news_articles": [
            article("", url=url, article_id=n)
            for n, url in enumerate(["u", "", "", "U", "u"])
        ],
        "audience_profiles": [
            make_profile(raw_id, line_no=n)
            for n, raw_id in enumerate(["junk", "5", "", "6"])
        ],
    }
    expected = [
        ("articles", "u", 1, 0, 4),
        ("audience", "0", 1, 0, 2),
        ("observations", "2026-03-15|a", 2, 7, 9),
    ]
    assert ask("duplicate_key_report", **feeds) == expected


def test_orphan_references(ask):
    records = [
        make_video_record("a", day=8),
        make_video_record("a", topic="Tea", day=9),
        make_video_record("b", topic="Tea", day=8, landed=9),
    ]
    assert ask("orphan_references", video_records=records) == [
        ("date_key", "2026-03-09", 1, 9),
        ("topic_name", "Tea", 2, 8),
        ("video_id", "b", 1, 8),
    ]


def test_topic_slug_collisions(ask):
    topics = list(enumerate(["c++", " c++ ", "C#", "???", " ", "Old  Maps!"]))
    expected = [
        ("???", "topic", 1),
        ("C#", "c", 2),
        ("Old  Maps!", "old_maps", 1),
        ("c++", "c", 2),
    ]
    assert ask("topic_slug_collisions", tracked_topics=topics) == expected


def test_defaulted_field_counts(ask):
    records = [
        make_video_record(" ", "N/A", topic=None, duration="PT0S"),
        make_video_record("a", 0, duration="5:00") | {"statistics": None},
    ]
    counts = ask("defaulted_field_counts", video_records=records)
    assert len(counts) == 11 and {(row[0], row[2]) for row in counts} == {(15, 2)}
    assert {row[1]: row[3:] for row in counts if any(row[3:])} == {
        "video_id": (0, 1),
        "topic": (1, 0),
        "duration": (0, 1),
        "view_count": (1, 1),
        "like_count": (1, 0),
        "comment_count": (1, 0),
    }


def test_missing_topic_days(ask):
    records = [make_video_record("a", topic="TEA", day=day) for day in (1, 2, 5, 15)]
    start_date = date(2026, 2, 2)
    assert ask(
        "missing_topic_days",
        video_records=records,
        tracked_topics=[(1, " Tea"), (2, "oak")],
    ) == [
        ("oak", start_date, 15, 42),
        ("tea", start_date, date(2026, 2, 28), 27),
        ("tea", 3, 4, 2),
        ("tea", 6, 14, 9),
    ]


def test_channel_name_history(ask):
    titles = [(1, "A"), (2, "A"), (3, "Unknown channel"), (4, "C"), (4, "B"), (9, "A")]
    assert ask(
        "channel_name_history",
        video_records=[
            make_video_record("v", day=d, channel_title=t) for d, t in titles
        ],
    ) == [
        ("c", 1, "A", 1, 4, False),
        ("c", 2, "B", 4, 9, False),
        ("c", 3, "A", 9, None, True),
    ]


TWO_WEEK_FEEDS = {
    "video_records": [
        make_video_record("a", 100, "Tea", day=8, likes=10),
        make_video_record("a", 300, "tea", day=9),
        make_video_record("a", 200, "oak", day=10, likes=1),
        make_video_record("b", 100, "TEA", day=10, likes=2),
    ],
    "news_articles": [
        article("tea", 8, url="u"),
        article("oak tea", 10, url="u"),
        article("oak", 10),
    ],
}


def test_dated_topic_trends(ask):
    assert ask("dated_topic_trends", **TWO_WEEK_FEEDS) == [
        (8, "tea", 1, 0.1, 1, 15, 1),
        (9, "tea", 1, 0, 0, 2, 1),
        (10, "oak", 1, 0.005, 1, 5.5, 1),
        (10, "tea", 1, 0.02, 0, 4, 2),
    ]


def test_weekly_topic_trends(ask):
    assert ask("weekly_topic_trends", **TWO_WEEK_FEEDS) == [
        (2, "tea", 1, 100, 0.1, 1, 15, 1),
        (9, "oak", 1, 200, 0.005, 1, 5.5, 1),
        (9, "tea", 1, 100, 0.02, 0, 4, 2),
    ]


def test_topic_momentum(ask):
    records = [
        make_video_record("a", day=day, likes=likes)
        for day, likes in [(1, 50), (2, 0), (7, 0), (8, 0), (9, 2)]
    ]
    actual = ask(
        "topic_momentum",
        video_records=[*records, make_video_record("b", topic="oak", day=8, likes=1)],
    )
    assert [row[2:] for row in actual if row[1] == "tea"] == [
        (52, 1, None, 0, None, False),
        (2, 1, 0, 1, 52, False),
        (2, 1, None, 2, 27, False),
        (2, 2, -1, 3, 18.6667, False),
        (4, 1, 1, 3, 2, True),
    ]


def test_trend_restatement(ask):
    records = [
        make_video_record("a", day=1),
        make_video_record("b", topic="elm", day=2),
        make_video_record("b", 200, "oak", day=2, landed=9),
    ]
    records += [make_video_record("c", day=8), make_video_record("c", day=9)]
    assert ask(
        "trend_restatement", video_records=records, news_articles=[article("tea", 3)]
    ) == [
        (2, "elm", "removed", 1, None, 0, None, 2, None, 1, None),
        (2, "oak", "added", None, 1, None, 0, None, 2, None, 1),
        (8, "tea", "changed", 1, 1, 1, 0, 5, 2, 1, 1),
    ]


def test_news_video_lag(ask):
    feeds = {
        "video_records": [make_video_record("a", day=7), make_video_record("a", day=8)],
        "news_articles": [article("tea", 5)],
    }
    # Two one-hot series have a correlation of -1 / (pairs - 1), unless their nonzero entries align.
    expected = [
        ("tea", lag, 42 - abs(lag), 1 if lag == 2 else round(-1 / (41 - abs(lag)), 6))
        for lag in range(-3, 4)
    ]
    assert ask("news_video_lag", **feeds) == expected


FOUR_VIDEO_RECORDS = [
    make_video_record("a", 1, "oak", day=1),
    make_video_record("a", 100, likes=10, duration="PT239S"),
    make_video_record("b", 200, "Tea", duration="PT240S"),
    make_video_record("c", 300, channel="d", channel_title="D", duration="PT20M"),
    make_video_record("d", 0, "oak", channel=None, duration="soon"),
]


def test_engagement_rollup(ask):
    assert ask("engagement_rollup", video_records=FOUR_VIDEO_RECORDS) == [
        ("length", None, "medium", 2, 500, 200, 0),
        ("length", None, "short", 1, 100, 100, 0.1),
        ("length", None, "unknown", 1, 0, 0, 0),
        ("topic", "oak", None, 1, 0, 0, 0),
        ("topic", "tea", None, 3, 600, 200, 0.033333),
        ("topic_and_length", "oak", "unknown", 1, 0, 0, 0),
        ("topic_and_length", "tea", "medium", 2, 500, 200, 0),
        ("topic_and_length", "tea", "short", 1, 100, 100, 0.1),
        ("total", None, None, 4, 600, 100, 0.025),
    ]


def test_channel_leaderboard(ask):
    expected = [
        ("tea", "c", "C", 2, 300, 0.05, 0.5, 1),
        ("tea", "d", "D", 1, 300, 0, 0.5, 1),
    ]
    assert ask("channel_leaderboard", video_records=FOUR_VIDEO_RECORDS) == expected


OVERLAPPING_TOPIC_RECORDS = [
    make_video_record(video_id, topic=topic)
    for topic, video_ids in {
        "ash": "12",
        "Elm": "12",
        "elm": "134",
        "oak": "345",
        "yew": "5",
        None: "12",
    }.items()
    for video_id in video_ids
]


def test_topic_overlap(ask):
    expected = [
        ("ash", "elm", 2, 4, 2, 1 / 2),
        ("elm", "oak", 4, 3, 2, 2 / 5),
        ("oak", "yew", 3, 1, 1, 1 / 3),
    ]
    assert ask("topic_overlap", video_records=OVERLAPPING_TOPIC_RECORDS) == expected


def test_topic_families(ask):
    expected = [
        ("ash", "ash", 3, 1),
        ("elm", "ash", 3, 2),
        ("oak", "ash", 3, 1),
        ("yew", "yew", 1, 0),
    ]
    assert ask("topic_families", video_records=OVERLAPPING_TOPIC_RECORDS) == expected


def test_topic_co_mentions(ask):
    news = [
        article(title)
        for title in ("Green tea", "steam, green", "tea", "nothing", None)
    ]
    records = [
        make_video_record("a", topic=topic) for topic in ("Tea", "green tea", "oak")
    ]
    actual = ask("topic_co_mentions", news_articles=news, video_records=records)
    assert actual == [("green tea", "tea", 2, 3, 2, 2 * 5 / (2 * 3))]


# The score is 45 (preferred topic) or 15.75, plus 15 (within the time budget) or 9.75, plus 15 per 100,000 views.
TODAY_FEEDS = {
    "video_records": [
        make_video_record("brief", 20_000, duration="PT1M"),
        make_video_record("long", 40_000, duration="PT9M"),
        make_video_record(
            "oak", 100_000, "oak", channel="d", channel_title="D", duration="PT2M"
        ),
        make_video_record("twin", 20_000, duration="PT1M"),
        make_video_record("yesterday", 100_000, day=14, duration="never"),
    ],
    "audience_profiles": [
        make_profile(1, "TEA", minutes=5),
        make_profile(2, "elm;tea", minutes=0),
        make_profile(3, minutes=9),
    ],
    "user_profiles": [
        make_profile(1, "tea", minutes=10),
        make_profile(2, "oak", minutes=3),
    ],
    "tracked_topics": [(1, "Elm ")],
}


def test_audience_top3_today(ask):
    assert ask("audience_top3_today", **TODAY_FEEDS) == [
        *[(1, 1, "brief", 1, 63), (1, 2, "twin", 1, 63), (1, 3, "long", 1, 60.75)],
        *[
            (2, 1, "long", 1, 60.75),
            (2, 2, "brief", 1, 57.75),
            (2, 3, "twin", 1, 57.75),
        ],
        *[
            (3, 1, "oak", 0.35, 45.75),
            (3, 2, "long", 0.35, 36.75),
            (3, 3, "brief", 0.35, 33.75),
        ],
    ]


def test_recommended_channel_exposure(ask):
    assert ask("recommended_channel_exposure", **TODAY_FEEDS) == [
        ("c", "C", 8, 2, 3),
        ("d", "D", 1, 1, 1),
    ]


def test_audience_topic_demand(ask):
    assert ask("audience_topic_demand", **TODAY_FEEDS) == [
        ("elm", 1, 0, 0, True),
        ("tea", 2, 3, 1, False),
    ]


def test_watchlist_within_budget(ask):
    assert ask("watchlist_within_budget", **TODAY_FEEDS) == [
        *[(15, 1, 1, "long", 540, 66, 60), (15, 1, 2, "brief", 60, 63, 0)],
        *[(15, 2, 1, "oak", 120, 75, 60), (15, 2, 2, "brief", 60, 33.75, 0)],
    ]


def test_preferred_topic_rules(ask):
    baskets = ["ash;elm;oak"] * 3 + ["ASH, yew"] * 2 + ["fir", ""]
    actual = ask(
        "preferred_topic_rules",
        audience_profiles=[
            make_profile(n, basket) for n, basket in enumerate(baskets, 1)
        ],
    )
    assert actual == [
        *[
            ("ash", "elm", 3, 0.6, 1.2),
            ("ash", "oak", 3, 0.6, 1.2),
            ("ash;elm", "oak", 3, 1, 2),
        ],
        *[
            ("ash;oak", "elm", 3, 1, 2),
            ("elm", "ash", 3, 1, 1.2),
            ("elm", "oak", 3, 1, 2),
        ],
        *[
            ("elm;oak", "ash", 3, 1, 1.2),
            ("oak", "ash", 3, 1, 1.2),
            ("oak", "elm", 3, 1, 2),
        ],
    ]
