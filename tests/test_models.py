"""Validate the models against held-out data and NumPy reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lower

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
from tests.support import rows, run_statement
from trendmart.models.engagement import expected_engagement
from trendmart.models.forecast import forecast_views
from trendmart.models.segments import segment_viewers
from trendmart.models.themes import discover_themes
from trendmart.operators.profiles import get_current_viewers
from trendmart.queries import inputs, learning
from trendmart.session import temporary_settings
from trendmart.sources.feeds import read_feed

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_valid_fit(result):
    views, durations, rates, expected_rates, lifts = np.array(
        [row[1:] for row in rows(result)], dtype=float
    ).T
    design_matrix = np.column_stack(
        [np.ones(len(views)), np.log(views), np.log(durations)]
    )
    fitted_rates = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(rates), rcond=1e-10)[0]
    )
    assert expected_rates == pytest.approx(fitted_rates, rel=1e-9)
    assert lifts == pytest.approx(rates / fitted_rates, rel=1e-9)


@pytest.mark.parametrize(
    "seconds",
    [[60], [60, 60, 60], [10, 20, 70]],
    ids=["alone", "constant", "collinear"],
)
def test_expected_engagement_with_rank_deficient_design_matrix(spark, seconds):
    video_stats = zip([100, 200, 700], [3, 50, 9], seconds)
    records = [
        make_video_record(f"v{views}", views, likes=likes, duration=f"PT{duration}S")
        for views, likes, duration in video_stats
    ]
    assert_valid_fit(expected_engagement(observe(spark, records)))


def test_forecast_outperforms_previous_day_baseline(spark, data_dir):
    snapshots = rows(
        run_statement(data_dir, "video_days"), "date_key", "video_id", "view_count"
    )
    views = {
        (day.toordinal(), video_id): count
        for day, video_id, count in snapshots
        if count > 0
    }
    holdout_rows = [
        (day, video_id, views[day.toordinal() - 1, video_id], count)
        for day, video_id, count in snapshots
        if day >= DEFAULT_PERIOD.this_monday
        and all((day.toordinal() - lag, video_id) in views for lag in range(3))
    ]
    result = rows(learning.next_day_view_forecast(spark, data_dir))
    assert [row[:4] for row in result] == holdout_rows
    previous, actual, predicted = np.log(
        np.array([row[2:] for row in result], dtype=float)
    ).T
    assert np.abs(predicted - actual).mean() <= 0.3 * np.abs(previous - actual).mean()


def test_forecast_has_no_target_leakage(spark):
    histories = {
        "t1": (1, 1414),
        "t2": (1, 1414),
        "t3": (1, 1414),
        "small": (10, 1),
        "large": (10, 10**9),
    }
    records = [
        make_video_record(video_id, views, day=start_day + offset)
        for video_id, (start_day, final_views) in histories.items()
        for offset, views in enumerate([500, 1000, final_views])
    ]
    predictions = rows(
        forecast_views(observe(spark, records), march_timestamp(9).date()),
        "predicted_views",
    )
    assert predictions == [(pytest.approx(1414, rel=0.01),)] * 2
    assert (
        rows(
            forecast_views(observe(spark, records), march_timestamp(1).date()),
            "predicted_views",
        )
        == [(1000.0,)] * 5
    )


def test_classifier_without_training_data_or_known_tokens(spark, tmp_path):
    test_records = [
        make_video_record("seen", topic="oak", title="Kettle"),
        make_video_record("unseen", topic="oak", title="?!"),
    ]
    untrained_df = learning.video_topic_classifier(
        spark, write_feeds(tmp_path / "a", video_records=test_records)
    )
    assert rows(untrained_df) == [
        ("seen", "oak", None, None),
        ("unseen", "oak", None, None),
    ]
    training_record = make_video_record("old", topic="Tea", day=1, title="kettle")
    trained_df = learning.video_topic_classifier(
        spark,
        write_feeds(tmp_path / "b", video_records=[training_record, *test_records]),
    )
    assert rows(trained_df) == [
        ("seen", "oak", "tea", 1.0),
        ("unseen", "oak", "tea", 0.0),
    ]


def test_segments_are_compact_and_deterministic(spark, data_dir):
    viewers = [
        row
        for row in rows(
            run_statement(data_dir, "viewers"), "profile_id", "preferred_tokens"
        )
        if row[1]
    ]
    vocabulary = sorted({token for _, tokens in viewers for token in tokens})
    vectors = np.array(
        [
            [(token in tokens) / len(tokens) ** 0.5 for token in vocabulary]
            for _, tokens in viewers
        ]
    )
    result = rows(learning.audience_segments(spark, data_dir))
    assert [row[:2] for row in result] == [
        (profile_id, len(tokens)) for profile_id, tokens in viewers
    ]

    segments = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    assert distances == pytest.approx(
        ((vectors - centroids[segments]) ** 2).sum(axis=1), abs=1e-10
    )
    assert distances == pytest.approx(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).min(axis=1), abs=1e-10
    )
    assert distances.sum() <= 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    with temporary_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert rows(learning.audience_segments(spark, data_dir)) == result


def test_segments_with_few_distinct_preferences(spark):
    profiles = [
        make_profile(1, "tea;oak"),
        make_profile(2, "OAK, tea"),
        make_profile(3, "elm"),
        make_profile(4, " ; "),
        make_profile(5, None),
    ]
    result = rows(
        segment_viewers(
            get_current_viewers(create_df(spark, "audience_profiles", profiles))
        )
    )
    assert [row[:2] for row in result] == [(1, 2), (2, 2), (3, 1)]
    assert result[0][2] == result[1][2] != result[2][2]
    assert [row[3] for row in result] == pytest.approx([0, 0, 0], abs=1e-10)


def test_theme_discovery_finds_untracked_topics(spark, data_dir):
    tracked_df = read_feed(spark, data_dir, "tracked_topics").filter(
        ~lower("topic").rlike("debating|sauna")
    )
    themes = discover_themes(
        inputs.articles(spark, data_dir), tracked_df, DEFAULT_PERIOD.as_of
    ).collect()
    assert [theme.theme for theme in themes[:2]] == ["debating", "sauna"]


def test_theme_discovery_ignores_common_words_markup_and_duplicate_stories(
    spark, tmp_path
):
    sample = random.Random(5).sample
    common_words = [f"word{letter}" for letter in "abcdefgh"]

    def make_articles(subject, count, **fields):
        return [
            article(
                f"the {subject} {' '.join(sample(common_words, 7))}",
                1 + n % 5,
                **fields,
            )
            for n in range(count)
        ]

    articles = (
        make_articles("Tea", 200)
        + make_articles("<b>solar</b> kiln [+12 chars]", 12)
        + make_articles("steam", 6)
    )
    articles += make_articles("repeated", 9, url="one address") + [article(None)]
    data_dir = write_feeds(
        tmp_path, news_articles=articles, tracked_topics=[(1, "tea"), (2, "???")]
    )
    assert rows(
        learning.news_theme_discovery(spark, data_dir),
        "keywords",
        "uncovered_stories",
        "active_days",
    ) == [
        ("kiln, solar", 12, 5),
        ("steam", 6, 5),
    ]


@pytest.mark.parametrize("planted", [0, 30])
def test_theme_discovery_recovers_all_synthetic_themes_and_ignores_noise(
    spark, tmp_path, planted
):
    rng = random.Random(7)
    noise_words = [f"word{i}" for i in range(3_000)]
    themes = [
        sorted(f"theme{theme}part{part}" for part in range(12))
        for theme in range(planted)
    ]
    subjects = [["tea"]] * 2_000 + [[]] * 500 + themes * 15
    token_lists = [subject + rng.sample(noise_words, 30) for subject in subjects]
    articles = [
        article(" ".join(rng.sample(tokens, len(tokens))), rng.randint(1, 9))
        for tokens in token_lists
    ]
    discovered_df = learning.news_theme_discovery(
        spark,
        write_feeds(tmp_path, news_articles=articles, tracked_topics=[(1, "tea")]),
    )
    assert rows(discovered_df, "keywords", "uncovered_stories") == sorted(
        (", ".join(theme), 15) for theme in themes
    )
