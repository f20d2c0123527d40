"""Check that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, lit, pmod

from tests.support import rows, run_statement
from trendmart.analytics import sketches
from trendmart.queries import insights
from trendmart.session import temporary_settings


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def group_rows(table, num_key_columns, *columns):
    groups = defaultdict(list)
    for row in rows(table, *columns):
        groups[row[:num_key_columns]].append(row[num_key_columns:])
    return groups


def approx_distinct_counts(records):
    return [approx_count(len(set(column))) for column in zip(*records)]


def test_daily_distinct_counts(spark, any_dir):
    rows_by_day = group_rows(
        run_statement(any_dir, "observations"),
        1,
        "date_key",
        "video_id",
        "channel_id",
        "topic_name",
    )
    expected = [
        (*day, len(group), *approx_distinct_counts(group))
        for day, group in rows_by_day.items()
    ]
    assert rows(insights.approx_daily_summary(spark, any_dir)) == expected


def test_rolling_reach(spark, any_dir):
    groups = group_rows(
        run_statement(any_dir, "observations"),
        2,
        "date_key",
        "topic_category",
        "video_id",
        "channel_id",
    )
    groups_by_ordinal = {
        (day.toordinal(), topic): group for (day, topic), group in groups.items()
    }
    expected = []
    for day, topic in groups:
        window = [
            groups_by_ordinal[key]
            for lag in range(7)
            if (key := (day.toordinal() - lag, topic)) in groups_by_ordinal
        ]
        expected.append(
            (
                day,
                topic,
                len(window),
                *approx_distinct_counts([row for group in window for row in group]),
            )
        )
    assert rows(insights.approx_rolling_reach(spark, any_dir)) == expected


def test_quantiles(spark, any_dir):
    rows_by_topic = group_rows(
        run_statement(any_dir, "video_days"),
        1,
        "topic_category",
        "view_count",
        "engagement_rate",
    )
    result = rows(insights.approx_view_quantiles(spark, any_dir))
    assert [row[:1] for row in result] == list(rows_by_topic)
    for topic, row_count, at_view_cap, at_rate_cap, *estimates in result:
        views, rates = map(sorted, zip(*rows_by_topic[(topic,)]))
        assert (row_count, at_view_cap) == (
            len(views),
            sum(count >= 100_000 for count in views),
        )
        assert at_rate_cap == sum(25 * rate >= 1 for rate in rates)
        for estimate, values, quantile in zip(
            estimates, [views] * 3 + [rates] * 2, [0.5, 0.9, 0.99, 0.5, 0.9]
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * row_count) <= 0.005 * row_count + 1
                for rank in ranks
            )


def check_heavy_channels(result, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {channel: estimate for channel, estimate, _ in rows(result)}
    assert {count for (count,) in rows(result, "total_observations")} == {total}
    assert {
        channel for channel, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for channel, estimate in estimates.items():
        assert exact_counts[channel] >= 0.001 * total
        assert abs(estimate - exact_counts[channel]) <= 0.0005 * total


def test_heavy_hitter_channels(spark, any_dir):
    exact_counts = Counter(
        run_statement(any_dir, "observations")["channel_id"].to_pylist()
    )
    check_heavy_channels(insights.approx_heavy_channels(spark, any_dir), exact_counts)


def test_heavy_hitter_channels_when_cardinality_exceeds_sketch_capacity(spark):
    channel = floor(exp(pmod(F.hash("id"), lit(10**6)) * 16e-6)).cast("string")
    observations_df = spark.range(400_000, numPartitions=5).select(
        channel.alias("channel_id")
    )
    exact_counts = Counter(observations_df.toArrow()["channel_id"].to_pylist())
    assert len(exact_counts) > 100_000
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        check_heavy_channels(
            sketches.find_heavy_hitter_channels(observations_df).toArrow(), exact_counts
        )
