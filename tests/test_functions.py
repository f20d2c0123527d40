"""Example-based tests for column expressions, plus property-based tests against Python's exact arithmetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.builders import create_df
from trendmart.functions import numbers, scores, text, times

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
mixed_size_integers = (
    st.integers(-300, 3000)
    | st.integers(-(10**7), 10**7)
    | st.integers(-(2**63), 2**63 - 1)
)


def evaluate_expression(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        create_df(spark, schema, rows)
        .coalesce(1)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def assert_evaluates_to(spark, expression, expected, schema="x string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, schema)))
        == expected
    )


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def divide_half_up(numerator, denominator, places):
    with localcontext(prec=80):
        return (Decimal(numerator) / denominator).quantize(
            Decimal(10) ** -places, ROUND_HALF_UP
        )


def test_strip_trims_only_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b",
        "a\xa0": "a",
        "à": "à",
        "~x": "~x",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.strip("x"), cases | {zero_width: zero_width})


def test_split_list_tokens(spark):
    cases = {
        " A;b, a;;": ["a", "b"],
        "Old  Maps|\xa0tea\t": ["old  maps", "tea"],
        " ; ": [],
        "": [],
        None: [],
    }
    assert_evaluates_to(spark, text.split_list_tokens("x"), cases)


def test_build_search_text_keeps_empty_fields_and_uses_unicode_case_rules(spark):
    assert_evaluates_to(
        spark,
        text.search_text("x", lit(None), lit("B")),
        {"İΣ": "İΣ".lower() + "  b", None: "  b"},
    )


def test_slugify(spark):
    assert_evaluates_to(
        spark,
        text.slugify("x"),
        {
            "Home Cooking": "home_cooking",
            "c++": "c",
            "???": "topic",
            "_a.b-c é_": "a.b-c",
        },
    )


def test_extract_topic_from_file_name(spark):
    cases = {
        "raw/youtube_2026-05-16_home-cooking.json": "home cooking",
        "x/YouTube 2026-youtube05-16.json": "",
    }
    assert_evaluates_to(
        spark, text.strip(text.extract_topic_from_file_name("x")), cases
    )


def test_paths_sort_by_segment(spark):
    paths_df = create_df(spark, "x string", [("a-b/c",), ("a/z",), ("a b/c",)])
    assert [row.x for row in paths_df.orderBy(text.path_sort_key("x")).collect()] == [
        "a/z",
        "a b/c",
        "a-b/c",
    ]


def test_counter_parsing(spark):
    valid_cases = {
        "12.9": 12,
        "-3.7": -3,
        "1e3": 1000,
        "5.": 5,
        ".5e1": 5,
        "+6": 6,
        " 7\t\n": 7,
        "9e18": 9 * 10**18,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1,204",
        "1d",
        "0x1F",
        "1_0",
        "1 2",
        "１２",
        "1e19",
        str(2**63),
    ]
    assert_evaluates_to(
        spark, numbers.try_counter("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_evaluates_to(
        spark, numbers.parse_counter("x"), dict.fromkeys(invalid_inputs, 0)
    )


@property_test_settings
@given(
    st.lists(
        st.tuples(mixed_size_integers, mixed_size_integers, mixed_size_integers),
        min_size=30,
        max_size=60,
    )
)
def test_engagement_rate_matches_exact_arithmetic(spark, counters):
    counters = counters + [
        (0, 5, 1),
        (2, 5, 1),
        (128, 1, 0),
        (-128, 1, 0),
        (1, 10**6, 0),
        (2 * 10**18 + 1, 10**12, 0),
    ]
    exact_rates = [
        divide_half_up(likes + comments, views, 6) if views else 0
        for views, likes, comments in counters
    ]
    rate_expr = numbers.engagement_rate(col("v"), col("l"), col("c"))
    assert evaluate_expression(
        spark, rate_expr, counters, "v long, l long, c long"
    ) == [r if abs(r) < 10**6 else 0 for r in exact_rates]


@pytest.mark.parametrize("places", [4, 6, 10])
def test_divide_rounded_avoids_double_rounding(spark, places):
    pairs = [(1, 3), (-1, 2 * 10**places), (10**7 - 1, 2 * 10 ** (places + 7)), (2, 3)]
    result = evaluate_expression(
        spark,
        numbers.divide_rounded(col("x"), col("y"), places),
        [*pairs, (1, 0)],
        "x long, y long",
    )
    assert result == [*(divide_half_up(x, y, places) for x, y in pairs), None]


INVALID_TIMESTAMPS = [
    None,
    "",
    "2026",
    "T09:00:00",
    "2026-02-30",
    "2026-1-5",
    "2026-01-05T24:00",
    "2026-01-05T10",
]
INVALID_TIMESTAMPS += [
    "2026-01-05T25:00:00Z",
    "2026-01-05T10:00:60Z",
    " 2026-01-05",
    "2026-01-05\n",
    "2026-01-05Z",
]


def test_timestamp_parsing(spark):
    valid_cases = {
        "2026-05-16": utc_datetime(2026, 5, 16),
        "2026-05-16 09:30": utc_datetime(2026, 5, 16, 9, 30),
        "2026-05-16T09:30Z": utc_datetime(2026, 5, 16, 9, 30),
        "2026-05-16T09:30:01Z": utc_datetime(2026, 5, 16, 9, 30, 1),
        "2026-05-16T09:30:01.2500009": utc_datetime(2026, 5, 16, 9, 30, 1, 250000),
        "2026-05-16T23:30-00:45": utc_datetime(2026, 5, 17, 0, 15),
        "2026-03-08T02:30:00+23:00": utc_datetime(2026, 3, 7, 3, 30),
        "2026-03-08T02:30:00-05:30": utc_datetime(2026, 3, 8, 8, 0),
    }
    assert_evaluates_to(
        spark,
        times.try_parse_timestamp(col("x")),
        valid_cases | dict.fromkeys(INVALID_TIMESTAMPS),
    )


def test_local_date_ignores_utc_offset(spark):
    valid_cases = dict.fromkeys(
        ["2026-05-16", "2026-05-16T23:30:00-02:00", "2026-05-16 00:10+14:00"],
        date(2026, 5, 16),
    )
    assert_evaluates_to(
        spark,
        times.try_local_date(col("x")),
        valid_cases | dict.fromkeys(INVALID_TIMESTAMPS),
    )


def test_iso_duration_parsing(spark):
    valid_cases = {
        "P1DT2H3M4S": 93784,
        "P5M": 300,
        "PT": 0,
        "P": 0,
        "PT007S": 7,
        f"PT{2**31 - 1}S": 2**31 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "P1W",
        "PT1.5S",
        "pt5m",
        " PT4M",
        "PT4M\n",
        "1,2,3,4",
        f"PT{2**31}S",
        "P30000D",
        f"P{10**30}D",
    ]
    assert_evaluates_to(
        spark,
        times.try_period_seconds(col("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize(
    "instant",
    [
        utc_datetime(2026, 3, 8, 2, 30, 5, 999999),
        utc_datetime(1970, 1, 1) - timedelta(microseconds=1),
    ],
)
def test_utc_functions_ignore_session_time_zone(spark, instant):
    utc_parts = struct(
        times.utc_date("x").alias("d"),
        times.utc_hour("x").alias("h"),
        times.format_utc_timestamp("x").alias("t"),
    )
    truncated = instant.replace(microsecond=0)
    expected = {
        "d": instant.date(),
        "h": truncated.replace(minute=0, second=0),
        "t": truncated.isoformat(),
    }
    assert_evaluates_to(spark, utc_parts, {instant: expected}, "x timestamp")


def test_preferred_topics_match_exactly_and_interests_match_by_substring(spark):
    affinity = scores.preference_match(col("x"), lit(["tea", "oak"]), lit(["te"]))[
        "affinity"
    ]
    expected = {"tea": "1.25", "oak": "1", "green tea": "0.6", "elm": "0.35"}
    assert_evaluates_to(
        spark, affinity, {topic: Decimal(value) for topic, value in expected.items()}
    )


@property_test_settings
@given(
    st.lists(
        st.tuples(
            mixed_size_integers, st.integers(-50_000, 50_000), st.integers(299, 301)
        ),
        min_size=30,
        max_size=60,
    )
)
def test_recommendation_score_matches_exact_arithmetic(spark, videos):
    videos = videos + [
        (views, 0, 300) for views in (100, -100, -204_900, -205_100, -300_100)
    ]
    expected = [
        divide_half_up(
            3_075_000
            - 525_000 * (seconds > 300)
            + 15 * min(views, 100_000)
            + 25 * min(rate, 40_000),
            100_000,
            2,
        )
        for views, rate, seconds in videos
    ]
    scored_df = (
        create_df(spark, "views long, millionths int, seconds int", videos)
        .withColumns(
            scores.base_score_columns(
                col("views"),
                (col("millionths") * Decimal("0.000001")).cast(numbers.RATE_TYPE),
            )
        )
        .withColumns(
            {
                "minutes_needed": scores.minutes_needed(col("seconds")),
                "available_time_minutes": lit(5),
            }
        )
        .select(scores.recommendation_score(lit(Decimal("15.75"))))
    )
    assert [row[0] for row in scored_df.collect()] == expected
