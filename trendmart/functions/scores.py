"""Column expressions for topic trend scores and video recommendation scores."""

from decimal import Decimal
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    exists,
    least,
    lit,
    pmod,
    struct,
    when,
)

# Trend score: points per video, per news mention and per unit of mean engagement rate.
POINTS_PER_VIDEO = 2
POINTS_PER_MENTION = 3
POINTS_PER_RATE = 100

# Recommendation score: the weight of each term.
AFFINITY_WEIGHT = 45
BOOST_WEIGHT = 15
FIT_WEIGHT = 15
POPULARITY_WEIGHT = 15
ENGAGEMENT_WEIGHT = 10

# Recommendation score: term values other than 0 and 1, and the caps at which popularity and engagement reach 1.
OTHER_TOPIC_AFFINITY = Decimal("0.35")
INTEREST_BOOST = Decimal("0.25")
OVER_BUDGET_FIT = Decimal("0.65")
VIEW_CAP = 100_000
RATE_CAP = Decimal("0.04")

# All (affinity, boost) pairs, indexed by preference match code.
PREFERENCE_COMBINATIONS = tuple(
    product((OTHER_TOPIC_AFFINITY, Decimal(1)), (Decimal(0), INTEREST_BOOST))
)

SCORE_TYPE = "decimal(18,2)"


def trend_score(
    video_count: Column, mention_count: Column, mean_rate: Column
) -> Column:
    """Compute a topic's trend score from its video count, news mentions and mean engagement rate."""
    points = (
        video_count * POINTS_PER_VIDEO
        + mention_count * POINTS_PER_MENTION
        + mean_rate * POINTS_PER_RATE
    )
    return points.cast("decimal(18,4)")


def preference_match(
    topic: Column, preferred_topics: Column, interests: Column
) -> Column:
    """Match a lowercased topic against a profile's token lists, returning a struct of ``affinity`` and ``points``."""
    return decode_preference_match(
        encode_preference_match(topic, preferred_topics, interests)
    )


def encode_preference_match(
    topic: Column, preferred_topics: Column, interests: Column
) -> Column:
    """Encode a :func:`preference_match` as a one-byte index into ``PREFERENCE_COMBINATIONS``.

    Preferred topics require an exact match, whereas an interest only needs to be a substring of the topic.
    """
    affinity_bit = when(array_contains(preferred_topics, topic), 2).otherwise(0)
    boost_bit = when(
        exists(interests, lambda interest: topic.contains(interest)), 1
    ).otherwise(0)
    return (affinity_bit + boost_bit).cast("tinyint")


def decode_preference_match(match_code: Column) -> Column:
    """Decode the result of :func:`encode_preference_match` into a :func:`preference_match` struct."""

    def build_match_struct(affinity: Decimal, boost: Decimal) -> Column:
        return struct(
            lit(affinity + boost).cast("decimal(6,2)").alias("affinity"),
            lit(affinity * AFFINITY_WEIGHT + boost * BOOST_WEIGHT)
            .cast("decimal(6,2)")
            .alias("points"),
        )

    return array(*(build_match_struct(*pair) for pair in PREFERENCE_COMBINATIONS))[
        match_code
    ]


def base_score_columns(views: Column, rate: Column) -> dict[str, Column]:
    """Return the profile-independent part of the recommendation score as two columns.

    ``reach`` is pre-rounded to two decimal places, like all other terms, so scoring a profile-video pair is a cheap
    addition. This equals the rounded exact sum unless ``rounds_by_sign`` is set: a negative value exactly halfway
    between two hundredths was rounded down, but must round up when the total is positive. Videos with the same
    flag value keep their order and ties when the same bonus is added, which candidate shortlists rely on.
    """
    popularity = least(views, lit(VIEW_CAP)) * (Decimal(POPULARITY_WEIGHT) / VIEW_CAP)
    exact_score = popularity + least(rate, lit(RATE_CAP)) * int(
        ENGAGEMENT_WEIGHT / RATE_CAP
    )
    is_negative_midpoint = (exact_score < 0) & (pmod(exact_score * 1000, lit(10)) == 5)
    return {
        "reach": exact_score.cast(SCORE_TYPE),
        "rounds_by_sign": is_negative_midpoint,
    }


def minutes_needed(duration_seconds: Column) -> Column:
    """Return a video's duration rounded up to whole minutes, the smallest time budget it fits."""
    return ceil(duration_seconds / 60)


def fits_budget() -> Column:
    """Whether a row's ``minutes_needed`` are within its ``available_time_minutes``."""
    return col("minutes_needed") <= col("available_time_minutes")


def recommendation_score(preference_points: Column) -> Column:
    """The score of a row with :func:`reach`, ``minutes_needed`` and ``available_time_minutes``.

    It is at most 88.75, and at least 25.5 unless a counter is negative.
    """
    within_budget = fits_budget()
    total = (
        preference_points
        + when(within_budget, Decimal(FIT_WEIGHT)).otherwise(
            FIT_WEIGHT * OVER_BUDGET_FIT
        )
        + col("reach")
    )
    return (
        when(col("rounds_by_sign") & (total >= 0), total + Decimal("0.01"))
        .otherwise(total)
        .cast(SCORE_TYPE)
    )
