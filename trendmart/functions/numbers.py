"""Counter parsing and exact decimal arithmetic.

Rates and scores are decimals that are rounded once, half away from zero. Unlike floating-point sums, they
don't depend on how the rows are partitioned, so ranks and ties are deterministic across runs.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    try_add,
    try_divide,
    when,
)

from trendmart.functions.text import WHITE_SPACE_PATTERN

RATE_TYPE = "decimal(12,6)"

_NUMBER_PATTERN = rf"^{WHITE_SPACE_PATTERN}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){WHITE_SPACE_PATTERN}*+\z"
_MAX_LONG = 2**63 - 1
_FAST_PATH_LIMIT = 10**12


def try_counter(text: Column | str) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; null if it is not a plain number or overflows."""
    number = regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    # The cast clamps the double 2**63 to the maximum long, even though it is out of range by one.
    return nullif(number.try_cast("bigint"), lit(_MAX_LONG))


def parse_counter(text: Column | str) -> Column:
    """Parse a counter like :func:`try_counter`, defaulting to 0 for invalid input."""
    return coalesce(try_counter(text), lit(0))


def divide_rounded(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """Return the exact quotient rounded once to ``places`` decimal places; null if the denominator is 0.

    In Spark, dividing a decimal(38,6) yields a scale of exactly 6. For other scales, the decimal
    point is shifted before and after the division, which avoids double rounding.
    """
    dividend = numerator.cast("decimal(38,6)")
    if places == 6:
        return try_divide(dividend, denominator)
    scale_factor = lit(Decimal(10) ** (6 - places))
    return (
        try_divide(dividend, denominator * scale_factor).cast("decimal(30,6)")
        * scale_factor
    )


def engagement_count(likes: Column | str, comments: Column | str) -> Column:
    """Return likes plus comments; null on overflow."""
    return try_add(likes, comments)


def engagement_rate(views: Column, likes: Column, comments: Column) -> Column:
    """Return likes plus comments per view, uncapped; 0 if there are no views or the rate overflows its type."""
    # Fast path: divide in-range counters as longs, in millionths, which is several times faster than decimal division.
    use_fast_path = (
        views.between(1, _FAST_PATH_LIMIT)
        & likes.between(0, _FAST_PATH_LIMIT)
        & comments.between(0, _FAST_PATH_LIMIT)
    )
    millionths = call_function("div", (likes + comments) * 2_000_000 + views, views * 2)
    rate = when(use_fast_path, millionths * Decimal("0.000001")).otherwise(
        divide_rounded(likes.cast("decimal(19,0)") + comments, views)
    )
    return coalesce(rate.try_cast(RATE_TYPE), lit(0).cast(RATE_TYPE))


def sum_counter(column_name: str) -> Column:
    """Aggregate a counter into its exact sum. A 64-bit overflow yields null, which the quality gate reports."""
    return F.sum(col(column_name).cast("decimal(28,0)")).try_cast("bigint")


def mean_rate(rate: Column | str = "engagement_rate") -> Column:
    """Aggregate rates into their unweighted mean."""
    return divide_rounded(F.sum(rate), count(rate)).cast(RATE_TYPE)
