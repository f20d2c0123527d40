"""Next-day forecasts of a video's cumulative view count.

Growth decays over time, so each day's log growth is modelled as a fraction of the previous day's. The model
stores the median of this decay factor for each growth band. Medians are used because view counts are sometimes
corrected downward, and those outliers would dominate a least-squares fit.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    ln,
    log2,
    percentile,
    signum,
    struct,
)

from trendmart.operators.joins import lookup_join
from trendmart.sources.scratch import materialize

# Decay factors are clipped to [-2, 2] and quantised to hundredths, so exact medians only need a small histogram.
_STEPS = 100
_LARGEST_FRACTION = 2

# Bands with fewer training cases than this predict zero growth.
_MIN_CASES = 3


def build_forecast_cases(video_days: DataFrame) -> DataFrame:
    """Return video-days with lagged view counts, requiring positive counts on that day and both preceding days."""
    video_window = Window.partitionBy("video_id").orderBy("date_key")
    with_lags = video_days.filter(col("view_count") > 0).select(
        "date_key",
        "video_id",
        lag("view_count", 2).over(video_window).alias("earlier_views"),
        lag("view_count", 1).over(video_window).alias("previous_views"),
        col("view_count").alias("actual_views"),
        datediff("date_key", lag("date_key", 2).over(video_window)).alias("span"),
    )
    return with_lags.filter(col("span") == 2).drop("span")


def forecast_views(video_days: DataFrame, first_forecast_date: date) -> DataFrame:
    """Train on the cases before ``first_forecast_date``, and predict each remaining case from its two preceding days."""
    growth = ln(col("previous_views") / col("earlier_views"))
    # Bands double in width (log2 buckets). Negative growth is bucketed separately, and zero growth has no band.
    band = struct(
        signum(growth).cast("int").alias("sign"),
        floor(log2(F.abs(growth))).alias("size"),
    )
    cases = materialize(build_forecast_cases(video_days)).withColumns(
        {"growth": growth, "band": band}
    )
    model = _median_fractions(
        cases.filter((col("date_key") < first_forecast_date) & (col("growth") != 0))
    )
    predicted = col("previous_views") * exp(
        coalesce("fraction", lit(0.0)) * col("growth")
    )
    forecast_cases = lookup_join(
        cases.filter(col("date_key") >= first_forecast_date),
        materialize(model),
        "band",
        how="left",
    )
    return forecast_cases.select(
        "date_key",
        "video_id",
        "previous_views",
        "actual_views",
        predicted.alias("predicted_views"),
    )


def _median_fractions(training_cases: DataFrame) -> DataFrame:
    decay_factor = ln(col("actual_views") / col("previous_views")) / col("growth")
    clipped = greatest(
        least(decay_factor, lit(_LARGEST_FRACTION)), lit(-_LARGEST_FRACTION)
    )
    histogram = training_cases.groupBy(
        "band", F.round(clipped * _STEPS).cast("int").alias("step")
    ).count()
    median = percentile("step", 0.5, col("count")) / _STEPS
    bands = histogram.groupBy("band").agg(
        median.alias("fraction"), F.sum("count").alias("cases")
    )
    return bands.filter(col("cases") >= _MIN_CASES).drop("cases")
