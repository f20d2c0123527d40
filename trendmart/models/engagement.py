"""Regression model for a video's expected engagement rate, given its view count and duration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, exp, lit, ln

from trendmart.sources.scratch import materialize


def expected_engagement(videos: DataFrame, min_views: int = 100) -> DataFrame:
    """Fit ln(rate) = a + b ln(views) + c ln(duration) by least squares, and add each video's expected rate and lift.

    A single aggregation computes the means and covariances needed to solve for both slopes. Constant or
    collinear features are safe, since the minimum-norm solution still gives the unique fitted values.
    """
    is_eligible = (
        (col("view_count") >= min_views)
        & (col("duration_seconds") > 0)
        & (col("engagement_rate") > 0)
    )
    videos = materialize(
        videos.filter(is_eligible).select(
            "video_id", "view_count", "duration_seconds", "engagement_rate"
        )
    )
    features = [ln("view_count"), ln("duration_seconds")]
    variables = [*features, ln("engagement_rate")]
    moments = videos.agg(
        array(*map(avg, variables)),
        array(
            *(
                array(*(covar_pop(feature, other) for other in variables))
                for feature in features
            )
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    # Zero out the covariances of constant features, which are only floating-point noise.
    covariances[covariances.diagonal() < 1e-24] = 0
    slopes = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[0]

    terms = (
        float(slope) * (feature - float(mean))
        for slope, feature, mean in zip(slopes, features, means)
    )
    expected_rate = exp(sum(terms, lit(float(means[-1]))))
    return videos.withColumns(
        {
            "expected_rate": expected_rate,
            "engagement_lift": col("engagement_rate") / expected_rate,
        }
    )
