"""Viewer segmentation by preferred topics, using k-means over sparse vectors.

Each viewer is an L2-normalised multi-hot vector of their topics. Viewers with identical topics are collapsed into one
weighted point. Centroids are stored as a table of (segment, topic) rows, so the vocabulary can be of any size.
Initialisation is deterministic and sums use exact decimals, so the segments are reproducible on any cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sha2,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
)

from trendmart.operators.itemsets import greedy_max_coverage, count_distinct_sets
from trendmart.operators.joins import lookup_join
from trendmart.operators.profiles import preferred_topic_set
from trendmart.sources.scratch import materialize

_EXACT_DECIMAL_TYPE = "decimal(28,14)"

# Distance differences below this tolerance are rounding error and do not trigger reassignment.
_ROUNDING_TOLERANCE = 1e-12


def segment_viewers(viewers: DataFrame, num_segments: int = 8) -> DataFrame:
    """Return each viewer who has preferred topics, with a ``segment_id`` and the ``squared_distance`` to its centroid.

    Points are reassigned to their nearest centroid until the assignments converge.
    """
    viewer_topics = materialize(
        viewers.select("profile_id", preferred_topic_set().alias("items")).filter(
            F.size("items") > 0
        )
    )
    points = count_distinct_sets(viewer_topics)

    # Seed all but one segment with the topics that together cover the most viewers; the last gets all other points.
    seeds = [
        selection.item for selection in greedy_max_coverage(points, num_segments - 1)
    ]
    seed_matches = (
        when(array_contains("items", seed), index) for index, seed in enumerate(seeds)
    )
    assigned = points.withColumns(
        {"point": _point_id(), "segment_id": coalesce(*seed_matches, lit(len(seeds)))}
    )
    current_distance = F.filter(
        "distances", lambda distance: distance["segment_id"] == col("segment_id")
    )[0]["squared"]
    nearest = array_min("distances")
    should_reassign = nearest["squared"] < current_distance - _ROUNDING_TOLERANCE
    while (
        not (point_distances := materialize(_with_distances(assigned)))
        .filter(should_reassign)
        .isEmpty()
    ):
        new_segment_id = when(should_reassign, nearest["segment_id"]).otherwise(
            col("segment_id")
        )
        assigned = point_distances.withColumn("segment_id", new_segment_id).drop(
            "distances"
        )

    viewer_points = viewer_topics.select(
        "profile_id", F.size("items").alias("token_count"), _point_id().alias("point")
    )
    return lookup_join(
        viewer_points,
        point_distances.select(
            "point", "segment_id", current_distance.alias("squared_distance")
        ),
        "point",
    ).drop("point")


def _point_id() -> Column:
    return unhex(sha2(to_json("items"), 256))


def _with_distances(assigned: DataFrame) -> DataFrame:
    """Add each point's squared ``distances`` to all centroids, as 1 - 2 dot(point, centroid) + ||centroid||^2."""
    normalized_value = (1 / sqrt(F.size("items"))).alias("value")
    coordinates = assigned.select(
        "point",
        "segment_id",
        "weight",
        normalized_value,
        explode("items").alias("item"),
    )
    weighted_sums = materialize(
        coordinates.groupBy("segment_id", "item").agg(
            _exact_sum(col("weight") * col("value")).alias("mass")
        )
    )
    squared_norms = weighted_sums.groupBy("segment_id").agg(
        _exact_sum(F.pow("mass", 2), "decimal(38,14)").alias("square")
    )
    segment_stats = (
        assigned.groupBy("segment_id")
        .agg(F.sum("weight").alias("size"))
        .join(squared_norms, "segment_id")
        .collect()
    )

    def centroid_distance(segment_id: int, size: int, squared_norm: float) -> Column:
        dot_product = _exact_sum(
            when(col("segment_id") == segment_id, col("value") * col("mass")).otherwise(
                0
            )
        )
        squared_distance = greatest(
            1 - 2 * dot_product / size + squared_norm / size**2, lit(0.0)
        )
        return struct(
            squared_distance.alias("squared"), lit(segment_id).alias("segment_id")
        )

    distances = array(*(centroid_distance(*stats) for stats in segment_stats)).cast(
        "array<struct<squared: double, segment_id: int>>"
    )
    per_point = lookup_join(
        coordinates.drop("segment_id"), weighted_sums, "item"
    ).groupBy("point")
    return assigned.join(per_point.agg(distances.alias("distances")), "point")


def _exact_sum(value: Column, decimal_type: str = _EXACT_DECIMAL_TYPE) -> Column:
    return F.sum(value.cast(decimal_type)).cast("double")
