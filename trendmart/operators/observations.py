"""Cleaning and deduplication of observations, the video snapshots that downstream datasets are built from.

Each observation has a ``source_order``, its position in the source, which breaks ties on view count.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    first,
    lit,
    lower,
    min_by,
    struct,
    unix_date,
)

from trendmart.functions.numbers import parse_counter, engagement_rate
from trendmart.functions.text import default_if_empty, or_empty, strip
from trendmart.functions.times import (
    snapshot_date,
    try_parse_timestamp,
    try_period_seconds,
)
from trendmart.operators.ranking import first_per_group

# Defaults for a missing topic, title, channel id and channel title.
UNKNOWN_TOPIC = "unknown"
UNTITLED_VIDEO = "Untitled video"
UNKNOWN_CHANNEL_ID = "unknown_channel"
UNKNOWN_CHANNEL_TITLE = "Unknown channel"

COUNTERS = ("view_count", "like_count", "comment_count")
OBSERVATION_COLUMNS = (
    "date_key",
    "video_id",
    "video_title",
    "published_at",
    "channel_id",
    "channel_title",
    "topic_name",
    *COUNTERS,
    "duration_seconds",
    "engagement_rate",
)

# Maps each raw string field of an observation to its path in the record feed.
RECORD_FIELDS = {
    "video_id": "video_id",
    "topic": "topic",
    "title": "snippet.title",
    "channel_id": "snippet.channel_id",
    "channel_title": "snippet.channel_title",
    "run_timestamp_utc": "run_timestamp_utc",
    "published_at": "snippet.published_at",
    "duration": "content_details.duration",
    "view_count": "statistics.view_count",
    "like_count": "statistics.like_count",
    "comment_count": "statistics.comment_count",
}


def flatten_records(records: DataFrame, extra_exprs: Sequence[str] = ()) -> DataFrame:
    """Select the SQL expressions in ``extra_exprs``, then the record feed's raw fields as top-level columns."""
    return records.selectExpr(
        *extra_exprs, *(f"{path} AS {name}" for name, path in RECORD_FIELDS.items())
    )


def clean_observations(raw_observations: DataFrame, as_of: datetime) -> DataFrame:
    """Replace raw string fields with typed observation columns, preserving all rows and other columns.

    Cleaning never fails: unparseable counters and durations default to 0, and unparseable timestamps to ``as_of``.
    Negative counters are kept so that the data quality checks can report them.
    """
    rate = engagement_rate(*map(col, COUNTERS))
    typed = raw_observations.withColumns(_typed_columns(as_of)).withColumn(
        "engagement_rate", rate
    )
    return typed.select(
        *(name for name in raw_observations.columns if name not in RECORD_FIELDS),
        *OBSERVATION_COLUMNS,
    )


@lru_cache(maxsize=4)
def _typed_columns(as_of: datetime) -> dict[str, Column]:
    return {
        "date_key": snapshot_date(as_of),
        "video_id": strip("video_id"),
        "video_title": default_if_empty("title", UNTITLED_VIDEO),
        "published_at": coalesce(try_parse_timestamp(col("published_at")), lit(as_of)),
        "channel_id": default_if_empty("channel_id", UNKNOWN_CHANNEL_ID),
        "channel_title": default_if_empty("channel_title", UNKNOWN_CHANNEL_TITLE),
        "topic_name": default_if_empty(strip("topic"), UNKNOWN_TOPIC),
        **{name: parse_counter(name) for name in COUNTERS},
        "duration_seconds": coalesce(try_period_seconds(col("duration")), lit(0)),
    }


def has_video_id() -> Column:
    """Check whether a cleaned observation has a non-empty ``video_id``."""
    return or_empty("video_id") != ""


def records_to_observations(
    records: DataFrame, as_of: datetime, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Convert the batch or streaming record feed to observations, using ``record_id`` as ``source_order``."""
    raw_observations = flatten_records(
        records, ["record_id AS source_order", *extra_exprs]
    )
    return clean_observations(raw_observations, as_of).filter(has_video_id())


def deduplicate_video_days(observations: DataFrame) -> DataFrame:
    """Deduplicate to video-days, keeping the most-viewed observation per video and date."""
    return first_per_group(
        observations, ["video_id", "date_key"], [desc("view_count"), "source_order"]
    )


def deduplicate_videos(observations: DataFrame) -> DataFrame:
    """Keep the most-viewed observation per video. Passing video-days instead gives the same result."""
    return first_per_group(
        observations, ["video_id"], [desc("view_count"), "source_order"]
    )


def with_video_attributes(
    video_days: DataFrame, videos: DataFrame | None = None
) -> DataFrame:
    """Set each video-day's title, publication time and duration from the video's most-viewed observation.

    That observation's channel and lowercased topic are added as ``video_channel_id`` and ``video_topic``.
    It is looked up in ``videos`` if given. Otherwise ``video_days`` must contain every day of each of its videos.
    """
    attributes = {
        name: col(name) for name in ("video_title", "published_at", "duration_seconds")
    }
    attributes |= {
        "video_channel_id": col("channel_id"),
        "video_topic": lower("topic_name"),
    }
    if videos is not None:
        lookup = videos.withColumns(attributes).drop(
            *set(video_days.columns) - {"video_id", *attributes}
        )
        return video_days.drop(*attributes).join(lookup, "video_id")
    # A video has one row per date, so its window partition stays small regardless of its observation count.
    by_views_desc = Window.partitionBy("video_id").orderBy(
        desc("view_count"), "source_order"
    )
    running_window = by_views_desc.rowsBetween(Window.unboundedPreceding, 0)
    return video_days.withColumns(
        {name: first(value).over(running_window) for name, value in attributes.items()}
    )


def most_viewed_struct(columns: Sequence[str], *tie_breakers: Column | str) -> Column:
    """Aggregate to a struct of the most-viewed observation's ``columns``, for use alongside other aggregates."""
    # The bitwise complement reverses the order of longs and, unlike negation, cannot overflow.
    return min_by(
        struct(*columns),
        struct(bitwise_not("view_count"), "source_order", *tie_breakers),
    )


def get_latest_channel_names(observations: DataFrame) -> DataFrame:
    """Return each channel's title on its latest date, breaking ties by the lexicographically smallest title."""
    sort_key = struct(-unix_date("date_key"), "channel_title")
    return observations.groupBy("channel_id").agg(
        F.min(sort_key)["channel_title"].alias("channel_name")
    )


def topic_category(topic_name: Column | str = "topic_name") -> Column:
    """Return the lowercased topic, used as a case-insensitive grouping key."""
    return lower(topic_name).alias("topic_category")
