"""Star schema builder for the five dimension tables and three fact tables."""

from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    desc,
    month,
    unix_date,
    weekday,
    year,
)

from trendmart import schemas
from trendmart.operators.joins import lookup_join
from trendmart.operators.observations import (
    deduplicate_video_days,
    deduplicate_videos,
    get_latest_channel_names,
    topic_category,
    with_video_attributes,
)
from trendmart.operators.profiles import build_profile_dimension
from trendmart.operators.ranking import (
    SortOrder,
    with_row_number_by_integers,
    with_row_number,
)
from trendmart.operators.recommendations import select_candidates, score_for_personas
from trendmart.operators.topics import build_topic_daily_metrics
from trendmart.session import run_concurrently
from trendmart.sources.scratch import materialize


class StarSchema:
    """A single build of the star schema. Each table is computed on first access and cached.

    ``articles`` must have a ``search_text`` column, and ``profiles`` holds the raw persona rows with their
    ``line_no``. Surrogate keys are consecutive from 1 and regenerated in every build, so they
    must not be reused across builds.
    """

    def __init__(
        self, observations: DataFrame, articles: DataFrame, profiles: DataFrame
    ):
        self._observations = observations
        self._articles = articles
        self._profiles = profiles

    def tables(self) -> schemas.Tables:
        """Return all eight tables by name, building independent tables concurrently."""
        self._build("_videos", "dim_channel", "dim_topic", "dim_user_profile")
        table_names = [table.name for table in schemas.STAR_TABLES]
        return dict(zip(table_names, self._build(*table_names)))

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per date on which videos were observed."""
        return materialize(build_date_dimension(self._video_days))

    @cached_property
    def dim_channel(self) -> DataFrame:
        """One row per channel, with its latest name."""
        return _with_surrogate_key(
            schemas.DIM_CHANNEL,
            get_latest_channel_names(self._observations),
            ["channel_name", "channel_id"],
        )

    @cached_property
    def dim_topic(self) -> DataFrame:
        """One row per topic spelling, including topics that no deduplicated video-day references."""
        topics = (
            self._observations.select("topic_name")
            .distinct()
            .select("topic_name", topic_category())
        )
        return _with_surrogate_key(schemas.DIM_TOPIC, topics, ["topic_name"])

    @cached_property
    def dim_user_profile(self) -> DataFrame:
        """One row per line of the persona file."""
        return build_profile_dimension(self._profiles)

    @cached_property
    def dim_video(self) -> DataFrame:
        """One row per video, with attributes from its most-viewed observation."""
        self._build("_videos", "dim_channel", "dim_topic")
        return materialize(
            schemas.DIM_VIDEO.conform(self._with_channel_and_topic_keys(self._videos))
        )

    @cached_property
    def fact_video_daily_metrics(self) -> DataFrame:
        """One row per video-day, with the channel and topic observed on that day. Counters are cumulative."""
        self._build("_videos", "dim_channel", "dim_topic")
        video_keys = self._videos.select("video_id", "video_key")
        daily_metrics = self._with_channel_and_topic_keys(self._video_days).join(
            video_keys, "video_id"
        )
        return _with_surrogate_key(
            schemas.FACT_VIDEO, daily_metrics, ["date_key", "video_key"]
        )

    @cached_property
    def fact_topic_daily_metrics(self) -> DataFrame:
        """One row per date and topic that has at least one video-day, with its trend score."""
        daily_metrics = build_topic_daily_metrics(
            self._video_days, self._articles
        ).join(self.dim_topic, "topic_name")
        return _with_surrogate_key(
            schemas.FACT_TOPIC,
            daily_metrics,
            ["date_key", desc("trend_score"), "topic_key"],
        )

    @cached_property
    def fact_profile_video_recommendations(self) -> DataFrame:
        """One row per video-day and persona, with its recommendation score."""
        self._build("_videos", "dim_topic", "dim_user_profile")
        video_days = with_video_attributes(
            lookup_join(self._video_days, self.dim_topic, "topic_name"), self._videos
        )
        scores = score_for_personas(
            select_candidates(video_days, "video_key", "topic_key"),
            self.dim_user_profile,
        )
        return _build_recommendation_fact(scores)

    @cached_property
    def _video_days(self) -> DataFrame:
        return materialize(
            deduplicate_video_days(self._observations).drop("channel_title")
        )

    @cached_property
    def _videos(self) -> DataFrame:
        videos = deduplicate_videos(self._video_days).select(
            "video_id",
            "video_title",
            "published_at",
            "duration_seconds",
            "channel_id",
            "topic_name",
        )
        return with_row_number(videos, ["video_title", "video_id"], "video_key")

    def _build(self, *property_names: str) -> list[DataFrame]:
        """Evaluate the named properties concurrently. Any shared dependencies must already be built."""
        return run_concurrently(
            self._observations.sparkSession, partial(getattr, self), property_names
        )

    def _with_channel_and_topic_keys(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(df, self.dim_channel, "channel_id"),
            self.dim_topic,
            "topic_name",
            keys_of=df,
        )


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Return the date parts, English day name and weekend flag for each distinct ``date_key``. Gaps are not filled."""
    dates = df.select("date_key").distinct()
    return dates.select(
        "date_key",
        year("date_key").alias("year"),
        month("date_key").alias("month"),
        dayofmonth("date_key").alias("day"),
        date_format("date_key", "EEEE").alias("day_of_week"),
        (weekday("date_key") >= 5).alias("is_weekend"),
    )


def _with_surrogate_key(
    table: schemas.Table, df: DataFrame, order_by: SortOrder
) -> DataFrame:
    return table.conform(
        with_row_number(df.select(*table.columns[1:]), order_by, table.key)
    )


def _build_recommendation_fact(scores: DataFrame) -> DataFrame:
    """Build the recommendation fact table, with surrogate keys ordered by profile, descending score, date and video."""
    table = schemas.FACT_RECOMMENDATIONS
    order_by = ["profile_key", "minus_cents", "day", "video_key"]
    integer_sort_keys = {
        "minus_cents": (col("recommendation_score") * -100).cast("bigint"),
        "day": unix_date("date_key"),
    }
    projected = scores.withColumns(integer_sort_keys).select(
        *order_by, "topic_key", "topical_affinity"
    )
    return table.conform(
        with_row_number_by_integers(projected, order_by, table.key)
        .withColumn("recommendation_score", col("minus_cents") * Decimal("-0.01"))
        .withColumn("date_key", date_from_unix_date("day"))
    )
