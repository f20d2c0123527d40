"""Column, type and constraint definitions for the eight tables of the star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table. The first column is the primary key.

    For fact tables, ``ranking`` lists the ranking window's partition columns, followed by its sort column.
    """

    name: str
    types: dict[str, str]
    natural_key: tuple[str, ...]
    non_negative: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    control_column: str | None = None
    ranking: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def foreign_keys(self) -> list[str]:
        return [column for column in self.columns[1:] if column.endswith("_key")]

    @property
    def is_fact(self) -> bool:
        return self.name.startswith("fact_")

    @property
    def metrics(self) -> list[str]:
        return [
            column
            for column in self.columns
            if self.is_fact and not column.endswith("_key")
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in self.types.items()
            )
        )


DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
    natural_key=("date_key",),
)

DIM_CHANNEL = Table(
    "dim_channel",
    {"channel_key": "bigint", "channel_id": "string", "channel_name": "string"},
    natural_key=("channel_id",),
)

DIM_TOPIC = Table(
    "dim_topic",
    {"topic_key": "bigint", "topic_name": "string", "topic_category": "string"},
    natural_key=("topic_name",),
)

DIM_USER_PROFILE = Table(
    "dim_user_profile",
    {
        "profile_key": "bigint",
        "profile_id": "bigint",
        "persona": "string",
        "interests": "string",
        "preferred_topics": "string",
        "available_time_minutes": "bigint",
        "business_goal": "string",
    },
    natural_key=("profile_id",),
    non_negative=("available_time_minutes",),
    control_column="available_time_minutes",
)

DIM_VIDEO = Table(
    "dim_video",
    {
        "video_key": "bigint",
        "video_id": "string",
        "video_title": "string",
        "published_at": "timestamp",
        "duration_seconds": "int",
        "channel_key": "bigint",
        "topic_key": "bigint",
    },
    natural_key=("video_id",),
    non_negative=("duration_seconds",),
    optional=("published_at",),
    control_column="duration_seconds",
)

FACT_VIDEO = Table(
    "fact_video_daily_metrics",
    {
        "fact_video_daily_metrics_key": "bigint",
        "date_key": "date",
        "video_key": "bigint",
        "channel_key": "bigint",
        "topic_key": "bigint",
        "view_count": "bigint",
        "like_count": "bigint",
        "comment_count": "bigint",
        "engagement_rate": "decimal(12,6)",
    },
    natural_key=("date_key", "video_key"),
    control_column="view_count",
    ranking=("date_key", "view_count"),
)

FACT_TOPIC = Table(
    "fact_topic_daily_metrics",
    {
        "fact_topic_daily_metrics_key": "bigint",
        "date_key": "date",
        "topic_key": "bigint",
        "video_count": "bigint",
        "news_article_count": "bigint",
        "total_views": "bigint",
        "total_likes": "bigint",
        "total_comments": "bigint",
        "avg_engagement_rate": "decimal(12,6)",
        "trend_score": "decimal(18,4)",
    },
    natural_key=("date_key", "topic_key"),
    control_column="trend_score",
    ranking=("date_key", "trend_score"),
)

FACT_RECOMMENDATIONS = Table(
    "fact_profile_video_recommendations",
    {
        "fact_profile_video_recommendations_key": "bigint",
        "date_key": "date",
        "profile_key": "bigint",
        "video_key": "bigint",
        "topic_key": "bigint",
        "topical_affinity": "decimal(6,2)",
        "recommendation_score": "decimal(18,2)",
    },
    natural_key=("date_key", "profile_key", "video_key"),
    control_column="recommendation_score",
    ranking=("date_key", "profile_key", "recommendation_score"),
)

DIMENSIONS = (DIM_DATE, DIM_CHANNEL, DIM_TOPIC, DIM_USER_PROFILE, DIM_VIDEO)
FACTS = (FACT_VIDEO, FACT_TOPIC, FACT_RECOMMENDATIONS)

# In load order: each table comes after the tables its foreign keys reference.
STAR_TABLES = DIMENSIONS + FACTS

DIMENSION_NAME_BY_KEY = {dimension.key: dimension.name for dimension in DIMENSIONS}

Tables = dict[str, DataFrame]
