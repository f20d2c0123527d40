"""Data quality checks for the feeds: duplicate keys, defaulted values, coverage gaps, orphan keys and slug collisions."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    lit,
    nullif,
    struct,
)

from trendmart.functions.numbers import parse_counter, try_counter
from trendmart.functions.text import slugify, strip
from trendmart.functions.times import try_local_date, try_period_seconds, utc_date
from trendmart.operators.matching import normalize_tracked_topics
from trendmart.operators.observations import (
    COUNTERS,
    RECORD_FIELDS,
    deduplicate_video_days,
    flatten_records,
    topic_category,
)
from trendmart.operators.quality import union_all

# The parser that cleaning applies to each field that can be malformed. A null result means parsing failed.
_FIELD_PARSERS = {
    **dict.fromkeys(("video_id", "topic"), lambda text: nullif(strip(text), lit(""))),
    **dict.fromkeys(("run_timestamp_utc", "published_at"), try_local_date),
    **dict.fromkeys(COUNTERS, try_counter),
    "duration": try_period_seconds,
}


def find_duplicate_keys(
    observations: DataFrame, articles: DataFrame, audience: DataFrame
) -> DataFrame:
    """Return the duplicated video-day keys, article URLs and profile IDs, with the number of extra rows for each."""

    def select_keys(
        dataset: str, df: DataFrame, key: Column, row_id_col: str
    ) -> DataFrame:
        return df.select(lit(dataset), key.cast("string"), row_id_col).toDF(
            "dataset", "key_text", "row_id"
        )

    key_dfs = [
        select_keys(
            "observations",
            observations,
            concat_ws("|", "date_key", "video_id"),
            "source_order",
        ),
        select_keys(
            "articles", articles.filter(col("url") != ""), col("url"), "article_id"
        ),
        select_keys("audience", audience, parse_counter("profile_id"), "line_no"),
    ]
    duplicate_count = (count("*") - 1).alias("surplus_rows")
    return (
        union_all(key_dfs)
        .groupBy("dataset", "key_text")
        .agg(
            duplicate_count,
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
        )
        .filter(col("surplus_rows") > 0)
    )


def count_defaulted_fields(records: DataFrame) -> DataFrame:
    """Count missing and unparseable raw values separately for each landing date and field."""

    def build_field_counts(name: str) -> Column:
        value = col(name)
        is_unparseable = (
            (value != "") & _FIELD_PARSERS[name](value).isNull()
            if name in _FIELD_PARSERS
            else lit(False)
        )
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("record_count"),
            count_if(value.isNull() | (value == "")).alias("missing_count"),
            count_if(is_unparseable).alias("unreadable_count"),
        )

    return (
        flatten_records(records, ["landed_at"])
        .groupBy(utc_date("landed_at").alias("landing_date"))
        .agg(array(*map(build_field_counts, RECORD_FIELDS)).alias("fields"))
        .select("landing_date", inline("fields"))
    )


def find_orphan_keys(observations: DataFrame, built_at: datetime) -> DataFrame:
    """Return the video-day foreign keys missing from dimensions built from data that landed before ``built_at``."""

    def unpivot_keys(df: DataFrame) -> DataFrame:
        key_cols = ["date_key", "video_id", "channel_id", "topic_name"]
        string_keys = df.withColumns(
            {"date": col("date_key"), "date_key": col("date_key").cast("string")}
        )
        return string_keys.unpivot("date", key_cols, "column_name", "missing_value")

    dimension_keys = (
        unpivot_keys(observations.filter(col("landed_at") < built_at))
        .drop("date")
        .distinct()
    )
    return (
        unpivot_keys(deduplicate_video_days(observations))
        .groupBy("column_name", "missing_value")
        .agg(count("*").alias("fact_rows"), F.min("date").alias("first_date"))
        .join(dimension_keys, ["column_name", "missing_value"], "left_anti")
    )


def find_slug_collisions(tracked_topics: DataFrame) -> DataFrame:
    """Return each distinct tracked topic with its slug and the number of topics that share that slug."""
    topics = (
        tracked_topics.select(strip("topic").alias("topic"))
        .filter(col("topic") != "")
        .distinct()
    )
    topics_per_slug = count("*").over(Window.partitionBy("slug"))
    return topics.withColumn("slug", slugify("topic")).withColumn(
        "topics_on_slug", topics_per_slug
    )


def find_coverage_gaps(
    tracked_topics: DataFrame, observations: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each maximal date range from ``start`` to ``end`` in which a tracked topic has no observations."""
    topics = normalize_tracked_topics(tracked_topics)
    covered = (
        observations.filter(col("date_key").between(start, end))
        .select(topic_category(), "date_key")
        .distinct()
    )
    # Gaps lie between covered dates. Treat the days just outside the range as covered to catch leading and trailing gaps.
    boundaries = covered.join(topics, "topic_category").union(
        topics.withColumn("date_key", lit(end + timedelta(1)))
    )
    previous_date = lag("date_key").over(
        Window.partitionBy("topic_category").orderBy("date_key")
    )
    return (
        boundaries.withColumn(
            "gap_start", coalesce(date_add(previous_date, 1), lit(start))
        )
        .select(
            "topic_category",
            "gap_start",
            date_sub("date_key", 1).alias("gap_end"),
            datediff("date_key", "gap_start").alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )
