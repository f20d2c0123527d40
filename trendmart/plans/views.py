"""The four SQL views over a stored star schema.

The views are SQL definitions over the eight tables and store no data. A day of videos or scores is too large for
a single ``RANK()`` window, so those ranks are computed from distinct-value counts and joined back, as in
:func:`trendmart.operators.ranking.rank_distinct_values`. Filters on ``date_key`` still push down to every fact scan.

The data may be heavily skewed toward one channel, view count or score, so joins on these keys are salted by video.
The smaller side is replicated only for salts that actually occur, so it never has more rows than the fact table.
"""

from pyspark.sql import DataFrame, SparkSession

from trendmart.operators.ranking import COUNTER_BUCKET_WIDTH
from trendmart.schemas import Tables

_SALT_EXPR = "int(pmod(video_key, 1024))"

TOPIC_TRENDS_SQL = """
    SELECT date_key, topic_name, video_count, news_article_count, total_views, total_likes, total_comments,
           avg_engagement_rate, trend_score,
           bigint(rank() OVER (PARTITION BY date_key ORDER BY trend_score DESC)) AS daily_topic_rank
    FROM fact_topic_daily_metrics JOIN dim_topic USING (topic_key)
"""

TOP_VIDEOS_SQL = f"""
    WITH days AS (
        SELECT *, {_SALT_EXPR} AS salt FROM fact_video_daily_metrics
    ), counts AS (
        SELECT date_key, view_count, floor(view_count / {COUNTER_BUCKET_WIDTH}) AS band, count(*) AS ties,
               collect_set(salt) AS salts
        FROM days
        GROUP BY date_key, view_count
    ), between_bands AS (
        SELECT date_key, band,
               sum(count(*)) OVER (PARTITION BY date_key ORDER BY band DESC) - count(*) AS above_band
        FROM (SELECT date_key, floor(view_count / {COUNTER_BUCKET_WIDTH}) AS band FROM days)
        GROUP BY date_key, band
    ), within_bands AS (
        SELECT date_key, band, view_count, salts,
               sum(ties) OVER (PARTITION BY date_key, band ORDER BY view_count DESC) - ties AS above_in_band
        FROM counts
    ), ranks AS (
        SELECT w.date_key AS rank_date, b.date_key AS band_date, view_count AS ranked_views,
               explode(salts) AS rank_salt, above_band + above_in_band + 1 AS daily_view_rank
        FROM within_bands w JOIN between_bands b ON w.date_key = b.date_key AND w.band = b.band
    ), channels AS (
        SELECT date_key, channel_key, explode(salts) AS salt, channel_name
        FROM (SELECT date_key, channel_key, collect_set(salt) AS salts FROM days GROUP BY date_key, channel_key)
        JOIN dim_channel USING (channel_key)
    )
    SELECT date_key, topic_name, channel_name, video_id, video_title, published_at, duration_seconds,
           view_count, like_count, comment_count, engagement_rate,
           try_add(like_count, comment_count) AS engagement_count, daily_view_rank
    FROM days
    -- Spark carries a filter across one join only, so both dates of the ranks are named here.
    JOIN ranks ON rank_date = date_key AND band_date = date_key AND ranked_views = view_count AND rank_salt = salt
    JOIN dim_topic USING (topic_key)
    JOIN channels USING (date_key, channel_key, salt)
    JOIN dim_video USING (video_key)
"""

PROFILE_RECOMMENDATIONS_SQL = f"""
    WITH scores AS (
        SELECT *, {_SALT_EXPR} AS salt FROM fact_profile_video_recommendations
    ), ranks AS (
        SELECT date_key, profile_key, recommendation_score, collect_set(salt) AS salts,
               sum(count(*)) OVER (PARTITION BY date_key, profile_key ORDER BY recommendation_score DESC)
                   - count(*) + 1 AS recommendation_rank
        FROM scores
        GROUP BY date_key, profile_key, recommendation_score
    ), personal_ranks AS (
        SELECT date_key, profile_key, recommendation_score, explode(salts) AS salt, recommendation_rank,
               persona, business_goal, available_time_minutes
        FROM ranks JOIN dim_user_profile USING (profile_key)
    ), videos AS (
        SELECT *, {_SALT_EXPR} AS salt FROM dim_video
    ), channels AS (
        SELECT channel_key, explode(salts) AS salt, channel_name
        FROM (SELECT channel_key, collect_set(salt) AS salts FROM videos GROUP BY channel_key)
        JOIN dim_channel USING (channel_key)
    ), described AS (
        SELECT date_key, video_key, channel_name, video_id, video_title, duration_seconds,
               view_count, engagement_rate
        FROM videos JOIN channels USING (channel_key, salt) JOIN fact_video_daily_metrics USING (video_key)
    )
    SELECT date_key, persona, business_goal, available_time_minutes, topic_name, channel_name, video_id,
           video_title, duration_seconds, view_count, engagement_rate, topical_affinity,
           recommendation_score, recommendation_rank
    FROM scores
    JOIN personal_ranks USING (date_key, profile_key, recommendation_score, salt)
    JOIN described USING (date_key, video_key)
    JOIN dim_topic USING (topic_key)
"""

DAILY_LOAD_SUMMARY_SQL = """
    WITH cells AS (
        SELECT date_key, channel_key, topic_key, count(*) AS videos, sum(view_count::decimal(19)) AS views,
               sum(like_count::decimal(19)) AS likes, sum(comment_count::decimal(19)) AS comments,
               sum(engagement_rate) AS rates
        FROM fact_video_daily_metrics
        GROUP BY date_key, channel_key, topic_key
    ), days AS (
        SELECT date_key, sum(videos) AS videos, count(DISTINCT channel_key) AS channels,
               count(DISTINCT topic_key) AS topics, try_cast(sum(views) AS bigint) AS total_views,
               try_cast(sum(likes) AS bigint) AS total_likes, try_cast(sum(comments) AS bigint) AS total_comments,
               CAST(sum(rates) * 10000 AS decimal(38,6)) AS shifted_rates
        FROM cells
        GROUP BY date_key
    )
    SELECT date_key, coalesce(videos, 0) AS videos_loaded, coalesce(channels, 0) AS channels_loaded,
           coalesce(topics, 0) AS topics_loaded, total_views, total_likes, total_comments,
           CAST(CAST(shifted_rates / videos AS decimal(30,6)) * 0.0001 AS decimal(16,10)) AS avg_engagement_rate
    FROM dim_date LEFT JOIN days USING (date_key)
"""

VIEWS = {
    "vw_topic_trends": TOPIC_TRENDS_SQL,
    "vw_top_videos": TOP_VIDEOS_SQL,
    "vw_profile_recommendations": PROFILE_RECOMMENDATIONS_SQL,
    "vw_daily_load_summary": DAILY_LOAD_SUMMARY_SQL,
}


def evaluate_view(spark: SparkSession, view_name: str, tables: Tables) -> DataFrame:
    """Evaluate a view against ``tables`` without modifying the session's existing tables or views."""
    return spark.sql(
        bind_table_sources(
            VIEWS[view_name], {table: f"{{{table}}}" for table in tables}
        ),
        **tables,
    )


def bind_table_sources(definition: str, sources: dict[str, str]) -> str:
    """Wrap a view definition in CTEs that bind each referenced table to its entry in ``sources``."""
    ctes = (
        f"{table} AS (SELECT * FROM {source})"
        for table, source in sources.items()
        if table in definition
    )
    return f"WITH {', '.join(ctes)} SELECT * FROM ({definition})"
