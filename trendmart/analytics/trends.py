"""Topic trends that are comparable over time, because each news story is counted once, on its own date."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    inline,
    lead,
    lit,
    rank,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from trendmart.functions.numbers import mean_rate, divide_rounded
from trendmart.functions.scores import trend_score
from trendmart.functions.times import date_range, snapshot_date, week_start
from trendmart.operators.matching import TopicMatcher
from trendmart.operators.observations import deduplicate_video_days, topic_category
from trendmart.operators.ranking import first_per_group, topic_rank
from trendmart.plans.rankings import topic_trends
from trendmart.session import run_concurrently
from trendmart.sources.scratch import materialize


def deduplicate_articles(articles: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``date_key`` and deduplicate articles by URL, keeping the earliest.

    Each article without a URL is treated as a distinct story.
    """
    has_url = coalesce(col("url") != "", lit(False))
    dedup_keys = [when(has_url, col("url")), when(~has_url, col("article_id"))]
    dated_articles = articles.withColumn("date_key", snapshot_date(as_of))
    return first_per_group(dated_articles, dedup_keys, ["date_key", "article_id"])


def extract_story_mentions(
    articles: DataFrame, topics: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one (``date_key``, ``topic_category``) row for each story and topic that it mentions."""
    # Tag before deduplicating so that the shuffle carries a few topic names instead of the article text.
    tagged_articles = TopicMatcher(topics).tag(articles)
    return deduplicate_articles(tagged_articles, as_of).select(
        "date_key", explode("topics").alias("topic_category")
    )


def _score_and_rank_topics(
    totals: DataFrame, mentions: DataFrame, period_col: str, rank_col: str
) -> DataFrame:
    story_counts = mentions.groupBy(period_col, "topic_category").agg(
        count("*").alias("story_count")
    )
    score = trend_score(
        col("video_count"), col("story_count"), col("avg_engagement_rate")
    )
    return (
        totals.join(story_counts, [period_col, "topic_category"], "left")
        .fillna(0, ["story_count"])
        .withColumn("trend_score", score)
        .withColumn(rank_col, topic_rank(period_col))
    )


def compute_daily_trends(
    video_days: DataFrame, articles: DataFrame, as_of: datetime
) -> DataFrame:
    """Score and rank lowercased topics per day, using that day's videos and news stories."""
    totals = materialize(
        video_days.groupBy("date_key", topic_category()).agg(
            count("*").alias("video_count"), mean_rate().alias("avg_engagement_rate")
        )
    )
    return _score_and_rank_topics(
        totals,
        extract_story_mentions(articles, totals, as_of),
        "date_key",
        "daily_rank",
    )


def compute_weekly_trends(
    observations: DataFrame, articles: DataFrame, as_of: datetime
) -> DataFrame:
    """Score and rank topics per week. Counters are cumulative, so only a video's last video-day of the week is used."""
    week_start_date = week_start("date_key")
    dedup_order = [desc("date_key"), desc("view_count"), "source_order"]
    videos = first_per_group(
        observations.withColumn("week_start", week_start_date),
        ["video_id", "week_start"],
        dedup_order,
    )
    totals = materialize(
        videos.groupBy("week_start", topic_category()).agg(
            count("*").alias("video_count"),
            F.sum("view_count").alias("total_views"),
            mean_rate().alias("avg_engagement_rate"),
        )
    )
    mentions = extract_story_mentions(articles, totals, as_of).withColumn(
        "week_start", week_start_date
    )
    return _score_and_rank_topics(totals, mentions, "week_start", "weekly_rank")


def compute_momentum(
    daily_trends: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    surge_factor: int = 2,
) -> DataFrame:
    """Compute each topic's day-over-day rank change and compare its score with a trailing baseline.

    The baseline is the topic's mean score over the preceding ``lookback_days`` days. A topic is surging if the
    baseline is positive and covers at least ``min_days`` days, and the score is at least ``surge_factor`` times it.
    """
    topic_window = Window.partitionBy("topic_category").orderBy("day_no")
    baseline_window = topic_window.rangeBetween(-lookback_days, -1)
    baseline = divide_rounded(
        F.sum("trend_score").over(baseline_window),
        count("*").over(baseline_window),
        places=4,
    )
    momentum = daily_trends.withColumn("day_no", unix_date("date_key")).select(
        "date_key",
        "topic_category",
        "trend_score",
        "daily_rank",
        (
            F.max("daily_rank").over(topic_window.rangeBetween(-1, -1))
            - col("daily_rank")
        ).alias("rank_gain"),
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
        baseline.cast("decimal(18,4)").alias("baseline_score"),
    )
    has_baseline = (col("baseline_days") >= min_days) & (col("baseline_score") > 0)
    is_surging = has_baseline & (
        col("trend_score") >= surge_factor * col("baseline_score")
    )
    return momentum.withColumn("is_surging", coalesce(is_surging, lit(False)))


def find_restated_trends(
    observations: DataFrame, articles: DataFrame, build_date: date
) -> DataFrame:
    """Return the topic-days that a rebuild adds, removes or changes relative to a build at the start of ``build_date``."""
    join_keys = ["date_key", "topic_name"]
    measures = ["video_count", "news_article_count", "trend_score", "rank"]
    is_past = col("date_key") < build_date
    landed_before_build = col("landed_at") < datetime.combine(
        build_date, time(), timezone.utc
    )
    inputs = {
        "old": (
            observations.filter(landed_before_build & is_past),
            articles.filter(landed_before_build),
        ),
        "new": (observations, articles),
    }

    def build_trends(version: str) -> DataFrame:
        input_observations, input_articles = inputs[version]
        trends = topic_trends(
            deduplicate_video_days(input_observations), input_articles
        ).withColumnRenamed("daily_topic_rank", "rank")
        return trends.filter(is_past).select(
            *join_keys, struct(*measures).alias(version)
        )

    old_trends, new_trends = run_concurrently(
        observations.sparkSession, build_trends, inputs
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    comparison_cols = (
        col(f"{version}.{name}").alias(f"{version}_{name}")
        for name in measures
        for version in inputs
    )
    changed_rows = old_trends.join(new_trends, join_keys, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed_rows.select(
        *join_keys, change_type.alias("change_type"), *comparison_cols
    )


def news_video_lag(
    observations: DataFrame,
    articles: DataFrame,
    as_of: datetime,
    start: date,
    end: date,
    max_lag: int = 3,
) -> DataFrame:
    """Correlate each topic's daily story count with its new video count ``lag_days`` later, for each lag."""
    topics = materialize(observations.select(topic_category()).distinct())
    first_observations = first_per_group(
        observations, ["video_id"], ["date_key", desc("view_count"), "source_order"]
    )
    events = (
        topics.select(explode(date_range(start, end)), "topic_category", lit(0), lit(0))
        .union(
            extract_story_mentions(articles, topics, as_of).select("*", lit(1), lit(0))
        )
        .union(first_observations.select("date_key", topic_category(), lit(0), lit(1)))
        .toDF("date_key", "topic_category", "story", "video")
        .filter(col("date_key").between(start, end))
    )
    series = events.groupBy("topic_category", "date_key").agg(
        F.sum("story").alias("x"), F.sum("video").alias("videos")
    )
    topic_window = Window.partitionBy("topic_category").orderBy("date_key")
    lags = range(-max_lag, max_lag + 1)
    lag_structs = (
        struct(
            lit(lag).alias("lag_days"),
            lead("videos", lag).over(topic_window).alias("y"),
        )
        for lag in lags
    )
    return (
        series.withColumn("shifted", array(*lag_structs))
        .select("topic_category", "x", inline("shifted"))
        .dropna(subset="y")
        .groupBy("topic_category", "lag_days")
        .agg(
            count("*").cast("int").alias("day_pairs"),
            F.round(_pearson_correlation("x", "y"), 6).alias("correlation"),
        )
    )


def backtest_trend_score(
    video_days: DataFrame, articles: DataFrame, as_of: datetime
) -> DataFrame:
    """Measure, per date, how well the trend score and each of its components rank topics by next-day view gain.

    A topic's outcome is the total views its videos on that date gain by the next day. The metric is Spearman's correlation.
    """
    daily_metrics = materialize(
        video_days.select(
            "date_key", "video_id", "topic_name", "view_count", "engagement_rate"
        )
    )
    video_window = Window.partitionBy("video_id").orderBy("date_key")
    view_gains = daily_metrics.filter(col("view_count") > 0).withColumns(
        {
            "gain": lead("view_count").over(video_window) - col("view_count"),
            "days_between": datediff(lead("date_key").over(video_window), "date_key"),
        }
    )
    outcomes = view_gains.filter(col("days_between") == 1).groupBy(
        "date_key", topic_category()
    )
    outcomes = outcomes.agg(F.sum(col("gain").cast("decimal(19,0)")).alias("outcome"))
    predictors = ["trend_score", "video_count", "story_count", "avg_engagement_rate"]

    def doubled_average_rank(column: str) -> Column:
        rank_window = Window.partitionBy("date_key", "predictor").orderBy(column)
        return rank().over(rank_window) + count("*").over(rank_window)

    return (
        compute_daily_trends(daily_metrics, articles, as_of)
        .join(outcomes, ["date_key", "topic_category"])
        .unpivot(["date_key", "outcome"], predictors, "predictor", "value")
        .withColumns(
            {"x": doubled_average_rank("value"), "y": doubled_average_rank("outcome")}
        )
        .groupBy("date_key", "predictor")
        .agg(
            count("*").alias("topic_count"),
            F.round(_pearson_correlation("x", "y"), 6).alias("rank_correlation"),
        )
    )


def _pearson_correlation(x: str, y: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two integer columns.

    Uses exact decimal sums so that a constant series yields null instead of floating-point noise.
    """

    def scaled_covariance(a: str, b: str) -> Column:
        decimal_a = col(a).cast("decimal(14,0)")
        decimal_b = col(b).cast("decimal(14,0)")
        return (
            count("*") * F.sum(decimal_a * decimal_b)
            - F.sum(decimal_a) * F.sum(decimal_b)
        ).cast("double")

    return try_divide(
        scaled_covariance(x, y), sqrt(scaled_covariance(x, x) * scaled_covariance(y, y))
    )
