"""The seven dashboard reports, computed only from the views of the published warehouse."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trendmart.operators.joins import lookup_join
from trendmart.operators.quality import union_all
from trendmart.plans import reports
from trendmart.plans.catalog import register_warehouse
from trendmart.plans.views import VIEWS
from trendmart.session import run_concurrently
from trendmart.sources.scratch import materialize
from trendmart.sources.zones import Warehouse

CARD_SCHEMA = """
    report_name string, display_rank bigint, date_key date, persona string, business_goal string, topic_name string,
    channel_name string, video_title string, duration_seconds int, view_count bigint, like_count bigint,
    comment_count bigint, engagement_rate decimal(12,6), daily_view_rank bigint, recommendation_score decimal(18,2),
    recommendation_rank bigint, video_count bigint, news_article_count bigint, avg_engagement decimal(12,4),
    avg_engagement_rate decimal(12,6), trend_score decimal(18,4), daily_topic_rank bigint, videos_loaded bigint,
    channels_loaded bigint, topics_loaded bigint, total_views bigint, total_likes bigint, total_comments bigint
"""


def get_served_reports(
    warehouse: Warehouse, today: date, with_ids: bool = False
) -> dict[str, DataFrame]:
    """Return the reports by name, pinned to the currently served build even if another is published later.

    ``with_ids`` keeps ``video_id``, the tiebreaker in the most engaging videos report.
    """
    database = register_warehouse(warehouse)
    trends, videos, recommendations, daily_summary = (
        warehouse.spark.table(f"{database}.{view}") for view in VIEWS
    )
    return {
        "trending_topics_today": reports.trending_topics(trends, today),
        "topic_ranking_history": reports.topic_ranking_history(trends),
        "most_engaging_videos": reports.most_engaging_videos(
            videos, today, with_ids=with_ids
        ),
        "top20_videos_per_day": reports.most_viewed_per_day(videos),
        "profile_top3_today": reports.profile_picks_today(recommendations, today),
        "profile_top3_per_day": reports.profile_picks_per_day(recommendations),
        "latest_daily_summaries": reports.latest_days(daily_summary),
    }


def build_dashboard_cards(warehouse: Warehouse, today: date) -> DataFrame:
    """Union all reports from :func:`get_served_reports`, adding each row's ``display_rank`` within its report.

    Rows with equal sort keys share a rank, and columns missing from a report are null.
    """
    served_reports = get_served_reports(warehouse, today, with_ids=True)

    def build_card(report_name: str) -> DataFrame:
        ranked = _with_display_rank(
            materialize(served_reports[report_name]), report_name
        ).withColumn("report_name", lit(report_name))
        return ranked.to(StructType.fromDDL(CARD_SCHEMA))

    return union_all(run_concurrently(warehouse.spark, build_card, served_reports))


def _with_display_rank(report: DataFrame, report_name: str) -> DataFrame:
    """Add ``display_rank``. Ties can make a report large, so rank only its distinct sort keys (a few per date and persona)."""
    sort_cols = [key.removeprefix("-") for key in reports.REPORT_SORT_KEYS[report_name]]
    window = Window.partitionBy(lit(report_name)).orderBy(
        *reports.get_sort_order(report_name)
    )
    counts = report.groupBy(*sort_cols).count()
    ranks = counts.select(
        *sort_cols,
        (F.sum("count").over(window) - col("count") + 1).alias("display_rank"),
    )
    return lookup_join(report, materialize(ranks), *sort_cols)
