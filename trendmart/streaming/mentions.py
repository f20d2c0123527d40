"""Streaming job that counts tracked topic mentions in news articles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trendmart.functions.times import snapshot_date
from trendmart.operators.matching import (
    TopicMatcher,
    normalize_tracked_topics,
    with_search_text,
)
from trendmart.sources.feeds import stream_feed
from trendmart.sources.versions import VersionedTable
from trendmart.streaming.runner import run_available_batches


class TopicMentions:
    """Maintains the article count and latest landing time per date and tracked topic.

    The table is unpartitioned because it has one row per date and topic regardless of article volume. Counts
    are additive, so the table tracks batch IDs to avoid double-counting a replayed batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: datetime, tracked_topics: DataFrame
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._matcher = TopicMatcher(normalize_tracked_topics(tracked_topics))
        self._counts = VersionedTable(spark, f"{root}/mentions")

    def run(self, input_dir: str) -> None:
        """Ingest the unprocessed article files in ``input_dir``."""
        run_available_batches(
            stream_feed(self.spark, input_dir, "news_articles"), self.root, self.apply
        )

    def apply(self, articles: DataFrame, batch_id: int) -> None:
        mentions = self._matcher.mentions(with_search_text(articles)).select(
            snapshot_date(self.as_of).alias("date_key"),
            "topic_category",
            lit(1).alias("article_count"),
            col("landed_at").alias("last_landed_at"),
        )
        self._counts.merge(mentions, _merge_mention_counts, str(batch_id))

    def result(self) -> DataFrame:
        return self._counts.read()


def _merge_mention_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    grouped = stored.unionByName(new).groupBy("date_key", "topic_category")
    return grouped.agg(
        F.sum("article_count").alias("article_count"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
