"""Topic co-occurrence in video searches and news articles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
)

from trendmart.operators.graphs import connected_components
from trendmart.operators.itemsets import (
    item_counts,
    pair_counts,
    total_weight,
    count_distinct_sets,
)
from trendmart.operators.matching import TopicMatcher
from trendmart.operators.observations import UNKNOWN_TOPIC, topic_category
from trendmart.sources.scratch import materialize


def _build_topic_sets(observations: DataFrame) -> DataFrame:
    """Collect each video's known topics and count the distinct sets. Set size is bounded by the number of topics."""
    video_topics = observations.select("video_id", topic_category()).filter(
        col("topic_category") != UNKNOWN_TOPIC
    )
    return count_distinct_sets(
        video_topics.groupBy("video_id").agg(
            sort_array(collect_set("topic_category")).alias("items")
        )
    )


def _count_overlaps(topic_sets: DataFrame) -> DataFrame:
    return pair_counts(topic_sets).withColumn(
        "either", col("holders_a") + col("holders_b") - col("shared")
    )


def compute_topic_overlap(observations: DataFrame) -> DataFrame:
    """Return the topic pairs whose search results share a video, with the Jaccard similarity of their video sets."""
    return (
        _count_overlaps(_build_topic_sets(observations))
        .select(
            "a", "b", "holders_a", "holders_b", "shared", col("shared") / col("either")
        )
        .toDF("topic_a", "topic_b", "videos_a", "videos_b", "shared_videos", "jaccard")
    )


def cluster_topics(
    observations: DataFrame,
    min_shared: int = 2,
    min_jaccard: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Cluster topics into connected components, linking pairs whose video overlap meets both thresholds."""
    topic_sets = _build_topic_sets(observations)
    is_similar = (
        col("shared") * min_jaccard.denominator >= col("either") * min_jaccard.numerator
    )
    edges = materialize(
        _count_overlaps(topic_sets)
        .filter((col("shared") >= min_shared) & is_similar)
        .select("a", "b")
    )
    components = connected_components(
        item_counts(topic_sets).select(col("item").alias("node")), edges
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        components.join(component_sizes, "component")
        .join(degrees, "node", "left")
        .select("node", "component", "size", coalesce("count", lit(0)))
        .toDF("topic_category", "family_name", "family_size", "link_count")
    )


def compute_co_mentions(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the topic pairs mentioned in the same article. Lift above 1 means they co-occur more often than by chance."""
    topic_sets = count_distinct_sets(
        TopicMatcher(topics).tag(articles.select("search_text")).toDF("items")
    )
    support_product = col("holders_a").cast("double") * col("holders_b")
    lift = col("shared").cast("double") * total_weight(topic_sets) / support_product
    return (
        pair_counts(topic_sets)
        .select("a", "b", "holders_a", "holders_b", "shared", lift)
        .toDF(
            "topic_a", "topic_b", "articles_a", "articles_b", "shared_articles", "lift"
        )
    )
