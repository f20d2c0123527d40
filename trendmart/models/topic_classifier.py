"""Video topic classification from titles and descriptions.

Each unigram and bigram casts a weighted vote for the topics it occurred with in training. The model is a
table of these votes and scoring is a join, so neither the vocabulary nor the set of topics has to fit
in one machine's memory. Votes are integers, which makes their sums deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    desc,
    explode,
    floor,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from trendmart.functions.text import or_empty, terms
from trendmart.operators.joins import lookup_join
from trendmart.operators.observations import UNKNOWN_TOPIC, most_viewed_struct
from trendmart.sources.scratch import materialize

# A feature only votes for topics with at least this share of its videos, which caps it at ten topics.
_MIN_SHARE = 0.1

# Pseudocount added to each feature's video total when computing shares, to down-weight rare features.
_SMOOTHING = 2

_VOTE_SCALE = 1_000_000


def _features() -> Column:
    def extract_ngrams(column_name: str) -> Column:
        unigrams = terms(or_empty(column_name))
        bigrams = regexp_extract_all(
            array_join(unigrams, " "), lit("(?<![^ ])(?=([^ ]++ [^ ]++))"), 1
        )
        return concat(unigrams, bigrams)

    return array_distinct(
        concat(extract_ngrams("title"), extract_ngrams("description"))
    )


def train(labelled: DataFrame) -> DataFrame:
    """Build the model: a ``vote`` per ``feature`` and ``topic``, proportional to the squared topic share of the feature."""
    features = labelled.select(explode(_features()).alias("feature"), "topic")
    counts = materialize(features.groupBy("feature", "topic").count())
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))
    share = col("count") / (col("total") + _SMOOTHING)
    vote = floor(share * share * _VOTE_SCALE).alias("vote")
    return materialize(
        counts.join(totals, "feature")
        .filter(share >= _MIN_SHARE)
        .select("feature", "topic", vote)
    )


def predict(model: DataFrame, videos: DataFrame, fallback: str | None) -> DataFrame:
    """Add ``predicted_topic`` and ``confidence`` (its vote share). Videos with no votes get ``fallback``, if set, and 0."""
    top_topics = (
        lookup_join(
            videos.select("video_id", explode(_features()).alias("feature")),
            model,
            "feature",
        )
        .groupBy("video_id", "topic")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("video_id")
        .agg(
            F.min(struct(-col("votes"), "topic"))["topic"].alias("predicted_topic"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    predictions = videos.join(top_topics, "video_id", "left")
    return (
        predictions
        if fallback is None
        else predictions.fillna({"predicted_topic": fallback, "confidence": 0.0})
    )


def classify_new_videos(observations: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on videos with a known topic first seen before ``cutoff_date``, and predict topics for all other videos.

    ``observations`` must include ``raw_title`` and ``description`` from the source record.
    """
    most_viewed = observations.groupBy("video_id").agg(
        most_viewed_struct(["raw_title", "description", "topic_name"]).alias("best"),
        F.min("date_key").alias("first_seen"),
    )
    flattened = most_viewed.select(
        "video_id",
        "best.raw_title",
        "best.description",
        lower("best.topic_name"),
        "first_seen",
    )
    videos = materialize(
        flattened.toDF("video_id", "title", "description", "topic", "first_seen")
    )
    is_training = (col("first_seen") < cutoff_date) & (col("topic") != UNKNOWN_TOPIC)
    training_videos = videos.filter(is_training)
    majority_class = (
        training_videos.groupBy("topic").count().orderBy(desc("count"), "topic").first()
    )
    predictions = predict(
        train(training_videos),
        videos.filter(~is_training),
        majority_class and majority_class.topic,
    )
    return predictions.select(
        "video_id", col("topic").alias("actual_topic"), "predicted_topic", "confidence"
    )
