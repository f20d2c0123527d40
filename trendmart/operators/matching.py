"""Topic matching for articles.

An article mentions a topic if every word of the topic is a substring of its ``search_text``, in any
order: "art" matches "party", and "red car" matches "carts are red". Both matching strategies avoid
a cross join of articles and topics.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    when,
)

from trendmart.functions.text import distinct_words, search_text, strip
from trendmart.operators.joins import lookup_join
from trendmart.operators.observations import topic_category
from trendmart.sources.scratch import materialize

# Limits on the number of topics and the size of each topic for broadcasting to executors.
MAX_BROADCAST_TOPICS = 20_000
MAX_BROADCAST_TOPIC_BYTES = 1_000


def with_search_text(articles: DataFrame) -> DataFrame:
    """Add ``search_text``, built from an article's full title, description and content."""
    return articles.withColumn(
        "search_text", search_text("title", "description", "content")
    )


def normalize_tracked_topics(tracked_topics: DataFrame) -> DataFrame:
    """Strip, lowercase and deduplicate the configured topics, dropping blank entries."""
    return (
        tracked_topics.select(topic_category(strip("topic")))
        .filter(col("topic_category") != "")
        .distinct()
    )


class TopicMatcher:
    """Tags articles with the ``topic_category`` values of ``topics`` that they mention.

    If there are at most ``max_broadcast_topics`` topics and all are short, they are broadcast and each text is
    scanned once without a shuffle. Otherwise matching falls back to joins, with the same result.
    """

    def __init__(
        self, topics: DataFrame, max_broadcast_topics: int = MAX_BROADCAST_TOPICS
    ):
        tokenized = (
            topics.select("topic_category")
            .distinct()
            .withColumn("words", distinct_words("topic_category"))
        )
        short_topic = when(
            octet_length("topic_category") <= MAX_BROADCAST_TOPIC_BYTES, struct("*")
        )
        topic_rows = [
            row[0]
            for row in tokenized.select(short_topic).take(max_broadcast_topics + 1)
        ]
        self._shared = self._topics = None
        if len(topic_rows) <= max_broadcast_topics and all(topic_rows):
            self._shared = topics.sparkSession.sparkContext.broadcast(
                {name: words for name, words in topic_rows if words}
            )
        else:
            self._topics = materialize(tokenized)

    def tag(self, articles: DataFrame) -> DataFrame:
        """Replace ``search_text`` with ``topics``, a sorted and possibly empty array of mentioned topics."""
        tagged = (
            self._tag_by_scan(articles)
            if self._shared
            else self._tag_by_joins(articles)
        )
        return tagged.select(
            *(name for name in articles.columns if name != "search_text"), "topics"
        )

    def mentions(self, articles: DataFrame) -> DataFrame:
        """Return one row per article and mentioned ``topic_category``."""
        # With a plain explode, Spark adds a filter on the array size, which would run the matching twice per text.
        pairs = self.tag(articles).withColumn("topic_category", explode_outer("topics"))
        return pairs.filter(col("topic_category").isNotNull()).drop("topics")

    def _tag_by_scan(self, articles: DataFrame) -> DataFrame:
        """Tag articles in linear time with an Aho-Corasick automaton, since Spark has no multi-pattern search."""
        broadcast_topics = self._shared

        @arrow_udf("array<string>")
        def match_topics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_counts = Counter(
                word for words in broadcast_topics.value.values() for word in words
            )
            automaton = ahocorasick.Automaton()
            for word in word_counts:
                automaton.add_word(word, word)
            automaton.make_automaton()
            by_rarest_word = defaultdict(list)
            for topic, words in broadcast_topics.value.items():
                by_rarest_word[min(words, key=word_counts.get)].append(
                    (topic, frozenset(words))
                )

            def find_topics(text: str) -> list[str]:
                matched = (
                    {word for _, word in automaton.iter(text)} if word_counts else set()
                )
                return sorted(
                    topic
                    for word in matched
                    for topic, words in by_rarest_word[word]
                    if words <= matched
                )

            for texts in batches:
                yield pa.array(
                    [find_topics(text) for text in texts.to_pylist()],
                    pa.list_(pa.string()),
                )

        return articles.withColumn("topics", match_topics("search_text"))

    def _tag_by_joins(self, articles: DataFrame) -> DataFrame:
        """Tag articles using joins. Topic words contain no whitespace, so searching the texts' distinct words suffices."""
        keyed = articles.withColumn("text_id", unhex(sha2("search_text", 256)))
        text_words = keyed.select(
            "text_id", explode(distinct_words("search_text")).alias("text")
        )
        topic_words = self._topics.select(
            "topic_category", "words", explode("words").alias("term")
        )
        substring_matches = materialize(
            substring_join(text_words.select("text"), topic_words.select("term"))
        )
        matches_by_text = lookup_join(text_words, substring_matches, "text").groupBy(
            "text_id"
        )
        matched_terms = materialize(
            matches_by_text.agg(collect_set("term").alias("found"))
        )

        term_counts = topic_words.groupBy("term").agg(count("*").alias("uses"))
        rarest_term = F.min(struct("uses", "term"))["term"].alias("term")
        topic_index = (
            topic_words.join(materialize(term_counts), "term")
            .groupBy("topic_category", "words")
            .agg(rarest_term)
        )
        tags = (
            lookup_join(
                matched_terms.withColumn("term", explode("found")),
                materialize(topic_index),
                "term",
            )
            .filter(size(array_except("words", "found")) == 0)
            .groupBy("text_id")
            .agg(sort_array(collect_list("topic_category")).alias("topics"))
        )
        tagged = lookup_join(keyed, materialize(tags), "text_id", how="left")
        return tagged.withColumn("topics", coalesce("topics", array()))


def substring_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct pairs of a short ``text`` and a non-empty ``term`` that is a substring of it.

    Each text is exploded into n-grams for every distinct term length, which turns the search into an
    equi-join. The n-grams are sliced from the UTF-8 bytes, which can be indexed in constant time.
    """
    terms = materialize(terms.distinct())
    term_lengths = [
        row[0] for row in terms.select(octet_length("term")).distinct().collect()
    ]
    keyed = materialize(
        texts.distinct().withColumn("text_id", unhex(sha2("text", 256)))
    )
    last_start = length("bytes") - col("length") + 1
    ngrams = (
        keyed.select("text_id", col("text").cast("binary").alias("bytes"))
        .withColumn("length", explode(lit(term_lengths).cast("array<int>")))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("text_id", substr("bytes", "start", "length").alias("piece"))
    )
    matches = lookup_join(
        ngrams, terms.withColumn("piece", col("term").cast("binary")), "piece"
    )
    return (
        matches.select("text_id", "term")
        .distinct()
        .join(keyed, "text_id")
        .select("text", "term")
    )
