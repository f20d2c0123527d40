"""Discovery of news themes that are not covered by any tracked topic.

Stories that mention a tracked topic form the background corpus; the rest are *uncovered*. Common words are equally
frequent in both sets, while a tracked topic's vocabulary is more frequent in the background. Keywords are the words
that are significantly overrepresented in uncovered stories. Keywords that co-occur far more often than expected by
chance are clustered into a theme. This requires neither a stop-word list nor a fixed number of clusters.
"""

from datetime import datetime
from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    ln,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
)

from trendmart.analytics.trends import deduplicate_articles
from trendmart.functions.text import terms
from trendmart.operators.graphs import connected_components
from trendmart.operators.itemsets import pair_counts, count_distinct_sets
from trendmart.operators.joins import lookup_join
from trendmart.operators.matching import TopicMatcher, normalize_tracked_topics
from trendmart.operators.ranking import first_per_group
from trendmart.sources.scratch import materialize

# HTML tags, entities and truncation markers such as "[+4749 chars]", which are feed artifacts rather than content.
_NOISE_PATTERN = r"<[^<>]*+>|&#?\w++;|\[\+\d++ chars\]"

# Family-wise error rate: the maximum probability of reporting any keyword when the data is only noise.
_SIGNIFICANCE_LEVEL = 0.05

# Minimum lift (observed / expected co-occurrences) and log-likelihood ratio (in nats) for linking two keywords.
_MIN_LIFT = 3
_MIN_EVIDENCE = 12


def discover_themes(
    articles: DataFrame,
    tracked_topics: DataFrame,
    as_of: datetime,
    min_stories: int = 3,
) -> DataFrame:
    """Return significant themes found on multiple days and in at least ``min_stories`` uncovered stories.

    ``theme`` is the top keyword, usable as a search term, and ``keywords`` lists them all. A story belongs to a theme
    if it contains any of them. Rows are sorted by descending ``distinctness``, a z-score. The result is empty if
    nothing is significant, or if the stories are all covered or all uncovered, leaving nothing to compare.
    """
    stories = materialize(
        _tokenize_stories(articles, normalize_tracked_topics(tracked_topics), as_of)
    )
    n_stories, n_uncovered = stories.agg(F.count("*"), count_if("is_uncovered")).first()
    base_rate = (n_uncovered + 0.5) / (n_stories + 1)
    count_aggs = [
        F.count("*").alias("story_count"),
        count_if("is_uncovered").alias("uncovered_stories"),
    ]
    expected = col("story_count") * base_rate
    distinctness = (col("uncovered_stories") - expected) / sqrt(
        expected * (1 - base_rate)
    )

    words = stories.select(
        "article_id", "date_key", "is_uncovered", explode("words").alias("word")
    )
    candidates = (
        words.filter(col("word").rlike(r"\p{L}.|.\p{L}"))
        .groupBy("word")
        .agg(*count_aggs)
    )
    candidates = materialize(
        candidates.filter(col("story_count") >= min_stories).withColumn(
            "distinctness", distinctness
        )
    )
    # Each word is a separate hypothesis test, so split the significance level evenly across words (Bonferroni).
    # Exclude words too rare to reach significance even if all their stories are uncovered (Tarone).
    candidates = candidates.filter(
        -log(base_rate) * col("story_count")
        >= log(max(candidates.count(), 1) / _SIGNIFICANCE_LEVEL)
    )
    is_significant = _binomial_tail_score(base_rate) >= log(
        max(candidates.count(), 1) / _SIGNIFICANCE_LEVEL
    )
    is_overrepresented = (col("distinctness") > 0) & (
        col("uncovered_stories") >= min_stories
    )
    keywords = materialize(candidates.filter(is_overrepresented & is_significant))
    occurrences = materialize(lookup_join(words, keywords, "word", how="left_semi"))
    edges = _find_strongest_associations(occurrences, n_stories, min_stories)
    components = connected_components(
        keywords.select(col("word").alias("node")), edges
    ).toDF("word", "component")

    themes = (
        lookup_join(occurrences, components, "word")
        .groupBy("component", "article_id", "date_key", "is_uncovered")
        .count()
        .groupBy("component")
        .agg(
            *count_aggs,
            count_distinct("date_key").alias("active_days"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
            F.max(struct("is_uncovered", "count", "article_id"))["article_id"].alias(
                "example_article_id"
            ),
        )
        .filter(col("active_days") > 1)
    )
    return (
        themes.join(_names(keywords.join(components, "word")), "component")
        .select(
            "theme", "keywords", distinctness.alias("distinctness"), *themes.columns[1:]
        )
        .orderBy(desc("distinctness"), "theme")
    )


def _binomial_tail_score(base_rate: float) -> Column:
    """Return the negative log upper-tail p-value of a word's uncovered story count. Valid only above the expected count.

    The binomial tail is tightly bounded using Stirling's formula for its first term and a geometric series for the rest.
    """
    stories = col("story_count")
    uncovered = col("uncovered_stories")
    covered = stories - uncovered
    outcomes = (uncovered, base_rate), (covered, 1 - base_rate)
    exponent = sum(
        when(count > 0, count * ln(count / stories / rate)).otherwise(0)
        for count, rate in outcomes
    )
    decay = covered / (uncovered + 1) * base_rate / (1 - base_rate)
    return exponent + coalesce(
        ln(sqrt(2 * pi * uncovered * covered / stories) * (1 - decay)), lit(0)
    )


def _tokenize_stories(
    articles: DataFrame, tracked_topics: DataFrame, as_of: datetime
) -> DataFrame:
    """Tokenize stories into distinct ``words`` in order of appearance, and flag those that mention no tracked topic.

    Topics are matched on whole words here, since a substring match on "art" would cover nearly every story.
    """

    def delimit_words(words: Column | str) -> Column:
        return concat(lit("<"), array_join(words, "> <"), lit(">"))

    topic_terms = terms("topic_category")
    delimited_topics = tracked_topics.filter(size(topic_terms) > 0).select(
        delimit_words(topic_terms).alias("topic_category")
    )
    words = array_distinct(
        terms(regexp_replace("search_text", _NOISE_PATTERN, " "))
    ).alias("words")
    tokenized = deduplicate_articles(articles, as_of).select(
        "article_id", "date_key", words
    )
    tagged = TopicMatcher(delimited_topics).tag(
        tokenized.withColumn("search_text", delimit_words("words"))
    )
    return tagged.select(
        *tokenized.columns, (size("topics") == 0).alias("is_uncovered")
    )


def _find_strongest_associations(
    occurrences: DataFrame, n_stories: int, min_stories: int
) -> DataFrame:
    """For each keyword ``a``, return the keyword ``b`` with the highest story-level co-occurrence log-likelihood ratio.

    Keeping only the strongest edge per keyword prevents separate themes from merging.
    """
    per_story = occurrences.groupBy("article_id").agg(
        sort_array(collect_list("word")).alias("items")
    )
    observed = col("shared")
    expected = col("holders_a") / max(n_stories, 1) * col("holders_b")
    significant_pairs = (
        pair_counts(count_distinct_sets(per_story))
        .withColumn("evidence", observed * (ln(observed / expected) - 1) + expected)
        .filter(
            (observed >= min_stories)
            & (observed >= _MIN_LIFT * expected)
            & (col("evidence") >= _MIN_EVIDENCE)
        )
        .select("evidence", stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    )
    return first_per_group(significant_pairs, ["a"], [desc("evidence"), "b"]).select(
        "a", "b"
    )


def _names(keywords: DataFrame) -> DataFrame:
    ranked_words = sort_array(collect_list(struct(-col("distinctness"), "word")))[
        "word"
    ]
    return keywords.groupBy("component").agg(
        ranked_words[0].alias("theme"), array_join(ranked_words, ", ").alias("keywords")
    )
