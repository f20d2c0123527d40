"""Validate the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, when

from tests.builders import create_df
from tests.support import assert_tables_equal, rows, run_statement
from trendmart import session
from trendmart.operators.graphs import connected_components, page_rank
from trendmart.operators.itemsets import greedy_max_coverage, count_distinct_sets
from trendmart.operators.matching import (
    MAX_BROADCAST_TOPIC_BYTES,
    TopicMatcher,
    substring_join,
)
from trendmart.operators.ranking import (
    with_row_number_by_integers,
    with_row_number,
    with_rank,
)
from trendmart.queries.audience import topic_audience_cover
from trendmart.queries.insights import channel_search_authority
from trendmart.session import temporary_settings


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    key = when(col("id") % 3 == 0, "hot").otherwise(F.hex(F.hash("id")))
    keyed_df = spark.range(size).withColumn("key", key)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(keyed_df, ["key", "id"], "number")
    assert len(numbered_df.inputFiles()) > 1 or size < 2
    assert rows(numbered_df, "number", "key", "id") == [
        (n, *row) for n, row in enumerate(rows(keyed_df, "key", "id"), 1)
    ]


@pytest.mark.parametrize(
    "size, key",
    [
        (0, "id"),
        (3_000, "hash(id) % 50"),
        (3_000, "xxhash64(id % 50)"),
        (3_000, "nullif(id % 50, 7)"),
    ],
    ids=["empty", "narrow", "wide", "nulls"],
)
def test_row_number_by_integers_bounds_partition_size(spark, monkeypatch, size, key):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    keyed_df = spark.range(size).selectExpr(f"{key} AS key", "id", "hex(id) AS label")
    numbered_df = with_row_number_by_integers(keyed_df, ["key", "id"], "number")
    assert (
        numbered_df.dtypes[1:] == keyed_df.dtypes
        and len(numbered_df.inputFiles()) >= size / 100
    )
    assert rows(numbered_df) == [(n, *row) for n, row in enumerate(rows(keyed_df), 1)]


@pytest.mark.parametrize("band, top", [(None, None), (7, None), (None, 4)])
def test_with_rank_matches_window_rank(spark, band, top):
    value = when(col("id") % 3 == 0, 20).otherwise(F.hash("id") % 90)
    values_df = spark.range(900).select(
        "id", (col("id") % 4).alias("group"), value.alias("value")
    )
    expected_df = values_df.withColumn(
        "rank",
        rank().over(Window.partitionBy("group").orderBy(desc("value"))).cast("long"),
    )
    actual_df = with_rank(values_df, ["group"], "value", "rank", band, top).select(
        *expected_df.columns
    )
    assert_tables_equal(actual_df, expected_df.filter(col("rank") <= (top or 900)))


@pytest.mark.parametrize(
    "limit, extra",
    [(100, "x"), (0, "x"), (100, "y" * (MAX_BROADCAST_TOPIC_BYTES + 1))],
    ids=["scan", "many", "long"],
)
def test_both_matching_strategies_find_the_same_topics(spark, limit, extra):
    topics = [
        "art",
        "red car",
        "car\xa0red",
        "a a",
        "c++",
        ".*",
        "折り紙",
        "café",
        "ar",
        " ",
        extra,
    ]
    texts = [
        "party",
        "carts are red",
        "party",
        "cafe",
        "c++ 折り紙を",
        "",
        "a r t",
        "z" * 40_000 + "café",
        extra,
    ]
    matcher = TopicMatcher(
        create_df(spark, "topic_category string", [(topic,) for topic in topics]), limit
    )
    tagged_df = matcher.tag(
        create_df(spark, "id int, search_text string", list(enumerate(texts)))
    )
    assert rows(tagged_df) == [
        (
            text_id,
            sorted(
                topic
                for topic in topics
                if topic.split() and all(word in text for word in topic.split())
            ),
        )
        for text_id, text in enumerate(texts)
    ]


def test_matcher_without_topics_returns_no_matches(spark):
    matcher = TopicMatcher(create_df(spark, "topic_category string", []))
    assert rows(
        matcher.tag(create_df(spark, "id int, search_text string", [(1, "text")]))
    ) == [(1, [])]


def test_substring_join(spark):
    texts = ["green tea", "tea", "é", "ããã", ""]
    terms = ["tea", "n t", "e", "é", "ã", "green tea!", "tea"]
    matches_df = substring_join(
        create_df(spark, "text string", list(zip(texts))),
        create_df(spark, "term string", list(zip(terms))),
    )
    assert rows(matches_df) == sorted(
        {(text, term) for text in texts for term in terms if term in text}
    )


def test_connected_components_on_long_chains_with_random_node_order(spark):
    nodes = random.Random(3).sample(range(100), 100)
    chains = [nodes[:70], nodes[70:98], nodes[98:99], nodes[99:]]
    edges_df = create_df(
        spark,
        "a int, b int",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    components_df = connected_components(
        create_df(spark, "node int", list(zip(nodes))), edges_df
    )
    assert rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def reference_page_rank(nodes, edges, iterations):
    scores, out_degree = dict.fromkeys(nodes, 1 / len(nodes)), Counter(
        source for source, _ in edges
    )
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    edges_df = create_df(
        spark,
        "source string, target string, weight long",
        [("a", "b", 2), ("a", "c", 1), ("b", "a", 1)],
    )
    scores_df = page_rank(
        create_df(spark, "node string", list(zip("abcd"))),
        edges_df,
        iterations=3,
        damping=0.85,
    )
    assert dict(rows(scores_df)) == pytest.approx(
        reference_page_rank("abcd", ["ab", "ab", "ac", "ba"], 3), rel=1e-12
    )


def test_channel_authority_matches_reference_page_rank(spark, data_dir):
    hit_details = rows(
        run_statement(data_dir, "search_hit_details"),
        "response_id",
        "hit_pos",
        "channel_id",
    )
    hits = [(response, channel) for response, _, channel in hit_details if channel]
    edges = [
        (source, target)
        for (prev_response, target), (response, source) in pairwise(hits)
        if prev_response == response and target != source
    ]
    result = rows(channel_search_authority(spark, data_dir))
    expected = reference_page_rank({channel for *_, channel in hits}, edges, 20)
    assert {channel: score for channel, _, score in result} == pytest.approx(
        expected, rel=1e-9
    )
    assert {channel: count for channel, count, _ in result if count} == Counter(
        target for _, target in edges
    )


def test_greedy_max_coverage_breaks_ties_by_smallest_item_and_stops_when_exhausted(
    spark,
):
    sets_df = create_df(
        spark,
        "items array<string>",
        [(["a", "b"],), (["a", "b"],), (["b", "c"],), (["d"],), (["c"],), ([],)],
    )
    assert greedy_max_coverage(count_distinct_sets(sets_df), 10) == [
        ("b", 3),
        ("c", 1),
        ("d", 1),
    ]


def test_audience_cover_matches_greedy_reference(spark, data_dir):
    uncovered = [
        set(tokens)
        for (tokens,) in rows(run_statement(data_dir, "viewers"), "preferred_tokens")
    ]
    audience_size, expected = len(uncovered), []
    for pick_no in range(1, 11):
        reach = Counter(token for tokens in uncovered for token in tokens)
        best_token = min(reach, key=lambda token: (-reach[token], token))
        uncovered = [tokens for tokens in uncovered if best_token not in tokens]
        expected.append(
            (
                pick_no,
                best_token,
                reach[best_token],
                audience_size - len(uncovered),
                (audience_size - len(uncovered)) / audience_size,
            )
        )
    assert rows(topic_audience_cover(spark, data_dir)) == expected
