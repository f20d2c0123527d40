"""Tests for greedy string tiling and candidate pair generation, checked against brute force."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_text,
    get_preserved_columns,
    with_conflicting_columns,
    make_words,
)
from tests.support import rows
from trendmart.llm import decontamination, queries
from trendmart.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    find_greedy_tiles,
)
from trendmart.llm.tables import TABLE_SCHEMAS, read_table
from trendmart.session import temporary_settings


def make_benchmark_df(spark, items):
    return create_df(spark, TABLE_SCHEMAS["benchmark"], items)


def reference_greedy_tiles(
    item: list, document: list, min_match: int
) -> list[tuple[int, int, int]]:
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        best = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(document))):
            pairs = [*zip(item[i:], document[j:]), (None, None)]
            length = next(
                n
                for n, (item_token, doc_token) in enumerate(pairs)
                if item_token is None or item_token != doc_token
            )
            best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length] = document[j : j + length] = [None] * length


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, document, min_match):
    arrays = (
        np.array(item, np.int64),
        np.array(document, np.int64),
        np.arange(len(document)),
    )
    assert find_greedy_tiles(*arrays, min_match) == reference_greedy_tiles(
        item, document, min_match
    )


@pytest.mark.parametrize("threshold, broadcast_limit", [(0.5, "10m"), (0.75, "-1")])
def test_finds_all_pairs_meeting_threshold(spark, threshold, broadcast_limit):
    rng = random.Random(3)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(0, size)) for _ in range(30)]
        for size in (14, 40)
    )
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_greedy_tiles(item, text, 3)
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= threshold
        ):
            expected.append((doc_id, item_id, coverage, tiles))
    input_dfs = documents(spark, [*map(" ".join, texts)]), make_benchmark_df(
        spark, [*enumerate(map(" ".join, items))]
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert (
            len(expected) > 20
            and sorted(find_benchmark_matches(*input_dfs, threshold, 3).collect())
            == expected
        )


def test_handles_reordered_passages_and_edge_case_rows(spark):
    item = make_words(1, 40)
    passages = [" ".join(item[start : start + 8]) for start in range(0, 40, 8)]
    cases = [
        (0, f" {make_text(2, 30)} ".join(reversed(passages)), 1.0),
        (1, make_text(3, 150_000) + "\n" + ", ".join(item).upper() + "!", 1.0),
        (2, " ".join(item[10:30]), 0.5),
        (2, " ".join(item[10:30]), 0.5),
        (3, " ".join(item[10:29]), 0.0),
        (4, " ".join(passages[:1] * 9), 0.0),
        (5, " ".join(reversed(item)) + " too short", 0.0),
        (6, None, 0.0),
        (7, "", 0.0),
        (None, " ".join(item), 0.0),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    benchmark_df = make_benchmark_df(
        spark,
        [
            *[(1, " ".join(item))] * 2,
            (2, None),
            (3, ""),
            (4, "too short"),
            (None, make_text(2, 30)),
        ],
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    expected = [
        (doc_id, coverage > 0, coverage, int(coverage > 0))
        for doc_id, _, coverage in cases
    ]
    assert rows(flagged_df, "doc_id", "contaminated", "coverage", "n_items") == [
        expected[-1],
        *expected[:-1],
    ]
    assert get_preserved_columns(flagged_df) == set(CONFLICTING_COLUMN_NAMES)


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
        ).count()
        == 0
    )


def test_common_phrase_does_not_inflate_candidate_pairs(spark, monkeypatch):
    row_counts = {}
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts[tuple(materialized_df.columns)] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [
        f"which of the following is true {make_text(seed, 10)}" for seed in range(50)
    ]
    texts = [
        f"which of the following is true {make_text(seed, 30)}"
        for seed in range(100, 300)
    ] + items[:2]
    matches_df = find_benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert (
        rows(matches_df, "doc_id", "item_id") == [(200, 0), (201, 1)]
        and row_counts["doc_id", "item_id"] == 2
    )


def test_sample_corpus_matches_substring_search(spark, data_dir):
    items = [text for (text,) in rows(read_table(spark, data_dir, "benchmark"), "text")]
    records = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in records
    ]
    assert (
        rows(queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
