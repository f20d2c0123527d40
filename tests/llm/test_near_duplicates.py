"""Tests for circulant MinHash and near-duplicate grouping, checked against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_text,
    run_sql,
    get_preserved_columns,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_tables_equal, rows
from trendmart.llm import near_duplicates, queries
from trendmart.llm.minhash import POSITION_BITS, CirculantMinHash
from trendmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from trendmart.llm.statements import NEAR_DUPLICATES_SQL
from trendmart.llm.tables import read_table
from trendmart.session import temporary_settings


def check_against_brute_force(docs_df):
    result = near_duplicate_groups(docs_df, percent=85).toArrow()
    assert_tables_equal(result, run_sql(NEAR_DUPLICATES_SQL, documents=docs_df))
    return result


def test_signature_values_are_minima_of_shifted_permutation():
    hasher = CirculantMinHash(bands=4, rows=3)
    (shingles,) = hasher.sets(pa.array([make_text(1, 1500)]))
    initial_perm, circulant_perm = hasher.permutations()
    positions = initial_perm[shingles.view(np.uint64) >> (64 - POSITION_BITS)]
    expected = [np.roll(circulant_perm, -shift)[positions].min() for shift in range(12)]
    assert hasher.signatures([shingles], initial_perm, circulant_perm).tolist() == [
        expected
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    hasher = CirculantMinHash()
    texts = [
        " ".join(make_words(seed, 304)[start : start + 204])
        for seed in range(40)
        for start in (0, 100)
    ]
    signatures = hasher.signatures(
        list(hasher.sets(pa.array(texts))), *hasher.permutations()
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        1 / 3, abs=0.02
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = run_sql(
        NEAR_DUPLICATES_SQL, documents=read_table(spark, data_dir, "documents")
    )
    assert_tables_equal(queries.near_duplicates(spark, data_dir), expected)


def test_handles_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    base_words = make_words(1, 104)
    chain_words = make_words(2, 400)
    long_doc_words = make_words(3, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\t b\n",
        "a b c",
        "É",
        "é",
        "x " * 50,
        "x " * 5,
        "a\xa0b",
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:89]),
        " ".join(base_words[16:]),
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[100:]),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)),
    ]
    duplicate_id_rows = [
        (None, "a b"),
        (None, "a b"),
        (500, "twice"),
        (500, "twice"),
        (501, "twice"),
        (501, "a b c"),
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = check_against_brute_force(documents(spark, texts + duplicate_id_rows))
    components = dict(rows(result, "doc_id", "component_id"))
    assert [
        components[doc_id] for doc_id in (1, 5, 8, 10, 13, 14, 16, len(texts) - 1)
    ] == [1, 4, 8, 9, 12, 14, 15, 17]


def test_skewed_buckets_keep_all_matches_without_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    passage, rng = make_text(1, 100), random.Random(1)
    # These texts are similar enough to share LSH buckets, but only the injected duplicates meet the threshold.
    boilerplate = [
        f"{passage} {make_text(seed, rng.randint(25, 40))}" for seed in range(100, 400)
    ]
    injected_duplicates = [f"{text} and more" for text in boilerplate[:12]]
    large_cluster = [f"{make_text(2, 80)} {seed}" for seed in range(300)]
    result = check_against_brute_force(
        documents(
            spark,
            [
                *boilerplate,
                *injected_duplicates,
                *large_cluster,
                *large_cluster[:1] * 300,
            ],
        )
    )
    assert sum(result["kept"].to_pylist()) == 301
    assert sum(pair_counts) < 15 * 600


def test_skewed_bucket_with_pairs_above_and_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CELL_SIDE", 2)
    rng, texts = random.Random(2), []
    for _ in range(200):
        positions = rng.sample(range(0, 90, 10), rng.randint(2, 4))
        edits = {position: rng.choice(["", "the", "of of"]) for position in positions}
        texts.append(
            " ".join(
                edits.get(position, word)
                for position, word in enumerate(make_words(1, 90))
            )
        )
    assert (
        20
        < sum(check_against_brute_force(documents(spark, texts))["kept"].to_pylist())
        < 180
    )


def test_finds_matches_not_involving_bucket_representative(spark):
    # With a signature of length 1, nearly all texts hash to the same bucket and share one representative.
    passage = make_text(1, 400)
    texts = [
        passage,
        *(
            f"{passage} {make_text(seed, 80)} {suffix}"
            for seed in range(2, 12)
            for suffix in "ab"
        ),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts), 85, CirculantMinHash(bands=1, rows=1)
    )
    assert rows(groups_df, "doc_id", "component_id") == [
        (n, n - (n + 1) % 2 if n else 0) for n in range(len(texts))
    ]


def test_drop_keeps_first_document_per_group_and_preserves_columns(spark):
    words = make_words(1, 104)
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [" ".join(words[:84]), " ".join(words), None])
        )
    )
    assert rows(deduped_df, "doc_id") == [(0,), (2,)] and get_preserved_columns(
        deduped_df
    ) == set(CONFLICTING_COLUMN_NAMES)
    assert drop_near_duplicates(documents(spark, [])).count() == 0
