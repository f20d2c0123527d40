"""Tests for the algebraic properties of multiset fingerprints."""

import numpy as np
import pytest
from pyspark.sql.functions import array_min, array_repeat, col, concat_ws, lit

from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    get_preserved_columns,
    with_conflicting_columns,
    make_words,
)
from tests.support import explain_plan, rows
from trendmart.llm.fingerprints import (
    NUM_LANES,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
    to_hex,
    with_fingerprints,
)


def evaluate_on_pairs(spark, pairs, expr) -> list:
    df = create_df(
        spark, "n int, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    return [value for _, value in rows(df.select("n", expr.alias("value")))]


def test_fingerprints_are_equal_iff_multisets_are_equal(spark):
    texts = [
        "a\nb",
        "b\na",
        "\nb\n\na\n",
        "a\nb\nb",
        "a b",
        "A\nb",
        "a\na",
        "b\nb",
        "a",
        "",
        None,
        "\n",
    ]
    digests = dict(
        rows(
            with_fingerprints(documents(spark, texts)).select(
                "text", to_hex(col("fingerprint"))
            )
        )
    )
    multisets = {text: sorted(filter(None, (text or "").split("\n"))) for text in texts}
    assert all(
        (digests[a] == digests[b]) == (multisets[a] == multisets[b])
        for a in texts
        for b in texts
    )
    assert digests[None] == "0" * 8 * NUM_LANES and {
        len(digest) for digest in digests.values()
    } == {8 * NUM_LANES}


def test_incremental_updates_match_full_recompute(spark):
    pairs = [
        ("a\nb", "c\na"),
        ("", "x"),
        ("x", ""),
        ("\n".join(make_words(1, 30_000)), "é" * 500_000),
    ]
    combined = fingerprint(concat_ws("\n", "b", "a"))
    assert all(
        evaluate_on_pairs(
            spark, pairs, insert_paragraphs(fingerprint("a"), "b") == combined
        )
    )
    assert all(
        evaluate_on_pairs(
            spark, pairs, delete_paragraphs(combined, "b") == fingerprint("a")
        )
    )


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = array_repeat(lit(2**31 - 1), NUM_LANES)
    assert evaluate_on_pairs(
        spark, [("a", "")], array_min(insert_paragraphs(max_lanes, "a"))
    )[0] < -(2**30)
    assert evaluate_on_pairs(
        spark,
        [("a", "")],
        delete_paragraphs(insert_paragraphs(max_lanes, "a"), "a") == max_lanes,
    ) == [True]


def test_similarity_approximates_paragraph_jaccard(spark):
    shifts = [0, 10, 30, 60]
    paragraph_lists = [make_words(seed, 120) for seed in range(25)]
    pairs = [
        ("\n".join(paragraphs[:60]), "\n".join(paragraphs[shift : shift + 60]))
        for shift in shifts
        for paragraphs in paragraph_lists
    ]
    estimates = evaluate_on_pairs(
        spark,
        [*pairs, (None, ""), (None, "a")],
        estimate_similarity(fingerprint("a"), fingerprint("b")),
    )
    assert estimates[-2:] == [1, 0] and 0 <= min(estimates) and max(estimates) == 1
    means = np.reshape(estimates[:-2], (len(shifts), -1)).mean(axis=1)
    assert means == pytest.approx(
        [(60 - shift) / (60 + shift) for shift in shifts], abs=0.05
    )


def test_plan_has_no_python_udf_or_shuffle(spark):
    result = with_fingerprints(
        with_conflicting_columns(
            spark.range(2).selectExpr("'a' AS text", "1 AS fingerprint")
        )
    )
    assert not any(
        operator in explain_plan(result) for operator in ("Python", "Arrow", "Exchange")
    )
    assert (
        get_preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES)
        and result.count() == 2
    )
    assert with_fingerprints(documents(spark, [])).count() == 0
