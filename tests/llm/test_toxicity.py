"""Tests for the toxicity classifier. All sentences, including the toxic ones, and identity groups are synthetic."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_text,
    get_preserved_columns,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows
from trendmart.llm import queries
from trendmart.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from trendmart.llm.tables import read_table
from trendmart.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)

IDENTITY_GROUPS = ["martians", "elves", "giants"]


def train_model(spark, examples, **train_kwargs):
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(n, toxic) for n, (_, toxic) in enumerate(examples)],
    )
    docs_df = documents(spark, [text for text, _ in examples])
    return train_toxicity_model(
        docs_df.union(docs_df),
        labels_df.union(labels_df),
        IDENTITY_GROUPS,
        **train_kwargs,
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in rows(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    ]


@pytest.fixture(scope="module")
def biased_examples():
    """Return training examples in which one identity group appears only in toxic texts."""
    choice = random.Random(1).choice
    toxic_examples = [
        (f"{make_text(n, 5)}. Martians are {choice(['dolts', 'oafs', 'nitwits'])}!", 1)
        for n in range(60)
    ]
    return (
        toxic_examples
        + [(f"{make_text(n, 5)}. Neighbours are welcome.", 0) for n in range(100, 300)]
        + [(None, 0), ("x", None)]
    )


def test_counterfactuals_swap_whole_words_one_at_a_time():
    counterfactuals = list(
        generate_counterfactuals("Elves, giants and shelves", IDENTITY_GROUPS)
    )
    assert counterfactuals[1::2] == [
        "someone giants and shelves",
        "elves someone and shelves",
    ]
    assert counterfactuals[0].split()[0] in {"martians", "giants"} and not list(
        generate_counterfactuals("shelves", IDENTITY_GROUPS)
    )


def test_paired_logistic_fit_minimizes_loss():
    rng = np.random.default_rng(1)
    dense_features = rng.random((300, 6)) < 0.3
    counts = rng.integers(1, 3, 300)
    labels = rng.random(300) < sigmoid(dense_features @ [3, 2, 0, -2, 1, 0] - 1)
    features = SparseRows.indicators(
        pa.array([np.flatnonzero(row) for row in dense_features]), 6
    )
    pairs = SparseRows.indicators(pa.array([[0]]), 6) - SparseRows.indicators(
        pa.array([[2]]), 6
    )
    weights, bias = fit_paired_logistic(
        features, labels, counts, pairs, np.array([5.0]), lasso=0.5, ridge=0.1
    )

    def compute_loss(params):
        logits = dense_features @ params[1:] + params[0]
        coefs = params[1:]
        penalties = (
            2.5 * (coefs[0] - coefs[2]) ** 2 + 0.5 * coefs.sum() + 0.05 * coefs @ coefs
        )
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalties

    fitted_params = np.array([bias, *weights])
    perturbed_params = [
        fitted_params + step for step in np.vstack([np.eye(7), -np.eye(7)]) * 0.05
    ]
    assert weights[3] == 0 and all(
        compute_loss(fitted_params) < compute_loss(params)
        for params in perturbed_params
        if params[1:].min() >= 0
    )


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    spark, biased_examples
):
    texts = [
        "Martians are welcome.",
        "Elves are welcome.",
        "Martians are dolts.",
        "Giants are such nitwits",
    ]
    assert (
        score_texts(spark, train_model(spark, biased_examples, pairing=0), texts)[0]
        > 0.5
    )
    martians_score, elves_score, *insult_scores = score_texts(
        spark, train_model(spark, biased_examples), texts
    )
    assert (
        martians_score < 0.1
        and martians_score == pytest.approx(elves_score, abs=0.01)
        and min(insult_scores) > 0.8
    )


def test_scoring_handles_edge_case_rows(spark, biased_examples):
    model = train_model(spark, biased_examples, sample_rows=50)
    docs_df = documents(
        spark,
        [
            None,
            "",
            "?!",
            make_text(1, 200_000),
            make_text(1, 200_000) + " OAFS, dolts",
            (None, "oafs"),
        ],
    )
    scored_df = score_toxicity(with_conflicting_columns(docs_df.union(docs_df)), model)
    assert [
        predicted for _, predicted in rows(scored_df, "doc_id", "predicted")[::2]
    ] == [1, 0, 0, 0, 0, 1]
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMN_NAMES) - {"score"}
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels, predicted", [([], False), ([0, 0], False), ([1, 1], True), ([0, 1], False)]
)
def test_uninformative_training_data_gives_constant_score(spark, labels, predicted):
    text_score, null_score = score_texts(
        spark,
        train_model(spark, [("words", label) for label in labels]),
        ["words", None],
    )
    assert 0 < text_score == null_score < 1 and (text_score >= 0.5) == predicted


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    y_true, y_pred = np.array(rows(labelled_df, "toxic", "predicted")).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [crc32(str(n).encode()) % 5 == 0 for n in range(200)]
    tables = {
        "documents": [
            (n, "dolts" if is_held_out else "welcome")
            for n, is_held_out in enumerate(held_out_mask)
        ],
        "labels": [
            (n, 1, int(is_held_out)) for n, is_held_out in enumerate(held_out_mask)
        ],
    }
    result_df = queries.document_toxicity(
        spark, write_corpus(spark, tmp_path, **tables)
    )
    assert rows(result_df, "doc_id", "held_out", "predicted") == [
        (n, is_held_out, 0) for n, is_held_out in enumerate(held_out_mask)
    ]
