"""Tests for cross-parsing language identification: agreement with brute force and accuracy on held-out documents."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    get_preserved_columns,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows
from trendmart.llm import queries
from trendmart.llm.language_id import (
    SEGMENT_BYTES,
    count_phrases,
    identify_languages,
    filter_known_languages,
    normalize_texts,
    build_suffix_automaton,
    train_language_model,
)
from trendmart.llm.tables import read_table

LABELLED_SCHEMA = "text string, lang string"


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        phrase_count = phrase_count + 1
        text = text[length:]
    return phrase_count


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        ("the cat sat on the mat", "en"),
        ("die Katze schläft", "de"),
        ("кошка спит", "ru"),
    ]
    return train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*samples * 2, (None, "xx"), ("12 !", "yy"), ("text", None)],
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counts_match_brute_force(seed):
    rng = random.Random(seed)
    reference, *texts = (
        "".join(rng.choices("aabbcé .", k=size))
        for size in (300, 0, 1, 509, 700, 2_000)
    )
    texts += ["xax zz", "a" * (SEGMENT_BYTES - 2), "b" * (SEGMENT_BYTES - 1)]
    reference_bytes = normalize_texts(pa.array([reference]))[0].tobytes()
    (phrase_counts,) = count_phrases(
        *normalize_texts(pa.array(texts)),
        [build_suffix_automaton("xx", reference_bytes)],
    )
    for text, phrase_count in zip(texts, phrase_counts):
        text_bytes = normalize_texts(pa.array([text]))[0].tobytes()
        segments = [
            text_bytes[start : start + SEGMENT_BYTES]
            for start in range(0, len(text_bytes), SEGMENT_BYTES)
        ]
        assert phrase_count == sum(
            reference_phrase_count(segment, reference_bytes) for segment in segments
        )


def test_handles_edge_case_rows(spark, model):
    ends_in_german = "the cat sat " * 50_000 + "die Katze schläft " * 100_000
    expected = {
        "THE MAT!": "en",
        "Кошка": "ru",
        ends_in_german: "de",
        None: "und",
        "": "und",
        "1 + 2 €\0": "und",
    }
    result = identify_languages(
        with_conflicting_columns(documents(spark, [*expected, (0, "THE MAT!")])), model
    )
    predictions = rows(result, "doc_id", "lang_pred", "score")
    assert [automaton.lang for automaton in model] == ["de", "en", "ru"]
    assert [lang for _, lang, _ in predictions] == ["en", *expected.values()]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score in predictions
    )
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES) - {"score"}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_tie_resolves_to_first_language_and_is_filtered_out(spark, model):
    tied_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [("same words", lang) for lang in "cab"])
    )
    docs_df = with_conflicting_columns(documents(spark, ["the cat", None]))
    assert rows(identify_languages(docs_df, tied_model), "lang_pred", "score") == [
        ("a", pytest.approx(1 / 3)),
        ("und", 0),
    ]
    assert filter_known_languages(docs_df, tied_model).count() == 0
    assert rows(filter_known_languages(docs_df, model)) == rows(
        docs_df.filter("doc_id = 0")
    )


def test_handles_empty_model_and_rejects_too_many_languages(spark):
    empty_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert rows(
        identify_languages(documents(spark, ["words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    with pytest.raises(ValueError, match="3 languages"):
        train_language_model(
            create_df(spark, LABELLED_SCHEMA, [("words", lang) for lang in "abc"]),
            max_languages=2,
        )


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(rows(read_table(spark, data_dir, "documents"), "doc_id", "lang"))
    predictions = rows(
        queries.document_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_training_excludes_held_out_documents(spark, tmp_path):
    records = [
        (n, "hidden", "xx") if crc32(str(n).encode()) % 5 == 0 else (n, "open", "en")
        for n in range(20)
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(spark, tmp_path, documents=records)
    )
    assert set(rows(predictions_df, "held_out", "lang_pred")) == {
        (False, "en"),
        (True, "en"),
    }
