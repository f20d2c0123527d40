"""End-to-end tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_text,
    get_preserved_columns,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows
from trendmart.llm.bpe import BroadcastTokenizer
from trendmart.llm.tables import read_table
from trendmart.sources.scratch import materialize


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [
        f"{make_text(1, 80)}\nA line that others repeat",
        f"a line that others repeat\n{make_text(2, 80)}",
        f"{make_text(1, 80)} edited",
        f"{make_text(3, 80)} {make_text(4, 20)}",
        "12345 67890",
        None,
        f"{make_text(2, 80)}\n ",
    ]
    records = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=records,
        benchmark=[(1, make_text(4, 20))],
    )


def test_each_cleaning_stage_filters_documents_and_preserves_schema(spark, corpus_dir):
    docs_df, doc_ids_by_stage = (
        with_conflicting_columns(read_table(spark, corpus_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, corpus_dir)
        )
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
        assert docs_df.dtypes == input_dtypes and get_preserved_columns(docs_df) == set(
            CONFLICTING_COLUMN_NAMES
        )
    assert doc_ids_by_stage == [[0, 1, 2, 3, 6], [0, 1, 2, 3], [0, 1, 3], [0, 1]]
    assert rows(docs_df.filter("doc_id = 1"), "text", "n_chars") == [
        (make_text(2, 80), len(make_text(2, 80)))
    ]


def test_run_tokenizes_cleaned_text(spark, corpus_dir):
    ids = BroadcastTokenizer(spark).encode(make_text(2, 80)).tolist()
    assert rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "n_tokens", "ids")[
        1:
    ] == [(1, len(ids), ids)]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
