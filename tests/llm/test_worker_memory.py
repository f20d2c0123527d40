"""Tests that Python worker memory usage does not grow with partition size or task count."""

from copy import copy
from unittest.mock import Mock

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import write_corpus
from trendmart.llm.batches import chunk_slices, iter_chunks
from trendmart.llm.bpe import BroadcastTokenizer

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_tasks_on_same_worker_share_tokenizer(spark):
    broadcast_tokenizer = BroadcastTokenizer(spark)
    # A copy has the same state as the instance a task gets by unpickling.
    assert copy(broadcast_tokenizer).tokenizer is copy(broadcast_tokenizer).tokenizer
    assert BroadcastTokenizer(
        spark, special_tokens=False
    ).tokenizer.encode_special_tokens
    assert not broadcast_tokenizer.tokenizer.encode_special_tokens


def test_arrow_batch_size_is_bounded(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"size": [batch.nbytes], "texts": [len(batch)]})
            for batch in batches
        )

    session = spark.newSession()
    docs_df = session.range(0, 1_000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    corpus_pipeline.tokenize(session, docs_df, "")
    batch_stats = docs_df.mapInArrow(
        measure_batches, "size bigint, texts bigint"
    ).collect()
    assert max(batch.size for batch in batch_stats) < 2_200_000
    assert sum(batch.texts for batch in batch_stats) == 1_000


def test_row_that_crosses_size_limit_stays_in_current_chunk():
    assert chunk_slices(pa.array(["x" * 800_000] * 3)) == [slice(0, 3)]
    assert chunk_slices(pa.array(["x" * 800_000] * 4 + [None])) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_releases_unused_memory_after_last_chunk(monkeypatch):
    batch = pa.record_batch({"text": ["one", None]})
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert list(iter_chunks([batch, batch[:0], batch])) == [batch, batch]
    pool.release_unused.assert_called_once()


@pytest.mark.parametrize(("chosen", "in_force"), [(None, "2097152"), ("5000", "5000")])
def test_pipeline_run_restores_session_config(
    spark, tmp_path, monkeypatch, chosen, in_force
):
    def record_batch_limit(session, docs_df, data_dir):
        observed_limits.append(session.conf.get(MAX_BATCH_BYTES_KEY, None))
        return docs_df

    session, observed_limits = spark.newSession(), []
    if chosen:
        session.conf.set(MAX_BATCH_BYTES_KEY, chosen)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", record_batch_limit)])
    corpus_pipeline.run(session, write_corpus(spark, tmp_path))
    assert (observed_limits, session.conf.get(MAX_BATCH_BYTES_KEY, None)) == (
        [in_force],
        chosen,
    )
