"""Tests for line deduplication and its line hash index of sorted runs."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_text,
    run_sql,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, executed_plans, rows
from trendmart.llm import queries
from trendmart.llm.line_dedup import (
    LineHashIndex,
    deduplicate_lines,
    deduplicate_lines_incremental,
)
from trendmart.llm.statements import REPEATED_LINES_SQL
from trendmart.llm.tables import read_table
from trendmart.sources.versions import VersionLog


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    expected = run_sql(
        REPEATED_LINES_SQL, documents=read_table(spark, data_dir, "documents")
    )
    assert_tables_equal(queries.repeated_lines(spark, data_dir), expected)


@pytest.mark.parametrize("batches", [1, 7])
def test_handles_edge_case_rows(spark, batches):
    long_text = "\n".join(make_text(seed, 2) for seed in range(20_000))
    cases = [
        (-5, "ten chars!\nten chars!\n9 chars!!", None, 0),
        (
            2,
            " TEN CHARS!\t\r\n9 chars!!\n\nÉÉÉÉÉÉÉÉÉÉ\nten  chars!",
            "9 chars!!\n\nÉÉÉÉÉÉÉÉÉÉ\nten  chars!",
            1,
        ),
        (3, "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n", "éééééééééé\n", 1),
        (4, "ten chars!\nten chars!", "", 2),
        (5, "only in five\nten chars!", "only in five", 1),
        (5, "only in five\nten chars!", "only in five", 1),
        (5, "ten chars!\nonly in five", "only in five", 1),
        (6, None, "", 0),
        (7, "", None, 0),
        (8, long_text, None, 0),
        (2**62, f"{long_text}\nlast", "last", 20_000),
        (None, "ten chars!", None, 0),
    ]
    result = deduplicate_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases])),
        batches,
    )
    expected = [
        (
            doc_id,
            text if deduped_text is None else deduped_text,
            (text or "").count("\n") + 1,
            n_dropped,
        )
        for doc_id, text, deduped_text, n_dropped in cases
    ]
    assert rows(result, "doc_id", "text", "n_lines", "n_dropped") == [
        expected[-1],
        *expected[:-1],
    ]
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMN_NAMES)


def test_handles_empty_corpus(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_index_persists_compacts_runs_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch_id):
        index = LineHashIndex(spark, str(tmp_path / "it's here"), buckets=3, fan_in=2)
        batch_df = documents(
            spark,
            [
                (
                    10 - batch_id,
                    "\n".join(f"line number {n}" for n in range(batch_id + 1)),
                )
            ],
        )
        return (
            rows(
                deduplicate_lines_incremental(batch_df, index, f"batch {batch_id}"),
                "text",
            ),
            index.runs_per_level(),
        )

    for batch_id, expected_runs in enumerate([[1], [0, 1], [1, 1]]):
        assert process_batch(batch_id) == (
            [(f"line number {batch_id}",)],
            expected_runs,
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionLog, "commit", lambda *_: 1 / 0)
        process_batch(3)
    with executed_plans() as plans:
        assert process_batch(3) == ([("line number 3",)], [0, 0, 1])
    assert process_batch(1) == ([("line number 1",)], [0, 0, 1])

    (merge_plan,) = [
        plan
        for plan in plans
        if "Bucketed: true" in plan and "SortMergeJoin [line_hash" in plan
    ]
    assert merge_plan.count("SortMergeJoin") == merge_plan.count("Bucketed: true") == 2
    for part_file in tmp_path.rglob("*.parquet"):
        hashes = pq.read_table(part_file, partitioning=None)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
