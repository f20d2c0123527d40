"""Test helpers for comparing results, capturing query plans and running DuckDB statements over a feed directory."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from trendmart.queries.statements import statement
from trendmart.sources.feeds import FEED_SCHEMAS


def run_statement(data_dir: str, name: str) -> pa.Table:
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(data_dir, f"{feed}.parquet")
        connection.execute(
            f"CREATE VIEW {feed} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(statement(name)))


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or collected inside the block, from any thread."""
    plans = []

    def with_plan_capture(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(instance, *args, **kwargs)

        return wrapper

    actions_by_class = {
        DataFrameWriter: ("parquet", "csv", "save", "saveAsTable"),
        ClassicDataFrame: ("collect", "toArrow"),
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        for cls, method_names in actions_by_class.items():
            for method_name in method_names:
                monkeypatch.setattr(
                    cls, method_name, with_plan_capture(getattr(cls, method_name))
                )
        yield plans


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only the given columns. Timestamps are normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*column_values),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    if pa.float64() not in actual.schema.types:
        extra_rows = Counter(actual_rows) - Counter(expected_rows)
        missing_rows = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra_rows and not missing_rows
        ), f"surplus: {list(extra_rows)[:5]}, lacking: {list(missing_rows)[:5]}"
        return
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]
