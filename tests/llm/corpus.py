"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df
from trendmart.llm.tables import TABLE_SCHEMAS

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "host",
    "lines",
    "dropped",
    "bucket",
    "count",
    "features",
    "main",
    "_salt",
    "a.b",
)


def make_words(seed: int, count: int) -> list[str]:
    """Generate distinct words that are unique to ``seed``."""
    return [
        f"w{seed}x{number}"
        for number in random.Random(seed).sample(range(10**7), count)
    ]


def make_text(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the names of the conflicting columns that still have their original values."""
    table = df.toArrow()
    return {
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name in table.schema.names and set(table[name].to_pylist()) == {"mine"}
    }


def write_corpus(spark: SparkSession, directory: Path, **tables: list) -> str:
    """Write all corpus tables to ``directory`` and return its path. Unspecified tables are written empty."""
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_df(spark, schema, tables.get(table, [])).toArrow(),
            directory / f"{table}.parquet",
        )
    return str(directory)


def run_sql(statement: str, **tables: DataFrame) -> pa.Table:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return pa.table(connection.sql(statement))
