"""Corpus table schemas and column helpers shared across operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, translate

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation split, never used for training. Null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``columns``, avoiding name collisions with working columns."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_row` and add ``results``, overwriting columns of the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
