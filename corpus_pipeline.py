"""Clean and tokenize a document corpus: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input schema.

Stages that pass text to Python workers limit the session's Arrow batch size. Because their results are evaluated
lazily, calling a stage directly leaves that limit in place; :func:`run` restores the original setting when it finishes.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from trendmart.llm.batches import BATCH_BYTES_SETTING, get_max_batch_bytes
from trendmart.llm.bpe import BroadcastTokenizer, encode_documents
from trendmart.llm.decontamination import drop_contaminated
from trendmart.llm.language_id import filter_known_languages, train_language_model
from trendmart.llm.line_dedup import deduplicate_lines
from trendmart.llm.near_duplicates import drop_near_duplicates
from trendmart.llm.tables import pack_row, read_table, unpack_row
from trendmart.session import build_session, temporary_settings
from trendmart.sources.scratch import materialize


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_BYTES_SETTING, get_max_batch_bytes(spark))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages. Documents with no letters are dropped."""
    _limit_batches(spark)
    return filter_known_languages(docs, train_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A repeated line is kept only in the first document that contains it. Documents left blank as a result are dropped.
    """
    deduped_df = deduplicate_lines(
        pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    retained_df = deduped_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return unpack_row(
        retained_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity), keeping the first document in each group."""
    _limit_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    _limit_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` (the text as a model will see it)."""
    _limit_batches(spark)
    encoded_df = encode_documents(docs, BroadcastTokenizer(spark), with_decoded=True)
    return encoded_df.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_settings(spark, {BATCH_BYTES_SETTING: get_max_batch_bytes(spark)}):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
