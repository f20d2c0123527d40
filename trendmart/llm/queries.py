"""Predefined queries that each apply one operator to a full table, given a SparkSession and the corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from trendmart.llm.bpe import BroadcastTokenizer, encode_documents
from trendmart.llm.decontamination import flag_contaminated
from trendmart.llm.html_templates import extract_main_text
from trendmart.llm.language_id import identify_languages, train_language_model
from trendmart.llm.line_dedup import deduplicate_lines
from trendmart.llm.near_duplicates import near_duplicate_groups
from trendmart.llm.tables import held_out, read_table, select_id_and_text
from trendmart.llm.toxicity import score_toxicity, train_toxicity_model


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, using a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        select_id_and_text(documents),
        train_language_model(documents.filter(~held_out())),
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model fitted on the labelled documents in the training split."""
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = train_toxicity_model(
        texts, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(texts, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier ones, and hash the remaining text."""
    deduplicated = deduplicate_lines(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 85%."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    return flag_contaminated(texts, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 hashes of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        BroadcastTokenizer(spark),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
