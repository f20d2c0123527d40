"""Per-document token counts for flat, unindexed token files.

Each file is a little-endian array of token ids with a separator id after every document. Files are split into
blocks that any task can read, and each block is scanned for separators with one vectorised comparison. A prefix scan
over one summary row per block then gives each block the number of preceding documents and the start offset of the
document that crosses into it. As a result, neither a file nor a document has to fit in a single task's memory.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from trendmart.llm.batches import BatchIterator, to_list_array
from trendmart.session import parallelism
from trendmart.sources import filesystem
from trendmart.sources.files import FolderClient, list_files
from trendmart.sources.scratch import materialize

_TASK_BYTES = 256 * 1024 * 1024
_SCANNED_BLOCK_SCHEMA = (
    "file_path string, file_tokens bigint, first_token bigint, ends array<bigint>"
)


def count_tokens(
    spark: SparkSession,
    root: str,
    separator: int,
    token_bytes: int = 2,
    suffix: str = ".bin",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the files under ``root`` whose names end with ``suffix``.

    The columns are ``file_path``, ``doc_no`` (zero-based within each file), ``start`` (token offset in the file),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit a document of 0 tokens.
    Tokens after a file's last separator form an unterminated document. Empty files and directories produce no rows.
    Raises ``ValueError`` if a file's size is not a multiple of ``token_bytes``.
    """
    files = list_files(spark, root).filter(
        col("file_path").endswith(suffix) & (col("size_bytes") > 0)
    )
    misaligned_path = when(col("size_bytes") % token_bytes != 0, col("file_path"))
    total_bytes, first_misaligned = files.agg(
        F.sum("size_bytes"), F.min(misaligned_path)
    ).first()
    if first_misaligned is not None:
        raise ValueError(
            f"{first_misaligned} does not hold whole tokens of {token_bytes} bytes"
        )

    blocks = files.select(
        "file_path", expr(f"size_bytes div {token_bytes}").alias("file_tokens")
    ).withColumn(
        "first_token",
        explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))),
    )
    blocks = blocks.repartition(
        max(parallelism(spark), (total_bytes or 0) // _TASK_BYTES),
        "file_path",
        "first_token",
    )
    scan = partial(
        _scan_blocks,
        filesystem.to_uri(spark, root),
        separator,
        token_bytes,
        block_tokens,
    )
    return _blocks_to_documents(
        materialize(blocks.mapInArrow(scan, _SCANNED_BLOCK_SCHEMA))
    )


def _scan_blocks(
    uri: str,
    separator: int,
    token_bytes: int,
    block_tokens: int,
    batches: BatchIterator,
) -> BatchIterator:
    """Add ``ends``, the file-relative end offsets (in tokens) of the documents that end in each block."""
    client = FolderClient(uri)
    for batch in batches:
        for row_index, (path, file_tokens, first_token) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            n_tokens = min(block_tokens, file_tokens - first_token)
            content = client.read_range(
                path, first_token * token_bytes, n_tokens * token_bytes
            )
            tokens = np.frombuffer(content, f"<u{token_bytes}", n_tokens)
            ends = first_token + np.flatnonzero(tokens == separator)
            if first_token + n_tokens == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield batch.slice(row_index, 1).append_column("ends", to_list_array([ends]))


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("first_token")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "file_path",
        "first_token",
        size("ends").alias("n"),
        array_max("ends").alias("last"),
    )
    block_offsets = summaries.select(
        "file_path",
        "first_token",
        coalesce(F.sum("n").over(preceding), lit(0)).alias("documents_before"),
        coalesce(F.max("last").over(preceding), lit(-1)).alias("end_before"),
    )
    spans = transform(
        "ends",
        lambda end, index: struct(
            (col("documents_before") + index).alias("doc_no"),
            (coalesce(get("ends", index - 1), "end_before") + 1).alias("start"),
            end.alias("end"),
        ),
    )
    documents = blocks.join(block_offsets, ["file_path", "first_token"]).select(
        "file_path", "file_tokens", inline(spans)
    )
    return documents.select(
        "file_path",
        "doc_no",
        "start",
        (col("end") - col("start")).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )
