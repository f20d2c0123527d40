"""Vectorised text processing for Arrow batches, run inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

BatchIterator = Iterator[pa.RecordBatch]

# Target bytes of text per chunk, give or take one document. Intermediate arrays are about ten times as large.
_CHUNK_BYTES = 2 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The base of the Karp-Rabin polynomial. It is odd, so it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def get_max_batch_bytes(spark: SparkSession) -> str:
    """Return the Arrow batch size limit set on the session, or the chunk size if none is set.

    Several copies of a batch are held off-heap, so Spark's default costs hundreds of megabytes for long texts.
    """
    return spark.conf.get(BATCH_BYTES_SETTING, None) or str(_CHUNK_BYTES)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of bounded text size. Like a batch, each includes the row that hits the limit."""
    chunk_ids = sizes_to_offsets(byte_lengths(texts))[:-1] // _CHUNK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> BatchIterator:
    """Split record batches into chunks of bounded text size.

    After the last chunk, unused Arrow memory is released to the OS. An idle worker would otherwise retain it.
    """
    yield from (
        batch[row_slice]
        for batch in batches
        if len(batch)
        for row_slice in chunk_slices(batch[column])
    )
    pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. At least one array is required."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        vocabulary = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)[self.codes]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = byte_lengths(tokens) > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(
        words.dictionary.cast(pa.string()), words.indices.to_numpy(), offsets
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words made of Unicode letters, marks and digits. A null text has no words."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of ``width`` word hashes. Run time is independent of ``width``."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes.view(np.uint64) * _powers(_HASH_BASE, len(word_hashes)),
        out=prefix_sums[1:],
    )
    return (
        (prefix_sums[width:] - prefix_sums[:num_windows])
        * _powers(pow(_HASH_BASE, -1, 2**64), num_windows)
    ).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
