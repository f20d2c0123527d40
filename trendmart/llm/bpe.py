"""Byte-pair encoding and decoding, with long texts encoded by tree concatenation.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded by different tasks.
Adjacent segments are then merged pairwise up the tree. Each merge re-encodes a window around the boundary, doubling
the window until its tokens match those on both sides. The result is identical to encoding the whole text at once.
"""

import os
import unicodedata
from functools import cached_property, partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, explode, length, lit, sequence
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from trendmart.llm.batches import (
    BatchIterator,
    iter_chunks,
    to_list_array,
    sizes_to_offsets,
    split_words,
)
from trendmart.llm.tables import select_id_and_text

WORD_TOKENIZER = "word_bpe_49k.json"

# Approximate size limit of each worker's cache of token ids by word.
_CACHE_MAX_BYTES = 32 * 1024 * 1024
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

# Uncached words are encoded this many at a time, each followed by a delimiter that rarely occurs in text.
_WORDS_PER_CALL, _DIVIDER = 300, "\x01"

# The initial re-encoding window in characters, and the number of tokens that must match, on each side of a boundary.
_FIRST_WINDOW, _AGREEING_TOKENS = 64, 8


class BroadcastTokenizer:
    """A BPE tokenizer from the ``tokenizers`` library, broadcast for use in tasks.

    Loads the file ``name`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable. Encoding
    never truncates, pads or adds tokens. If ``special_tokens`` is false, special tokens in the input are encoded as
    ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = WORD_TOKENIZER,
        directory: str | None = None,
        special_tokens: bool = True,
    ):
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        self._definition = spark.sparkContext.broadcast(definition)
        # Workers reuse broadcast values across tasks, so each worker builds its tokenizer and cache only once.
        self._kept = spark.sparkContext.broadcast({"memo": []})
        self._special_tokens = special_tokens

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("_definition", "_kept", "_special_tokens")
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, shared by all of a worker's tasks because each instance leaks a few megabytes once used."""
        worker_state = self._kept.value
        if "tokenizer" not in worker_state:
            tokenizer = Tokenizer.from_str(self._definition.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = not self._special_tokens
            worker_state["tokenizer"] = tokenizer
        return worker_state["tokenizer"]

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. If the tokenizer drops whitespace, each distinct word is encoded only once."""
        if not self._drops_white_space:
            return to_list_array(
                [self.encode(text or "") for text in texts.to_pylist()]
            )
        words = split_words(texts)
        ids_by_word = self._word_ids(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids, sizes = (
            ids.flatten().fill_null(-1).to_numpy(),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        flat_ids, offsets = (
            flat_ids[in_vocab],
            sizes_to_offsets(in_vocab)[sizes_to_offsets(sizes)],
        )
        if self.tokenizer.decoder is None:
            # Match the library, which joins the raw token strings with spaces when there is no decoder.
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
            )
        decode = partial(self.tokenizer.decode, skip_special_tokens=False)
        return pa.array(
            [decode(flat_ids[start:end].tolist()) for start, end in pairwise(offsets)],
            pa.string(),
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, cached in Arrow batches that use a fifth of the memory of a dict.

        When the cache is full, the newest quarter is evicted, since common words tend to be cached early.
        """
        batches = self._kept.value["memo"]
        if sum(batch.nbytes for batch in batches) > _CACHE_MAX_BYTES:
            del batches[len(batches) * 3 // 4 :]
        cache = pa.Table.from_batches(batches, _CACHE_SCHEMA)
        cached = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"]))).to_numpy(
            zero_copy_only=False
        )
        if len(misses):
            batches.append(
                pa.concat_batches(
                    [*map(self._encode_words, batched(misses, _WORDS_PER_CALL))]
                )
            )
            cached = pa.Table.from_batches([*cached.to_batches(), batches[-1]])
        return cached["ids"].take(pc.index_in(words, cached["word"])).combine_chunks()

    def _encode_words(self, words: tuple[str, ...]) -> pa.RecordBatch:
        """Encode words in one call, at about half the cost of per-word calls, unless a word contains the delimiter."""
        ids = self.encode("".join(f"{word} {_DIVIDER} " for word in words))
        is_delimiter = np.isin(ids, self.encode(_DIVIDER))
        if is_delimiter.sum() == len(words):
            end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
            ids_by_word = pa.ListArray.from_arrays(
                np.append(0, end_offsets), ids[~is_delimiter]
            )
        else:
            ids_by_word = to_list_array([self.encode(word) for word in words])
        return pa.record_batch([pa.array(words), ids_by_word], _CACHE_SCHEMA)

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = " It's 12,  well\t-\r\nthat \x0b is\x0call. "
        return np.array_equal(
            self.encode(probe),
            np.concatenate([self.encode(word) for word in probe.split()]),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    leaf_chars: int = 16_384,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id``, token ``ids`` and optionally the ``decoded`` text.

    A text of up to ``leaf_chars`` characters is a single leaf and is encoded without a shuffle. Only longer texts are
    shuffled. A null or empty text has no tokens. Rows with a null or duplicate ``doc_id`` are preserved; other columns
    are ignored.
    """
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_columns(doc_ids: pa.Array, ids: pa.ListArray) -> dict[str, pa.Array]:
        return {"doc_id": doc_ids, "ids": ids} | (
            {"decoded": tokenizer.decode_all(ids)} if with_decoded else {}
        )

    def encode_short_texts(batches: BatchIterator) -> BatchIterator:
        return (
            pa.record_batch(
                build_columns(chunk["doc_id"], tokenizer.encode_all(chunk["text"]))
            )
            for chunk in iter_chunks(batches)
        )

    def encode_leaves(batches: BatchIterator) -> BatchIterator:
        return (
            chunk.append_column("ids", tokenizer.encode_all(chunk["text"]))
            for chunk in iter_chunks(batches)
        )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf_no")
        segments = [
            EncodedSegment(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(leaves["text"], leaves["ids"])
        ]
        ids = to_list_array([merge_segments(segments, tokenizer).ids])
        return pa.table(
            build_columns(leaves["doc_id"][:1], ids) | {"copies": leaves["copies"][:1]}
        )

    texts = select_id_and_text(documents)
    is_long = length("text") > leaf_chars
    leaf_schema = "doc_id bigint, text_hash binary, leaf_no int, text string"
    leaves = texts.filter(is_long).mapInArrow(
        partial(_split_batches_into_leaves, leaf_chars), leaf_schema
    )
    # This shuffle distributes a text's leaves across tasks and deduplicates the leaves of duplicate rows.
    leaves = leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))
    leaves = leaves.mapInArrow(
        encode_leaves, f"{leaf_schema}, copies bigint, ids array<int>"
    )
    merged = leaves.groupBy("doc_id", "text_hash").applyInArrow(
        merge_leaves, f"{schema}, copies bigint"
    )
    with_duplicates = merged.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    return with_duplicates.union(
        texts.filter(~is_long).mapInArrow(encode_short_texts, schema)
    )


def decode_documents(encoded: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from the ``ids`` column. A null list decodes to an empty string."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode_all(ids)

    return encoded.withColumn("decoded", decode("ids"))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half until each leaf has at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    return split_into_leaves(text[: len(text) // 2], leaf_chars) + split_into_leaves(
        text[len(text) // 2 :], leaf_chars
    )


def merge_segments(
    segments: list[EncodedSegment], tokenizer: BroadcastTokenizer
) -> EncodedSegment:
    """Merge consecutive segments pairwise into a single segment."""
    if len(segments) == 1:
        return segments[0]
    left = merge_segments(segments[: len(segments) // 2], tokenizer)
    right = merge_segments(segments[len(segments) // 2 :], tokenizer)
    window = _FIRST_WINDOW
    while (ids := _try_splice_ids(left, right, window, tokenizer)) is None:
        window *= 2
    return EncodedSegment(left.text + right.text, ids)


def _try_splice_ids(
    left: EncodedSegment,
    right: EncodedSegment,
    window: int,
    tokenizer: BroadcastTokenizer,
) -> np.ndarray | None:
    """Return the ids of the concatenated texts, or ``None`` if the split may have changed tokens outside the window."""
    tail = left.text[-window:]
    head = right.text[:window]
    window_ids = tokenizer.encode(tail + head)
    left_anchor = _find_anchor(
        tail, left.text, tokenizer.encode(tail), left.ids, window_ids
    )
    right_anchor = _find_anchor(
        head,
        right.text,
        tokenizer.encode(head)[::-1],
        right.ids[::-1],
        window_ids[::-1],
    )
    if left_anchor is None or right_anchor is None:
        return None
    (keep_left, trim_start), (keep_right, trim_end) = left_anchor, right_anchor
    middle_ids = window_ids[trim_start : len(window_ids) - trim_end]
    return np.concatenate(
        [left.ids[:keep_left], middle_ids, right.ids[len(right.ids) - keep_right :]]
    )


def _find_anchor(
    overlap: str,
    text: str,
    overlap_ids: np.ndarray,
    segment_ids: np.ndarray,
    window_ids: np.ndarray,
) -> tuple[int, int] | None:
    """Return the start offsets of a matching token run in ``segment_ids`` and ``window_ids``, or ``None``.

    All ids are ordered from the outer edge towards the boundary. ``overlap`` is the part of the segment inside the
    window, and ``overlap_ids`` is its encoding in isolation. It starts where the window starts and ends where the
    segment ends, so tokens in both its common prefix with the window and its common suffix with the segment are
    the same tokens at the same text positions.
    """
    if len(overlap) == len(text):
        return 0, 0
    # Normalisation may reorder a combining mark past any number of others, so the window must cover the whole run.
    if all(unicodedata.category(char).startswith("M") for char in overlap):
        return None
    suffix_length = _common_prefix_length(overlap_ids[::-1], segment_ids[::-1])
    if (
        _common_prefix_length(overlap_ids, window_ids)
        + suffix_length
        - len(overlap_ids)
        < _AGREEING_TOKENS
    ):
        return None
    return len(segment_ids) - suffix_length, len(overlap_ids) - suffix_length


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.argmax(np.append(first[:size] != second[:size], True)))


def _split_batches_into_leaves(
    leaf_chars: int, batches: BatchIterator
) -> BatchIterator:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        leaves_by_text = [split_into_leaves(text, leaf_chars) for text in texts]
        row_indices = np.repeat(
            np.arange(len(texts)), [len(leaves) for leaves in leaves_by_text]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_hash": pa.array(
                    [xxh3_128_digest(text.encode()) for text in texts]
                ).take(row_indices),
                "leaf_no": np.concatenate(
                    [
                        np.arange(len(leaves), dtype=np.int32)
                        for leaves in leaves_by_text
                    ]
                ),
                "text": [leaf for leaves in leaves_by_text for leaf in leaves],
            }
        )
