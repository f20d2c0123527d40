"""Tests for BPE encoding and decoding, checked against the tokenizers library run on unsplit text."""

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import rows
from trendmart.llm import queries
from trendmart.llm.bpe import (
    WORD_TOKENIZER,
    BroadcastTokenizer,
    EncodedSegment,
    merge_segments,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from trendmart.llm.tables import read_table

# Fragments with context-dependent tokenization: runs, contractions, special tokens, combining marks and Hangul jamo.
TEXT_FRAGMENTS = [
    "a",
    "ab",
    "the",
    "ing",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "!",
    "1",
    "İ",
    "Σ",
    "😀",
    "<|",
    "|>",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "\u0301",
    "\u0316",
    "\u1100",
    "\u1161",
    "\u11a8",
    "\x01",
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 37, 150])
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def pair(request, spark):
    return BroadcastTokenizer(spark, request.param), load_reference_tokenizer(
        request.param
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(REPEATED_FRAGMENTS, min_size=1), st.integers(5, 400))
def test_merged_segments_match_full_text_encoding(pair, runs, leaf_chars):
    (tokenizer, reference), text = (
        pair,
        "".join(fragment * count for fragment, count in runs) * 3,
    )
    segments = [
        EncodedSegment(leaf, tokenizer.encode(leaf))
        for leaf in split_into_leaves(text, leaf_chars)
    ]
    assert (
        merge_segments(segments, tokenizer).ids.tolist()
        == round_trip(reference, text)[0]
    )


def test_merge_reencodes_only_boundary_window(pair, monkeypatch):
    tokenizer, input_lengths = pair[0], []
    segments = [
        EncodedSegment(leaf, tokenizer.encode(leaf))
        for leaf in split_into_leaves(make_text(1, 10_000), 20_000)
    ]
    original_encode = tokenizer.encode
    monkeypatch.setattr(
        tokenizer,
        "encode",
        lambda text: input_lengths.append(len(text)) or original_encode(text),
    )
    merge_segments(segments, tokenizer)
    assert 0 < max(input_lengths) <= 256


def test_handles_edge_case_rows(spark, pair):
    tokenizer, reference = pair
    texts = [
        None,
        "",
        " \t",
        "".join(TEXT_FRAGMENTS),
        " ".join(TEXT_FRAGMENTS) * 40,
        "a" * 5_001,
        " " * 3_000 + "x",
        make_text(1, 30_000),
    ]
    records = [
        *enumerate(texts),
        (None, "no id " * 300),
        *[(50, "repeated " * 300)] * 2,
        (50, "other " * 300),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, records)),
        tokenizer,
        1_000,
        with_decoded=True,
    )
    expected = [(doc_id, *round_trip(reference, text)) for doc_id, text in records]
    assert sorted(rows(encoded_df), key=str) == sorted(expected, key=str)
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decodes_stored_token_ids(spark, pair):
    tokenizer, reference = pair
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        [(0, [500, None, 99_999, 600]), (1, []), (2, None)],
    )
    expected = [(0, reference.decode([500, 600])), (1, ""), (2, "")]
    assert rows(decode_documents(ids_df, tokenizer), "n", "decoded") == expected


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids, decoded = round_trip(reference, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, data_dir)) == expected
