"""Tests for counting tokens in flat binary files with known document lengths."""

import numpy as np
import pytest

from tests.builders import write_tree
from tests.support import rows
from trendmart.llm.token_counts import count_tokens

# Two consecutive filler tokens contain the separator's byte pattern, but not on a token boundary.
SEPARATOR, FILLER = 0x0201, 0x0102


def pack_tokens(lengths: list[int], dtype: str, terminated: bool = True) -> bytes:
    tokens = [token for length in lengths for token in [FILLER] * length + [SEPARATOR]]
    return np.array(tokens if terminated else tokens[:-1], dtype).tobytes()


@pytest.mark.parametrize(
    "token_bytes, block_tokens", [(2, 1), (2, 4), (4, 7), (2, 2**22)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    lengths_by_path = {
        "a.bin": [3, 0, 0, 4, 500, 1, 2, 3],
        "deep/_copy of a.bin": [3, 0, 0, 4, 500, 1, 2, 3],
        "only a separator.bin": [0],
        "empty.bin": [],
        "open/end.bin": [0, 2, 9],
        "open/all.bin": [8],
    }
    files = {
        path: pack_tokens(lengths, f"<u{token_bytes}", "open" not in path)
        for path, lengths in lengths_by_path.items()
    }
    root = write_tree(tmp_path, files | {"notes.txt": "odd"})
    assert rows(
        count_tokens(spark, root, SEPARATOR, token_bytes, block_tokens=block_tokens)
    ) == [
        (
            path,
            doc_index,
            sum(lengths[:doc_index]) + doc_index,
            length,
            "open" not in path or doc_index < len(lengths) - 1,
        )
        for path, lengths in sorted(lengths_by_path.items())
        for doc_index, length in enumerate(lengths)
    ]


def test_handles_missing_directory_and_rejects_truncated_file(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path / "missing"), SEPARATOR).count() == 0
    with pytest.raises(ValueError, match="cut.bin does not hold whole tokens"):
        count_tokens(spark, write_tree(tmp_path, {"cut.bin": b"abc"}), SEPARATOR)
