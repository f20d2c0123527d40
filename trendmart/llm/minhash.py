"""Word shingles and their circulant MinHash signatures (C-MinHash; Li and Li, 2022).

Texts are split into words on ASCII whitespace, with A to Z lower-cased. A text's shingle set holds its distinct
n-grams of ``shingle_words`` words as 64-bit hashes. A shorter text yields one shingle, and a text with no words none.

Classic MinHash needs one permutation per coordinate. C-MinHash uses only two: an initial permutation shuffles the
shingles, and a second one, circularly shifted by ``k`` positions, gives coordinate ``k``. A shingle's values for all
coordinates are therefore one contiguous slice of a lookup table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from trendmart.llm.batches import (
    BatchIterator,
    iter_chunks,
    to_list_array,
    split_words,
    rolling_hashes,
)

# Number of high bits of a shingle hash used to index the permutations, which have 2 ** POSITION_BITS entries.
POSITION_BITS = 20

# Number of shingles processed at a time, small enough for their slices to fit in the CPU cache.
_STEP = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures with ``bands * rows`` coordinates for locality-sensitive hashing (LSH).

    Two sets with Jaccard similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 1

    def shingle_sets(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the sorted ``shingles`` of each ``text``."""

        def compute_shingles(batches: BatchIterator) -> BatchIterator:
            for chunk in iter_chunks(batches):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shingles": to_list_array([*self.sets(chunk["text"])]),
                    }
                )

        return texts.mapInArrow(
            compute_shingles, "doc_id bigint, shingles array<bigint>"
        )

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, a ``digest`` of the shingle set, and the LSH ``buckets``, one per band."""
        broadcast_permutations = texts.sparkSession.sparkContext.broadcast(
            self.permutations()
        )

        def compute_sketches(batches: BatchIterator) -> BatchIterator:
            for chunk in iter_chunks(batches):
                sets = list(self.sets(chunk["text"]))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [xxh3_128_digest(shingles) for shingles in sets],
                        "buckets": to_list_array(
                            self._buckets(
                                self.signatures(sets, *broadcast_permutations.value)
                            )
                        ),
                    }
                )

        return texts.mapInArrow(
            compute_sketches,
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield rolling_hashes(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant permutation."""
        rng = np.random.default_rng(self.seed)
        positions = np.arange(2**POSITION_BITS, dtype=np.int32)
        return rng.permutation(positions), rng.permutation(positions)

    def signatures(
        self,
        sets: list[np.ndarray],
        initial_perm: np.ndarray,
        circulant_perm: np.ndarray,
    ) -> np.ndarray:
        """Return one signature per set.

        Coordinate ``k`` is the minimum of ``circulant_perm[initial_perm[position] + k]``, indexed with wraparound.
        """
        size = self.bands * self.rows
        slices = sliding_window_view(
            np.concatenate([circulant_perm, circulant_perm[: size - 1]]), size
        )
        signatures = np.full((len(sets), size), len(circulant_perm), np.int32)
        for signature, shingles in zip(signatures, sets):
            positions = initial_perm[shingles.view(np.uint64) >> (64 - POSITION_BITS)]
            for start in range(0, len(positions), _STEP):
                np.minimum(
                    signature,
                    slices[positions[start : start + _STEP]].min(axis=0),
                    out=signature,
                )
        return signatures

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to a 64-bit bucket key. Per-band multipliers keep the keys of different bands separate."""
        multipliers = (
            np.random.PCG64(self.seed)
            .random_raw((self.bands, self.rows))
            .view(np.int64)
        )
        return (signatures.reshape(-1, self.bands, self.rows) * multipliers).sum(axis=2)
