"""Benchmark contamination detection by greedy string tiling (Wise, 1993), which also catches reordered passages.

Words are lowercased runs of letters and digits, and a seed is an n-gram of ``min_match`` words. A document and a
benchmark item that share a seed are tiled: the longest common run of unmarked words is repeatedly marked in both.
Coverage is the fraction of the item's words covered by tiles, regardless of tile order.

The corpus is scanned once and is not shuffled. A fixed-size bitmap filter keeps only the words covered by a candidate
seed, since no other word can be part of a tile. The remaining steps are joins, so the benchmark can be of any size.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from trendmart.llm.batches import (
    BatchIterator,
    iter_chunks,
    to_list_array,
    split_normalized_words,
    rolling_hashes,
)
from trendmart.llm.tables import pack_row, select_id_and_text, unpack_row
from trendmart.operators.joins import lookup_join
from trendmart.sources.scratch import materialize

MIN_MATCH, THRESHOLD = 5, 0.5

# The seed bitmap has 2 ** 27 bits (16 MB).
_SEED_BITMAP_BITS = 27

_TILES_TYPE = pa.list_(
    pa.struct({"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()})
)
_MATCH_SCHEMA = """
    doc_id bigint, item_id bigint, coverage double, tiles array<struct<item_start: int, doc_start: int, length: int>>
"""


class Tile(NamedTuple):
    """A run of words shared by an item and a document. Start positions are zero-based word offsets."""

    item_start: int
    doc_start: int
    length: int


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each pair with coverage of at least ``threshold``.

    Null texts and texts with fewer than ``min_match`` words never match. Rows with a null id are dropped. Duplicate
    rows count once, and different texts with the same id are tiled separately. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    item_texts = (
        benchmark.filter(col("item_id").isNotNull())
        .select(col("item_id").cast("bigint"), "text")
        .distinct()
    )
    items = item_texts.mapInArrow(
        partial(_hash_items, min_match),
        "item_id bigint, item array<bigint>, seeds array<bigint>",
    )
    items = materialize(items)
    version = xxhash64("item").alias("version")
    item_seeds = items.select(
        "item_id", version, posexplode("seeds").alias("start", "seed")
    )

    extract_excerpts = partial(
        _extract_candidate_excerpts, min_match, _broadcast_seed_bitmap(item_seeds)
    )
    excerpt_schema = (
        "doc_id bigint, places array<bigint>, words array<bigint>, seeds array<bigint>"
    )
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    excerpts = materialize(
        texts.mapInArrow(extract_excerpts, excerpt_schema).distinct()
    )
    doc_seeds = excerpts.select("doc_id", explode("seeds").alias("seed"))

    prefix_seeds = _prefix_filter_seeds(item_seeds, doc_seeds, threshold, min_match)
    candidate_pairs = materialize(
        lookup_join(doc_seeds, prefix_seeds, "seed")
        .select("doc_id", "item_id")
        .distinct()
    )
    with_words = lookup_join(candidate_pairs, excerpts.drop("seeds"), "doc_id")
    with_words = lookup_join(
        with_words, items.drop("seeds"), "item_id", keys_of=candidate_pairs
    )
    return with_words.mapInArrow(partial(_tile_pairs, min_match), _MATCH_SCHEMA).filter(
        col("coverage") >= threshold
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Add ``contaminated``, the best match's ``coverage`` (0 if none) and the matched item count ``n_items``.

    Matches come from :func:`find_benchmark_matches`. Rows with the same ``doc_id`` get the same result, and rows with
    a null ``doc_id`` are never flagged. Existing columns with these output names are replaced.
    """
    matches = find_benchmark_matches(
        documents, benchmark, threshold, min_match
    ).groupBy("doc_id")
    match_stats = materialize(
        matches.agg(
            F.max("coverage").alias("coverage"),
            count_distinct("item_id").alias("n_items"),
        )
    )
    return unpack_row(
        lookup_join(
            pack_row(documents, doc_id=col("doc_id")), match_stats, "doc_id", how="left"
        ),
        contaminated=col("coverage").isNotNull(),
        coverage=coalesce("coverage", lit(0.0)),
        n_items=coalesce("n_items", lit(0)),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, keeping all input columns."""
    contaminated_ids = materialize(
        find_benchmark_matches(documents, benchmark, threshold, min_match)
        .select("doc_id")
        .distinct()
    )
    return unpack_row(
        lookup_join(
            pack_row(documents, doc_id=col("doc_id")),
            contaminated_ids,
            "doc_id",
            how="left_anti",
        )
    )


def find_greedy_tiles(
    item: np.ndarray, words: np.ndarray, places: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile an ``item``'s word hashes against a document's ``words``, whose ascending positions are in ``places``.

    Tiles are returned longest first, with ties broken by position in the item and then in the document.
    """
    tiles, item_places, max_length = (
        [],
        np.arange(len(item)),
        min(len(item), len(words)),
    )
    while max_length >= min_match:
        find_run = partial(_find_common_run, item, item_places, words, places)
        # A tile is never longer than the previous one, so try that length first, then binary search the shorter ones.
        min_length, length, best_run = min_match, max_length, None
        while min_length <= max_length:
            if run := find_run(length):
                min_length, best_run = length + 1, run
            else:
                max_length = length - 1
            length = (min_length + max_length) // 2
        if best_run:
            item_slice, doc_slice = (
                slice(start, start + max_length) for start in best_run
            )
            tiles.append(
                Tile(
                    int(item_places[item_slice][0]),
                    int(places[doc_slice][0]),
                    max_length,
                )
            )
            item = np.delete(item, item_slice)
            item_places = np.delete(item_places, item_slice)
            words = np.delete(words, doc_slice)
            places = np.delete(places, doc_slice)
    return tiles


def _find_common_run(
    item: np.ndarray,
    item_places: np.ndarray,
    words: np.ndarray,
    places: np.ndarray,
    length: int,
) -> tuple[int, int] | None:
    """Return the start indices of a common contiguous run of ``length`` words. Karp-Rabin matches are verified."""
    item_starts, item_hashes = _hash_contiguous_runs(item, item_places, length)
    doc_starts, doc_hashes = _hash_contiguous_runs(words, places, length)
    doc_hash_set = set(doc_hashes.tolist())
    for item_start, run_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        for doc_start in (
            doc_starts[doc_hashes == run_hash] if run_hash in doc_hash_set else ()
        ):
            if np.array_equal(
                item[item_start : item_start + length],
                words[doc_start : doc_start + length],
            ):
                return item_start, doc_start
    return None


def _hash_contiguous_runs(
    words: np.ndarray, places: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = rolling_hashes(words, length)
    starts = np.flatnonzero(places[length - 1 :] - places[: len(hashes)] == length - 1)
    return starts, hashes[starts]


def _prefix_filter_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, threshold: float, min_match: int
) -> DataFrame:
    """Return each item's prefix seeds. A document must share at least one to reach the coverage threshold.

    An item's most frequent seeds in the corpus are dropped as long as their combined coverage is below the threshold.
    This causes no false negatives and stops a common phrase from cross joining all documents and items containing it.
    """
    seed_counts = materialize(doc_seeds.groupBy("seed").agg(count("*").alias("uses")))
    seeds = lookup_join(item_seeds, seed_counts, "seed", how="left").fillna({"uses": 0})
    covered = seeds.withColumn(
        "word", explode(sequence("start", col("start") + min_match - 1))
    )
    words = covered.groupBy("item_id", "version", "word").agg(
        F.max("uses").alias("cutoff")
    )
    item_window = Window.partitionBy("item_id", "version")
    words = words.withColumn(
        "share",
        row_number().over(item_window.orderBy(desc("cutoff")))
        / count("*").over(item_window),
    )
    prefix_words = words.filter(col("share") >= threshold)
    cutoffs = prefix_words.groupBy("item_id", "version").agg(
        F.max("cutoff").alias("cutoff")
    )
    prefix_seeds = seeds.join(cutoffs, ["item_id", "version"]).filter(
        col("uses").between(1, col("cutoff"))
    )
    return materialize(prefix_seeds.select("seed", "item_id").distinct())


def _broadcast_seed_bitmap(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by the high bits of a seed, with the bit set for every benchmark seed."""
    bit_index = shiftrightunsigned("seed", 64 - _SEED_BITMAP_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        item_seeds.groupBy(shiftright(bit_index, 6).alias("place"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**_SEED_BITMAP_BITS // 64, np.int64)
    bitmap[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _hash_items(min_match: int, batches: BatchIterator) -> BatchIterator:
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"])
        items = np.split(words.hashes(), words.offsets[1:-1])
        seeds = [rolling_hashes(item, min_match) for item in items]
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "item": to_list_array(items),
                "seeds": to_list_array(seeds),
            }
        )


def _extract_candidate_excerpts(
    min_match: int, table: Broadcast, batches: BatchIterator
) -> BatchIterator:
    """For documents with bitmap hits, yield those ``seeds``, the ``words`` they cover and the positions in ``places``."""
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"])
        hashes, row_indices = words.hashes(), words.text_numbers()
        seeds = rolling_hashes(hashes, min_match)
        bit_indices = (seeds.view(np.uint64) >> (64 - _SEED_BITMAP_BITS)).view(np.int64)
        starts = np.flatnonzero(
            (table.value[bit_indices >> 6] >> (bit_indices & 63)) & 1
        )
        starts = starts[row_indices[starts] == row_indices[starts + min_match - 1]]
        if not len(starts):
            continue
        candidate_rows, group_offsets = np.unique(
            row_indices[starts], return_index=True
        )
        starts_by_doc = [
            starts[begin:end] for begin, end in pairwise([*group_offsets, len(starts)])
        ]
        covered_by_doc = [
            np.unique(doc_starts[:, None] + np.arange(min_match))
            for doc_starts in starts_by_doc
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(candidate_rows),
                "places": to_list_array(
                    [
                        positions - words.offsets[row]
                        for positions, row in zip(covered_by_doc, candidate_rows)
                    ]
                ),
                "words": to_list_array(
                    [hashes[positions] for positions in covered_by_doc]
                ),
                "seeds": to_list_array(
                    [np.unique(seeds[doc_starts]) for doc_starts in starts_by_doc]
                ),
            }
        )


def _tile_pairs(min_match: int, batches: BatchIterator) -> BatchIterator:
    for pairs in batches:
        tilings = [
            find_greedy_tiles(
                *(list_scalar.values.to_numpy() for list_scalar in pair), min_match
            )
            for pair in zip(pairs["item"], pairs["words"], pairs["places"])
        ]
        covered_counts = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        yield pa.record_batch(
            {
                "doc_id": pairs["doc_id"],
                "item_id": pairs["item_id"],
                "coverage": covered_counts / pairs["item"].value_lengths().to_numpy(),
                "tiles": pa.array(
                    [[tuple(tile) for tile in tiles] for tiles in tilings], _TILES_TYPE
                ),
            }
        )
