"""Telling the language of a text by cross-parsing (Ziv and Merhav, 1993).

A text is cut greedily into the longest phrases that occur in a language's reference text, which a suffix automaton
of that reference finds in one step per byte. A phrase costs the logarithm of the reference's length, so the cost of
all phrases estimates the cross-entropy and does not favour languages with more text. The cheapest language wins.

Texts are compared as lower-cased UTF-8, with one space for each run of ASCII other than letters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from trendmart.llm.batches import byte_lengths, chunk_slices, sizes_to_offsets
from trendmart.llm.tables import pack_row, unpack_row
from trendmart.operators.ranking import top_n_per_group
from trendmart.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

# Parsing starts afresh after this many bytes, so that all stretches of all texts can be parsed in step.
SEGMENT_BYTES = 512

_SPACE, _PADDING = ord(" "), 0
_BYTE_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_AUTOMATON_SCHEMA = "lang string, reference_bytes int, sources array<int>, symbols array<int>, targets array<int>"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class SuffixAutomaton(NamedTuple):
    """The edges of the suffix automaton of one language's reference text. State 0 is the start."""

    lang: str
    reference_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def train_language_model(
    labelled: DataFrame,
    sample_rows: int = 500,
    excerpt_chars: int = 1024,
    reference_bytes: int = 65_536,
    max_languages: int = 200,
) -> list[SuffixAutomaton]:
    """Build an automaton for each ``lang`` from the ``text`` of a bounded sample of its rows.

    Of each language, at most ``sample_rows`` distinct excerpts of ``excerpt_chars`` are chosen by hash, and at most
    ``reference_bytes`` of them are used. An automaton takes under 36 bytes for each of these, so ``max_languages``
    bounds the size of the model; more languages raise ``ValueError``. Rows with a null ``lang`` or without a
    letter are left out. No rows give an empty model.
    """
    start = (
        pmod(
            xxhash64("text"), greatest(length("text") - excerpt_chars + 1, lit(1))
        ).cast("int")
        + 1
    )
    excerpts = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", col("text").substr(start, lit(excerpt_chars)).alias("excerpt"))
    sizes = materialize(
        excerpts.groupBy("lang").agg(approx_count_distinct("excerpt").alias("excerpts"))
    )
    if (languages := sizes.count()) > max_languages:
        raise ValueError(
            f"The rows have {languages} languages, but max_languages is {max_languages}"
        )
    # Only about twice the sample passes this filter, so the shuffles after it do not grow with the corpus.
    draw = xxhash64("excerpt") / 2.0**64 + 0.5
    drawn = (
        excerpts.join(broadcast(sizes), "lang")
        .filter(draw * col("excerpts") < 2 * sample_rows + 20)
        .distinct()
    )
    sample = top_n_per_group(drawn, ["lang"], [draw, "excerpt"], sample_rows, "place")

    def build(rows: pa.Table) -> pa.Table:
        reference = normalize_texts(rows.sort_by("place")["excerpt"].combine_chunks())[
            0
        ][:reference_bytes].tobytes()
        automaton = build_suffix_automaton(rows["lang"][0].as_py(), reference)
        columns = {name: [value] for name, value in automaton._asdict().items()}
        return pa.table(
            columns | {"reference_bytes": pa.array([len(reference)], pa.int32())}
        )

    automata = sample.groupBy("lang").applyInArrow(build, _AUTOMATON_SCHEMA)
    return [
        SuffixAutomaton(
            lang.as_py(),
            size.as_py(),
            *(numbers.values.to_numpy() for numbers in edges),
        )
        for lang, size, *edges in zip(*automata.toArrow().sort_by("lang").columns)
    ]


def identify_languages(documents: DataFrame, model: list[SuffixAutomaton]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, from its whole ``text``. Nothing is shuffled.

    ``score`` is the winner's share of the probabilities that the costs imply. Equal costs go to the first language
    in alphabetical order. A text that is null or has no letter, and any text if the model is empty, gives ``und``,
    score 0 and null bits. Repeated rows stay repeated, and input columns with the name of a result are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in model]
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def guess(texts: pa.Array) -> pa.Array:
        automata = [SuffixAutomaton(*fields) for fields in shared.value]
        return pa.concat_arrays(
            [_predict_languages(texts[rows], automata) for rows in chunk_slices(texts)]
        )

    # Marked as nondeterministic, the function is not evaluated once more for a filter on its result.
    guessed = pack_row(
        documents, guess=guess.asNondeterministic()(col("text").cast("string"))
    )
    return unpack_row(
        guessed,
        **{
            name: col("guess")[name] for name in ("lang_pred", "score", "bits_per_byte")
        },
    )


def filter_known_languages(
    documents: DataFrame, model: list[SuffixAutomaton], min_score: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, to which :func:`identify_languages` gives a language with ``min_score``."""
    guesses = identify_languages(pack_row(documents, text=col("text")), model)
    return unpack_row(
        guesses.filter(
            (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= min_score)
        )
    )


def build_suffix_automaton(lang: str, reference: bytes) -> SuffixAutomaton:
    """The smallest automaton whose paths from the start spell the substrings of ``reference`` (Blumer et al., 1985)."""
    edges, link, depth, last = [{}], [-1], [0], 0
    for symbol in reference:
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = edges[state][symbol]
        if depth[target] > depth[state] + 1:
            edges.append(dict(edges[target]))
            link.append(link[target])
            depth.append(depth[state] + 1)
            link[target] = link[last] = clone = len(edges) - 1
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = link[state]
    triples = [
        (source, symbol, target)
        for source, out in enumerate(edges)
        for symbol, target in out.items()
    ]
    return SuffixAutomaton(
        lang, len(reference), *np.array(triples, np.int32).reshape(-1, 3).T.copy()
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts end to end, and how many each has. Every text starts and ends with a space."""
    spaced = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")).cast(pa.string()), " ", ""
    )
    starts = sizes_to_offsets(byte_lengths(spaced))[:-1]
    symbols = np.frombuffer(
        b"".join(spaced.cast(pa.binary()).to_pylist()).translate(
            _BYTE_TRANSLATION_TABLE
        ),
        np.uint8,
    )
    stays = symbols != _SPACE
    stays[1:] |= symbols[:-1] != _SPACE
    stays[starts] = True
    return symbols[stays], np.add.reduceat(stays, starts, dtype=np.int64)


def count_phrases(
    symbols: np.ndarray, sizes: np.ndarray, automata: list[SuffixAutomaton]
) -> Iterator[np.ndarray]:
    """For each automaton, the number of phrases of each of the :func:`normalised` texts."""
    stretches = sizes_to_offsets(-(-sizes // SEGMENT_BYTES))
    filled = np.full(stretches[-1], SEGMENT_BYTES)
    filled[stretches[1:] - 1] = (sizes - 1) % SEGMENT_BYTES + 1
    grid = np.full((stretches[-1], SEGMENT_BYTES), _PADDING, np.uint8)
    grid[np.arange(SEGMENT_BYTES) < filled[:, None]] = symbols
    steps = np.ascontiguousarray(grid.T)
    for automaton in automata:
        columns, moves, move = _build_transition_table(automaton)
        phrases = np.zeros(len(grid), np.int32)
        for step in steps:
            move = moves.take((move >> 1) + columns.take(step))
            phrases += move & 1
        yield np.add.reduceat(phrases, stretches[:-1], dtype=np.int64)


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray, int]:
    """The column of each byte, a flat table of moves by state and column, and the move that a parse begins with.

    A move is twice the place of the next state's row, plus 1 if the byte opens a phrase. One more state than the
    automaton has, without edges, is where a parse begins and where it stands after a byte that the language lacks.
    """
    unknown, padding = 0, 1
    alphabet = automaton.symbols[automaton.sources == 0]
    width = len(alphabet) + 2
    outside = int(automaton.targets.max()) + 1
    columns = np.full(256, unknown, np.int32)
    columns[_PADDING], columns[alphabet] = padding, np.arange(2, width)
    openings = (
        np.concatenate([[outside, outside], automaton.targets[automaton.sources == 0]])
        * 2
        * width
        + 1
    )
    openings[padding] -= 1
    moves = np.tile(openings.astype(np.int32), outside + 1)
    moves[automaton.sources * width + columns[automaton.symbols]] = (
        automaton.targets * 2 * width
    )
    return columns, moves, outside * 2 * width


def _predict_languages(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> pa.StructArray:
    names = np.array(
        [automaton.lang for automaton in automata] or [UNDETERMINED_LANGUAGE], object
    )
    known = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    symbols, sizes = normalize_texts(texts)
    bits = np.zeros((len(names), len(texts)))
    for row, (automaton, phrases) in enumerate(
        zip(automata, count_phrases(symbols, sizes, automata))
    ):
        # A phrase names a place in the reference, or else one of the 256 bytes.
        bits[row] = phrases * np.log2(automaton.reference_bytes + 256)
    fewest = bits.min(axis=0)
    guesses = {
        "lang_pred": pa.array(
            np.where(known, names[bits.argmin(axis=0)], UNDETERMINED_LANGUAGE),
            pa.string(),
        ),
        "score": pa.array(known / np.exp2(fewest - bits).sum(axis=0)),
        "bits_per_byte": pa.array(fewest / sizes, mask=~known),
    }
    return pa.record_batch(guesses).to_struct_array()
