"""Toxicity scoring with a classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns to treat the mention itself as toxic. To
counter this bias, each labelled sentence containing an identity term is paired with copies that substitute another
identity term or a neutral word, and the squared difference between their scores is added to the loss.

The classifier is a logistic regression over terms (words and their prefix stems). Each term has two binary features:
presence and frequent repetition. Only terms that are significantly more common in toxic texts are used, and weights
are sparse and non-negative, so benign text cannot offset an insult.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    log,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from trendmart.llm.batches import (
    BatchIterator,
    TokenizedTexts,
    chunk_slices,
    iter_chunks,
    sizes_to_offsets,
    split_normalized_words,
)
from trendmart.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from trendmart.llm.tables import select_id_and_text
from trendmart.operators.ranking import first_per_group
from trendmart.sources.scratch import materialize

# English identity terms for religion, origin, gender, orientation and disability. Override for other languages.
IDENTITY_TERMS = (
    "atheist atheists buddhist buddhists catholic catholics christian christians hindu hindus jew jewish jews muslim "
    "muslims sikh sikhs african africans american americans arab arabs asian asians black blacks chinese european "
    "europeans hispanic immigrant immigrants indian indians latino latinos mexican mexicans refugee refugees white "
    "whites female male man men nonbinary trans transgender woman women bisexual gay gays heterosexual homosexual "
    "lesbian lesbians queer straight blind deaf disabled elderly"
).split()

_NEUTRAL_TERM = "someone"
_STEM_LENGTHS = range(3, 9)
_SENTENCE_END_PATTERN = r"[.!?\n]+"

# The repetition feature ("dwelling") is set if a term occurs more than once, and at least once per this many words.
_TERM_DENSITY_WORDS = 200

# Minimum likelihood-ratio (G) statistic for selecting a term. About one term in a thousand reaches it by chance.
_MIN_G_STATISTIC = 10.0

# Minimum ratio of toxic to clean document frequency. In large samples, even a difference in text length is significant.
_MIN_LIFT = 3


class ToxicityModel(NamedTuple):
    """Model parameters, with one row of two ``weights`` per term. Whole-word ``terms`` end with a space; stems do not."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 10.0,
    sample_rows: int = 10_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    ``pairing`` is the weight of the counterfactual penalty. The model is fitted on a bounded sample: at most
    ``sample_rows`` documents per class (sampled by hash), ``sample_rows`` distinct counterfactual feature differences
    and ``max_terms`` terms. Spark counts and selects the terms; only the sampled texts' features are collected.

    Null text is treated as empty, and null or invalid labels are ignored. Rows are deduplicated by ``doc_id``, and a
    document is toxic if any of its labels is. If either class has no documents, the model has no terms. If there
    are no documents at all, every score is below 0.5.
    """
    sample = _sample_labelled_documents(documents, labels, sample_rows)
    n_toxic, n_clean = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    terms = (
        _select_predictive_terms(sample, n_toxic, n_clean, max_terms)
        if n_toxic and n_clean
        else []
    )
    if not terms:
        return ToxicityModel(
            [], np.zeros((0, 2)), float(np.log((n_toxic + 0.5) / (n_clean + 1)))
        )

    examples = sample.mapInArrow(
        partial(_featurize_examples, terms), "toxic boolean, features array<int>"
    )
    examples = examples.groupBy("toxic", "features").count().toArrow()
    pairs = sample.mapInArrow(
        partial(_featurize_counterfactuals, terms, list(identity_terms)),
        "before array<int>, after array<int>",
    )
    diffs = pairs.select(
        array_except("before", "after"), array_except("after", "before")
    ).toDF("lost", "won")
    diffs = (
        diffs.groupBy("lost", "won")
        .count()
        .sort(desc("count"), "lost", "won")
        .limit(sample_rows)
        .toArrow()
    )
    to_matrix = partial(SparseRows.indicators, width=2 * len(terms))
    weights, bias = fit_paired_logistic(
        to_matrix(examples["features"]),
        examples["toxic"].to_numpy(),
        examples["count"].to_numpy(),
        to_matrix(diffs["lost"]) - to_matrix(diffs["won"]),
        pairing * diffs["count"].to_numpy(),
    )
    weights = weights.reshape(-1, 2)
    is_nonzero = weights.any(axis=1)
    return ToxicityModel(list(compress(terms, is_nonzero)), weights[is_nonzero], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full ``text``, adding ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Requires no shuffle. Null or empty text gets the model's minimum score. Duplicate rows are preserved, and input
    columns with the same name as an output column are overwritten.
    """

    def score_chunk(texts: pa.Array) -> np.ndarray:
        features = SparseRows.indicators(
            _extract_features(texts, model.terms), model.weights.size
        )
        return sigmoid(features.times(model.weights.ravel()) + model.bias)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([score_chunk(texts[chunk]) for chunk in chunk_slices(texts)])
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    scored = documents.withColumn(
        "score", score.asNondeterministic()(col("text").cast("string"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[str]
) -> Iterator[str]:
    """Yield two variants per identity term in the sentence, replacing it with another term and with a neutral word."""
    words = re.findall(r"[^\W_]+", sentence.lower())
    for term in (term for term in identity_terms if term in words):
        alternatives = [other for other in identity_terms if other != term] or [
            _NEUTRAL_TERM
        ]
        for replacement in (
            alternatives[xxh32_intdigest(sentence.encode()) % len(alternatives)],
            _NEUTRAL_TERM,
        ):
            yield " ".join(replacement if word == term else word for word in words)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a per-class sample. Ids are sampled first to avoid shuffling unsampled text."""
    toxic = col("toxic").cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & toxic.isin(0, 1))
    doc_labels = valid_labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        (F.max(toxic) == 1).alias("toxic")
    )
    toxic_ids, clean_ids = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        for label in (True, False)
    )
    sampled = select_id_and_text(documents).join(
        broadcast(toxic_ids.union(clean_ids)), "doc_id"
    )
    return materialize(
        first_per_group(sampled, ["doc_id"], [xxhash64("text")]).select("text", "toxic")
    )


def _select_predictive_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Select the terms whose features are most significantly overrepresented in toxic texts, ranked by G-test."""
    counts = sample.mapInArrow(
        _count_features, "term string, dwelling boolean, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term", "dwelling").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            when(count > 0, count * log(count / n_docs)).otherwise(0)
            for count in (doc_freq, n_docs - doc_freq)
        )

    toxic, clean = col("toxic"), col("clean")
    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    predictive = counts.filter(
        (toxic * n_clean > _MIN_LIFT * clean * n_toxic)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    return list(
        dict.fromkeys(
            row.term
            for row in predictive.orderBy(g_statistic.desc(), "term")
            .limit(max_terms)
            .collect()
        )
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return an array of whole-word terms and one array per stem length, with nulls where the word is too short."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.less(lengths, size), None, pc.utf8_slice_codeunits(words, 0, size)
        )
        for size in _STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(words, " ", ""), *stems]


def _text_feature_pairs(
    words: TokenizedTexts, term_ids: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and feature ids as sorted pairs: ``2 * term`` for presence, ``2 * term + 1`` for repetition.

    ``term_ids`` has one array per term type (whole word or stem length), mapping each distinct word to its id or -1.
    """
    has_terms = (np.max(term_ids, axis=0) >= 0)[words.codes]
    text_indices = words.text_numbers()[has_terms]
    codes = words.codes[has_terms]
    occurrences = np.concatenate(
        [(text_indices << 32) | (2 * ids[codes]) for ids in term_ids]
    )
    present, counts = np.unique(occurrences[occurrences >= 0], return_counts=True)
    repeated = present[
        (counts > 1)
        & (counts * _TERM_DENSITY_WORDS >= np.diff(words.offsets)[present >> 32])
    ]
    pairs = np.sort(np.concatenate([present, repeated + 1]))
    return pairs >> 32, pairs.astype(np.int32)


def _extract_features(texts: pa.Array, terms: list[str]) -> pa.ListArray:
    words = split_normalized_words(texts)
    vocabulary = pa.array(terms, pa.string())
    term_ids = [
        pc.index_in(term_array, vocabulary).fill_null(-1).to_numpy()
        for term_array in _extract_terms(words.distinct)
    ]
    text_indices, features = _text_feature_pairs(words, term_ids)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))), features
    )


def _count_features(batches: BatchIterator) -> BatchIterator:
    """Yield the toxic and clean document frequencies of every feature in each chunk."""
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"])
        term_arrays = _extract_terms(words.distinct)
        terms = pa.concat_arrays(term_arrays).dictionary_encode()
        text_indices, features = _text_feature_pairs(
            words, np.split(terms.indices.fill_null(-1).to_numpy(), len(term_arrays))
        )
        doc_freq = np.bincount(features)
        toxic_freq = np.bincount(
            features[chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]],
            minlength=len(doc_freq),
        )
        feature_ids = np.flatnonzero(doc_freq)
        counts = {
            "toxic": toxic_freq[feature_ids],
            "clean": (doc_freq - toxic_freq)[feature_ids],
        }
        yield pa.record_batch(
            {
                "term": terms.dictionary.take(feature_ids // 2),
                "dwelling": feature_ids % 2 == 1,
            }
            | counts
        )


def _featurize_examples(terms: list[str], batches: BatchIterator) -> BatchIterator:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            {
                "toxic": chunk["toxic"],
                "features": _extract_features(chunk["text"], terms),
            }
        )


def _featurize_counterfactuals(
    terms: list[str], identity_terms: list[str], batches: BatchIterator
) -> BatchIterator:
    """Yield the features of each sentence containing an identity term, ``before`` and ``after`` substitution."""
    identity_pattern = "|".join(map(re.escape, identity_terms))
    for chunk in iter_chunks(batches):
        sentences = pc.split_pattern_regex(
            pc.utf8_lower(chunk["text"]), _SENTENCE_END_PATTERN
        ).flatten()
        matches = sentences.filter(
            pc.match_substring_regex(sentences, rf"(^|\PL)({identity_pattern})(\PL|$)")
        ).to_pylist()
        pairs = [
            (sentence, variant)
            for sentence in matches
            for variant in generate_counterfactuals(sentence, identity_terms)
        ]
        if pairs:
            before, after = (
                _extract_features(pa.array(texts), terms) for texts in zip(*pairs)
            )
            yield pa.record_batch({"before": before, "after": after})
