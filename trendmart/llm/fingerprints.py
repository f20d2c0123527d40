"""A homomorphic hash of the multiset of a text's paragraphs, in built-in expressions only.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors with each lane taken
modulo 2 ** 32 (Bellare and Micciancio, 1997). So the order of paragraphs does not matter, their number does, and
paragraphs can be inserted or deleted without reading the rest of the text.

A paragraph's own lanes have only 16 bits. Sums therefore seldom wrap, which makes a fingerprint a random projection
of the multiset as well, and lets :func:`likeness` estimate how much two texts share. It is not meant to withstand
an attacker who searches for collisions.

A paragraph is what stands between line feeds, unless that is empty. A null or empty text has all lanes 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

NUM_LANES = 64

_MODULUS = 2**32
_PARAGRAPH_BITS = 16


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace ``fingerprint``, made from ``text``. Every row stands alone: nothing is shuffled or dropped."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, as an array of ``LANES`` signed 32-bit integers."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_paragraph(sums: Column, digest: Column) -> Column:
        unused_bits = 64 - _PARAGRAPH_BITS
        return transform(
            sums,
            lambda value, lane: value + shiftright(xxhash64(lane, digest), unused_bits),
        )

    zeros = array_repeat(lit(0).cast("bigint"), NUM_LANES)
    return aggregate(
        digests, zeros, add_paragraph, lambda sums: transform(sums, _wrap_to_int32)
    )


def insert_paragraphs(lanes: Column, text: Column | str) -> Column:
    """The fingerprint ``lanes`` after the paragraphs of ``text`` have been inserted, anywhere."""
    return zip_with(
        lanes,
        fingerprint(text),
        lambda old, change: _wrap_to_int32(old.cast("bigint") + change),
    )


def delete_paragraphs(lanes: Column, text: Column | str) -> Column:
    """The fingerprint ``lanes`` after the paragraphs of ``text`` have been deleted."""
    return zip_with(
        lanes,
        fingerprint(text),
        lambda old, change: _wrap_to_int32(old.cast("bigint") - change),
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """An estimate, from 0 to 1, of the share of their paragraphs that the texts of two fingerprints have in common.

    It is the Tanimoto coefficient of the vectors, with a standard error of about 0.07. Equal fingerprints give 1.
    """
    shared = _dot_product(first, second)
    estimate = try_divide(
        shared, _dot_product(first, first) + _dot_product(second, second) - shared
    )
    return when(first == second, 1.0).when(
        first != second, least(greatest(estimate, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """A fingerprint as text, with eight lower-case hexadecimal digits for each lane."""
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(_MODULUS))), 8, "0")
    )
    return lower(array_join(digits, ""))


def _wrap_to_int32(value: Column) -> Column:
    return (pmod(value + _MODULUS // 2, lit(_MODULUS)) - _MODULUS // 2).cast("int")


def _dot_product(first: Column, second: Column) -> Column:
    products = zip_with(first, second, lambda one, other: one.cast("double") * other)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
