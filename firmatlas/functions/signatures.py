"""Bit signatures of texts, which rule out most pairs before an edit distance is measured.

A signature has one of 256 bits set for every two adjacent characters of the text. An edit takes
away at most two such bigrams and adds at most two, so it flips at most four bits.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import Text

# Tasks receive this module's code with their function, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNATURE_FIELDS = ("bits_0", "bits_1", "bits_2", "bits_3")
BIT_FLIPS_PER_EDIT = 4

# 2 ** 32 over the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


def signature(text: Text) -> Column:
    """The signature of a text that is not null, as a struct of the 64-bit ``WORDS``.

    Built-in functions could only walk the characters in an interpreted loop; NumPy is far faster.
    """
    return F.arrow_udf(
        _compute_signatures, ", ".join(f"{word} bigint" for word in SIGNATURE_FIELDS)
    )(text)


def may_be_within(most_edits: int, one: str, other: str) -> Column:
    """False if the texts whose ``WORDS`` carry these suffixes are certain to be further apart."""
    flips = (
        F.bit_count(F.col(word + one).bitwiseXOR(F.col(word + other)))
        for word in SIGNATURE_FIELDS
    )
    return sum(flips) <= BIT_FLIPS_PER_EDIT * most_edits


def _compute_signatures(texts: pa.Array) -> pa.Array:
    values = texts.to_pylist()
    # With a mark between them, a text of n characters has n + 1 bigrams.
    points = np.frombuffer("\0".join(["", *values, ""]).encode("utf-32-le"), "<u4")
    bits = ((points[:-1] << 11) + points[1:]) * np.uint32(_HASH_MULTIPLIER) >> 24
    owners = np.repeat(np.arange(len(values)), [len(value) + 1 for value in values])
    is_set = np.zeros((len(values), 64 * len(SIGNATURE_FIELDS)), bool)
    is_set[owners, bits] = True
    words = np.packbits(is_set, axis=1).view(np.int64)
    return pa.StructArray.from_arrays(list(words.T), SIGNATURE_FIELDS)
