"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes new minhashes for every hash table. Here each text gets a few small bands
of minhashes (``collections``), and every pair of bands forms the key of one table: 20 bands of 3
give 190 tables of 6 rows from 60 minhashes instead of 1,140. A key can only collide if both of its
bands also occur in another text, so most texts never generate a table key.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    distinct,
)
from firmatlas.llm.linking import (
    SetSimilarity,
    group_documents,
    keep_group_representatives,
)
from firmatlas.llm.words import (
    chained,
    permutation_multipliers,
    mix64,
    shingles,
    tokenize_whitespace,
)

ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class ShingleSimilarity(SetSimilarity):
    """Links texts whose sets of word shingles meet a Jaccard similarity threshold.

    Attributes:
        width: the number of words per shingle. A shorter text has one shingle of all its words.
        least_percent: the minimum Jaccard similarity, as a percentage.
        collections, rows: the number of bands, and the number of minhashes per band.
    """

    width: int = 5
    least_percent: int = 75
    collections: int = 20
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (0.0003 at 0.75 with the defaults)."""
        p_band_match = similarity**self.rows
        no_match_term = 1 - p_band_match
        one_match_term = self.collections * p_band_match
        return (no_match_term + one_match_term) * (1 - p_band_match) ** (
            self.collections - 1
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        hashes, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        keys = self._collection_keys(hashes, offsets[:-1][sizes > 0])
        return to_struct_array(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            keys=to_list_array(
                keys.ravel(), sizes_to_offsets((sizes > 0) * self.collections)
            ),
        )

    def items(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = self._sets(texts)
        max_diff_ratio = (100 - self.least_percent) / (100 + self.least_percent)
        return hashes, offsets, np.diff(offsets) * max_diff_ratio + ROUNDING_MARGIN

    def bucket_keys(self, shared_keys: Column) -> Column:
        def pair_with_preceding(key: Column, idx: Column) -> Column:
            return F.transform(
                F.slice(shared_keys, 1, idx), lambda other: key.bitwiseXOR(other)
            )

        return F.flatten(F.transform(shared_keys, pair_with_preceding))

    def are_linked(self, first: pa.Array, second: pa.Array) -> np.ndarray:
        (hashes, offsets), (other_hashes, other_offsets) = self._sets(
            first
        ), self._sets(second)
        pairs = zip(
            np.split(hashes, offsets[1:-1]), np.split(other_hashes, other_offsets[1:-1])
        )
        intersection = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        union = np.diff(offsets) + np.diff(other_offsets) - intersection
        return (intersection > 0) & (100 * intersection >= self.least_percent * union)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct(*shingles(tokenize_whitespace(texts), self.width))

    def _collection_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash each band's index and minhashes into one key, for every non-empty set."""
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        keys = np.tile(np.arange(self.collections, dtype=np.uint64), (len(starts), 1))
        for factors in permutation_multipliers(
            self.seed, self.rows * self.collections
        ).reshape(self.rows, -1):
            minhashes = [
                np.minimum.reduceat(hashes32 * factor, starts) for factor in factors
            ]
            keys = chained(keys, np.stack(minhashes, axis=1))
        return mix64(keys).view(np.int64)


def find_near_duplicates(
    docs: DataFrame, likeness: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Every match is verified on the full
    shingle sets, regardless of text length. Null or blank text has no shingles and matches nothing.
    See ``group_documents`` for how null and duplicate ids are handled.
    """
    return group_documents(docs, likeness).withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, likeness: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return keep_group_representatives(docs, find_near_duplicates(docs, likeness))
