"""A Bloom filter over a hash column, used to drop most non-matching keys before a shuffle."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
# At this size cap, more keys raise the false positive rate. False negatives never occur.
MOST_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: a key's high bits select a word, its low bits set three bits in it."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Build a filter from the ``key`` column of a materialized table."""
        words = np.zeros(min(1 + rows.count() // KEYS_PER_WORD, MOST_WORDS), np.int64)
        word_index = F.shiftright(
            F.shiftrightunsigned("key", 32) * len(words), 32
        ).alias("place")
        mask = F.expr(
            " | ".join(f"shiftleft(1L, int(key >> {n} & 63))" for n in (0, 6, 12))
        )
        word_masks = (
            rows.groupBy(word_index).agg(F.bit_or(mask).alias("bits")).toArrow()
        )
        words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        mask = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
        word_index = (keys.view(np.uint64) >> 32).view(np.int64) * len(self.words) >> 32
        return self.words.take(word_index) & mask == mask
