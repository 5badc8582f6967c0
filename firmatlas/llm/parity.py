"""Bitmap filter for pruning dissimilar pairs of sets (Sandes, Teodoro and Melo, 2020).

Each item toggles one bit. Shared items cancel out, so the Hamming distance between two bitmaps is a
lower bound on the size of the sets' symmetric difference. Bitmap width scales with set size, and
the wider bitmap is XOR-folded to the narrower width, so the bound stays useful at any text length.
"""

import numpy as np

from firmatlas.llm.batches import sizes_to_offsets, concat_ranges

# Enough bits that the few items differing between similar sets rarely collide and cancel out.
MIN_BITS_PER_ITEM = 8


class ParityBitmaps:
    """Parity bitmaps for sets of 64-bit hashes, addressed by set index."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        sizes = np.diff(offsets)
        n_bits = 1 << np.ceil(
            np.log2(np.maximum(MIN_BITS_PER_ITEM * sizes, 64))
        ).astype(np.int64)
        self.widths = n_bits // 64
        self.starts = sizes_to_offsets(self.widths)[:-1]
        self.words = np.zeros(self.widths.sum(), np.uint64)
        local_word_idx = hashes.view(np.int64) & np.repeat(self.widths - 1, sizes)
        word_idx = np.repeat(self.starts, sizes) + local_word_idx
        np.bitwise_xor.at(
            self.words, word_idx, np.uint64(1) << (hashes >> np.uint64(58))
        )

    def least_differences(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of the symmetric difference for each pair of sets."""
        differences = np.zeros(len(first), np.int64)
        min_widths = np.minimum(self.widths[first], self.widths[second])
        for width in np.unique(min_widths):
            pairs = np.flatnonzero(min_widths == width)
            is_used = np.zeros(len(self.widths), bool)
            is_used[first[pairs]] = is_used[second[pairs]] = True
            folded = self._folded(np.flatnonzero(is_used), width)
            row_idx = np.cumsum(is_used) - 1
            diff_bits = folded[row_idx[first[pairs]]] ^ folded[row_idx[second[pairs]]]
            differences[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return differences

    def _folded(self, indices: np.ndarray, width: int) -> np.ndarray:
        segments = self.words[
            concat_ranges(self.starts[indices], self.widths[indices])
        ].reshape(-1, width)
        return np.bitwise_xor.reduceat(
            segments, sizes_to_offsets(self.widths[indices] // width)[:-1]
        )
