"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

import numpy as np

WORD_BITS = 64


class RankQueue:
    """Positions bucketed by rank. Each bitmap level flags the non-zero words of the level below.

    Finding the lowest non-empty rank takes one find-first-set per level (three for 250,000 ranks),
    regardless of queue size. Deletion is lazy: after popping a bucket, the caller must skip stale
    positions that have since moved to another rank.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = -(-n_ranks // WORD_BITS)
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and unordered positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] |= 1 << bit
