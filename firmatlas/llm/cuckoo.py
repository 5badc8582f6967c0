"""A cuckoo filter: a compact probabilistic set that supports deletion (Fan et al., 2014)."""

from typing import Self

import numpy as np

SLOTS_PER_BUCKET = 4
# Insertions only start to fail at a load factor of about 95%, so a new filter has room to grow.
INITIAL_LOAD_FACTOR = 0.75
MAX_KICKS = 500
EMPTY = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit key in one of two candidate buckets.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, packed: bytes):
        self._buckets = (
            np.frombuffer(packed, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        n_buckets = (
            1 << int(len(keys) / (SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while not (cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))).add(
            keys
        ):
            n_buckets *= 2
        return cuckoo_filter

    def packed(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._marks_and_homes(keys)
        slots = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys and return whether all of them fit.

        On failure, the filter has lost a fingerprint and must be rebuilt.
        """
        fingerprints, buckets = self._marks_and_homes(keys)
        return all(map(self._settle, fingerprints.tolist(), buckets.tolist()))

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing an absent key may delete another's fingerprint."""
        fingerprints, buckets = self._marks_and_homes(keys)
        for fingerprint, bucket in zip(fingerprints.tolist(), buckets.tolist()):
            if not self._swap(bucket, fingerprint, EMPTY):
                self._swap(self._other(bucket, fingerprint), fingerprint, EMPTY)

    def _settle(self, fingerprint: int, bucket: int) -> bool:
        if self._swap(bucket, EMPTY, fingerprint):
            return True
        for kick in range(MAX_KICKS):
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, EMPTY, fingerprint):
                return True
            slot = bucket, (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self._buckets[slot] = int(self._buckets[slot]), fingerprint
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots

    def _marks_and_homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 32) % 0xFFFF + 1, keys & (len(self._buckets) - 1)

    def _other(
        self, bucket: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the alternate bucket, so a fingerprint can be relocated without its key."""
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) & (len(self._buckets) - 1)
