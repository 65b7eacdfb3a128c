"""A cuckoo filter (Fan et al., 2014) with vectorised insert, delete and lookup of hashes."""

import numpy as np

from meeplemill.llm.arrays import hash_rows

_SLOTS = 4
_EMPTY = 0
_MAX_ROUNDS = 200


class CuckooFilter:
    """An approximate set of 64-bit hashes with a false positive rate of at most 1 in 8,000.

    There are no false negatives. Each member's 16-bit fingerprint is stored in one of two buckets.
    """

    def __init__(self, content: bytes):
        self._slots = np.frombuffer(content, "<u2").reshape(-1, _SLOTS).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from the given hashes, with capacity for twice as many."""
        bucket_count = 1 << (2 * len(hashes) // _SLOTS).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _SLOTS * bucket_count))).insert(
            hashes
        ):
            bucket_count *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialise the filter to bytes that the constructor can load."""
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the filter."""
        fingerprints, buckets = self._locate(hashes)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if they do not fit, in which case the filter must be rebuilt.

        Each round inserts one fingerprint per target bucket, evicting another if it is full.
        """
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_ROUNDS):
            if not len(fingerprints):
                return True
            targets, indices = np.unique(buckets, return_index=True)
            is_empty = self._slots[targets] == _EMPTY
            slots = np.where(
                is_empty.any(1),
                is_empty.argmax(1),
                rng.integers(_SLOTS, size=len(is_empty)),
            )
            fingerprints[indices], self._slots[targets, slots] = (
                self._slots[targets, slots],
                fingerprints[indices],
            )
            buckets[indices] = self._other(targets, fingerprints[indices])
            fingerprints, buckets = (
                fingerprints[fingerprints != _EMPTY],
                buckets[fingerprints != _EMPTY],
            )
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Deleting a non-member may remove a member with the same fingerprint."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            targets, indices = np.unique(buckets, return_index=True)
            matches = self._slots[targets] == fingerprints[indices, None]
            found = matches.any(axis=1)
            self._slots[targets[found], matches.argmax(axis=1)[found]] = _EMPTY
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = hash_rows([hashes])
        return np.maximum(mixed >> 48, 1).astype(np.uint16), self._bucket(mixed)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(hash_rows([fingerprints]))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
