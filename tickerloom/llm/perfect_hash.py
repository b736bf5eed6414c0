"""Minimal perfect hashing for a fixed set of byte strings, using hash and displace.

The method is from Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import count

import numpy as np

from tickerloom.llm.arrays import counts_to_offsets
from tickerloom.llm.words import hash_bytes, hash_pairs

_ATTEMPTS_PER_BATCH = 32


class MinimalPerfectHash:
    """Maps n distinct keys to unique slots 0 to n - 1. Unknown keys map to arbitrary slots."""

    def __init__(self, keys: Collection[bytes]) -> None:
        hashes, num_keys = hash_bytes(keys), len(keys)
        if len(np.unique(hashes)) < max(1, num_keys):
            raise ValueError("A perfect hash needs at least one key, and none twice.")
        self._size = num_keys
        # Per bucket: a collision-free displacement, or ~slot if the bucket has a single key.
        self._displacements = np.zeros(num_keys, np.int32)

        buckets = self._bucket(hashes)
        bucket_sizes = np.bincount(buckets, minlength=num_keys)
        hashes = hashes[np.argsort(buckets)]
        offsets = counts_to_offsets(bucket_sizes)
        occupied = np.zeros(num_keys, bool)
        for bucket in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            bucket_hashes = hashes[offsets[bucket] : offsets[bucket + 1]]
            self._displacements[bucket] = self._occupy(bucket_hashes, occupied)
        self._displacements[bucket_sizes == 1] = ~np.flatnonzero(~occupied)

    def slots(self, keys: Collection[bytes]) -> np.ndarray:
        """Return the slot index for each key."""
        hashes = hash_bytes(keys)
        displacements = self._displacements[self._bucket(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displace(hashes, displacements)
        )

    def _occupy(self, bucket_hashes: np.ndarray, occupied: np.ndarray) -> int:
        """Find a collision-free displacement for a bucket and mark its slots as occupied."""
        for batch_start in count(0, _ATTEMPTS_PER_BATCH):
            candidates = np.arange(batch_start, batch_start + _ATTEMPTS_PER_BATCH)
            slots = np.sort(self._displace(bucket_hashes, candidates[:, None]))
            is_collision_free = ~occupied[slots].any(axis=1) & np.diff(slots).all(
                axis=1
            )
            if is_collision_free.any():
                occupied[slots[is_collision_free.argmax()]] = True
                return candidates[is_collision_free.argmax()]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displace(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._bucket(hash_pairs(displacements.astype(np.uint64), hashes))
