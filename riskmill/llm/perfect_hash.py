"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskmill.llm.batches import lengths_to_offsets, splitmix64

SEEDS_PER_BATCH = 32


class PerfectHash:
    """Maps n distinct keys to n slots without collisions, so a lookup takes one probe and one comparison.

    Each key is hashed into one of n buckets. A bucket's pilot is a seed that maps its keys to distinct free slots.
    For a single-key bucket, the pilot is negative and stores the bitwise complement of that key's slot.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_strings(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        self.keys = pa.array(keys, pa.large_binary())
        self.pilots = np.zeros(len(keys), np.int64)
        self.key_of_slot = np.full(len(keys), -1, np.int64)

        buckets = self._reduce(hashes)
        sizes = np.bincount(buckets, minlength=len(keys))
        sorted_indices = np.argsort(buckets, kind="stable")
        offsets = lengths_to_offsets(sizes)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            key_indices = sorted_indices[offsets[bucket] : offsets[bucket + 1]]
            self.pilots[bucket], slots = self._find_pilot(hashes[key_indices])
            self.key_of_slot[slots] = key_indices
        singleton_buckets = np.flatnonzero(sizes == 1)
        free_slots = np.flatnonzero(self.key_of_slot < 0)
        self.pilots[singleton_buckets] = ~free_slots
        self.key_of_slot[free_slots] = sorted_indices[offsets[singleton_buckets]]

    def find(self, lookup_keys: Sequence[bytes]) -> np.ndarray:
        """Return the index of each lookup key in ``keys``, or -1 if it is not present."""
        hashes = _hash_strings(lookup_keys)
        pilots = self.pilots[self._reduce(hashes)]
        key_indices = self.key_of_slot[
            np.where(pilots < 0, ~pilots, self._slots(hashes, pilots))
        ]
        is_match = pc.equal(
            self.keys.take(key_indices), pa.array(lookup_keys, pa.large_binary())
        )
        return np.where(is_match.to_numpy(zero_copy_only=False), key_indices, -1)

    def _find_pilot(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        for base_seed in count(0, SEEDS_PER_BATCH):
            candidate_slots = self._slots(
                hashes, np.arange(base_seed, base_seed + SEEDS_PER_BATCH)[:, None]
            )
            for offset in np.flatnonzero(
                (self.key_of_slot[candidate_slots] < 0).all(axis=1)
            ):
                if len(set(candidate_slots[offset].tolist())) == len(hashes):
                    return base_seed + offset, candidate_slots[offset]

    def _slots(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return self._reduce(splitmix64(hashes + pilots.astype(np.uint64)))

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.pilots))).astype(np.int64)


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
