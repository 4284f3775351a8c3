"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderloom.llm.arrays import hash_values, lengths_to_offsets, mix64

# Number of candidate displacements tested per iteration.
_DISPLACEMENT_ATTEMPTS = 64


class PerfectHash:
    """Maps `n` distinct keys to unique slots in [0, n), with a single probe per lookup."""

    def __init__(self, keys: pa.BinaryArray) -> None:
        hashes = hash_values(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._displacements = _find_displacements(hashes)
        self._key_numbers = np.argsort(self.slots(keys))
        self._keys = keys.take(self._key_numbers)

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each value. Values outside the key set map to an arbitrary key's slot."""
        hashes = hash_values(values)
        num_slots = len(self._displacements)
        displacements = self._displacements[hashes % num_slots]
        return np.where(
            displacements < 0,
            ~displacements,
            _compute_slots(hashes, displacements, num_slots),
        )

    def find(self, values: pa.BinaryArray) -> np.ndarray:
        """Return each value's index in the original key array, or -1 if it is not found."""
        slots = self.slots(values)
        is_present = pc.equal(values, self._keys.take(slots)).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_present, self._key_numbers[slots], -1)


def _compute_slots(
    hashes: np.ndarray, displacements: np.ndarray, num_slots: int
) -> np.ndarray:
    return (mix64(hashes + displacements.astype(np.uint64)) % num_slots).astype(
        np.int64
    )


def _find_displacements(hashes: np.ndarray) -> np.ndarray:
    """Find a displacement that maps each bucket's keys to free slots, processing the largest buckets first.

    Single-key buckets are assigned a remaining slot directly, stored as its bitwise complement.
    """
    num_slots = len(hashes)
    bucket_ids = (hashes % num_slots).astype(np.int64)
    bucket_sizes = np.bincount(bucket_ids, minlength=num_slots)
    grouped_hashes = hashes[np.argsort(bucket_ids)]
    offsets = lengths_to_offsets(bucket_sizes)
    displacements = np.zeros(num_slots, np.int64)
    occupied = np.zeros(num_slots, bool)
    for bucket in np.argsort(-bucket_sizes, kind="stable")[
        : np.count_nonzero(bucket_sizes > 1)
    ]:
        candidates = np.arange(_DISPLACEMENT_ATTEMPTS)
        while True:
            slots = np.sort(
                _compute_slots(
                    grouped_hashes[offsets[bucket] : offsets[bucket + 1]],
                    candidates[:, None],
                    num_slots,
                )
            )
            collision_free = ~occupied[slots].any(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if collision_free.any():
                break
            candidates += _DISPLACEMENT_ATTEMPTS
        displacements[bucket] = candidates[collision_free.argmax()]
        occupied[slots[collision_free.argmax()]] = True
    displacements[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements
