"""A log-frequency Bloom filter that estimates key counts without storing the keys.

Each count is quantised to its bit length, and the key is inserted once per level up to that length.
A lookup probes successive levels until one is absent, so it rarely overestimates the level and
never underestimates it. See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

The filter is sharded. The upper 32 bits of a 64-bit key select the shard, and the lower 32 bits
(the tag) identify the key within that shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# These give a false positive rate of about 1%.
BITS_PER_ENTRY, HASHES = 10, 5

_NUM_LEVELS = 63
_KEY_BATCH_SIZE = 2**16
# The midpoint of each level's count range: 0, 1, 2 to 3, 4 to 7 and so on.
_LEVEL_COUNTS = np.concatenate([[0], 1.5 * 2.0 ** np.arange(_NUM_LEVELS) - 0.5])


@dataclass(frozen=True)
class CountFilter:
    """A log-frequency Bloom filter stored as concatenated shards."""

    offsets: (
        np.ndarray
    )  # Each shard's start byte in ``bits``, followed by the final end offset.
    bits: np.ndarray

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return the approximate count of each key. Lookups are fastest in ascending key order.

        For a single-shard filter, tags can be passed instead of full keys.
        """
        batches = np.array_split(
            keys.astype(np.uint64, copy=False), len(keys) // _KEY_BATCH_SIZE + 1
        )
        return _LEVEL_COUNTS[np.concatenate([self._levels(batch) for batch in batches])]

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        shard = get_shard_ids(keys, len(self.offsets) - 1)
        starts = self.offsets[shard]
        sizes = self.offsets[shard + 1] - self.offsets[shard]
        tags = get_key_tags(keys)
        levels = np.zeros(len(keys), int)
        active = np.flatnonzero(sizes)
        for level in range(1, _NUM_LEVELS + 1):
            present = np.ones(len(active), np.uint8)
            first_byte = starts[active]
            for bit in _iter_bit_indices(tags[active], level, sizes[active]):
                present &= self.bits[first_byte + (bit >> 3)] >> (bit & 7).astype(
                    np.uint8
                )
            if not len(active := active[present.view(bool)]):
                break
            levels[active] = level
        return levels


def build_shard(tags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's packed bit array from distinct tags, sized by the number of entries."""
    levels = np.frexp(counts)[1]
    size_bytes = int(levels.sum()) * BITS_PER_ENTRY // 8 + 64
    bits = np.zeros(8 * size_bytes, bool)
    for level in range(1, levels.max(initial=0) + 1):
        tags = tags[levels >= level]
        levels = levels[levels >= level]
        for bit in _iter_bit_indices(tags, level, np.array([size_bytes])):
            bits[bit] = True
    return np.packbits(bits, bitorder="little")


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign shard ids by range partitioning, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)


def get_key_tags(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, using its published shifts and multipliers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _iter_bit_indices(
    tags: np.ndarray, level: int, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the tags' bit indices at ``level`` by double hashing, for shards of ``sizes`` bytes."""
    hashed = splitmix64_finalize(tags.astype(np.uint64) | np.uint64(level << 32))
    position = hashed.astype(np.uint32)
    stride = (hashed >> 32).astype(np.uint32)
    num_bits = (8 * sizes).astype(np.uint64)
    for _ in range(HASHES):
        yield (position * num_bits >> 32).view(np.int64)
        position += stride
