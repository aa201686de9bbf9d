"""A sharded minimal perfect hash table that stores a fingerprint and a count per key.

Each shard is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets", 2017). A key sets its bit on the first level where it has no collision, and the rank of that bit is its slot.
This maps `n` keys onto exactly the slots 0 to `n - 1`, at about 3.3 bits per key, without storing the keys.
A key is a pair of 64-bit words: the first selects the shard, and the second is a fingerprint that rejects absent keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelmend.llm.arrays import RaggedArray, splitmix64_mix, lengths_to_offsets

SHARD_SCHEMA = (
    "shard long, level_words binary, bits binary, fingerprints binary, counts binary"
)

_BITS_PER_KEY = 2
_WORD_BITS = 64
_MAX_COUNT = np.iinfo(np.uint32).max


def build_shard(shard_id: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    """Build one `SHARD_SCHEMA` row from distinct keys. Counts saturate at 2^32 - 1."""
    levels = []
    indices_by_level = []
    pending = np.arange(len(keys))
    while len(pending):
        n_bits = -(-_BITS_PER_KEY * len(pending) // _WORD_BITS) * _WORD_BITS
        positions = _hash_to_bit_positions(
            keys[pending], len(levels), np.uint64(n_bits)
        )
        has_single_key = np.bincount(positions, minlength=n_bits) == 1
        is_assigned = has_single_key[positions]
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        indices_by_level.append(
            pending[is_assigned][np.argsort(positions[is_assigned])]
        )
        pending = pending[~is_assigned]
    slot_order = np.concatenate(indices_by_level)
    arrays = {
        "level_words": np.array([len(level) for level in levels], np.int64),
        "bits": np.concatenate(levels),
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(counts[slot_order], _MAX_COUNT).astype(np.uint32),
    }
    return {
        "shard": [shard_id],
        **{name: [array.tobytes()] for name, array in arrays.items()},
    }


class CountTable:
    """A lookup table that concatenates some or all shards, so that one vectorised pass can probe across them."""

    def __init__(self, shards: pa.Table, n_shards: int) -> None:
        self._bits = RaggedArray.of_bytes(shards["bits"], np.uint64).values
        self._set_before = lengths_to_offsets(np.bitwise_count(self._bits))
        self._fingerprints = RaggedArray.of_bytes(
            shards["fingerprints"], np.uint64
        ).values
        self._counts = RaggedArray.of_bytes(shards["counts"], np.uint32).values

        level_words = RaggedArray.of_bytes(shards["level_words"], np.int64)
        level_shard_index = (
            level_words.places,
            shards["shard"].to_numpy()[level_words.owners],
        )
        self._n_bits = np.zeros(
            (level_words.lengths.max(initial=0), n_shards), np.uint64
        )
        self._n_bits[level_shard_index] = level_words.values * _WORD_BITS
        self._first_word = np.zeros(self._n_bits.shape, np.int64)
        self._first_word[level_shard_index] = lengths_to_offsets(level_words.values)[
            :-1
        ]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if the key is not in the table."""
        shard_ids = keys[:, 0].view(np.int64) % self._n_bits.shape[1]
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (n_bits, first_word) in enumerate(
            zip(self._n_bits, self._first_word)
        ):
            pending = pending[n_bits[shard_ids[pending]] > 0]
            word, bit = np.divmod(
                _hash_to_bit_positions(
                    keys[pending], level, n_bits[shard_ids[pending]]
                ),
                _WORD_BITS,
            )
            word += first_word[shard_ids[pending]]
            mask = np.uint64(1) << bit.view(np.uint64)
            is_set = self._bits[word] & mask > 0
            rank = self._set_before[word] + np.bitwise_count(
                self._bits[word] & (mask - np.uint64(1))
            )
            hits, rank = pending[is_set], rank[is_set]
            slots[hits] = np.where(self._fingerprints[rank] == keys[hits, 1], rank, -1)
            pending = pending[~is_set]
        return slots

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 if the key is not in the table."""
        slots = self.slots(keys)
        counts = np.zeros(len(keys), np.int64)
        counts[slots >= 0] = self._counts[slots[slots >= 0]]
        return counts


def _hash_to_bit_positions(
    keys: np.ndarray, level: int, n_bits: np.ndarray
) -> np.ndarray:
    return (
        splitmix64_mix(splitmix64_mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % n_bits
    ).view(np.int64)
