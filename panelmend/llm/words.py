"""Batch word tokenisation. A word is a run of bytes delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np

from panelmend.llm.arrays import (
    RaggedArray,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
)

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
)


class WordSpans:
    """Byte position and length of each word in a batch, with `offsets` mapping each text to its words."""

    def __init__(self, texts: RaggedArray) -> None:
        self._bytes = texts.values
        self._in_word = (self._bytes != 0x20) & (
            self._bytes - np.uint8(0x09) > 0x0D - 0x09
        )
        continues_word = np.zeros(len(self._bytes) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self._in_word & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def numbers(self) -> RaggedArray:
        """Dictionary-encode each text as word IDs. IDs are collision-free but not comparable across batches."""
        words = RaggedArray.of_lengths(
            self._bytes[self._in_word], self.lengths
        ).to_binary()
        return RaggedArray(words.dictionary_encode().indices.to_numpy(), self.offsets)

    def hashes(self) -> RaggedArray:
        """Return the 64-bit word hashes of each text. Hashes are stable across batches."""
        padded = np.append(self._bytes, np.zeros(_BLOCK_BYTES, np.uint8))
        block_view = np.ndarray(len(self._bytes), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = block_view[starts] & _BLOCK_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return splitmix64_mix(
                splitmix64_mix(blocks) + remaining_bytes.view(np.uint64)
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > _BLOCK_BYTES)
        n_blocks = (self.lengths[long_word_idx] - 1) // _BLOCK_BYTES
        word_idx = np.repeat(long_word_idx, n_blocks)
        byte_offsets = _BLOCK_BYTES * concat_ranges(
            np.ones_like(long_word_idx), n_blocks
        )
        tail_hashes = hash_blocks(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_blocks)[:-1]
        )
        return RaggedArray(hashes, self.offsets)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def deduplicate_segments(
    texts: RaggedArray, split_mask: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Split texts before each flagged byte. Return the distinct segments and each text as indices into them."""
    split_mask = np.append(split_mask, True)
    split_mask[texts.offsets] = True
    boundaries = np.flatnonzero(split_mask)
    encoded = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
    return RaggedArray.of_bytes(encoded.dictionary), RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )
