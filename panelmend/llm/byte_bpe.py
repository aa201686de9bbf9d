"""Batch encoding of text to token ids using a `tokenizers` definition file.

For plain byte-level BPE, each distinct word in a batch is encoded once, and merges for alphabetic words are vectorised
in NumPy. All other words and tokenizer types fall back to the `tokenizers` library.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.words import deduplicate_segments

# An optional space followed by a short run of Latin or Cyrillic letters: a single pre-token in every Unicode version.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]{1,32}$"

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
_BYTE_TO_UNICODE |= {
    byte: chr(0x100 + rank)
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class BatchTokenizer:
    """Encodes without truncating, padding or adding special tokens. Special tokens in the input map to their ids."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(definition)
        self._is_plain = _is_plain_byte_level(config)
        if self._is_plain:
            vocab, merges = config["model"]["vocab"], config["model"]["merges"]
            merges = [
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in merges
            ]
            self._size = max(vocab.values()) + 1
            self._byte_ids = np.array(
                [vocab[_BYTE_TO_UNICODE[byte]] for byte in range(256)]
            )
            self._pairs = pd.Index(
                [vocab[left] * self._size + vocab[right] for left, right in merges],
                np.int64,
            )
            self._merged = np.array(
                [vocab[left + right] for left, right in merges], np.int64
            )
            self._is_plain = self._pairs.is_unique
            special_chars = "".join(
                token["content"] for token in config["added_tokens"]
            )
            chars = map(chr, range(256))
            self._ends_letters = np.array(
                [
                    c.isascii() and not c.isalpha() and c not in special_chars
                    for c in chars
                ]
            )
            self._special_starts = [
                token["content"].encode()[0] for token in config["added_tokens"]
            ]

    def encode(self, column: pa.Array) -> RaggedArray:
        """Encode each text as uint32 token ids."""
        if not self._is_plain:
            return self._ask_library(column)
        texts = RaggedArray.of_bytes(column)
        words, occurrences = deduplicate_segments(texts, self._pre_token_starts(texts))
        words = words.to_binary().view(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_indices, parts = self._merge(
            RaggedArray.of_bytes(words), np.flatnonzero(is_plain)
        )
        word_indices.append(np.flatnonzero(~is_plain))
        parts.append(self._ask_library(words.take(word_indices[-1])))
        word_to_row = np.argsort(np.concatenate(word_indices))
        return (
            RaggedArray.concatenate(parts, np.uint32)
            .take(word_to_row[occurrences.values])
            .joined(occurrences.offsets)
        )

    def _pre_token_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of byte positions where text can be split without changing any pre-token or special token.

        Split points are before a space that follows a visible character, before the ASCII character that ends a run of
        letters, and on both sides of a newline followed by ordinary visible text.
        """
        data = texts.values
        lead = data[:-2]
        previous = data[1:-1]
        current = data[2:]
        is_visible = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & (data <= 0xDF))
        after_visible = is_visible[1:-1] | (is_visible[:-2] & (lead >= 0xC3))
        after_accented = (
            (lead == 0xC3)
            & (previous != "×".encode()[1])
            & (previous != "÷".encode()[1])
        )
        after_letter = after_accented | ((previous | 0x20) - np.uint8(ord("a")) < 26)
        split_mask = np.zeros(len(data), bool)
        split_mask[2:] = (after_visible & (current == ord(" "))) | (
            after_letter & self._ends_letters[current]
        )
        line_starts = np.setdiff1d(
            np.flatnonzero((data[:-1] == ord("\n")) & is_visible[1:]) + 1, texts.offsets
        )
        line_starts = line_starts[~np.isin(data[line_starts], self._special_starts)]
        split_mask[line_starts - 1] = split_mask[line_starts] = True
        return split_mask

    def _ask_library(self, texts: pa.Array) -> RaggedArray:
        ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.uint32), [len(row) for row in ids]
        )

    def _merge(
        self, words: RaggedArray, word_indices: np.ndarray
    ) -> tuple[list[np.ndarray], list[RaggedArray]]:
        """Apply BPE merges to words batched by length. Each pass emits a word or merges its best-ranked pair."""
        lengths = words.lengths[word_indices]
        max_length = lengths.max(initial=0)
        done_indices, done_ids = [], []
        indices, rows = word_indices[:0], np.empty((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            new_indices = word_indices[lengths == width]
            new_rows = self._byte_ids[
                words.values[words.offsets[new_indices, None] + np.arange(width)]
            ]
            indices, rows = np.append(indices, new_indices), np.concatenate(
                [rows, new_rows]
            )
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            ranks = np.full((len(rows), width), -1)
            pairs = rows[:, :-1] * self._size + rows[:, 1:]
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            positions = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), positions]
            is_done = best_ranks < 0
            done_indices.append(indices[is_done])
            done_ids.append(
                RaggedArray.of_lengths(
                    rows[is_done].ravel().astype(np.uint32),
                    np.full(is_done.sum(), width),
                )
            )
            indices, rows, positions, best_ranks = (
                values[~is_done] for values in (indices, rows, positions, best_ranks)
            )
            rows = np.where(
                np.arange(width - 1) < positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), positions] = self._merged[best_ranks]
        return done_indices, done_ids


@lru_cache(maxsize=2)
def batch_tokenizer(definition: str) -> BatchTokenizer:
    """Return the tokenizer for a JSON definition, cached per process to avoid reparsing."""
    return BatchTokenizer(definition)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether token ids depend only on the standard byte-level regex and the BPE merge list."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and all(char in model["vocab"] for char in _BYTE_TO_UNICODE.values())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
