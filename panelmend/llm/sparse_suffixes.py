"""Sparse suffix selection and comparison for finding every repeated substring of a given length.

Each window of that length selects an anchor based only on its content: the start of its lowest-ranked n-gram, or
minimiser (Roberts et al., 2004). Equal windows select the same offset, so only suffixes that start at an anchor need
to be sorted: about one in 85 for 200-byte windows. Each suffix record stores the bytes around the anchor that its
windows cover. Hashes are only used to select anchors; windows are compared byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelmend.llm.arrays import RaggedArray, concat_ranges, run_start_mask
from panelmend.llm.multikey import sort_strings
from panelmend.llm.tasks import FINGERPRINT_BYTES

PENALTY_SLOTS = 1 << 20

_MAX_GRAM_LENGTH = 32
_BLOCK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SuffixScheme:
    """Suffix record layout, extraction and comparison for a minimum repeat length of `window` bytes."""

    window: int

    def __post_init__(self) -> None:
        if not 8 <= self.window <= 4096:
            raise ValueError("The shortest repeat must be from 8 to 4096 bytes.")

    @property
    def gram(self) -> int:
        """The n-gram length: how many leading bytes two suffixes must share for any of their windows to match."""
        return min(_MAX_GRAM_LENGTH, 1 << (self.window // 2).bit_length() - 1)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.window - self.gram

    @cached_property
    def record(self) -> np.dtype:
        """The dtype of a suffix record.

        The anchor is at index `reach` of `context`, which holds `behind` bytes before the anchor and `ahead` bytes
        from it onwards. The rest is zero padding.
        """
        fields = [
            ("context", "u1", self.reach + self.window),
            ("behind", "<i2"),
            ("ahead", "<i2"),
        ]
        return np.dtype(
            [*fields, ("anchor", "<i4"), ("owner", "u1", FINGERPRINT_BYTES)]
        )

    def gram_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 32-bit hash of the n-gram at each position by combining the hashes of its two halves."""
        if len(data) < self.gram:
            return np.empty(0, np.uint32)
        hashes = np.ndarray(len(data) - 3, "<u4", data, strides=1) * _HASH_MULTIPLIER
        width = 4
        while width < self.gram:
            hashes ^= hashes >> np.uint32(15)
            hashes = hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
            width = 2 * width
        return (hashes ^ (hashes >> np.uint32(15))) * _HASH_MULTIPLIER

    def suffixes(
        self,
        texts: RaggedArray,
        doc_keys: np.ndarray,
        penalties: np.ndarray,
        start: int,
        stop: int,
    ) -> np.ndarray:
        """Build suffix records for the windows that start in byte range [start, stop) of the concatenated texts."""
        stop = min(stop, len(texts.values) - self.window + 1)
        blocks = (
            self._block_suffixes(
                texts, doc_keys, penalties, offset, min(offset + _BLOCK_BYTES, stop)
            ).view(np.uint8)
            for offset in range(start, stop, _BLOCK_BYTES)
        )
        return np.concatenate([np.empty(0, np.uint8), *blocks]).view(self.record)

    def leads(self, records: np.ndarray) -> np.ndarray:
        """Return the leading n-gram of each suffix."""
        return records["context"][:, self.reach : self.window]

    def range_keys(self, records: np.ndarray) -> np.ndarray:
        """Build range partitioning keys from the leading n-gram and a four-byte salt.

        The salt depends on the suffix's document and position, so equal n-grams can be split across partitions.
        """
        locations = records["owner"][:, :4].copy().view(np.uint32)[:, 0] + records[
            "anchor"
        ].astype(np.uint32)
        salts = (
            (locations * _HASH_MULTIPLIER).astype(">u4").view(np.uint8).reshape(-1, 4)
        )
        return np.hstack([self.leads(records), salts]).view(f"S{self.gram + 4}")[:, 0]

    def repeated_windows(
        self, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the record index, start byte and end byte of each run of windows shared by two or more records.

        The records are sorted twice, reading forwards and backwards from their anchors. Two records share the window
        that starts `d` bytes before their anchors if every longest common prefix (LCP) between them is at least
        `window - d` bytes in the forward order and at least `d` bytes in the backward order.
        """
        context = records["context"]
        forward_order, forward_lcp = sort_strings(
            context[:, self.reach :], records["ahead"]
        )
        backward_keys = np.hstack(
            [self.leads(records), context[:, self.reach - 1 :: -1]]
        )
        backward_order, backward_lcp = sort_strings(
            backward_keys, records["behind"] + self.gram
        )
        forward_rank = np.argsort(forward_order)
        backward_rank = np.argsort(backward_order)
        min_lookback = (
            self.window
            - np.maximum(forward_lcp, np.roll(forward_lcp, -1))[forward_rank]
        )
        max_lookback = (
            np.maximum(backward_lcp, np.roll(backward_lcp, -1))[backward_rank]
            - self.gram
        )

        is_repeated = np.zeros((len(records), self.reach + 3), bool)
        for lookback in range(
            min_lookback.min(initial=self.window), max_lookback.max(initial=-1) + 1
        ):
            rows = np.flatnonzero(
                (min_lookback <= lookback) & (lookback <= max_lookback)
            )
            forward_class = np.cumsum(forward_lcp < self.window - lookback)[
                forward_rank[rows]
            ]
            backward_class = np.cumsum(backward_lcp < self.gram + lookback)[
                backward_rank[rows]
            ]
            classes = forward_class << 32 | backward_class
            class_order = np.argsort(classes)
            is_duplicate = ~run_start_mask(classes[class_order])
            is_repeated[
                rows[class_order[is_duplicate | np.roll(is_duplicate, -1)]],
                self.reach - lookback + 1,
            ] = True
        rows, edges = np.divmod(
            np.flatnonzero(np.diff(is_repeated.ravel())), self.reach + 3
        )
        context_starts = records["anchor"][rows[::2]].astype(np.int64) - self.reach
        return (
            rows[::2],
            context_starts + edges[::2],
            context_starts + edges[1::2] - 1 + self.window,
        )

    def _block_suffixes(
        self,
        texts: RaggedArray,
        doc_keys: np.ndarray,
        penalties: np.ndarray,
        start: int,
        stop: int,
    ) -> np.ndarray:
        data = texts.values[start : stop + self.window - 1]
        anchors = self._anchors(data, penalties)
        doc_ends = (
            texts.offsets[
                slice(*np.searchsorted(texts.offsets, [start + 1, start + len(data)]))
            ]
            - start
        )
        cross_doc_starts = np.maximum(
            doc_ends - self.window + 1, np.append(0, doc_ends[:-1])
        ).clip(max=len(anchors))
        anchors[
            concat_ranges(
                cross_doc_starts, np.minimum(doc_ends, len(anchors)) - cross_doc_starts
            )
        ] = -1

        bounds = np.append(np.flatnonzero(run_start_mask(anchors)), len(anchors))
        runs = np.flatnonzero(anchors[bounds[:-1]] >= 0)
        anchors = anchors[bounds[runs]]
        doc_indices = np.searchsorted(texts.offsets, start + anchors, "right") - 1
        records = np.empty(len(runs), self.record)
        records["behind"], records["ahead"] = (
            anchors - bounds[runs],
            bounds[runs + 1] - 1 + self.window - anchors,
        )
        records["anchor"], records["owner"] = (
            start + anchors - texts.offsets[doc_indices],
            doc_keys[doc_indices],
        )

        width = self.reach + self.window
        padded = np.concatenate(
            [np.zeros(self.reach, np.uint8), data, np.zeros(self.window, np.uint8)]
        )
        suffix_masks = sliding_window_view(
            np.repeat(np.array([0, 0xFF], np.uint8), width), width
        )[::-1]
        context_mask = (
            suffix_masks[self.reach - records["behind"]]
            ^ suffix_masks[self.reach + records["ahead"]]
        )
        records["context"] = sliding_window_view(padded, width)[anchors] & context_mask
        return self._thinned(records, doc_indices)

    def _anchors(self, data: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Return each window's anchor: the start of its lowest n-gram, ordered by penalty, hash, then position."""
        hashes = self.gram_hashes(data)
        ranks = (
            penalties[hashes % np.uint32(PENALTY_SLOTS)].astype(np.uint32) << 27
            | hashes >> 5
        )
        minima = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.int32)

    def _thinned(self, records: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Drop redundant records from the long runs of duplicates that periodic text produces.

        Two records per window length are enough to detect the same repeats and cover the same bytes.
        """
        rows = np.flatnonzero(
            ~(
                run_start_mask(doc_indices)
                | run_start_mask(records["behind"])
                | run_start_mask(records["ahead"])
            )
        )
        is_duplicate = np.zeros(len(records), bool)
        is_duplicate[rows] = (
            records["context"][rows] == records["context"][rows - 1]
        ).all(axis=1)
        is_redundant = (
            is_duplicate
            & np.roll(is_duplicate, -1)
            & ~run_start_mask(records["anchor"] // (self.window // 2))
        )
        return records.compress(~is_redundant)
