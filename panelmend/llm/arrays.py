"""NumPy views of Spark's Arrow batches, and array utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type | np.dtype = np.uint8
    ) -> RaggedArray:
        """Build from a string or binary array, reinterpreting its bytes as `dtype`. Nulls become empty rows."""
        array = ensure_single_chunk(array.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(
        cls, array: pa.Array | pa.ChunkedArray, fill_value: int = 0
    ) -> RaggedArray:
        """Build from numeric lists. Null lists become empty rows, and null elements become `fill_value`."""
        values = pc.list_flatten(array).fill_null(fill_value).to_numpy()
        return cls.of_lengths(
            values, pc.list_value_length(array).fill_null(0).to_numpy()
        )

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray], dtype: type) -> RaggedArray:
        values = np.concatenate(
            [np.empty(0, dtype), *(part.values for part in parts)], dtype=dtype
        )
        return cls.of_lengths(
            values,
            np.concatenate([np.empty(0, np.int64), *(part.lengths for part in parts)]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by `mask`, preserving the number of rows."""
        return RaggedArray.of_lengths(self.values[mask], self.count(mask))

    def take(self, indices: np.ndarray | pa.Array) -> RaggedArray:
        """Select the rows at `indices`, in the given order."""
        return RaggedArray.of_bytes(self.to_binary().take(indices), self.values.dtype)

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate each group of consecutive rows, delimited by `row_offsets`, into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def to_binary(self) -> pa.Array:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values).view(np.uint8),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def ensure_single_chunk(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_by(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct keys in ascending order and each key's values in input order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(run_start_mask(keys))
    return keys[group_starts], RaggedArray(
        values.take(order), np.append(group_starts, len(keys))
    )


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def row_sizes(array: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or the element count of each list."""
    lengths = (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    return lengths.fill_null(0).to_numpy()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
