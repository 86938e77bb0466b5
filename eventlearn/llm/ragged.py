"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorized batch processing."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists. Nulls become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    @classmethod
    def interleave(
        cls, mask: np.ndarray, if_true: "Ragged", if_false: "Ragged"
    ) -> "Ragged":
        """Take the next row from ``if_true`` where ``mask`` is true, and from ``if_false`` otherwise."""
        rows = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
        return cls.stack([if_true, if_false]).take(rows)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The flat index of the first value in each non-empty row."""
        return self.offsets[:-1][self.sizes > 0]

    @property
    def lasts(self) -> np.ndarray:
        """The flat index of the last value in each non-empty row."""
        return self.offsets[1:][self.sizes > 0] - 1

    def like(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def ended(self, marker) -> "Ragged":
        """Return a copy with ``marker`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], marker),
            self.offsets + np.arange(len(self.offsets)),
        )

    def previous(self, fill_value) -> "Ragged":
        """Shift each row right by one, filling its first position with ``fill_value``."""
        shifted = np.roll(self.values, 1)
        shifted[self.firsts] = fill_value
        return self.like(shifted)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        sums = np.zeros(len(self), dtype)
        sums[self.sizes > 0] = np.add.reduceat(self.values, self.firsts, dtype=dtype)
        return sums

    def take(self, rows: np.ndarray) -> "Ragged":
        selected = Ragged.of_texts(self.to_binary().take(rows))
        return Ragged(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.like(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first_occurrence = np.ones(len(self.values), bool)
        is_first_occurrence[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first_occurrence[self.firsts] = True
        return sorted_rows.where(is_first_occurrence)

    def to_binary(self) -> pa.Array:
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return (
        Ragged(matrix.ravel(), np.arange(n_rows + 1) * n_cols)
        .to_binary()
        .cast(pa.binary())
    )
