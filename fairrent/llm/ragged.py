"""Ragged arrays: variable-length rows in one NumPy array, for vectorized text processing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The offsets must span all of ``values``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> Self:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32)[strings.offset :][
            : len(strings) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets.astype(np.int64) - offsets[0])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        return type(self)(self.values[positions], offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(self.sums(mask)))


def matrix_to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to binary, which Spark transfers much faster than arrays."""
    n_rows, n_cols = matrix.shape
    return Ragged(matrix.ravel(), np.arange(n_rows + 1) * n_cols).to_bytes()


def matrix_from_bytes(rows: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Deserialize the output of ``matrix_to_bytes``. Requires at least one row."""
    return Ragged.from_bytes(rows).values.view(dtype).reshape(len(rows), -1)
