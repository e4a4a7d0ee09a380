"""Variable-length rows stored as flat NumPy arrays, so tasks can process batches of texts with vectorised operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.empty(0, dtype), np.zeros(len(column) + 1, np.int64))
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray | pa.Array) -> RaggedArray:
        return RaggedArray.of_binary(self.to_binary().take(indices), self.values.dtype)

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive ``offsets`` into a single row."""
        return RaggedArray(self.values, self.offsets[offsets])

    def split(self, is_part_start: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows before each flagged value. Return the parts and the offsets :meth:`joined` needs to undo the split."""
        is_boundary = np.append(is_part_start, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def sums(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, len(self)).astype(np.float64)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def _iter_chunk_spans(column: pa.Array, chunk_size: int) -> Iterator[tuple[int, int]]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, chunk_size + (ends[start - 1] if start else 0), "right"
                )
            ),
        )
        yield start, stop - start
        start = stop


def iter_column_chunks(
    columns: Iterable[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield column slices of about ``chunk_size`` bytes or list items to bound memory use. Rows are never split."""
    return (
        column.slice(*span)
        for column in columns
        for span in _iter_chunk_spans(column, chunk_size)
    )


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], column_name: str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches like :func:`iter_column_chunks`, measuring chunk size on ``column_name``."""
    return (
        batch.slice(*span)
        for batch in batches
        for span in _iter_chunk_spans(batch[column_name], chunk_size)
    )
