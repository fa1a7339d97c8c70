"""Small helpers for operators whose core works on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_slices(column: pa.Array, most_bytes: int = 8_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column as slices of whole texts: (first row, bytes, row offsets).

    NULL counts as empty. A slice holds about ``most_bytes``, or one text if that is longer, so memory
    does not depend on how many rows a batch has.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, side="right")) - 1)
        yield row, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def rolling_words(data: np.ndarray, size: int = 8) -> np.ndarray:
    """The eight bytes that start at each position, as one unsigned number each."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    return np.ndarray((count,), dtype="<u8", buffer=np.ascontiguousarray(data).data, strides=(1,))
