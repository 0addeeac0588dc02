"""Arrow batches of texts in portions that keep the memory of a task small."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows worked on at a time. Words as objects take some twenty times the memory of their text.
ROWS = 250
_C_LIBRARY = ctypes.CDLL(None)


def give_back_memory() -> None:
    """Return the memory that Arrow and the C library hold in reserve to the machine.

    Python workers outlive their tasks, and the next tasks may need the memory elsewhere.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(_C_LIBRARY, "malloc_trim", None)  # not in every C library
    if trim is not None:
        trim(0)


def portions(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    batch = None
    give_back_memory()


def portions_of_size(
    batches: Iterator[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds some ``size`` bytes, a longer text alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = done = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])
    batch = None
    give_back_memory()
