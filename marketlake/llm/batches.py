"""Helpers for Arrow functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``column``.

    Text lengths differ by orders of magnitude, so a fixed number of rows does not bound memory.
    A single longer value still comes as one row.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        filled = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's strings; null reads as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time as Python values, for rows that hold large blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
