"""Arrow helpers shared by the text operators: bytes of a text column, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def text_bytes(column: pa.Array) -> pa.Array:
    """A string column as UTF-8 bytes, with null as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"")


def byte_spans(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a binary column that hold about ``limit`` bytes each, one row at least.

    Work on a range at a time, so that memory follows the bytes and not the number of rows.
    """
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    start, n = 0, len(ends)
    while start < n:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, end
        start = end


def byte_batches(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The values of a string column as UTF-8 bytes, in lists of about ``limit`` bytes."""
    data = text_bytes(column)
    for start, end in byte_spans(data, limit):
        yield data.slice(start, end - start).to_pylist()
