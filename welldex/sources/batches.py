"""Batches small enough to be turned into Python values."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from ..shipping import ship_by_value

#: Rows of a batch, and bytes of its largest column, that are decoded or rendered at once.
ROWS, BYTES = 256, 1 << 20


def small_batches(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into slices of at most ``ROWS`` rows and about ``BYTES`` bytes of ``column``, one row at least.

    Python values take many times the memory of Arrow's.  Made slice by slice, they need as much for a
    large table as for a small one.
    """
    start = 0
    while start < len(batch):
        size = min(ROWS, len(batch) - start)
        while size > 1 and batch.column(column).slice(start, size).nbytes > BYTES:
            size = (size + 1) // 2
        yield batch.slice(start, size)
        start += size


ship_by_value(__name__)
