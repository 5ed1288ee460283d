"""Arrow batches inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; after each one, the memory that Arrow keeps for reuse goes back to the system.

    Python workers outlive their tasks, and would otherwise hold the most they ever needed.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
