"""Arrow batches for functions that Spark runs over partitions of rows."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 1000   # texts taken from a batch at once

LONG, INT, TEXT, BYTES, DOUBLE, FLAG = (
    pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.float64(), pa.bool_())


def batch(**columns: tuple[pa.DataType, object]) -> pa.RecordBatch:
    """A batch from ``name=(type, values)``; None stands for null."""
    arrays = [v if isinstance(v, pa.Array) else pa.array(v, kind) for kind, v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def release_memory() -> None:
    """Give memory that was freed back to the system.

    Spark's Python workers live on, and what they keep would be missing in later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every system's C library has it
    if trim:
        trim(0)


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Batches in parts of some rows, so that only few texts are held as Python objects.

    After the last one, memory that the task has freed goes back to the system.
    """
    for whole in batches:
        for at in range(0, len(whole), rows):
            yield whole.slice(at, rows)
    release_memory()
